"""Date arithmetic on Columns: day counts and ages in years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffline.functions.formatting import ColumnOrName, _col

# Year lengths as exact fractions of days: (numerator, denominator).
YEAR_BASES = {
    "365": (365, 1),
    "365.25": (1461, 4),
}


def days_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Signed whole days from ``start`` to ``end``; NULL if either is NULL."""
    return F.datediff(_col(end), _col(start))


def years_from_days(days: ColumnOrName, basis: str = "365") -> Column:
    """``days`` in years of ``basis`` days, rounded half away from zero to 3 places.

    The result is DECIMAL(9,3).  The rounding is done in exact integer
    arithmetic on thousandths of a year, so no binary fraction can move a value
    across a rounding boundary (7,696 days is 21.070 years of 365.25 days).
    """
    num, den = YEAR_BASES[basis]
    d = _col(days).cast("long")
    # thousandths = |d| * 1000 * den / num, rounded half up: floor((2x + num) / 2num).
    scaled = F.abs(d) * F.lit(2000 * den) + F.lit(num)
    modulus = F.lit(2 * num)
    thousandths = ((scaled - F.pmod(scaled, modulus)) / modulus).cast("long") * F.signum(d).cast("long")
    return (thousandths.cast("decimal(12,0)") / F.lit(1000)).cast("decimal(9,3)")


def year_of(date: ColumnOrName) -> Column:
    return F.year(_col(date))
