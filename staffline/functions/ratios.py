"""Percentage comparisons between two figures.

Division uses ``try_divide`` so that a zero denominator gives NULL instead of
an error under ANSI mode; a NULL operand gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffline.functions.formatting import ColumnOrName, _col


def _num(x: ColumnOrName) -> Column:
    return _col(x).cast("double")


def pct_difference(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Symmetric gap: |a - b| / ((a + b) / 2) * 100."""
    a, b = _num(a), _num(b)
    return F.try_divide(F.abs(a - b), (a + b) / F.lit(2.0)) * F.lit(100.0)


def pct_change(new: ColumnOrName, base: ColumnOrName) -> Column:
    """Signed change relative to a base: (new - base) / |base| * 100."""
    new, base = _num(new), _num(base)
    return F.try_divide(new - base, F.abs(base)) * F.lit(100.0)
