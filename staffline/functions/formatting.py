"""Text formatters for report columns, as Column expressions.

All formatters round half away from zero *before* formatting, because
``format_number`` alone rounds half to even.  A negative sign goes after the
currency symbol (``$-1,234.063``) and a NULL input gives NULL.  The same
formatters can be registered as SQL functions so that SQL users call them by
name, including over aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(x: ColumnOrName) -> Column:
    return F.col(x) if isinstance(x, str) else x


def round_half_away(x: ColumnOrName, places: int = 3) -> Column:
    """Round to ``places`` decimals, ties away from zero.

    Decimal input is rounded exactly.  Double input is rounded on its shortest
    decimal form, so 2.675 becomes 2.68 rather than 2.67.
    """
    return F.round(_col(x), places)


def format_grouped(x: ColumnOrName, places: int = 3) -> Column:
    """``x`` rounded half away from zero, with ',' between thousands."""
    rounded = round_half_away(x, places)
    # Adding zero turns a rounded -0.0 into 0.0, so nothing prints as "-0.000".
    return F.format_number(rounded + F.lit(0), places)


def format_currency(x: ColumnOrName, places: int = 3) -> Column:
    """'$' followed by the grouped number: 123456.456 with 2 places is '$123,456.46'."""
    return F.concat(F.lit("$"), format_grouped(x, places))


def format_percent(x: ColumnOrName, places: int = 3, factor: int = 1) -> Column:
    """``x * factor`` grouped, followed by '%': 0.123456 with 2 places and factor 100 is '12.35%'."""
    return F.concat(format_grouped(_col(x) * F.lit(factor), places), F.lit("%"))


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


# The SQL forms take the value as DECIMAL(30,10) and any number of places.  ``round``
# needs a constant scale, so the body picks one branch per scale that the value has;
# beyond it only zeros follow, and negative places count as 0.
VALUE_SCALE = 10


def _branches(value: str, template: str) -> str:
    cases = " ".join(f"WHEN {d} THEN {template.format(number=f'format_number(round({value}, {d}), {d})')}"
                     for d in range(VALUE_SCALE + 1))
    zeros = f"concat(format_number(round({value}, {VALUE_SCALE}), {VALUE_SCALE}), repeat('0', places - {VALUE_SCALE}))"
    return f"CASE if(places < 0, 0, places) {cases} ELSE if(places IS NULL, NULL, {template.format(number=zeros)}) END"


def currency_sql_body() -> str:
    return _branches("x", "concat('$', {number})")


def percent_sql_body() -> str:
    """A product keeps all of the value's decimals up to 17 digits before the point, and 7 decimals beyond."""
    exact, wide = (_branches(f"({x} * factor)", "concat({number}, '%')") for x in ("try_cast(x AS DECIMAL(27,10))", "x"))
    return f"coalesce({exact}, {wide})"


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``num_to_currency(x, places)`` and ``num_to_pct(x, places, factor)``.

    They are temporary SQL functions of the session, usable from
    ``spark.sql`` and ``F.expr`` over tables and aggregates alike.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION num_to_currency"
        "(x DECIMAL(30,10), places INT) RETURNS STRING RETURN " + currency_sql_body())
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION num_to_pct"
        "(x DECIMAL(30,10), places INT, factor INT) RETURNS STRING RETURN " + percent_sql_body())
