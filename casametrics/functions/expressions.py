"""Column expressions shared by the operators.

All of them are built from Spark's own functions so they stay inside
whole-stage code generation, and all of them are safe with ANSI mode on:
parsing and division never raise, they return null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casametrics import presets

# yyyy-MM-dd, optionally followed by a space or 'T' and HH:mm:ss. The text ends there:
# unlike $, \z doesn't accept a line break after it.
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\\z"
# Optional sign, digits and an optional fraction between white space, which the cast ignores.
# Written as a Spark SQL string literal, whose backslashes are escapes themselves.
_NUMBER_TEXT_SQL = r"'^\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*\\z'"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(condition: Column) -> Column:
    """A never-null boolean: a comparison with a missing value counts as false."""
    return F.coalesce(condition, F.lit(False))


def null_tokens(c: str | Column, tokens=presets.MISSING_TOKENS) -> Column:
    """Null a text value equal to one of the CSV missing-value tokens; keep all else as is."""
    c = col_of(c)
    return F.when(~c.isin(*tokens), c)


def nan_to_null(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def date_text_sql(name: str) -> str:
    """SQL of ``parse_date_text`` for the column ``name``."""
    c = f"`{name}`"
    return f"CASE WHEN {c} RLIKE '{_DATE_TEXT}' THEN try_cast({c} AS TIMESTAMP_NTZ) END"


def number_text_sql(name: str) -> str:
    """SQL of ``parse_number_text`` for the column ``name``."""
    return f"CASE WHEN `{name}` RLIKE {_NUMBER_TEXT_SQL} THEN try_cast(`{name}` AS DOUBLE) END"


def parse_date_text(name: str) -> Column:
    """Parse exported date text into ``timestamp_ntz``; anything not a valid calendar
    date ``yyyy-MM-dd`` (with an optional time of day) becomes null."""
    return F.expr(date_text_sql(name))


def parse_number_text(name: str) -> Column:
    """Parse exported number text into a double; ``$1,234``, ``NA`` and the like become null."""
    return F.expr(number_text_sql(name))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date; null stays null."""
    return F.trunc(F.to_date(col_of(c)), "month")


def month_label(c: str | Column) -> Column:
    """``yyyy-MM`` text of the month, or ``NaT`` when the date is missing."""
    return F.coalesce(F.date_format(col_of(c), "yyyy-MM"), F.lit(presets.MISSING_MONTH_LABEL))


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Null when the denominator is 0 or either side is missing."""
    return F.try_divide(col_of(numerator), col_of(denominator))


def round_half_even(c: str | Column, places: int) -> Column:
    """Scale by 10^places, round half to even, scale back (the dashboard's rounding)."""
    scale = float(10 ** places)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


_MICROS_PER_DAY = 86_400_000_000


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Signed floor of the elapsed days from ``start`` to ``end`` (12:00 to 01:00 the same day is -1)."""
    micros = F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))
    return F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("long")


def mercator_to_lng(x: Column) -> Column:
    return F.degrees(x / F.lit(presets.MERCATOR_RADIUS))


def mercator_to_lat(y: Column) -> Column:
    return F.degrees(F.atan(F.sinh(y / F.lit(presets.MERCATOR_RADIUS))))


def valid_for(flag_column: str) -> Column:
    """A row passes a rule unless its flag is true; a missing flag counts as passing."""
    return ~flag(F.col(flag_column))


def with_validity_flags(sales: DataFrame) -> DataFrame:
    """``sales`` with the validity flags that they lack: without a flag, every sale counts as valid."""
    absent = [x for x in ("invalid_price_flag", "invalid_dom_flag") if x not in sales.columns]
    return sales.withColumns({x: F.lit(False) for x in absent}) if absent else sales


def positive_list_ratio() -> Column:
    """Close over original list price, only for price-valid sales with a positive original price."""
    ok = valid_for("invalid_price_flag") & flag(F.col("OriginalListPrice") > 0)
    return F.when(ok, safe_divide("ClosePrice", "OriginalListPrice"))
