"""Column expressions that parse source text into typed values.

The hospital's columns are free text. Blank or malformed values parse to null: they never fail a
job and never become 0 or a default date. Spark's casts are more permissive (they accept ``NaN``,
``1d`` or a seven-digit year), so values are validated against a regex before casting.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    make_dt_interval,
    substring,
    trim,
    upper,
    when,
)

ColumnOrName = Column | str

_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
_NUMBER_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_COMPACT_DATE_PATTERN = r"^ *(?!0000)[0-9]{8} *\z"
_DASHED_DATE_PATTERN = r"^ *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"
_HHMM_PATTERN = r"^ *[0-9]{4} *\z"


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def null_if_empty(value: ColumnOrName) -> Column:
    """Replace the empty string with null, leaving other values unchanged."""
    value = column(value)
    return when(value != "", value)


def as_text(value: ColumnOrName, limit: int | None = None) -> Column:
    """Trim spaces and return null if blank. If given, ``limit`` truncates before trimming."""
    return null_if_empty(trim(value if limit is None else substring(value, 1, limit)))


def text_or_empty(value: ColumnOrName, limit: int | None = None) -> Column:
    """Like ``as_text``, but return an empty string for keys and labels that must not be null."""
    return coalesce(as_text(value, limit), lit(""))


def as_code(value: ColumnOrName) -> Column:
    """Normalize a code for comparison by trimming and uppercasing it."""
    return upper(as_text(value))


def as_integer(value: ColumnOrName, width: str = "int") -> Column:
    """Parse optionally signed ASCII digits as the integer type ``width``; null on overflow."""
    value = column(value)
    return when(value.rlike(_INTEGER_PATTERN), value.try_cast(width))


def as_number(value: ColumnOrName) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent."""
    value = column(value)
    number = value.try_cast("double")
    return when(value.rlike(_NUMBER_PATTERN) & (F.abs(number) < math.inf), number)


def as_compact_date(value: ColumnOrName) -> Column:
    """Parse a valid calendar date in yyyyMMdd format."""
    digits = trim(value)
    iso_date = concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    )
    return when(column(value).rlike(_COMPACT_DATE_PATTERN), iso_date.try_cast("date"))


def as_date(value: ColumnOrName) -> Column:
    """Parse a valid calendar date in yyyyMMdd or yyyy-MM-dd format, for years 1 to 9999."""
    value = column(value)
    return as_compact_date(value).when(
        value.rlike(_DASHED_DATE_PATTERN), value.try_cast("date")
    )


def as_timestamp(day: ColumnOrName, hhmm: ColumnOrName) -> Column:
    """Combine a date with a four-digit HHmm time.

    Times such as 2430 roll over to the next day. Any other format defaults to midnight.
    """
    time_str = trim(hhmm)
    minutes = time_str.substr(1, 2).try_cast("int") * 60 + time_str.substr(
        3, 2
    ).try_cast("int")
    offset_minutes = when(time_str.rlike(_HHMM_PATTERN), minutes).otherwise(0)
    return column(day).cast("timestamp_ntz") + make_dt_interval(mins=offset_minutes)


def null_if_zero(value: ColumnOrName) -> Column:
    """Replace 0 with null, for columns that use 0 as a sentinel for 'unknown'."""
    value = column(value)
    return when(value != 0, value)


def as_type(value: ColumnOrName, data_type: str) -> Column:
    """Parse text as the Spark type named by ``data_type``."""
    if data_type in ("int", "bigint"):
        return as_integer(value, data_type)
    if data_type == "timestamp_ntz":
        return column(value).try_cast(data_type)
    return {"string": as_text, "double": as_number, "date": as_date}[data_type](value)
