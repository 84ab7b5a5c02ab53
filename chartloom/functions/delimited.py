"""Split the lines of a delimited file into fields.

Spark's CSV parser pads or truncates a line to fit a schema. Source files need the actual field
count, because a line with the wrong count must be rejected rather than repaired.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# A field is quoted only if it starts with a quote; inside it, a doubled quote is a literal quote.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'"{_QUOTED_TEXT}"[^,]*+|(?!")[^,]*+'
_QUOTED_FIELD = rf'(?s)^"({_QUOTED_TEXT})"(.*)\z'


def split_tsv_line(line: Column) -> Column:
    """Split a tab-separated line into fields, treating quotes as literal text."""
    return split(line, "\t")


def comma_fields(line: Column) -> Column:
    """Split a CSV line into fields and unquote them; return null if a quote is unterminated."""
    terminated_line = concat(line, lit(","))
    raw_fields = regexp_extract_all(terminated_line, lit(rf"\G({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        terminated_line.rlike(rf"^(?:(?:{_FIELD}),)*+\z"),
        transform(raw_fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    content = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, _QUOTED_FIELD, 2)
    return when(field.startswith('"'), concat(content, suffix)).otherwise(field)


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a Windows (CRLF) line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
