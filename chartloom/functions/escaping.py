"""Backslash escaping that keeps free text on a single line of a delimited file."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_join, lit, replace, split, transform, when

from chartloom.functions.parsing import ColumnOrName, column

BACKSLASH = "\\"
# Escape sequences for the line terminators and the field delimiter.
ESCAPES = {"\r": r"\r", "\n": r"\n", "|": r"\|"}


def escape(value: ColumnOrName, characters: str = "".join(ESCAPES)) -> Column:
    """Double every backslash, then replace each of ``characters`` with its escape sequence."""
    escaped = replace(value, lit(BACKSLASH), lit(BACKSLASH * 2))
    for character in characters:
        escaped = replace(escaped, lit(character), lit(ESCAPES[character]))
    return escaped


def unescape(value: ColumnOrName) -> Column:
    """Decode the escape sequences produced by ``escape``.

    Splitting on doubled backslashes first prevents a literal backslash followed by ``n``, as in a
    Windows path, from being decoded as a newline.
    """

    def unescape_segment(segment: Column) -> Column:
        for character, escape_sequence in ESCAPES.items():
            segment = replace(segment, lit(escape_sequence), lit(character))
        return segment

    value = column(value)
    unescaped = array_join(
        transform(split(value, r"\\\\"), unescape_segment), BACKSLASH
    )
    return when(value.contains(BACKSLASH), unescaped).otherwise(value)
