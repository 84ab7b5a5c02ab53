"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    exp,
    inline,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    substr,
    transform,
)

_TOTALS_PER_BLOCK = 256
_CHARS_PER_BLOCK = 256


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def double_array_literal(values: Iterable[float]) -> Column:
    """Build a constant array of doubles that is a single plan node regardless of its length."""
    return split(lit(",".join(f"{value:.7g}" for value in values)), ",").cast(
        "array<double>"
    )


def prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Return the prefix sums (or other ``combine`` folds) of an int array, with a leading 0.

    Appending to an array copies it, so results are computed and appended one block at a time.
    """

    def append_total(acc: Column, x: Column) -> Column:
        return concat(acc, array(combine(element_at(acc, -1), x)))

    def scan_in_blocks(values: Column) -> Column:
        def append_block(acc: Column, start: Column) -> Column:
            block = F.slice(values, start + 1, _TOTALS_PER_BLOCK)
            block_totals = aggregate(block, F.slice(acc, -1, 1), append_total)
            return concat(acc, F.slice(block_totals, 2, _TOTALS_PER_BLOCK))

        block_starts = sequence(lit(0), size(values), lit(_TOTALS_PER_BLOCK))
        return aggregate(block_starts, array(lit(0)).cast("array<int>"), append_block)

    return bind_once(numbers, scan_in_blocks)


def extract_substrings(text: Column, spans: Column) -> Column:
    """Extract substrings of ``text`` for an array of half-open (start, end) code point spans.

    Spark scans a string from the start to find an offset, so the text is split into blocks first.
    """

    def extract_span(blocks: Column, span: Column) -> Column:
        start, end = span["start"], span["end"]
        first_block, last_block = (
            (offset / _CHARS_PER_BLOCK).cast("int") for offset in (start, end)
        )
        covering_text = array_join(
            F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
        )
        return substr(covering_text, start % _CHARS_PER_BLOCK + 1, end - start)

    return bind_once(
        regexp_extract_all(text, lit(f"(?s).{{1,{_CHARS_PER_BLOCK}}}+"), 0),
        lambda blocks: transform(spans, lambda span: extract_span(blocks, span)),
    )


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct goes through a generator so that filter pushdown cannot make Spark evaluate it twice.
    """
    expanded = inline(array(struct_col))
    field_names = {name.lower() for name in df.select(expanded).columns}
    passthrough_cols = (
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in field_names
    )
    return df.select(*(f"`{name}`" for name in passthrough_cols), expanded)
