"""Size-bounded bitmaps (single-hash Bloom filters) that rule out keys absent from a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    getbit,
    shiftright,
    xxhash64,
)

from chartloom.operators.hot_keys import is_small, salted_lookup_join

# A bitmap is broadcast as a table of its non-empty cells: up to one million rows at the default
# size, or four million at the maximum.
_DEFAULT_BITMAP_BITS = 1 << 26
MAX_BITS = 1 << 28
# The false positive rate is 3% at the target bits per key, and 39% at the minimum.
_BITS_PER_KEY = 32
_MIN_BITS_PER_KEY = 2


def build_bitmap_cells(df: DataFrame, key_hash: Column, num_bits: int) -> DataFrame:
    """Build a bitmap with one row per non-empty ``_cell``, holding its 64 ``_bits``.

    ``num_bits`` must be a power of two.
    """
    return (
        df.select(key_hash.bitwiseAND(num_bits - 1).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("_cell"))
        .agg(bit_or(expr("shiftleft(1L, int(bit & 63))")).alias("_bits"))
    )


def prefiltered_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, semi or anti ``salted_lookup_join``, shuffling only rows that may match.

    The bitmap is sized from the row count of ``lookup_df``, which should be materialized. If even
    the largest bitmap would pass most rows, prefiltering is skipped and all rows are shuffled once.
    """
    if (
        is_small(lookup_df)
        or (num_keys := lookup_df.count()) * _MIN_BITS_PER_KEY > MAX_BITS
    ):
        return salted_lookup_join(df, lookup_df, on, how, keys_like=keys_like)
    num_bits = min(
        max(1 << (num_keys * _BITS_PER_KEY).bit_length(), _DEFAULT_BITMAP_BITS),
        MAX_BITS,
    )
    candidates_df = _join_bitmap(df, lookup_df, on, "left_semi", num_bits)
    joined_df = salted_lookup_join(
        candidates_df, lookup_df, on, how, keys_like=keys_like
    )
    if how == "left_anti":
        return _join_bitmap(df, lookup_df, on, how, num_bits).unionByName(joined_df)
    return joined_df


def prefilter_by_bitmap(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    or_where: Column | None = None,
) -> DataFrame:
    """Keep rows whose key is in ``lookup_df``, plus false positives, without shuffling ``df``.

    Rows that satisfy ``or_where`` are always kept.
    """
    if or_where is None:
        return _join_bitmap(df, lookup_df, on, "left_semi", _DEFAULT_BITMAP_BITS)
    flagged_df = _join_bitmap(df, lookup_df, on, "left", _DEFAULT_BITMAP_BITS)
    return flagged_df.filter(col("_bits").isNotNull() | or_where).drop("_cell", "_bits")


def _join_bitmap(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str, num_bits: int
) -> DataFrame:
    key_hash = xxhash64(*on)
    bit = key_hash.bitwiseAND(num_bits - 1)
    bitmap_df = broadcast(build_bitmap_cells(lookup_df, key_hash, num_bits))
    is_set = (shiftright(bit, 6) == col("_cell")) & (getbit("_bits", bit % 64) == 1)
    return df.join(bitmap_df, is_set, how)
