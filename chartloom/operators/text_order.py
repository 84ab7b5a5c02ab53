"""Compact sort keys for long strings, refined until no large group of distinct strings is tied.

Range partitioning collects sampled keys to the driver, so long strings are unsuitable as keys. A
fixed prefix does not work either, because templated notes all start the same way. Instead, a random
string from each oversized tie group is chosen as a *pivot*. Each key is extended with the offset at
which its string first differs from the pivot, the direction of the comparison, and the next few
bytes. This skips a common prefix of any length in one iteration.

Pivots are computed on a sample, and the full table is only joined to those pivots. Any pivot
preserves the sort order; the sample only affects how evenly rows are distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    count,
    floor,
    least,
    lit,
    min_by,
    octet_length,
    rand,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from chartloom.operators import hot_keys
from chartloom.operators.joins import lookup_join
from chartloom.runtime.scratch import materialize

_KEY_TYPE = "array<struct<place bigint, next binary, origin int>>"
_NEXT_BYTES = 16
# Count this many bytes of text as an extra row, so groups of a few huge strings are also split.
_BYTES_PER_ROW = 4096
# Strings are always shorter than 2 ** 31 bytes.
_LENGTH_BITS = 31


def with_sort_key(
    df: DataFrame, group_cols: Sequence[str], text_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, a sort key consistent with the order of ``text_col`` within each group.

    The key is empty unless many rows share the same ``group_cols`` values. Equal strings get equal
    keys, except that heavily duplicated strings are distinguished by input partition to avoid skew.
    """
    tie_hash = xxhash64(*group_cols, output_col)

    def refine_keys(input_df: DataFrame, pivots: DataFrame, how: str) -> DataFrame:
        joined = hot_keys.salted_lookup_join(
            input_df, pivots, ["_tie"], how, keys_like=input_df
        )
        return _extend_sort_key(joined, text_col, output_col).withColumn(
            "_tie", tie_hash
        )

    initial_columns = {
        output_col: array().cast(_KEY_TYPE),
        "_origin": spark_partition_id(),
    }
    keyed = df.withColumns(initial_columns).withColumn("_tie", tie_hash)
    sample = keyed.select(*group_cols, text_col, *initial_columns, "_tie").dropna(
        subset=text_col
    )
    sample = sample.sample(hot_keys.SAMPLED_SHARE, seed=0)
    while not (
        oversized_groups := _find_oversized_tie_groups(sample, text_col)
    ).isEmpty():
        sample = materialize(
            lookup_join(sample, oversized_groups, ["_tie"], "left_semi")
        )
        grouped = sample.withColumn("_draw", rand(seed=1)).groupBy("_tie")
        pivots = materialize(grouped.agg(min_by(text_col, "_draw").alias("_pivot")))
        keyed = refine_keys(keyed, pivots, "left").drop("_pivot")
        unresolved = refine_keys(sample, pivots, "inner").filter(
            col(text_col) != col("_pivot")
        )
        sample = unresolved.drop("_pivot")
    return keyed.drop("_tie", "_origin")


def _find_oversized_tie_groups(sample: DataFrame, text_col: str) -> DataFrame:
    weight = F.sum(1 + floor(octet_length(text_col) / _BYTES_PER_ROW))
    meets_threshold = weight >= hot_keys.HOT_KEY_ROWS * hot_keys.SAMPLED_SHARE
    tie_groups = sample.groupBy("_tie").agg(
        (meets_threshold & (count("*") > 1)).alias("is_oversized")
    )
    return tie_groups.filter("is_oversized").select("_tie")


def _extend_sort_key(df: DataFrame, text_col: str, key_col: str) -> DataFrame:
    """Append a sort key element that orders each string relative to its pivot.

    A longer common prefix sorts later for strings below the pivot and earlier for those above it.
    """
    text = col(text_col)
    pivot = col("_pivot")
    prefix_length = col("_shared")
    distance = lit(1 << _LENGTH_BITS) - prefix_length
    key_element = struct(
        when(text < pivot, -distance)
        .when(text == pivot, 0)
        .when(text > pivot, distance),
        substring(text.cast("binary"), prefix_length + 1, _NEXT_BYTES),
        when(text.isNull() | (text == pivot), col("_origin")),
    )
    extended_key = concat(key_col, array(key_element).cast(_KEY_TYPE))
    return (
        df.withColumn(
            "_shared", when(pivot.isNotNull(), _common_prefix_length(text, pivot))
        )
        .withColumn(
            key_col, when(pivot.isNotNull(), extended_key).otherwise(col(key_col))
        )
        .drop("_shared")
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the common prefix length in UTF-8 bytes, which sort in code point order."""
    min_length = least(octet_length(left), octet_length(right))

    def extend_prefix(length: Column, step: Column) -> Column:
        left_bytes, right_bytes = (
            substring(text.cast("binary"), length + 1, step) for text in (left, right)
        )
        return length + when(
            (step <= min_length - length) & (left_bytes == right_bytes), step
        ).otherwise(0)

    steps = lit([1 << bit for bit in reversed(range(_LENGTH_BITS))])
    return aggregate(steps, lit(0), extend_prefix)
