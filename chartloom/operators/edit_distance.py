"""Link names within edit distance two, without approximation or pairwise comparisons.

Two names are within two edits if and only if both match a pattern ``prefix ? middle ? suffix``,
where each ``?`` matches zero or one character. All names matching a pattern are therefore linked,
and linking each to the smallest gives the same connected components with one edge per name.

A name of length n matches about 2n² patterns, but few are needed: the prefix can be assumed
to end at the first difference between the two names, and the suffix to start after the last. So
patterns are only split at *branch points*, the positions where another name with the same prefix
or suffix diverges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    col,
    collect_list,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    posexplode,
    reverse,
    right,
    sequence,
    substr,
    when,
    xxhash64,
)

from chartloom.operators.frames import (
    with_columns_evaluated_once,
    repartition_for_fanout,
)
from chartloom.operators.joins import lookup_join
from chartloom.runtime.scratch import materialize

_PATTERN_COLUMNS = ["_kept", "_head", "_tail"]


def find_edges_within_two_edits(names_df: DataFrame) -> DataFrame:
    """Return (``source``, ``target``) edges linking distinct ``name`` values within two edits."""
    patterns_df = _generate_patterns(_find_branch_points(names_df))
    shared_patterns_df = materialize(
        patterns_df.groupBy(*_PATTERN_COLUMNS)
        .agg(F.min("name").alias("target"), count("*").alias("_names"))
        .filter(col("_names") > 1)
    )
    # Spark estimates only as many patterns as names, so an inner join might broadcast them.
    return (
        with_columns_evaluated_once(
            lookup_join(patterns_df, shared_patterns_df, _PATTERN_COLUMNS), "target"
        )
        .filter(col("name") != col("target"))
        .select(col("name").alias("source"), "target")
    )


def _find_branch_points(names_df: DataFrame) -> DataFrame:
    """Return each name with the lengths of its prefixes and suffixes that end at a branch point.

    Affixes are compared by hash. A collision only adds a redundant branch point and does not
    affect the result.
    """
    text, position = col("_spelled"), col("_cut")
    affixes_df = (
        names_df.select(
            "name",
            posexplode(array("name", reverse("name"))).alias("_side", "_spelled"),
        )
        .withColumn("_cut", explode(sequence(lit(0), length("name"))))
        .withColumn("_stem", xxhash64("_side", left(text, position)))
    )
    next_char = when(
        position < length(text), F.ascii(substr(text, position + 1))
    ).otherwise(-1)
    branching_affixes_df = (
        affixes_df.groupBy("_stem")
        .agg((F.min(next_char) != F.max(next_char)).alias("_forks"))
        .filter("_forks")
    )
    branch_points_df = lookup_join(
        affixes_df.drop("_spelled"), branching_affixes_df, ["_stem"], "left_semi"
    )
    return (
        repartition_for_fanout(branch_points_df, "name")
        .groupBy("name")
        .agg(
            collect_list(when(col("_side") == 0, position)).alias("_heads"),
            collect_list(when(col("_side") == 1, position)).alias("_tails"),
        )
    )


def _generate_patterns(branch_points_df: DataFrame) -> DataFrame:
    name = col("name")
    prefix_len = col("_head")
    suffix_len = col("_tail")
    remaining_len = length(name) - prefix_len
    # When two names differ only by an insertion, their common prefix and suffix may overlap.
    # The suffix then starts right at the insertion, whether or not that is a branch point.
    suffix_lengths = array_union(
        "_tails", array(remaining_len, remaining_len - 1, remaining_len - 2)
    )
    middles = [
        substr(
            name,
            prefix_len + 1 + skip_first,
            remaining_len - suffix_len - skip_first - skip_last,
        )
        for skip_first in (0, 1)
        for skip_last in (0, 1)
    ]
    return (
        branch_points_df.withColumn("_head", explode("_heads"))
        .withColumn("_tail", explode(suffix_lengths))
        .filter(suffix_len.between(0, remaining_len))
        .withColumn("_middle", explode(array_distinct(array(*middles))))
        .withColumn(
            "_kept", concat(left(name, prefix_len), "_middle", right(name, suffix_len))
        )
        .select("name", *_PATTERN_COLUMNS)
    )
