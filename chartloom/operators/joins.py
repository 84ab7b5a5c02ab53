"""Skew-tolerant joins for tables dominated by one key, such as the walk-in account."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

_KEY_HASH_COLUMN = "_key_hash"

# (lookup table, join type) pairs.
JoinSpecs = Sequence[tuple[DataFrame, str]]


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    num_partitions: int | None = None,
) -> DataFrame:
    """Join a large ``df`` to a ``lookup_df`` with few rows per key. Null keys never match.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits skewed
    partitions. However, skew handling only applies when neither of the join's shuffles is shared
    with an upstream or downstream aggregation. Adding a hash of the key to the join condition
    gives the join a partitioning that no other operator can reuse.

    If ``num_partitions`` is given, a shuffle hash join is used: each task holds its lookup
    partition in memory and neither side is sorted. Spark does not split those partitions, so
    there must be no hot keys.
    """
    return lookup_join_many(df, [(lookup_df, how)], on, num_partitions)


def lookup_join_many(
    df: DataFrame,
    join_specs: JoinSpecs,
    on: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Run ``lookup_join`` against several tables on one key, shuffling ``df`` only once."""
    left_types = dict(df.dtypes)
    for right_types in (dict(lookup_df.dtypes) for lookup_df, _ in join_specs):
        if mismatched_columns := [
            name for name in on if left_types[name] != right_types[name]
        ]:
            raise TypeError(
                f"Join columns differ in type: {', '.join(mismatched_columns)}"
            )
    if num_partitions:
        joined = df.repartition(num_partitions, *on)
        for lookup_df, how in join_specs:
            joined = joined.join(
                lookup_df.repartition(num_partitions, *on).hint("shuffle_hash"),
                list(on),
                how,
            )
        return joined
    key_hash = xxhash64(*on).alias(_KEY_HASH_COLUMN)
    joined = df.select("*", key_hash)
    for lookup_df, how in join_specs:
        joined = joined.join(
            lookup_df.select("*", key_hash), [_KEY_HASH_COLUMN, *on], how
        )
    return joined.drop(_KEY_HASH_COLUMN)


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping the key columns of ``left_df``."""
    aliases = {name: f"_other_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def filter_new_keys(
    df: DataFrame, existing_df: DataFrame | None, on: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``, or all rows if it is None."""
    if existing_df is None:
        return df
    return join_null_safe(df, existing_df.select(*on), on, "left_anti")
