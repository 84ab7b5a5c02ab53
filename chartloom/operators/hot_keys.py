"""Salted joins between large tables that distribute each hot key across multiple tasks.

Adaptive query execution detects skew from shuffle block sizes. It can miss heavily duplicated rows,
which compress well, and with thousands of partitions it only tracks average block sizes. The most
critical joins in a load therefore measure key frequencies explicitly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from chartloom.operators.joins import JoinSpecs, lookup_join_many
from chartloom.runtime.compression import estimate_compression_ratio
from chartloom.runtime.session import MAX_SHUFFLE_PARTITIONS, get_shuffle_partitions

SAMPLED_SHARE = 0.01
HOT_KEY_ROWS = 10_000
# Limits the size of the query plan. Any key beyond this limit has less than 0.1% of the rows
# and is joined without salting.
MAX_HOT_KEYS = 1_000
# Rows take tens of times more space in a hash table or sort buffer than on disk.
BYTES_PER_TASK = 4 << 20

_SALT_COLUMN = "_salt"


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the total file size for a stored table."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame) -> bool:
    """Return True if the estimated size of ``rows`` is within the session's broadcast threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_num_partitions(*scans: DataFrame) -> int | None:
    """Estimate how many partitions ``scans`` need for each partition to fit in task memory.

    Returns None to let Spark choose if all scans are small, or if any has an unknown size because
    it is not file-backed.
    """
    sizes = [
        estimate_size_bytes(scan) * estimate_compression_ratio(scan) for scan in scans
    ]
    if all(map(is_small, scans)) or any(
        size and not scan.inputFiles() for size, scan in zip(sizes, scans)
    ):
        return None
    target_partitions = min(sum(sizes) // BYTES_PER_TASK + 1, MAX_SHUFFLE_PARTITIONS)
    return max(target_partitions, get_shuffle_partitions(scans[0].sparkSession))


def detect_hot_keys(
    rows: DataFrame, value: Column, max_keys: int = MAX_HOT_KEYS
) -> dict:
    """Return the sample count of each value estimated to have at least ``HOT_KEY_ROWS`` rows.

    Small tables are treated as having no hot keys.
    """
    if is_small(rows):
        return {}
    hot_key_counts = (
        rows.sample(SAMPLED_SHARE, seed=0)
        .groupBy(value)
        .count()
        .filter(col("count") >= HOT_KEY_ROWS * SAMPLED_SHARE)
        .orderBy(desc("count"))
    )
    return dict(hot_key_counts.take(max_keys))


def salted_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    keys_like: DataFrame | None,
    row_id: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Run ``lookup_join``, salting hot keys and replicating their lookup rows for each salt.

    Uses a single join that reads each side once. ``keys_like`` is a plain scan with roughly the
    same key distribution as ``rows``, used to detect hot keys without evaluating ``rows``. Pass
    None if no key can be hot. ``table`` must have a bounded number of rows per key. Sampling only
    affects partitioning, never the result.

    If an integer ``row_id`` column is given, the salt is derived from it. This lets Spark push
    later filters below the join, which it cannot do when the salt uses the input partition ID.
    """
    return salted_lookup_join_many(
        rows, [(table, how)], on, keys_like=keys_like, row_id=row_id, tasks=tasks
    )


def salted_lookup_join_many(
    rows: DataFrame,
    tables: JoinSpecs,
    on: Sequence[str],
    *,
    keys_like: DataFrame | None,
    row_id: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Run ``salted_lookup_join`` against several tables on one key, shuffling ``rows`` once."""
    if all(is_small(table) for table, _ in tables):
        # Without a hint, Spark may broadcast the left side instead if it compresses better.
        return lookup_join_many(
            rows, [(broadcast(table), how) for table, how in tables], on
        )
    key_hash = xxhash64(*on)
    if keys_like is None or not (
        hot_key_counts := detect_hot_keys(keys_like, key_hash)
    ):
        return lookup_join_many(rows, tables, on, tasks)

    # A hot key may occupy few input partitions, so Spark must still be able to split them further.
    tasks = tasks if row_id else None
    # Allocate about one salt per partition, divided among the hot keys in proportion to frequency.
    rows_per_salt = sum(hot_key_counts.values()) / (
        tasks or get_shuffle_partitions(rows.sparkSession)
    )
    map_entries = ", ".join(
        f"{hash_}L, {math.ceil(n / rows_per_salt)}"
        for hash_, n in hot_key_counts.items()
    )
    num_salts = when(
        key_hash.isin(*hot_key_counts), expr(f"map({map_entries})")[key_hash]
    ).otherwise(1)
    # The input partition ID also distributes exact duplicates and is stable across task retries.
    salt_source = spark_partition_id() if row_id is None else F.hash(row_id)
    salted = rows.withColumn(_SALT_COLUMN, pmod(salt_source, num_salts))
    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    replicated_tables = [
        (table.withColumn(_SALT_COLUMN, exploded_salts), how) for table, how in tables
    ]
    return lookup_join_many(salted, replicated_tables, [*on, _SALT_COLUMN], tasks).drop(
        _SALT_COLUMN
    )
