"""Compute ``lead`` over a global ordering with one shuffle and no unpartitioned window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode_outer,
    get,
    lead,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from chartloom.operators.hot_keys import estimate_size_bytes
from chartloom.runtime.scratch import materialize
from chartloom.runtime.session import get_shuffle_partitions

# Chunk sizes are random. With this many per partition, partition sizes typically vary by 1/8.
CHUNKS_PER_PARTITION = 64
# Target stored bytes per partition for tables too large for the session's shuffle partition count.
BYTES_PER_PARTITION = 32 << 20
# Every task receives all chunk boundaries, so cap the total number of chunks.
MAX_CHUNKS = 1 << 20
MAX_PARTITIONS = 1 << 18

CHUNK = "_chunk"
PLACE = "_place"
IS_GUEST = "_is_guest"


def with_next_value(
    df: DataFrame, order_by: Column, input_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the next row's ``input_col`` by ``order_by``, wrapping at the end."""
    next_value = lead(input_col).over(Window.partitionBy(CHUNK).orderBy(PLACE))
    with_lead = partition_into_chunks(df, order_by).withColumn(output_col, next_value)
    return with_lead.filter(~col(IS_GUEST)).drop(CHUNK, PLACE, IS_GUEST)


def partition_into_chunks(df: DataFrame, order_by: Column) -> DataFrame:
    """Partition ``df`` into key ranges (``CHUNK``) and number the rows within each (``PLACE``).

    Each chunk ends with a copy of the next chunk's first row, flagged ``IS_GUEST``; the last chunk
    wraps around to the first row. Windows and aggregations by chunk then need no further shuffle.

    Nulls sort first, and empty input gives empty output. Rows that tie on ``order_by`` share a
    chunk in arbitrary order, so it should be unique for distinct rows. Chunk boundaries are sampled
    by hash (at most 2 * ``MAX_CHUNKS``) and sent to tasks as data rather than embedded in the query
    plan. Chunks are assigned to partitions round-robin, which balances chunk counts and spreads
    ranges of large rows across all partitions.
    """
    n_rows, key = df.count(), col("_key")
    n_partitions = _estimate_num_partitions(df, n_rows)
    keyed = df.withColumn("_key", struct(order_by))
    target_chunks = min(n_partitions * CHUNKS_PER_PARTITION, MAX_CHUNKS)
    sampled = keyed.select(key).filter(
        pmod(xxhash64(key), n_rows // target_chunks + 1) == 0
    )
    start_keys = (
        sampled.distinct().limit(2 * target_chunks).union(keyed.agg(F.min(key)))
    )
    boundaries = materialize(
        start_keys.agg(sort_array(collect_set(key)).alias("firsts"))
    )

    chunk, starts = col(CHUNK), boundaries.scalar()
    keyed = keyed.withColumn(CHUNK, lit(0))
    n_chunks = max(boundaries.select(size("firsts")).first()[0], 1)
    for bit in reversed(range(n_chunks.bit_length())):
        reaches_boundary = get(starts, chunk + (1 << bit)) <= key
        keyed = keyed.withColumn(
            CHUNK, chunk + when(reaches_boundary, 1 << bit).otherwise(0)
        )

    copy_flags = when(get(starts, chunk) == key, lit([False, True])).otherwise(
        lit([False])
    )
    return (
        keyed.withColumn(IS_GUEST, copy_flags)
        .withColumn(IS_GUEST, explode_outer(IS_GUEST))
        .withColumn(CHUNK, pmod(chunk - col(IS_GUEST).cast("int"), n_chunks))
        .repartitionById(n_partitions, chunk)
        .withColumn(
            PLACE, row_number().over(Window.partitionBy(CHUNK).orderBy(IS_GUEST, key))
        )
        .drop("_key")
    )


def _estimate_num_partitions(df: DataFrame, n_rows: int) -> int:
    """Estimate partitions from size, capped by row count as Spark treats unknown sizes as huge."""
    by_size = min(
        estimate_size_bytes(df) // BYTES_PER_PARTITION, n_rows // CHUNKS_PER_PARTITION
    )
    return max(min(by_size, MAX_PARTITIONS), get_shuffle_partitions(df.sparkSession))
