"""Sequential IDs and running aggregates that never sort a whole table or hot key in one task.

Rows are split into range partitions of similar size, sorted within each, and materialized.
Each partition then needs only one value from each preceding partition: a row count or a subtotal.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from chartloom.functions.amounts import null_to_zero
from chartloom.functions.parsing import ColumnOrName
from chartloom.runtime.scratch import materialize

POSITION_COLUMN = "_position"
# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def sort_into_partitions(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    then_by: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Sort by ``order_by``, add an increasing ``POSITION_COLUMN``, and write to shared storage.

    Range bounds are sampled and could change if the sort were recomputed, so positions are only
    used after materialization. The input partition ID breaks ties, which distributes large groups
    of equal rows across partitions and keeps task retries deterministic.

    Samples of ``order_by`` are collected to the driver, so pass a long text column as ``then_by``
    and put its ``text_order`` sort key last in ``order_by``. Ties then stay in one partition and
    are sorted there.

    ``tasks`` sets the number of partitions. If it is None, Spark chooses.
    """
    tiebreak_cols, local_sort_cols = (
        (["_origin"], []) if then_by is None else ([], [then_by])
    )
    return materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*([tasks] if tasks else []), *order_by, *tiebreak_cols)
        .drop("_origin")
        .sortWithinPartitions(*order_by, *local_sort_cols)
        .withColumn(POSITION_COLUMN, monotonically_increasing_id())
    )


def _partition_id() -> Column:
    return shiftright(POSITION_COLUMN, _ROW_BITS).cast("int")


def add_sequential_ids(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    after: int = 0,
    then_by: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add consecutive bigint IDs as ``output_col``, from ``after + 1`` in ``order_by`` order."""
    sorted_df = sort_into_partitions(df, order_by, then_by, tasks)
    row_id = col(POSITION_COLUMN).bitwiseAND((1 << _ROW_BITS) - 1) + (after + 1)
    if len(sorted_df.inputFiles()) > 1:
        row_counts = dict(sorted_df.groupBy(_partition_id()).count().collect())
        preceding_counts = (
            row_counts.get(partition, 0)
            for partition in range(max(row_counts, default=0))
        )
        offsets = ", ".join(
            f"{offset}L" for offset in accumulate(preceding_counts, initial=0)
        )
        row_id += expr(f"array({offsets})")[_partition_id()]
    return sorted_df.withColumn(output_col, row_id).drop(POSITION_COLUMN)


def running_sum(
    sorted_df: DataFrame, key_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add the running sum of ``value`` per ``key_col`` as ``output_col``.

    ``sorted_df`` must come from ``sort_into_partitions``, with ``key_col`` as its first sort column.
    """
    return _running_aggregate(
        sorted_df,
        key_col,
        null_to_zero(value),
        output_col,
        F.sum,
        lambda a, b: null_to_zero(a) + b,
    )


def running_max(
    sorted_df: DataFrame, key_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add the running maximum of ``value``, ignoring nulls. Inputs are as for ``running_sum``."""
    return _running_aggregate(sorted_df, key_col, value, output_col, F.max, greatest)


def _running_aggregate(
    sorted_df: DataFrame,
    key_col: str,
    value: Column,
    output_col: str,
    aggregate: Callable[[ColumnOrName], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    df = sorted_df.withColumn("_chunk", _partition_id())
    preceding_window = (
        Window.partitionBy(key_col)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        df.groupBy(key_col, "_chunk")
        .agg(aggregate(value).alias("_subtotal"))
        .select(
            key_col,
            "_chunk",
            aggregate("_subtotal").over(preceding_window).alias("_carried"),
        )
        .filter(col("_carried").isNotNull())
    )
    running_window = (
        Window.partitionBy(key_col, "_chunk")
        .orderBy(POSITION_COLUMN)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Only a partition's first key can start earlier, so at most one row per partition is broadcast.
    return (
        df.withColumn(output_col, aggregate(value).over(running_window))
        .join(broadcast(prefix_aggregates), [key_col, "_chunk"], "left")
        .withColumn(output_col, combine(col("_carried"), col(output_col)))
        .drop("_chunk", "_carried")
    )
