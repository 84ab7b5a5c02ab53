"""Utilities for creating, combining and repartitioning DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    explode,
    floor,
    from_json,
    inline,
    lit,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

_COPIES_PER_BLOCK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan, avoiding Python workers."""
    parsed = from_json(
        lit(json.dumps(records, default=str)), f"array<struct<{schema}>>"
    )
    return spark.range(0, 1, 1, 1).select(inline(parsed))


def with_columns_evaluated_once(df: DataFrame, *columns: str) -> DataFrame:
    """Add an optimization barrier so that expensive ``columns`` are evaluated only once.

    Spark pushes a filter below the projection that defines its columns, so a value is parsed once
    per predicate and again for the output. It cannot push the filter below a generator.
    """
    other_columns = (name for name in df.columns if name not in columns)
    return df.select(inline(array(struct(*columns))), *other_columns)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, distributing large counts across multiple tasks."""
    copies = col(count_col)
    full_blocks = (
        df.filter(copies >= _COPIES_PER_BLOCK)
        .withColumn(
            "_block", explode(sequence(lit(1), floor(copies / _COPIES_PER_BLOCK)))
        )
        .repartition("_block")
        .withColumn(count_col, lit(_COPIES_PER_BLOCK))
    )
    blocks = df.withColumn(count_col, copies % _COPIES_PER_BLOCK).union(
        full_blocks.drop("_block")
    )
    exploded = explode(array_repeat(count_col, copies.cast("int")))
    return blocks.withColumn(count_col, exploded).drop(count_col)


def repartition_by_key(
    df: DataFrame, num_partitions: int | None, *key_cols: str
) -> DataFrame:
    """Repartition by ``key_cols``, letting Spark choose the count if ``num_partitions`` is None."""
    return (
        df.repartition(num_partitions, *key_cols)
        if num_partitions
        else df.repartition(*key_cols)
    )


def repartition_for_fanout(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition by ``key_cols`` before a step that greatly increases the row count.

    Spark coalesces shuffle partitions by size, which would leave such a step with too few tasks.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *key_cols)
