"""Helpers for running vectorized Arrow and NumPy code on size-bounded chunks of a partition."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartloom.llm.expressions import text_or_empty, expand_struct
from chartloom.runtime.shipping import ship_library

# Vectorized code needs tens of times as much memory as its input text.
CHUNK_BYTES = 1 << 20
# By default Spark sends up to 10,000 texts per batch, and both the JVM and the Python worker retain
# the memory allocated for them.
BATCH_BYTES = 2 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchColumns = dict[str, pa.Array | np.ndarray | list]


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices, each weighing under ``limit`` without its first item."""
    split_points = np.flatnonzero(np.diff(np.cumsum(weights) // limit)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(weights)])
    )


def chunk_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Group whole texts into contiguous slices of roughly ``limit`` bytes."""
    return chunk_by_weight(pc.binary_length(texts).to_numpy(), limit)


def sanitize_text(text: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, as vectorized code needs."""
    return make_valid_utf8(text_or_empty(text))


def with_text_columns(
    df: DataFrame,
    func: Callable[[pa.Array], BatchColumns],
    schema: str,
    text: str = "text",
) -> DataFrame:
    """Add the columns that ``func`` computes from an array of texts, with one value per text."""
    _prepare_workers(df.sparkSession)
    arrow_schema = _parse_arrow_schema(schema)

    @arrow_udf(StructType.fromDDL(schema))
    def compute_columns(texts: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(func(texts[chunk]), arrow_schema)
            for chunk in chunk_texts(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    return expand_struct(df, compute_columns(sanitize_text(text)))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[BatchColumns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's record batches and return the resulting rows."""
    _prepare_workers(df.sparkSession)
    arrow_schema = _parse_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def summarize_texts(
    df: DataFrame,
    summarize: Callable[[Iterator[pa.Array]], Iterable[BatchColumns]],
    schema: str,
) -> DataFrame:
    """Pass each partition's texts to ``summarize`` in chunks and return the resulting rows."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterable[BatchColumns]:
        text_arrays = (batch["text"] for batch in batches)
        return summarize(
            texts[chunk] for texts in text_arrays for chunk in chunk_texts(texts)
        )

    return map_batches(
        df.select(sanitize_text("text").alias("text")), summarize_partition, schema
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[BatchColumns]],
    schema: str,
    order_by: Iterable[str] = (),
) -> DataFrame:
    """Like ``applyInArrow``, but process many groups per call, for many groups of bounded size.

    ``func`` receives a batch of complete groups, each sorted by ``order_by``, and their offsets.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            keys = batch[key].to_numpy()
            group_starts = np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1)
            pending = [batch[group_starts[-1] :]]
            if len(group_starts) > 1:
                yield from func(batch[: group_starts[-1]], group_starts)
        for batch in pending:
            yield from func(batch, np.array([0, len(batch)]))

    # An explicit partition count stops AQE from coalescing small but compute-heavy partitions.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = df.repartition(num_partitions, key).sortWithinPartitions(
        key, *order_by
    )
    return map_batches(partitioned_df, process_partition, schema)


def _prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the workers and cap the Arrow batch size unless already configured."""
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def _parse_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: BatchColumns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns, schema=arrow_schema)
