"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a table truncates its lineage, protects it against executor loss, and gives the
optimizer accurate size statistics.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from chartloom.runtime.compression import parquet_options
from chartloom.runtime.filesystem import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()
_temporary_folders: ContextVar[list[str] | None] = ContextVar(
    "temporary_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Only local sessions may fall back to local disk."""
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="chartloom-"))
        return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    return f"{get_shared_folder(spark)}/chartloom/{prefix}-{uuid.uuid4().hex}"


def new_temporary_folder(spark: SparkSession, prefix: str) -> str:
    """Return a scratch path that the enclosing ``temporary_tables`` block, if any, will delete."""
    folder = new_scratch_folder(spark, prefix)
    if (tracked_folders := _temporary_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Eagerly write ``rows`` to shared storage and return a DataFrame that reads them back."""
    spark = rows.sparkSession
    folder = new_temporary_folder(spark, "scratch")
    writer = rows.write.options(**parquet_options(only_for_spark=True))
    writer.parquet(folder, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Track the tables that ``materialize`` writes in the block and delete them on exit."""
    folders: list[str] = []
    token = _temporary_folders.set(folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in folders:
            SharedPath(spark, folder).remove()
