"""Spark session configuration tuned for these jobs. The settings do not affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join when every build-side partition fits this limit, avoiding both sorts.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Above 2,000 partitions, Spark averages shuffle block sizes by default, hiding skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # The query plan is rendered again for listeners after every stage, so keep it short.
    "spark.sql.ui.explainMode": "simple",
    # A load compiles several hundred stages, most of which the next load can reuse.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every expression slows down building wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Parquet data expands about 4x in a shuffle, so this targets 256 MB partitions.
INPUT_BYTES_PER_PARTITION = 64 << 20
MAX_SHUFFLE_PARTITIONS = 200_000


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session whose master and sizing come from ``spark-submit`` or ``settings``."""
    merged_settings = {**SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("chartloom")
        .config(map=merged_settings)
        .getOrCreate()
    )


def local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session sized for extracts of up to a few gigabytes."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.files.openCostInBytes": "512k",
            **(settings or {}),
        }
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured.

    AQE coalesces small partitions but never splits those of a sort or aggregation,
    so the estimate errs on the high side.
    """
    if spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        num_partitions = min(
            input_bytes // INPUT_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
        )
        spark.conf.set(
            _SHUFFLE_PARTITIONS,
            max(num_partitions, spark.sparkContext.defaultParallelism),
        )
