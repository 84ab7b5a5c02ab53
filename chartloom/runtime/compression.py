"""Parquet compression settings for jobs that write mostly IDs, dates and codes.

Snappy, Spark's default, uses at least four bytes per ID; Zstandard uses one or two.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame

_CODEC_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
# Parquet v2 delta-encodes sorted numbers and strings, which some non-Spark readers do not support.
_DELTA_ENCODING_OPTIONS = {"parquet.writer.version": "v2"}
_COMPRESSION_RATIO = 2

_compression_enabled: ContextVar[bool] = ContextVar("compressing", default=False)


@contextmanager
def compressed_files() -> Iterator[None]:
    """Enable Zstandard compression for persistent and intermediate tables written in the block."""
    token = _compression_enabled.set(True)
    try:
        yield
    finally:
        _compression_enabled.reset(token)


def parquet_options(only_for_spark: bool = False) -> dict[str, str]:
    """Return the Parquet writer options. Outside ``compressed_files``, session defaults apply."""
    if not _compression_enabled.get():
        return {}
    return _CODEC_OPTIONS | (_DELTA_ENCODING_OPTIONS if only_for_spark else {})


def estimate_compression_ratio(df: DataFrame) -> int:
    """Estimate the rows per byte of the input files of ``df``, relative to default compression."""
    return (
        _COMPRESSION_RATIO
        if any(file.endswith(".zstd.parquet") for file in df.inputFiles())
        else 1
    )
