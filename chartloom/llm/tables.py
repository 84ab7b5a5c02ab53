"""Text corpus tables, each stored as a file or folder at ``<folder>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the table's ``COLUMNS``. Extra columns are ignored; a missing column raises an error."""
    return spark.read.parquet(f"{folder}/{table}.parquet").select(*COLUMNS[table])
