"""Bucketed Parquet tables that can be joined without shuffling the stored data.

Spark keeps bucketing metadata only in its catalog, so a table is registered for the duration of
each write or join. The table is external, so dropping it deletes no files. Other readers see
plain Parquet with one extra column.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64
from pyspark.sql.types import StructType

from chartloom.operators.hot_keys import estimate_size_bytes, is_small
from chartloom.runtime.compression import parquet_options
from chartloom.runtime.filesystem import SharedPath
from chartloom.sources.formats import PARQUET, FileFormat

# Bucket by a hash of the key, because Spark does not use bucketing for null-safe joins.
_KEY_HASH_COLUMN = "_key_hash"
# Maximum on-disk size of a bucket held in memory for a hash join. Key hashes are
# incompressible, so this also bounds the bucket's row count.
MAX_HASHED_BUCKET_BYTES = 12 << 20


@dataclass(frozen=True)
class BucketedParquet(FileFormat):
    """Parquet format that hash-partitions each write into ``buckets`` files by ``key``."""

    name: str = PARQUET.name
    source: str = PARQUET.source
    key: tuple[str, ...] = ()

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` into one partition per bucket and add the key hash column.

        Hashes are incompressible, so the column is added after the shuffle.
        """
        key_hash = xxhash64(*self.key)
        return rows.repartition(self.buckets, key_hash).withColumn(
            _KEY_HASH_COLUMN, key_hash
        )

    def write(
        self, rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
    ) -> None:
        spark = rows.sparkSession
        writer = self.dealt(rows).write.format(self.source).options(**parquet_options())
        with _temporary_catalog_table(spark) as table:
            writer.bucketBy(self.buckets, _KEY_HASH_COLUMN).sortBy(
                *self.key
            ).saveAsTable(
                table,
                partitionBy=list(partition_by) or None,
                path=SharedPath(spark, folder).uri(),
            )

    @contextmanager
    def joined(
        self, rows: DataFrame, folders: Sequence[str], schema: StructType, how: str
    ) -> Iterator[DataFrame]:
        """Yield a null-safe join on ``key`` between ``rows`` and the data stored in ``folders``.

        Only ``rows`` is shuffled. The result must be computed inside the block.
        """
        join_keys = [
            col(name).cast(schema[name].dataType).alias(name) for name in self.key
        ]
        value_columns = [name for name in schema.names if name not in self.key]
        # Use BETWEEN because an equality predicate would add the key to both sides' shuffle keys.
        keys_match = struct(*join_keys).between(col("_key"), col("_key"))
        bucket_bytes = (
            estimate_size_bytes(self.read(rows.sparkSession, folders, schema))
            / self.buckets
        )
        with self._table(rows.sparkSession, folders, schema) as table_df:
            stored_df = table_df.select(
                _KEY_HASH_COLUMN, struct(*self.key).alias("_key"), *value_columns
            )
            # If the batch or the buckets are small, a shuffled hash join avoids sorting both sides.
            if is_small(rows):
                rows = rows.hint("shuffle_hash")
            elif bucket_bytes <= MAX_HASHED_BUCKET_BYTES:
                stored_df = stored_df.hint("shuffle_hash")
            join_condition = (
                xxhash64(*join_keys) == col(_KEY_HASH_COLUMN)
            ) & keys_match
            yield rows.join(stored_df, join_condition, how).drop(
                _KEY_HASH_COLUMN, "_key"
            )

    @contextmanager
    def _table(
        self, spark: SparkSession, folders: Sequence[str], schema: StructType
    ) -> Iterator[DataFrame]:
        """Yield a table with one partition per folder, so a task reads its bucket from each."""
        locations = [
            _quote_sql_string(SharedPath(spark, folder).uri()) for folder in folders
        ]
        with _temporary_catalog_table(spark) as table:
            spark.sql(
                f"""CREATE EXTERNAL TABLE {table} ({schema.toDDL()}, {_KEY_HASH_COLUMN} bigint, _write int)
                USING {self.source} PARTITIONED BY (_write)
                CLUSTERED BY ({_KEY_HASH_COLUMN}) INTO {self.buckets} BUCKETS LOCATION {locations[0]}"""
            )
            partition_specs = (
                f"PARTITION (_write = {i}) LOCATION {uri}"
                for i, uri in enumerate(locations)
            )
            spark.sql(f"ALTER TABLE {table} ADD {' '.join(partition_specs)}")
            yield spark.table(table)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    name = f"chartloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
