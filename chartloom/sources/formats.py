"""Table file formats, each configured for lossless write/read round trips."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, raise_error, when
from pyspark.sql.types import StructType

from chartloom.runtime.compression import parquet_options

# Inclusive range of dates skipped by the Julian-to-Gregorian calendar cutover.
_CALENDAR_GAP = ("1582-10-05", "1582-10-14")


@dataclass(frozen=True)
class FileFormat:
    name: str
    source: str
    options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)
    buckets: int = 0

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` to ``path``, which must not already exist."""
        writer = df.write.format(self.source).options(**self.options)
        writer.save(path, partitionBy=list(partition_by) or None)

    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: StructType | str
    ) -> DataFrame:
        reader = spark.read.format(self.source).schema(schema)
        return reader.options(**self.options, **self.read_options).load(list(paths))


class _Parquet(FileFormat):
    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        writer = df.write.options(**parquet_options()).options(**self.options)
        writer.parquet(path, partitionBy=list(partition_by) or None)


class _Orc(FileFormat):
    """ORC format that rejects calendar-gap dates, which Spark would silently shift forward."""

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        validated_columns = {}
        for name in (name for name, data_type in df.dtypes if data_type == "date"):
            date_col = df[name]
            error = raise_error(concat(lit(f"ORC cannot hold the {name} "), date_col))
            validated_columns[name] = when(
                date_col.between(*_CALENDAR_GAP), error
            ).otherwise(date_col)
        super().write(df.withColumns(validated_columns), path, partition_by)


def _delimited_format(name: str, separator: str) -> FileFormat:
    """Build a delimited UTF-8 format with a header row and spreadsheet-compatible quoting."""
    return FileFormat(
        name,
        "csv",
        options={
            "sep": separator,
            "header": "true",
            "encoding": "UTF-8",
            "escape": '"',
            "lineSep": "\n",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        },
        # An empty field is always read as null. Setting nullValue to two Unicode noncharacters
        # prevents quoted empty strings from being read as null too.
        read_options={
            "multiLine": "true",
            "nullValue": "\uffff\ufffe",
            "mode": "FAILFAST",
        },
    )


PARQUET = _Parquet("parquet", "parquet")
ORC = _Orc("orc", "orc")
TSV = _delimited_format("tsv", "\t")
CSV = _delimited_format("csv", ",")
LINES = FileFormat("lines", "text", {"lineSep": "\n"})

FORMATS = {
    file_format.name: file_format for file_format in (PARQUET, ORC, TSV, CSV, LINES)
}
