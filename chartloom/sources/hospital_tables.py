"""Read the extract directly from a hospital's source tables using any Spark data source.

Hospital systems store outpatient and inpatient records in separate tables with site-specific
column names. A *source layout* maps these source tables to each table of the extract::

    {
      "format": "jdbc",
      "options": {"url": "jdbc:sqlserver://emr.example.org"},
      "tables": {
        "clinical_notes": [
          {"src": "OP", "options": {"dbtable": "dbo.clinic_notes"},
           "columns": {"pt": "patient_no", "svc_date": "seen_on", "body": "content"}},
          {"src": "IP", "options": {"dbtable": "dbo.ward_notes"}, "columns": {...},
           "absent": ["entered_at"]}
        ]
      }
    }

Per-table ``options`` extend the shared options; set ``partitionColumn`` there for large JDBC tables.
Columns missing from the source must be listed under ``absent`` and are read as null.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from chartloom.operators.frames import union_all
from chartloom.runtime.filesystem import SharedPath
from chartloom.sources.extract import (
    COLUMN_TYPES,
    Extract,
    MissingInputError,
    require_columns,
)

# Default for a missing entered_at, so that all such rows share the same early timestamp.
UNKNOWN_ENTRY_TIME = "1970-01-01"


def open_extract(spark: SparkSession, source: str) -> Extract:
    """Open an extract from a directory of Parquet tables or a ``.json`` source layout."""
    if source.endswith(".json"):
        return extract_from_layout(
            spark, json.loads(SharedPath(spark, source).read_text())
        )
    return Extract.at(spark, source)


def extract_from_layout(spark: SparkSession, layout: Mapping) -> Extract:
    """Build an extract from a source layout. Unmapped columns match by name, ignoring case."""

    def read_source_table(table: str, config: Mapping) -> DataFrame:
        options = {**layout.get("options", {}), **config.get("options", {})}
        df = spark.read.format(layout["format"]).options(**options).load()
        source_columns = {name.lower() for name in df.columns}
        types = COLUMN_TYPES[table]
        column_mapping = {name: name for name in types} | config.get("columns", {})
        resolved_columns = {
            name: source_name
            for name, source_name in column_mapping.items()
            if source_name.lower() in source_columns
        }
        require_columns(
            table,
            {*resolved_columns, *config.get("absent", ()), *({"src"} & config.keys())},
        )
        defaults = {"src": config.get("src"), "entered_at": UNKNOWN_ENTRY_TIME}

        def cast_or_default(name: str, data_type: str) -> Column:
            default = lit(defaults.get(name)).cast(data_type)
            if name not in resolved_columns:
                return default
            return coalesce(
                df[f"`{resolved_columns[name]}`"].try_cast(data_type), default
            )

        return df.select(
            *(cast_or_default(name, types[name]).alias(name) for name in types)
        )

    def read_table(table: str) -> DataFrame:
        if table not in layout["tables"]:
            raise MissingInputError([table])
        return union_all(
            read_source_table(table, config) for config in layout["tables"][table]
        )

    return Extract(spark, read_table)
