"""String-typed staging tables for inspecting source files before their schema is known."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, posexplode_outer, when

from chartloom.operators.frames import create_literal_df
from chartloom.runtime.steps import run_steps
from chartloom.sources.delivery import SourceFile, SourceFileSet
from chartloom.sources.warehouse import Warehouse

MALFORMED_LINES_TABLE = "staging_malformed_lines"
COLUMN_PROFILE_TABLE = "staging_column_profile"


def stage_files(source_files: SourceFileSet, warehouse: Warehouse) -> DataFrame:
    """Overwrite each file's staging table (named by its slug) and the malformed lines table.

    Also stores and returns the result of ``profile_columns``.
    """
    with warehouse.transaction() as txn:

        def stage_file(file: SourceFile) -> DataFrame:
            return txn.replace(file.slug, file.as_text_table())

        tables = {
            MALFORMED_LINES_TABLE: source_files.malformed_lines(),
            COLUMN_PROFILE_TABLE: profile_columns(source_files),
        }
        steps = {name: partial(txn.replace, name, df) for name, df in tables.items()}
        steps.update(
            {
                file.slug: partial(stage_file, file)
                for file in source_files.files.values()
            }
        )
        return run_steps(warehouse.spark, steps)[COLUMN_PROFILE_TABLE]


def profile_columns(source_files: SourceFileSet) -> DataFrame:
    """Profile each file's columns: name, null count, max length and the file's line counts."""
    columns_df = create_literal_df(
        source_files.lines.sparkSession,
        [
            {
                "file_name": file.name,
                "column_no": column_no,
                "column_name": name,
                "delimiter": "tab" if file.tabbed else "comma",
            }
            for file in source_files.files.values()
            for column_no, name in enumerate(file.column_names, start=1)
        ],
        "file_name string, column_no int, column_name string, delimiter string",
    )
    # Malformed lines have no fields, so they are counted per file under a null column_no.
    fields = posexplode_outer(when(col("well_formed"), col("fields")))
    stats_df = (
        source_files.records()
        .select("file_name", fields.alias("index", "field"))
        .groupBy("file_name", (col("index") + 1).alias("column_no"))
        .agg(
            count("*").alias("row_count"),
            count_if(col("field") == "").alias("null_count"),
            F.max(length("field")).alias("max_length"),
        )
    )
    malformed_count = F.sum(when(col("column_no").isNull(), col("row_count")))
    return (
        columns_df.join(stats_df, ["file_name", "column_no"], "full")
        .withColumn(
            "malformed_lines", malformed_count.over(Window.partitionBy("file_name"))
        )
        .filter(col("column_no").isNotNull())
        .select(
            *columns_df.columns,
            "row_count",
            "malformed_lines",
            "null_count",
            "max_length",
        )
        .fillna(0)
    )
