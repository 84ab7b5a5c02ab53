"""Ingestion jobs for raw source data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartloom.runtime.scratch import temporary_tables
from chartloom.runtime.steps import run_steps
from chartloom.sources.delivery import SourceFileSet
from chartloom.sources.hospital_tables import open_extract
from chartloom.sources.records import (
    LINE_KEY,
    filter_complete_keys,
    reject_reason,
    rejected_lines,
    typed_lines,
)
from chartloom.sources.staging import stage_files
from chartloom.sources.warehouse import Warehouse

_TYPED_LINE_COLUMNS = (
    *LINE_KEY,
    *"code item_name fee_class ins_class days_supply dose freq amount doctor".split(),
)


def charge_lines_intake(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse raw charge lines and quarantine those with an incomplete key.

    Accepted lines are stored typed. Rejected lines are stored raw so they can be corrected and
    resubmitted. Returns all lines typed, with ``reject_reason`` set on the rejected ones.
    """
    warehouse = Warehouse(spark, target)
    lines_df = typed_lines(open_extract(spark, source)["charge_lines"])
    outputs = {
        "accepted_lines": filter_complete_keys(lines_df, *LINE_KEY).select(
            *_TYPED_LINE_COLUMNS
        ),
        "rejected_lines": rejected_lines(lines_df),
    }
    with warehouse.transaction() as txn:
        written_tables = run_steps(
            spark,
            {name: partial(txn.replace, name, df) for name, df in outputs.items()},
        )
    rejected_df = typed_lines(written_tables["rejected_lines"]).select(
        *_TYPED_LINE_COLUMNS
    )
    return (
        written_tables["accepted_lines"]
        .union(rejected_df)
        .withColumn("reject_reason", reject_reason())
    )


def delimited_file_staging(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage each source file as a table of string columns and return the column profile."""
    with temporary_tables(spark):
        source_files = SourceFileSet(
            open_extract(spark, source)["reference_files"]
        ).unpacked()
        return stage_files(source_files, Warehouse(spark, target))
