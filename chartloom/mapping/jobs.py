"""Jobs that load the code maps and report how charge lines are routed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from chartloom.functions.parsing import as_code
from chartloom.mapping.code_maps import CodeMaps
from chartloom.mapping.map_files import (
    CLAIM_MAP,
    MAP_FILES,
    load_map_files,
    split_by_source_domain,
)
from chartloom.mapping.routing import DomainRouter
from chartloom.operators.frames import union_all
from chartloom.runtime.scratch import temporary_tables
from chartloom.sources.delivery import SourceFileSet
from chartloom.sources.hospital_tables import open_extract
from chartloom.sources.records import typed_lines
from chartloom.sources.warehouse import Warehouse


def valid_code_map(spark: SparkSession, source: str) -> DataFrame:
    """Return the valid code-to-concept pairs for each domain."""
    return CodeMaps.of(open_extract(spark, source)).concept_pairs()


def code_domain_routes(spark: SparkSession, source: str) -> DataFrame:
    """Return each non-Drug domain's codes with their routing reasons and charge line counts."""
    extract = open_extract(spark, source)
    line_counts_df = (
        typed_lines(extract["charge_lines"])
        .groupBy(col("route_code").alias("code"))
        .agg(count("*").alias("line_count"))
    )
    routes_df = DomainRouter.of(extract).routes
    return (
        routes_df.join(line_counts_df, "code", "left")
        .select(*routes_df.columns, "line_count")
        .fillna(0)
    )


def line_domain_events(spark: SparkSession, source: str) -> DataFrame:
    """Route charge lines to their domains and fan them out to one event per concept."""
    extract = open_extract(spark, source)
    return (
        DomainRouter.of(extract)
        .events(typed_lines(extract["charge_lines"]))
        .drop("entry")
    )


def mapping_files_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the claim, condition, drug and lab map files into typed tables; return all rows."""
    file_names = [map_file.file_name for map_file in MAP_FILES]
    source_files = SourceFileSet.of_files(
        open_extract(spark, source)["reference_files"], file_names
    )
    with temporary_tables(spark):
        tables = load_map_files(source_files.unpacked(), Warehouse(spark, target))
    return union_all(
        df.withColumn("map_name", lit(map_name)) for map_name, df in tables.items()
    ).select(
        *"""map_name line_no local_code local_name target_concept_id source_concept_id
        left_concept_id right_concept_id source_domain target_domain invalid_reason seq
        valid_start valid_end""".split()
    )


def claim_map_split(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Split the claim map file by source domain; count the rows and codes written for each."""
    lines_df = open_extract(spark, source)["reference_files"]
    claim_file = SourceFileSet.one_file(lines_df, CLAIM_MAP.file_name)
    written_df = split_by_source_domain(claim_file, Warehouse(spark, target))
    code = as_code("LOCAL_CD1") if "LOCAL_CD1" in written_df.columns else lit(None)
    return written_df.groupBy("source_domain").agg(
        count("*").alias("row_count"), count_distinct(code).alias("code_count")
    )
