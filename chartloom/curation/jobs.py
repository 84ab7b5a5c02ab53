"""Curation jobs. Each reads the extract at ``source`` and writes any reports to ``target``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from chartloom.curation import classifier, masters
from chartloom.curation.coverage import (
    compute_coverage_by_year,
    diff_map_editions,
    with_usage_counts,
)
from chartloom.curation.names import cluster_spelling_variants, suggest_concepts
from chartloom.curation.reports import REPORTS, export_reports
from chartloom.curation.worklists import filter_unmapped
from chartloom.functions.amounts import total
from chartloom.mapping.code_maps import CodeMaps
from chartloom.mapping.map_files import CLAIM_MAP, valid_targets
from chartloom.mapping.routing import DomainRouter
from chartloom.model.vocabulary import CONCEPT
from chartloom.operators.frames import union_all
from chartloom.runtime.scratch import materialize
from chartloom.sources.delivery import SourceFile, SourceFileSet
from chartloom.sources.extract import Extract
from chartloom.sources.figures import report_metrics
from chartloom.sources.formats import CSV
from chartloom.sources.hospital_tables import open_extract
from chartloom.sources.records import parse_diagnoses, typed_lines
from chartloom.sources.warehouse import Warehouse
from chartloom.vocabulary.release import delivered_table

DRUG_MAP_DRAFT = "drug_map_draft"


def _export_report(
    spark: SparkSession, source: str, target: str | None, name: str
) -> DataFrame:
    return export_reports(
        open_extract(spark, source), Warehouse(spark, target), [name]
    )[name]


def _get_claim_file(extract: Extract) -> SourceFile:
    return SourceFileSet.one_file(extract["reference_files"], CLAIM_MAP.file_name)


def unmapped_conditions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """List the unmapped diagnosis codes in use, ranked by usage count."""
    return _export_report(spark, source, target, "unmapped_conditions")


def unmapped_drugs(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """List the unmapped drug codes in use, ranked by total amount charged."""
    return _export_report(spark, source, target, "unmapped_drugs")


def unmapped_devices(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """List the unmapped lens and material codes in use, ranked by total amount charged."""
    return _export_report(spark, source, target, "unmapped_devices")


def unmapped_procedures(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """List the unmapped procedure and test codes in use, ranked by total amount charged."""
    return _export_report(spark, source, target, "unmapped_procedures")


def unmapped_lab_items(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """List the unmapped lab device items, ranked by number of recorded values."""
    return _export_report(spark, source, target, "unmapped_lab_items")


def uncoded_lines(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Aggregate the in-house charge lines that have no code by item name."""
    return _export_report(spark, source, target, "uncoded_lines")


def latest_drug_master(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the latest master version of each drug code."""
    return _export_report(spark, source, target, "latest_drug_master")


def lab_item_master(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the named items of every lab device as a template for the lab map."""
    return _export_report(spark, source, target, "lab_item_master")


def diagnosis_master(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the hospital's diagnosis code list unchanged as a template for the condition map."""
    return _export_report(spark, source, target, "diagnosis_master")


def mapping_worklists_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export all worklists and master extracts; return row and usage counts of the output files."""
    reports = export_reports(open_extract(spark, source), Warehouse(spark, target))
    return union_all(
        df.agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            (total("use_count") if REPORTS[name].most else lit(None)).alias(
                "use_total"
            ),
        )
        for name, df in reports.items()
    )


def condition_code_match(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Join the claim map's source concepts to the hospital's diagnosis code list."""
    file_names = (masters.DIAGNOSIS_MASTER_PATH, CLAIM_MAP.file_name)
    source_files = SourceFileSet.of_files(
        open_extract(spark, source)["reference_files"], file_names
    )
    draft = masters.draft_condition_map(*map(source_files.file, file_names))
    report_metrics(
        Warehouse(spark, target), "condition_code_match", draft.input_sizes()
    )
    return draft.rows()


def drug_code_match(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Draft the hospital's drug map from its current drugs and the claim map; write it as CSV."""
    extract = open_extract(spark, source)
    warehouse = Warehouse(spark, target)
    draft = masters.draft_drug_map(
        masters.current_drugs(extract), _get_claim_file(extract)
    )
    report_metrics(warehouse, "drug_code_match", draft.input_sizes())
    return warehouse.replace(DRUG_MAP_DRAFT, draft.rows(), CSV)


def mapping_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of charge events mapped to a standard concept, per domain and year."""
    extract = open_extract(spark, source)
    return compute_coverage_by_year(
        DomainRouter.of(extract).events(typed_lines(extract["charge_lines"]))
    )


def map_edition_impact(spark: SparkSession, source: str) -> DataFrame:
    """List the codes in use whose mapping differs between the current and incoming claim maps."""
    extract = open_extract(spark, source)
    changes = diff_map_editions(
        CodeMaps.of(extract).valid_claims(), valid_targets(_get_claim_file(extract))
    )
    record_dfs = (
        typed_lines(extract["charge_lines"]),
        parse_diagnoses(extract["diagnoses"]),
    )
    return with_usage_counts(
        changes, union_all(df.select("pt", "code") for df in record_dfs)
    )


def uncoded_name_groups(spark: SparkSession, source: str) -> DataFrame:
    """Cluster spelling variants of in-house item names so each cluster can be assigned one code."""
    return cluster_spelling_variants(
        typed_lines(open_extract(spark, source)["charge_lines"])
    )


def concept_name_suggestions(spark: SparkSession, source: str) -> DataFrame:
    """Suggest up to three standard concepts with a similar name for every unmapped charge code."""
    extract = open_extract(spark, source)
    unmapped_lines = filter_unmapped(
        typed_lines(extract["charge_lines"]), CodeMaps.of(extract)
    )
    return suggest_concepts(unmapped_lines, delivered_table(extract, CONCEPT))


def code_domain_classifier(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict each code's domain from its name, and report the accuracy on held-out codes."""
    extract = open_extract(spark, source)
    examples = classifier.build_examples(
        valid_targets(_get_claim_file(extract)), typed_lines(extract["charge_lines"])
    )
    predictions = classifier.predict_domains(materialize(examples))
    metrics = {"test_accuracy": classifier.compute_test_accuracy(predictions)}
    report_metrics(Warehouse(spark, target), "code_domain_classifier", metrics)
    return predictions.drop("name")
