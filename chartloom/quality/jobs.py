"""Pre-load data quality checks for the extract at ``source``.

The checks report the violations a load would produce without modifying any existing warehouse.
Unless a check covers the ids themselves, its tables are built as drafts, which use source keys in
place of ids.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chartloom.cdm.conversion import CdmBuilder, get_required_id_maps
from chartloom.cdm.ids import PERSON_IDS, PROVIDER_IDS
from chartloom.functions.parsing import as_text
from chartloom.mapping.code_maps import CodeMaps
from chartloom.model.layout import TableSchema
from chartloom.model.tables import CDM_TABLES, EVENT_TABLES
from chartloom.model.vocabulary import CONCEPT, VOCABULARY_TABLES
from chartloom.operators.frames import create_literal_df, union_all
from chartloom.plans.load import load_cdm, report_constraints
from chartloom.quality.attrition import summarize_record_outcomes
from chartloom.quality.constraints import (
    Constraint,
    foreign_key,
    profile_key_uniqueness,
    count_missing_values,
    orphans,
    profile_text_lengths,
)
from chartloom.quality.plausibility import count_implausible_dates
from chartloom.runtime.scratch import (
    materialize,
    new_temporary_folder,
    temporary_tables,
)
from chartloom.runtime.steps import run_for_each, run_steps
from chartloom.sources.hospital_tables import open_extract
from chartloom.sources.records import LAB_RUN_KEY, LINE_KEY, parse_lab_runs, typed_lines
from chartloom.sources.warehouse import Warehouse
from chartloom.vocabulary.release import Release, delivered_table, load_release


def _foreign_keys(table: str, *parents: str) -> list[Constraint]:
    return [foreign_key(table, f"{parent}_id", parent) for parent in parents]


def _concept_foreign_keys(table: str, *columns: str) -> list[Constraint]:
    return [foreign_key(table, column, "concept") for column in columns]


# The foreign keys that studies join on. The load's own report covers all of the model's keys.
CLINICAL_FOREIGN_KEYS = (
    *(
        key
        for name, table in EVENT_TABLES.items()
        for key in (
            *_foreign_keys(name, "person", "visit_occurrence", "provider"),
            *_concept_foreign_keys(name, table.column("concept_id")),
        )
    ),
    *_foreign_keys("note", "person", "visit_occurrence"),
    *_foreign_keys("visit_occurrence", "person", "provider"),
    *_foreign_keys("observation_period", "person"),
)
VOCABULARY_FOREIGN_KEYS = (
    *_foreign_keys("concept", "domain", "vocabulary", "concept_class"),
    *_foreign_keys("concept_relationship", "relationship"),
    *_concept_foreign_keys("concept_relationship", "concept_id_1", "concept_id_2"),
    *_concept_foreign_keys(
        "concept_ancestor", "ancestor_concept_id", "descendant_concept_id"
    ),
    *_concept_foreign_keys("concept_synonym", "concept_id"),
    *_concept_foreign_keys("drug_strength", "drug_concept_id", "ingredient_concept_id"),
    *_concept_foreign_keys("code_maps", "target_concept"),
)


def _build_and_reduce_tables(
    builder: CdmBuilder,
    table_names: Collection[str],
    reduce_fn: Callable[[TableSchema, DataFrame], DataFrame],
) -> dict[str, DataFrame]:
    """Build each table once, in parallel, and materialize the result of applying ``reduce_fn``."""
    return run_for_each(
        builder.extract.spark,
        table_names,
        lambda name: materialize(reduce_fn(CDM_TABLES[name], builder.rows(name))),
    )


def _check_in_temp_warehouse(
    spark: SparkSession, check: Callable[[Warehouse], DataFrame]
) -> DataFrame:
    """Run ``check`` in a temporary warehouse, collecting its per-rule report before cleanup."""
    with temporary_tables(spark):
        report_df = check(Warehouse(spark, new_temporary_folder(spark, "trial")))
        report_rows = [row.asDict() for row in report_df.collect()]
    return create_literal_df(
        spark, report_rows, ", ".join(map(" ".join, report_df.dtypes))
    )


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Count the nulls in every required column, including ids, after a trial load."""

    def check(warehouse: Warehouse) -> DataFrame:
        load_cdm(open_extract(spark, source), warehouse, report_violations=False)
        return count_missing_values(
            {name: warehouse.read(name) for name in CDM_TABLES}, CDM_TABLES.values()
        )

    return _check_in_temp_warehouse(spark, check)


def check_text_lengths(spark: SparkSession, source: str) -> DataFrame:
    """Count the source strings that exceed the length limit of their target CDM column."""
    table_names = ["person", "provider", "visit_occurrence", *EVENT_TABLES]
    reports = _build_and_reduce_tables(
        CdmBuilder.draft(
            open_extract(spark, source), get_required_id_maps(table_names)
        ),
        table_names,
        lambda schema, df: profile_text_lengths({schema.name: df}, [schema]),
    )
    return union_all(reports.values())


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Count the CDM rows that reference a missing person, visit, provider or concept."""
    extract = open_extract(spark, source)
    key_columns = {key.column_name for key in CLINICAL_FOREIGN_KEYS}
    table_names = [name for name in CDM_TABLES if name != "cost"]
    tables = _build_and_reduce_tables(
        CdmBuilder.draft(
            extract, get_required_id_maps(table_names)
        ).with_written_keys(),
        table_names,
        lambda _, df: df.select(*(name for name in df.columns if name in key_columns)),
    )
    tables[CONCEPT.name] = delivered_table(extract, CONCEPT)
    return orphans(tables, CLINICAL_FOREIGN_KEYS).drop("column_name", "rule")


def check_event_dates(spark: SparkSession, source: str) -> DataFrame:
    """Count the clinical events with implausible dates, which studies would miss or distrust."""
    table_names = ["person", "observation_period", *EVENT_TABLES]
    builder = CdmBuilder.draft(
        open_extract(spark, source), get_required_id_maps(table_names) - {PROVIDER_IDS}
    )
    return count_implausible_dates(run_for_each(spark, table_names, builder.rows))


def check_unique_keys(spark: SparkSession, source: str) -> DataFrame:
    """Check for nulls and duplicates in the keys that the id maps and the model rely on."""
    extract = open_extract(spark, source)
    keyed_tables = {
        "patients": (extract["patients"].select(as_text("pt").alias("pt")), ["pt"]),
        "charge_lines": (typed_lines(extract["charge_lines"]), LINE_KEY),
        "lab_results": (parse_lab_runs(extract["lab_results"]), LAB_RUN_KEY),
        "concept": (delivered_table(extract, CONCEPT), ["concept_id"]),
        "person": (
            CdmBuilder.draft(extract, [PERSON_IDS]).rows("person"),
            ["person_id"],
        ),
    }
    return union_all(
        profile_key_uniqueness(name, df, key)
        for name, (df, key) in keyed_tables.items()
    )


def check_vocabulary_references(spark: SparkSession, source: str) -> DataFrame:
    """Check referential integrity within the vocabulary release and from the claim map to it."""
    extract = open_extract(spark, source)
    release = Release.among(extract["reference_files"])
    tables = {name: release.table(schema) for name, schema in VOCABULARY_TABLES.items()}
    claims_df = CodeMaps.of(extract).valid_claims()
    tables["code_maps"] = claims_df.select(col("concept_id").alias("target_concept"))
    return orphans(tables, VOCABULARY_FOREIGN_KEYS).drop("parent_table", "rule")


def cdm_constraint_report(spark: SparkSession, source: str) -> DataFrame:
    """Load the vocabulary and the CDM into a temporary warehouse and check all constraints."""
    extract = open_extract(spark, source)

    def check(warehouse: Warehouse) -> DataFrame:
        load_steps = {
            "vocabulary": lambda: load_release(
                Release.among(extract["reference_files"]), warehouse
            ),
            "cdm": lambda: load_cdm(extract, warehouse, report_violations=False),
        }
        run_steps(spark, load_steps)
        return report_constraints(warehouse)

    return _check_in_temp_warehouse(spark, check)


def source_record_attrition(spark: SparkSession, source: str) -> DataFrame:
    """Count all source records by outcome: converted, or the reason for exclusion."""
    return summarize_record_outcomes(open_extract(spark, source))
