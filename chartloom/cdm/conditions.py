"""Build the condition_occurrence table from confirmed diagnoses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, trim, when

from chartloom.cdm.links import ForeignKeyResolver
from chartloom.cdm.visits import build_inpatient_visits
from chartloom.functions.parsing import as_text
from chartloom.mapping.code_maps import CodeMaps, remove_dots
from chartloom.model import concepts
from chartloom.model.layout import SOURCE_VALUE_LENGTH
from chartloom.operators.joins import lookup_join
from chartloom.operators.repeats import split_by_repeats
from chartloom.runtime.scratch import materialize
from chartloom.sources.extract import INPATIENT
from chartloom.sources.records import (
    filter_complete_keys,
    diagnosis_key_hash,
    parse_diagnoses,
)

# Source values that mark a diagnosis as suspected (rule_out) or excluded (dx_kind).
SUSPECTED_FLAG = "1"
EXCLUDED_DX_KIND = "5"
MAIN_DIAGNOSIS_ROW = 0

CONDITION_KEY = ("person_id", "condition_start_date", "code")
CONDITION_ORDER = (*CONDITION_KEY, "visit_occurrence_id")


def is_confirmed() -> Column:
    return ~col("rule_out").eqNullSafe(SUSPECTED_FLAG) & ~col("dx_kind").eqNullSafe(
        EXCLUDED_DX_KIND
    )


def get_confirmed_diagnoses(diagnoses: DataFrame) -> DataFrame:
    return filter_complete_keys(
        parse_diagnoses(diagnoses).filter(is_confirmed()), "pt", "svc_date", "code"
    )


def _deduplicate_per_visit(
    diagnoses: DataFrame, code: Column, links: ForeignKeyResolver
) -> DataFrame:
    """Keep one row per patient, date, code and visit, preferring primary, then earliest entered.

    Deduplication compares entire raw rows. When ``links.visit_lists`` is available, diagnoses with
    a unique key (the majority) skip it, so they need only one shuffle and carry no raw row.
    """
    keys_like = parse_diagnoses(diagnoses)
    is_secondary = ~col("row_i").eqNullSafe(MAIN_DIAGNOSIS_ROW)
    sort_key = struct(is_secondary.alias("secondary"), "entry")

    def filter_confirmed(rows: DataFrame) -> DataFrame:
        return get_confirmed_diagnoses(rows).withColumn("code", code)

    def deduplicate(df: DataFrame, *extra_keys: str) -> DataFrame:
        grouped = df.groupBy(
            "pt", "svc_date", "code", "visit_occurrence_id", *extra_keys
        )
        return _with_diagnosis_details(grouped.agg(F.min(sort_key).alias("first")))

    if links.visit_lists is None:
        rows = deduplicate(
            links.to_visit(filter_confirmed(diagnoses), "svc_date", keys_like)
        )
        return links.to_provider(links.to_person(rows, keys_like))
    unique_df, remaining_df = split_by_repeats(diagnoses, diagnosis_key_hash())
    rows = deduplicate(
        links.to_visit_and_person(
            filter_confirmed(remaining_df), "svc_date", keys_like
        ),
        "person_id",
    )
    if unique_df is not None:
        detailed_df = _with_diagnosis_details(
            filter_confirmed(unique_df).withColumn("first", sort_key)
        )
        linked_df = links.to_visit_and_person(detailed_df, "svc_date", keys_like)
        # ID assignment scans its input twice, so materialize the small deduplicated subset.
        rows = materialize(rows).union(linked_df.select(*rows.columns))
    return links.to_provider(rows)


def _with_diagnosis_details(rows: DataFrame) -> DataFrame:
    """Replace the ``first`` diagnosis struct with the columns that the condition table needs."""
    status = when(col("first.secondary"), concepts.SECONDARY_DIAGNOSIS)
    columns = {
        "src": trim("first.entry.src"),
        "doctor": as_text("first.entry.doctor"),
        "condition_status_concept_id": status.otherwise(concepts.PRIMARY_DIAGNOSIS),
        "condition_source_value": as_text("first.entry.dx_code", SOURCE_VALUE_LENGTH),
    }
    return rows.withColumns(columns).drop("first")


def _with_concepts(
    rows: DataFrame, code_concepts: DataFrame, end_date: Column
) -> DataFrame:
    return lookup_join(rows, code_concepts, ["code"]).withColumns(
        {
            "condition_start_date": col("svc_date"),
            "condition_end_date": end_date,
            "condition_concept_id": coalesce("concept_id", lit(concepts.NO_MATCH)),
            "condition_source_concept_id": col("source_concept_id"),
            "condition_type_concept_id": lit(concepts.EHR_RECORD),
        }
    )


def build_conditions(
    diagnoses: DataFrame, maps: CodeMaps, links: ForeignKeyResolver
) -> DataFrame:
    """Build conditions using only the claim code map.

    Dots in codes are significant, and each condition ends on its start date.
    """
    rows = _deduplicate_per_visit(diagnoses, col("code"), links)
    return _with_concepts(rows, maps.condition_concepts(), col("svc_date"))


def conditions_by_two_maps(
    diagnoses: DataFrame,
    encounters: DataFrame,
    maps: CodeMaps,
    links: ForeignKeyResolver,
) -> DataFrame:
    """Build conditions using the hospital's code map as a fallback.

    Dots in codes are ignored. A condition that matches an inpatient stay ends when the stay ends.
    """
    stays = build_inpatient_visits(encounters).select(
        "pt",
        col("visit_date").alias("svc_date"),
        lit(INPATIENT).alias("src"),
        "visit_end_date",
    )
    rows = _deduplicate_per_visit(diagnoses, remove_dots("code"), links)
    rows = lookup_join(rows, stays, ["pt", "svc_date", "src"])
    end_date = coalesce("visit_end_date", "svc_date")
    return _with_concepts(rows, maps.condition_concepts_with_fallback(), end_date)
