"""Build visits: one per patient and outpatient date, and one per admission."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    sort_array,
    struct,
    upper,
    when,
)

from chartloom.cdm.links import ForeignKeyResolver
from chartloom.functions.parsing import null_if_empty
from chartloom.mapping.code_maps import ADMIT_FROM, DISCHARGE_TO, CodeMaps
from chartloom.model import concepts
from chartloom.operators.dealing import repartition_and_aggregate
from chartloom.operators.frames import union_all
from chartloom.operators.hot_keys import estimate_num_partitions
from chartloom.operators.joins import lookup_join
from chartloom.sources.extract import (
    INPATIENT,
    OUTPATIENT,
    STAY_HISTORY,
    is_from_sources,
)
from chartloom.sources.records import filter_complete_keys, has, parse_encounters

EMERGENCY_VISIT_KIND = "E"
VISIT_DAY_KEY = ("pt", "visit_date")


def _outpatient_concept(is_emergency: Column) -> Column:
    return when(is_emergency, concepts.EMERGENCY_VISIT).otherwise(
        concepts.OUTPATIENT_VISIT
    )


def _emergency_if_any(concept: str) -> Column:
    return _outpatient_concept(bool_or(col(concept) == concepts.EMERGENCY_VISIT))


# Aggregate functions for same-day registrations. They are also used to merge partial aggregates.
REGISTRATION_AGGREGATIONS = {
    "visit_concept_id": _emergency_if_any,
    "visit_start_datetime": F.min,
    "visit_end_datetime": F.max,
    "doctor": F.max,
    "registration_count": F.sum,
}


def _get_valid_encounters(encounters: DataFrame, *sources: str) -> DataFrame:
    return filter_complete_keys(
        parse_encounters(encounters.filter(is_from_sources(*sources))), *VISIT_DAY_KEY
    )


def build_registrations(encounters: DataFrame) -> DataFrame:
    """Build one visit row per outpatient registration, without aggregating by date."""
    return _get_valid_encounters(encounters, OUTPATIENT).select(
        *VISIT_DAY_KEY,
        "visit_kind",
        _outpatient_concept(col("visit_kind") == EMERGENCY_VISIT_KIND).alias(
            "visit_concept_id"
        ),
        col("start_moment").alias("visit_start_datetime"),
        col("start_moment").alias("visit_end_datetime"),
        "doctor",
        lit(1).cast("bigint").alias("registration_count"),
    )


def build_outpatient_visits(encounters: DataFrame) -> DataFrame:
    """Build one visit per patient and date, listing each registration's kind in the source value.

    Registrations are pre-aggregated by kind, so the list is built from a few counts regardless of
    the number of rows per date. For large tables, both aggregations share one shuffle.
    """
    agg_exprs = [
        agg_fn(name).alias(name) for name, agg_fn in REGISTRATION_AGGREGATIONS.items()
    ]
    kind = col("visit_kind")
    repeated_suffix = repeat(
        concat(lit(","), kind), (col("registration_count") - 1).cast("int")
    )
    kind_segment = when(
        kind.isNotNull(), struct(kind, concat(kind, repeated_suffix).alias("text"))
    )
    source_value = null_if_empty(
        array_join(sort_array(collect_list(kind_segment))["text"], ",")
    )

    def aggregate_by_kind(df: DataFrame) -> DataFrame:
        return df.groupBy(*VISIT_DAY_KEY, kind).agg(*agg_exprs)

    registrations = build_registrations(encounters)
    num_partitions = estimate_num_partitions(encounters)
    partial_aggregates = (
        repartition_and_aggregate(
            registrations, VISIT_DAY_KEY, aggregate_by_kind, num_partitions
        )
        if num_partitions
        else aggregate_by_kind(registrations)
    )
    return (
        partial_aggregates.groupBy(*VISIT_DAY_KEY)
        .agg(*agg_exprs, source_value.alias("visit_source_value"))
        .select(
            *VISIT_DAY_KEY,
            "visit_concept_id",
            "visit_start_datetime",
            "visit_end_datetime",
            "visit_source_value",
            "doctor",
            "registration_count",
        )
    )


def build_inpatient_visits(encounters: DataFrame) -> DataFrame:
    """Build one visit per patient and admission date. Open stays use that date as their end date.

    The doctor comes from the stay's history rows, which are aggregated in the same pass.
    """
    is_admission = col("src") == INPATIENT

    def admission_column(name: str) -> Column:
        return when(is_admission, col(name))

    return (
        _get_valid_encounters(encounters, INPATIENT, STAY_HISTORY)
        .groupBy(*VISIT_DAY_KEY)
        .agg(
            lit(concepts.INPATIENT_VISIT).alias("visit_concept_id"),
            F.min(admission_column("start_moment")).alias("visit_start_datetime"),
            coalesce(F.max(admission_column("end_date")), "visit_date").alias(
                "visit_end_date"
            ),
            F.max(admission_column("end_moment")).alias("visit_end_datetime"),
            F.max(admission_column("admit_route")).alias("admitted_from_source_value"),
            F.max(admission_column("discharge_reason")).alias(
                "discharged_to_source_value"
            ),
            F.max(when(~is_admission, col("doctor"))).alias("doctor"),
        )
        .filter(has("visit_start_datetime"))
    )


def build_all_visits(encounters: DataFrame) -> DataFrame:
    """Union outpatient and inpatient visits, distinguished by the ``src`` column."""
    outpatient_columns = {"src": lit(OUTPATIENT), "visit_end_date": col("visit_date")}
    return union_all(
        [
            build_outpatient_visits(encounters).withColumns(outpatient_columns),
            build_inpatient_visits(encounters).withColumn("src", lit(INPATIENT)),
        ]
    ).withColumn("visit_start_date", col("visit_date"))


def build_visit_occurrences(
    encounters: DataFrame, maps: CodeMaps, links: ForeignKeyResolver
) -> DataFrame:
    visits = links.to_all(build_all_visits(encounters), "visit_date")
    for map_name, prefix in (
        (ADMIT_FROM, "admitted_from"),
        (DISCHARGE_TO, "discharged_to"),
    ):
        concept_lookup = maps.value_concepts(map_name).toDF(
            "code", f"{prefix}_concept_id"
        )
        visits_with_code = visits.withColumn("code", upper(f"{prefix}_source_value"))
        visits = lookup_join(visits_with_code, concept_lookup, ["code"])
    return visits.withColumn("visit_type_concept_id", lit(concepts.EHR_RECORD))
