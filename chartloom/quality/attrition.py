"""Source record attrition: report how many records were excluded from the CDM, and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from chartloom.cdm.conditions import is_confirmed
from chartloom.cdm.ids import patient_keys
from chartloom.functions.parsing import as_text
from chartloom.mapping.routing import DomainRouter
from chartloom.operators.frames import union_all
from chartloom.operators.joins import lookup_join
from chartloom.sources.extract import CARE_SETTINGS, Extract, is_from_sources
from chartloom.sources.records import (
    DRUG_FEE_CLASS,
    has,
    explode_lab_items,
    explode_lab_values,
    parse_diagnoses,
    parse_encounters,
    parse_lab_runs,
    typed_lines,
)

CONVERTED = "converted"


def _with_match_flag(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Add a ``found`` flag: true if the row matches ``lookup_df`` on all its columns, else null."""
    return lookup_join(
        df, lookup_df.distinct().withColumn("found", lit(True)), lookup_df.columns
    )


def _get_exclusion_rules(
    extract: Extract,
) -> dict[str, tuple[DataFrame, dict[str, Column]]]:
    """Return the records and exclusion rules for each record kind.

    Rules are listed in evaluation order. Patient checks are applied separately.
    """
    routed_codes_df = DomainRouter.of(extract).routes.select(
        col("code").alias("route_code")
    )
    lab_items_df = explode_lab_items(extract["lab_devices"]).select("lab_id", "item_no")
    return {
        "encounter": (
            parse_encounters(
                extract["encounters"].filter(is_from_sources(*CARE_SETTINGS))
            ),
            {"no_date": ~has("visit_date")},
        ),
        "diagnosis": (
            parse_diagnoses(extract["diagnoses"]),
            {
                "no_date": ~has("svc_date"),
                "no_code": ~has("code"),
                "unconfirmed": ~is_confirmed(),
            },
        ),
        "charge_line": (
            _with_match_flag(typed_lines(extract["charge_lines"]), routed_codes_df),
            {
                "no_date": ~has("svc_date"),
                "no_line_number": ~has("serial_no", "order_no"),
                "no_domain": ~has("found")
                & ~col("fee_class").eqNullSafe(DRUG_FEE_CLASS),
            },
        ),
        "lab_value": (
            _with_match_flag(
                explode_lab_values(parse_lab_runs(extract["lab_results"])), lab_items_df
            ),
            {"no_date": ~has("reg_date"), "unnamed_slot": ~has("found")},
        ),
        "note": (
            extract["clinical_notes"].withColumn("pt", as_text("pt")),
            {"no_text": as_text("body").isNull()},
        ),
    }


def summarize_record_outcomes(extract: Extract) -> DataFrame:
    """Count records and patients by ``record_kind`` and ``outcome``.

    The outcome is ``converted`` or the first exclusion reason that applies. Record counts for each
    kind sum to its source row count, or to the number of populated slots for lab values. Converted
    records may still be deduplicated into a single CDM row.
    """

    def get_exclusion_reason(rules: dict[str, Column]) -> Column:
        all_rules = {"no_patient": ~has("pt"), **rules}
        return coalesce(
            *(when(condition, reason) for reason, condition in all_rules.items())
        )

    per_patient_df = (
        union_all(
            df.select(
                "pt",
                lit(kind).alias("record_kind"),
                get_exclusion_reason(rules).alias("why"),
            )
            for kind, (df, rules) in _get_exclusion_rules(extract).items()
        )
        .groupBy("pt", "record_kind", "why")
        .count()
    )
    outcome = coalesce(
        "why", when(has("found"), CONVERTED).otherwise("unknown_patient")
    )
    return (
        _with_match_flag(per_patient_df, patient_keys(extract))
        .groupBy("record_kind", outcome.alias("outcome"))
        .agg(F.sum("count").alias("record_count"), count("pt").alias("patient_count"))
    )
