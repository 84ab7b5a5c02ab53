"""Outcome studies indexed on a patient's first procedure or first device."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, median, struct, when

from chartloom.model import concepts
from chartloom.model.layout import TableSchema
from chartloom.operators.hot_keys import salted_lookup_join
from chartloom.operators.joins import lookup_join
from chartloom.sources.records import has

# Minimum prior observation time required for a procedure to count as a first occurrence.
WASHOUT_DAYS = 365
# Maximum days between an implant and a reading used as its pre- or post-operative value.
FOLLOW_UP_DAYS = 180

COHORT = TableSchema.of(
    "cohort", "cohort_definition_id* subject_id* cohort_start_date* cohort_end_date*"
)


def build_first_procedure_cohorts(
    procedures: DataFrame,
    persons: DataFrame,
    periods: DataFrame,
    washout_days: int = WASHOUT_DAYS,
) -> DataFrame:
    """Build one cohort per procedure concept, from first occurrence to observation period end.

    A person whose first occurrence falls within the washout period is excluded, even if they have
    the procedure again later.
    """
    first_procedures = (
        procedures.filter(col("procedure_concept_id") != concepts.NO_MATCH)
        .groupBy("person_id", "procedure_concept_id")
        .agg(F.min("procedure_date").alias("index_date"))
    )
    start = col("observation_period_start_date")
    end = col("observation_period_end_date")
    person_periods = periods.select("person_id", start, end).join(
        persons, "person_id", "left_semi"
    )
    return (
        lookup_join(first_procedures, person_periods, ["person_id"], "inner")
        .filter(
            (datediff("index_date", start) >= washout_days) & (col("index_date") <= end)
        )
        .select("procedure_concept_id", "person_id", "index_date", end)
        .toDF(*COHORT.columns)
    )


def compute_pre_post_change(
    index_dates: DataFrame,
    readings: DataFrame,
    window_days: int = FOLLOW_UP_DAYS,
    hot_key_source: DataFrame | None = None,
) -> DataFrame:
    """Compare the closest daily values before and after ``index_date`` per patient, item and eye.

    The daily value is the median of that day's readings; Spark buffers it as a count per distinct
    value. Readings on the index date are excluded because they could be pre- or post-operative.
    ``hot_key_source`` is scanned to detect skewed patient keys; see ``salted_lookup_join``.
    """
    numeric_readings = readings.filter(has("eye", "value_as_number"))
    series_keys = ("pt", "lab_id", "item_no", "eye", "index_date")
    days_from_index = datediff("reg_date", "index_date")
    daily_value = struct("reg_date", "value")
    before, after = col("before"), col("after")
    return (
        salted_lookup_join(
            numeric_readings, index_dates, ["pt"], "inner", keys_like=hot_key_source
        )
        .filter(F.abs(days_from_index).between(1, window_days))
        .groupBy(*series_keys, "reg_date")
        .agg(median("value_as_number").alias("value"))
        .groupBy(*series_keys)
        .agg(
            F.max(when(days_from_index < 0, daily_value)).alias("before"),
            F.min(when(days_from_index > 0, daily_value)).alias("after"),
        )
        .filter(has("before", "after"))
        .select(
            *series_keys,
            before["reg_date"].alias("before_date"),
            after["reg_date"].alias("after_date"),
            before["value"].alias("before_value"),
            after["value"].alias("after_value"),
            F.round(after["value"] - before["value"], 6).alias("value_change"),
        )
    )
