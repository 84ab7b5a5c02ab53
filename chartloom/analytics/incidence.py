"""Compute the incidence of each condition in each cohort.

Most cohort entries never have a given outcome and stay at risk for their entire follow-up. To
avoid cross joining entries with outcomes, follow-up time is aggregated once per cohort and then
adjusted only for the onsets that its members actually have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from chartloom.model import concepts
from chartloom.runtime.scratch import materialize
from chartloom.runtime.session import get_shuffle_partitions

TIME_AT_RISK_DAYS = 365
DAYS_PER_YEAR = 365.25
RATE_PERSON_YEARS = 1_000
# Target entries per salt bucket, used to spread one person's entry-onset join across tasks.
ENTRIES_PER_BLOCK = 32

_COHORT = "cohort_definition_id"
_OUTCOME = "outcome_concept_id"


def compute_incidence_rates(
    cohort: DataFrame, conditions: DataFrame, risk_days: int = TIME_AT_RISK_DAYS
) -> DataFrame:
    """Return one row per cohort and condition concept with at least one incident case.

    Both inputs are CDM tables. Time at risk starts the day after cohort entry and ends at the
    earliest of ``risk_days``, the cohort end date, or the first onset of the condition, which
    counts as a case. Prevalent cases (onset on or before entry) are not at risk.

    ``incidence_proportion`` is cases per entry at risk, and ``incidence_rate`` is cases per 1,000
    person-years. Rows with a null person or start date and unmapped conditions are excluded.
    Entries with a null end date are treated as open-ended.
    """
    follow_up_days = least(
        datediff("cohort_end_date", "cohort_start_date"), lit(risk_days)
    )
    entries = materialize(
        cohort.select(
            _COHORT, "subject_id", "cohort_start_date", follow_up_days.alias("days")
        )
        .dropna()
        .filter(col("days") > 0)
    )
    onsets = (
        conditions.filter(col("condition_concept_id") != concepts.NO_MATCH)
        .groupBy("person_id", "condition_concept_id")
        .agg(F.min("condition_start_date"))
        .toDF("subject_id", _OUTCOME, "onset")
        .dropna()
    )
    days = col("days")
    days_to_onset = datediff("onset", "cohort_start_date")
    adjustments = (
        _join_onsets_by_person(entries, onsets)
        .filter(days_to_onset <= days)
        .groupBy(_COHORT, _OUTCOME)
        .agg(
            count_if(days_to_onset <= 0).alias("prevalent"),
            F.sum(days - greatest(days_to_onset, lit(0))).alias("days_lost"),
            count_if(days_to_onset > 0).alias("case_count"),
        )
    )
    totals = entries.groupBy(_COHORT).agg(
        count("*").alias("entries"), F.sum(days).alias("days")
    )
    case_count = col("case_count")
    persons_at_risk = col("entries") - col("prevalent")
    days_at_risk = days - col("days_lost")
    return (
        adjustments.filter(case_count > 0)
        .join(totals, _COHORT)
        .select(
            _COHORT,
            _OUTCOME,
            persons_at_risk.alias("persons_at_risk"),
            days_at_risk.alias("days_at_risk"),
            case_count,
            (case_count / persons_at_risk).alias("incidence_proportion"),
            (case_count * (RATE_PERSON_YEARS * DAYS_PER_YEAR) / days_at_risk).alias(
                "incidence_rate"
            ),
        )
    )


def _join_onsets_by_person(entries: DataFrame, onsets: DataFrame) -> DataFrame:
    """Join cohort entries to onsets by person, salting the join key to handle skew.

    A shared account is in every cohort and has every condition. It has too few input rows for
    adaptive query execution to split, but its join output is very large. Entries are therefore
    hashed into salt buckets, and onsets are replicated to each of the person's buckets.
    """
    num_buckets = ceil(count("*") / ENTRIES_PER_BLOCK).alias("blocks")
    bucket_counts = entries.groupBy("subject_id").agg(num_buckets)
    join_keys = ["subject_id", "block"]
    num_partitions = get_shuffle_partitions(entries.sparkSession)
    entry_salt = pmod(xxhash64(_COHORT, "cohort_start_date"), col("blocks"))
    all_salts = explode(sequence(lit(0), col("blocks") - 1))
    salted_entries, replicated_onsets = (
        df.join(bucket_counts, "subject_id")
        .withColumn("block", salt)
        .repartition(num_partitions, *join_keys)
        for df, salt in ((entries, entry_salt), (onsets, all_salts))
    )
    return salted_entries.join(replicated_onsets.drop("blocks"), join_keys)
