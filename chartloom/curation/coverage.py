"""Mapping coverage of charge events, and impact analysis for new map editions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
    year,
)

from chartloom.model import concepts
from chartloom.operators.frames import union_all
from chartloom.operators.hot_keys import salted_lookup_join
from chartloom.runtime.scratch import materialize
from chartloom.sources.records import has


def compute_coverage_by_year(events: DataFrame) -> DataFrame:
    """Count the events and codes without a standard concept, per domain and year."""
    counts_by_code = events.groupBy(
        "domain", year("svc_date").alias("event_year"), "code"
    ).agg(
        count("*").alias("events"),
        count_if(col("concept_id") == concepts.NO_MATCH).alias("unmapped"),
    )
    has_code = col("code") != ""
    event_count = col("event_count")
    return (
        counts_by_code.groupBy("domain", "event_year")
        .agg(
            F.sum("events").alias("event_count"),
            F.sum("unmapped").alias("unmapped_events"),
            count_if(has_code).alias("code_count"),
            count_if(has_code & (col("unmapped") == col("events"))).alias(
                "unmapped_codes"
            ),
        )
        .withColumn(
            "mapped_share", (event_count - col("unmapped_events")) / event_count
        )
    )


def diff_map_editions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the codes whose set of (``domain``, ``concept_id``) differs between two editions."""
    key_columns = ("code", "domain", "concept_id")
    tagged_df = union_all(
        df.filter(has("domain")).select(*key_columns, lit(is_new).alias("is_new"))
        for df, is_new in ((old_df, False), (new_df, True))
    )
    change_kind = when(col("old_targets") == 0, "added").when(
        col("new_targets") == 0, "removed"
    )
    return (
        tagged_df.groupBy(*key_columns)
        .agg(bool_or(~col("is_new")).alias("in_old"), bool_or("is_new").alias("in_new"))
        .groupBy("code")
        .agg(
            count_if("in_old").cast("int").alias("old_targets"),
            count_if("in_new").cast("int").alias("new_targets"),
            bool_or(col("in_old") != col("in_new")).alias("differs"),
        )
        .filter("differs")
        .withColumn("change_kind", change_kind.otherwise("changed"))
        .select("code", "change_kind", "old_targets", "new_targets")
    )


def with_usage_counts(changes: DataFrame, records: DataFrame) -> DataFrame:
    """Add record and patient counts to ``changes``, dropping codes not found in ``records``."""
    records = records.filter(has("pt"))
    return (
        salted_lookup_join(
            records, materialize(changes), ["code"], "inner", keys_like=records
        )
        .groupBy(*changes.columns)
        .agg(count("*").alias("use_count"), count_distinct("pt").alias("patient_count"))
    )
