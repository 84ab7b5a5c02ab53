"""Plausibility checks for events that pass all constraints but that studies would miss or distrust."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, year

from chartloom.model.tables import EVENT_TABLES, EventTable
from chartloom.operators.frames import create_literal_df, union_all
from chartloom.operators.joins import lookup_join
from chartloom.quality.constraints import Tables


def _select_event_dates(table: EventTable, df: DataFrame) -> DataFrame:
    start_date = col(table.date_column)
    end_date = (
        col(table.end_date_column)
        if table.end_date_column in df.columns
        else start_date
    )
    return df.select(
        lit(table.name).alias("table_name"),
        "person_id",
        start_date.alias("day"),
        (end_date < start_date).alias("ends_early"),
        col("visit_occurrence_id").isNull().alias("no_visit"),
    )


def count_implausible_dates(tables: Tables) -> DataFrame:
    """Count events with implausible dates, no observation period or no visit, per event table.

    Dates are implausible if the event is outside the person's observation period, precedes their
    birth year, or ends before it starts.

    ``tables`` must contain the six event tables, ``person`` and ``observation_period``. The last
    must have one period per person, as produced by every load in this package.
    """
    events_df = union_all(
        _select_event_dates(table, tables[name]) for name, table in EVENT_TABLES.items()
    )
    period_start = col("observation_period_start_date")
    period_end = col("observation_period_end_date")
    person_periods_df = (
        tables["observation_period"]
        .select("person_id", period_start, period_end)
        .join(
            tables["person"].select("person_id", "year_of_birth"), "person_id", "full"
        )
    )
    conditions = {
        "row_count": lit(True),
        "no_period": period_start.isNull(),
        "outside_period": ~col("day").between(period_start, period_end),
        "before_birth": year("day") < col("year_of_birth"),
        "end_before_start": col("ends_early"),
        "no_visit": col("no_visit"),
    }
    # Pre-aggregate by day to limit join skew: even the walk-in account has only a few thousand rows.
    counts_df = (
        lookup_join(
            events_df.groupBy(*events_df.columns).count(),
            person_periods_df,
            ["person_id"],
        )
        .groupBy("table_name")
        .agg(
            *(
                F.sum(when(condition, col("count"))).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    table_name_rows = [{"table_name": name} for name in EVENT_TABLES]
    table_names_df = create_literal_df(
        events_df.sparkSession, table_name_rows, "table_name string"
    )
    return table_names_df.join(counts_df, "table_name", "left").fillna(0)
