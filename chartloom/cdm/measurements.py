"""Build the measurement table from device readings and billed tests."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    max_by,
    upper,
    when,
)

from chartloom.cdm.line_events import common_event_columns
from chartloom.cdm.links import DEVICE_READING_SRC, ForeignKeyResolver
from chartloom.functions.parsing import as_number
from chartloom.mapping.code_maps import CONCEPT_ID_COLUMNS, CodeMaps, with_lab_keys
from chartloom.model import concepts
from chartloom.model.tables import EVENT_TABLES, MEASUREMENT
from chartloom.operators.frames import union_all
from chartloom.operators.hot_keys import salted_lookup_join
from chartloom.operators.joins import lookup_join
from chartloom.operators.repeats import split_by_repeats
from chartloom.sources.extract import INPATIENT, LAB_SLOTS
from chartloom.sources.records import (
    LAB_RUN_KEY,
    has,
    explode_lab_items,
    lab_run_key_hash,
    explode_lab_values,
    parse_lab_runs,
)

# Laterality values that devices report for the measured eye, in upper case.
RIGHT_EYE_SPELLINGS = ("R", "OD", "우", "RIGHT", "RIGHTEYE", "RIGHT EYE", "OD(우)")
LEFT_EYE_SPELLINGS = ("L", "OS", "좌", "LEFT", "LEFTEYE", "LEFT EYE", "OS(좌)")


def parse_numeric_reading(column: str) -> Column:
    """Parse a reading as a number, removing all spaces because devices pad signs (``- 1.25``)."""
    return as_number(F.replace(column, lit(" "), lit("")))


def get_first_readings(lab_results: DataFrame) -> DataFrame:
    """Return the earliest non-blank ``value`` for each run key and slot.

    Runs are deduplicated before their slots are exploded, while each is still a single row.
    Runs known to be unique skip the aggregation and its shuffle.
    """
    slot_exprs = (f"trim(slots[{slot - 1}])" for slot in LAB_SLOTS)
    first_value_exprs = (
        f"min(IF({v} <> '', struct(entered_at, {v} AS value), NULL)).value"
        for v in slot_exprs
    )

    def parse_valid_runs(runs: DataFrame) -> DataFrame:
        return parse_lab_runs(runs).filter(has(*LAB_RUN_KEY))

    unique_runs, runs_to_dedupe = split_by_repeats(lab_results, lab_run_key_hash())
    slots = expr(f"array({', '.join(first_value_exprs)})").alias("slots")
    readings = explode_lab_values(
        parse_valid_runs(runs_to_dedupe).groupBy(*LAB_RUN_KEY).agg(slots)
    )
    if unique_runs is not None:
        readings = explode_lab_values(
            parse_valid_runs(unique_runs).select(*LAB_RUN_KEY, "slots")
        ).union(readings)
    return readings.drop("raw_value")


def enrich_readings(
    readings: DataFrame, lab_devices: DataFrame, maps: CodeMaps
) -> DataFrame:
    """Add the eye, concept, numeric value and a source value describing the lab item.

    Readings whose slot has no matching lab item are dropped.
    """
    items = with_lab_keys(explode_lab_items(lab_devices))
    matched_readings = lookup_join(readings, items, ["lab_id", "item_no"], "inner")
    laterality = upper("lr")
    eye = when(laterality.isin(*RIGHT_EYE_SPELLINGS), "R").when(
        laterality.isin(*LEFT_EYE_SPELLINGS), "L"
    )
    label_parts = (
        coalesce(name, lit("")) for name in ("lab_name", "item_name", "symbol", "lr")
    )
    concept_id = coalesce(
        when(col("eye") == "R", col("right_concept_id")),
        when(col("eye") == "L", col("left_concept_id")),
        "concept_id",
        lit(concepts.NO_MATCH),
    )
    return (
        lookup_join(matched_readings, maps.lab_concepts(), ["lab_key", "item_key"])
        .withColumn("eye", eye)
        .select(
            *readings.columns,
            "eye",
            concept_id.alias("concept_id"),
            lit(None).cast("int").alias("source_concept_id"),
            parse_numeric_reading("value").alias("value_as_number"),
            concat_ws(" - ", *label_parts).alias("source_value"),
        )
    )


def union_measurement_events(
    readings: DataFrame, charged_tests: DataFrame
) -> DataFrame:
    """Union readings and billed tests under one key, filling missing key columns with defaults."""
    reading_defaults = {
        "src": DEVICE_READING_SRC,
        "serial_no": 0,
        "order_no": 0,
        "map_index": 1,
    }
    charged_test_defaults = {"item_no": "", "lr": "", "seq": ""}
    return union_all(
        df.withColumnRenamed(date_column, "event_date").withColumns(
            {name: lit(value) for name, value in defaults.items()}
        )
        for df, date_column, defaults in (
            (readings, "reg_date", reading_defaults),
            (charged_tests, "svc_date", charged_test_defaults),
        )
    )


def _with_device_reading_visits(visits: DataFrame) -> DataFrame:
    """Add a visit lookup row per patient and date for device readings.

    Readings have no care setting, so they link to that date's admission if there is one, and
    otherwise to its outpatient visit.
    """
    preferred_visits = visits.groupBy("pt", "visit_date").agg(
        lit(DEVICE_READING_SRC).alias("src"),
        max_by("visit_occurrence_id", col("src") == INPATIENT).alias(
            "visit_occurrence_id"
        ),
    )
    return visits.unionByName(preferred_visits)


def _with_measurement_columns(df: DataFrame, value_column: str) -> DataFrame:
    columns = common_event_columns(EVENT_TABLES[MEASUREMENT.name], "event_date")
    return df.withColumns({**columns, "value_source_value": col(value_column)})


def build_measurements(
    events: DataFrame, lab_devices: DataFrame, maps: CodeMaps, links: ForeignKeyResolver
) -> DataFrame:
    """Build measurement rows from the events returned by ``union_measurement_events``."""
    links = links.for_numbered(events, MEASUREMENT.id_column)
    is_reading = col("src") == DEVICE_READING_SRC
    readings = events.filter(is_reading).drop(*CONCEPT_ID_COLUMNS, "source_value")
    measurements = union_all(
        [enrich_readings(readings, lab_devices, maps), events.filter(~is_reading)]
    )
    if links.visits is not None:
        links = replace(links, visits=_with_device_reading_visits(links.visits))
    return _with_measurement_columns(
        links.to_all(measurements, "event_date", keys_like=events), "value"
    )


def join_readings_to_all_visits(
    lab_results: DataFrame,
    lab_devices: DataFrame,
    maps: CodeMaps,
    links: ForeignKeyResolver,
) -> DataFrame:
    """Join each reading to every visit of the same patient and date.

    Duplicate readings are kept. Readings with no matching visit are dropped.
    """
    runs = parse_lab_runs(lab_results).withColumnRenamed("reg_date", "event_date")
    visits = links.visits.withColumnRenamed("visit_date", "event_date")
    # Join before exploding the slots, while each run is still a single row.
    runs_with_visits = salted_lookup_join(
        runs, visits, ["pt", "event_date"], "inner", keys_like=runs
    )
    linked_runs = links.to_person(runs_with_visits, keys_like=runs)
    return _with_measurement_columns(
        enrich_readings(explode_lab_values(linked_runs), lab_devices, maps), "raw_value"
    )
