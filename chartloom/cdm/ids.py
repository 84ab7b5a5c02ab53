"""Definitions of the eight ID maps, and source key builders for the three shared ones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartloom.functions.parsing import as_text
from chartloom.model import concepts
from chartloom.operators.frames import union_all
from chartloom.operators.id_map import IdMap
from chartloom.sources.extract import (
    CARE_SETTINGS,
    OUTPATIENT,
    STAY_HISTORY,
    Extract,
    is_from_sources,
)
from chartloom.sources.records import filter_complete_keys, parse_encounters

PERSON_IDS = IdMap("person_id_map", "person_id", ("pt",))
PROVIDER_IDS = IdMap("provider_id_map", "provider_id", ("user_id",))
VISIT_IDS = IdMap("visit_id_map", "visit_occurrence_id", ("visit_date", "pt", "src"))


def _make_line_event_id_map(table: str) -> IdMap:
    return IdMap(
        f"{table}_id_map",
        f"{table}_id",
        ("svc_date", "order_no", "map_index", "pt", "src", "serial_no"),
        added_later={"serial_no": 0, "map_index": 1},
    )


# Device readings and charged tests share one ID space, so this key combines the columns of both.
MEASUREMENT_IDS = IdMap(
    "measurement_id_map",
    "measurement_id",
    tuple(
        "event_date src order_no item_no pt lab_id lr seq serial_no map_index".split()
    ),
    added_later={"seq": "", "map_index": 1},
)

EVENT_IDS = {
    concepts.DRUG: _make_line_event_id_map("drug_exposure"),
    concepts.PROCEDURE: _make_line_event_id_map("procedure_occurrence"),
    concepts.DEVICE: _make_line_event_id_map("device_exposure"),
    concepts.MEASUREMENT: MEASUREMENT_IDS,
    concepts.OBSERVATION: _make_line_event_id_map("observation"),
}
# Domains whose events come only from charge lines.
CHARGE_ONLY_DOMAINS = tuple(
    domain for domain in EVENT_IDS if domain != concepts.MEASUREMENT
)

ID_MAPS = (PERSON_IDS, PROVIDER_IDS, VISIT_IDS, *EVENT_IDS.values())


def patient_keys(extract: Extract) -> DataFrame:
    """Return the distinct patient numbers in the patient master."""
    return extract["patients"].select(as_text("pt").alias("pt")).dropna().distinct()


def doctor_keys(extract: Extract) -> DataFrame:
    """Return the distinct doctor IDs referenced by records, even those without a staff account."""
    source_dfs = (
        extract["charge_lines"],
        extract["diagnoses"],
        extract["patients"],
        extract["encounters"].filter(is_from_sources(OUTPATIENT, STAY_HISTORY)),
    )
    doctors = union_all(
        df.select(as_text("doctor").alias("user_id")) for df in source_dfs
    )
    return doctors.dropna().distinct()


def visit_keys(extract: Extract) -> DataFrame:
    """Return a key per outpatient day and admission, including patients missing from the master."""
    encounters = parse_encounters(
        extract["encounters"].filter(is_from_sources(*CARE_SETTINGS))
    )
    return (
        filter_complete_keys(encounters, "pt", "visit_date")
        .select(*VISIT_IDS.key)
        .distinct()
    )


SHARED_KEY_BUILDERS = {
    PERSON_IDS: patient_keys,
    PROVIDER_IDS: doctor_keys,
    VISIT_IDS: visit_keys,
}
