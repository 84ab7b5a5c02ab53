"""Tests for the CDM conversion rules, using inputs small enough to verify by hand."""

from datetime import date, datetime

from chartloom.cdm import jobs
from chartloom.mapping.jobs import line_domain_events
from chartloom.model.tables import CDM_TABLES
from tests.support import EARLY_TIMESTAMP, LATE_TIMESTAMP, collect_row_counts

PATIENT_ROWS = [{"pt": "A"}]


def make_claim_mapping(
    code: str, domain: str, concept_id: int, **overrides: str
) -> dict:
    target = {"target_domain": domain, "target_concept": str(concept_id)}
    return {"map_name": "claim", "local_code": code, **target, **overrides}


def test_table_schemas_match_cdm_specification():
    column_counts = [len(schema.fields) for schema in CDM_TABLES.values()]
    assert column_counts == [13, 18, 17, 5, 16, 23, 16, 19, 23, 21, 22, 16]
    fields = [field for schema in CDM_TABLES.values() for field in schema.fields]
    assert sum(field.required for field in fields) == 60
    assert {field.data_type for field in fields if field.max_length} == {"string"}


def test_charge_lines_are_deduplicated_then_fan_out_per_domain(spark, source_of):
    source = source_of(
        charge_lines=[
            {"claim_code": "x1", "fee_class": "3"},
            {"claim_code": " X1", "fee_class": "1", "svc_date": "2023-01-05"},
            {"claim_code": "Y", "fee_class": "3"},
            {"claim_code": "X1", "order_no": ""},
            {"claim_code": " ", "order_no": "2"},
        ],
        code_maps=[
            make_claim_mapping("X1", "Procedure", 21),
            make_claim_mapping("X1", "Procedure", 20),
            make_claim_mapping("X1", "Device", 30, invalid_reason="D"),
            {"map_name": "drug", "local_code": "X1", "target_concept": "10"},
        ],
        code_master=[{"claim_code": "", "fee_class": "8", "ins_class": "9999"}],
    )
    events_df = line_domain_events(spark, source)
    assert set(
        collect_row_counts(
            events_df, "domain", "map_index", "code", "concept_id", "line_count"
        )
    ) == {
        ("Drug", 1, "Y", 0, 1),
        ("Drug", 2, "X1", 10, 1),
        ("Procedure", 1, "X1", 20, 2),
        ("Procedure", 2, "X1", 21, 2),
        ("Measurement", 1, "", 0, 1),
        ("Observation", 1, "", 0, 1),
    }


def test_drug_exposure_uses_days_supply_from_earliest_entered_line(spark, source_of):
    drug_line = {"claim_code": "D", "fee_class": "3", "dose": "0.5", "freq": "3"}
    source = source_of(
        patients=PATIENT_ROWS,
        charge_lines=[
            drug_line | {"days_supply": "1", "entered_at": LATE_TIMESTAMP},
            drug_line | {"days_supply": "30", "entered_at": EARLY_TIMESTAMP},
            drug_line | {"days_supply": "2147483647", "order_no": "2", "freq": "x"},
        ],
    )
    exposures_df = jobs.cdm_drug_exposure(spark, source)
    assert set(
        collect_row_counts(
            exposures_df, "drug_exposure_id", "drug_exposure_end_date", "quantity"
        )
    ) == {
        (1, date(2023, 2, 3), 1.5),
        (2, None, None),
    }


def test_merges_same_day_encounters_into_one_visit(spark, source_of):
    kinds_and_times = [("R", "1000"), ("E", "2430"), ("R", "0815"), (" ", "0900")]
    encounters = [
        {"visit_kind": kind, "start_hhmm": time} for kind, time in kinds_and_times
    ]
    (visit,) = jobs.outpatient_visits(spark, source_of(encounters=encounters)).collect()
    assert (visit.visit_concept_id, visit.visit_source_value) == (9203, "E,R,R")
    assert visit.visit_start_datetime == datetime(2023, 1, 5, 8, 15)
    assert visit.visit_end_datetime == datetime(2023, 1, 6, 0, 30)


def test_measurements_map_concept_by_laterality_and_prefer_inpatient_visit(
    spark, source_of
):
    lab_map = {"map_name": "lab", "lab_name": "REFRACTOR", "item_name": "sphere "}
    source = source_of(
        patients=PATIENT_ROWS,
        encounters=[{"src": "OP"}, {"src": "IP"}],
        lab_devices=[
            {"lab_id": 1, "lab_name": "Refractor", "item2": "Sphere", "symbol2": "D"}
        ],
        code_maps=[lab_map | {"target_concept": "5", "left_concept": "6"}],
        lab_results=[
            {"lab_id": 1, "lr": "os", "item1": "unnamed", "item2": "- 1.25"},
            {"lab_id": 1, "lr": "OD", "item2": "20/40"},
        ],
    )
    columns = (
        "measurement_id measurement_concept_id value_as_number measurement_source_value"
    )
    row_counts = collect_row_counts(
        jobs.cdm_measurement(spark, source), *columns.split(), "visit_occurrence_id"
    )
    assert set(row_counts) == {
        (2, 5, None, "Refractor - Sphere - D - OD", 1),
        (3, 6, -1.25, "Refractor - Sphere - D - os", 1),
    }


def test_hospital_condition_map_is_fallback_for_unmapped_codes(spark, source_of):
    source = source_of(
        patients=PATIENT_ROWS,
        encounters=[{"src": "IP", "end_date": "20230109"}],
        diagnoses=[
            {"src": "IP", "dx_code": "H25.1", "row_i": "1"},
            {
                "src": "IP",
                "dx_code": "h251",
                "row_i": "0",
                "entered_at": LATE_TIMESTAMP,
            },
            {"dx_code": "H400"},
            {"dx_code": "H401", "rule_out": "1"},
        ],
        code_maps=[
            make_claim_mapping("H251", "Condition", 9),
            {"map_name": "condition", "local_code": "H25.1", "target_concept": "1"},
            {"map_name": "condition", "local_code": "H40.0", "target_concept": ""},
            {"map_name": "condition", "local_code": "H40.0", "target_concept": "2"},
        ],
    )
    columns = "condition_source_value condition_concept_id condition_status_concept_id"
    conditions_df = jobs.condition_occurrence_two_maps(spark, source)
    assert set(
        collect_row_counts(conditions_df, *columns.split(), "condition_end_date")
    ) == {
        ("h251", 9, 32902, date(2023, 1, 9)),
        ("H400", 2, 32908, date(2023, 1, 5)),
    }
