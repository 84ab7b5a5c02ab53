"""Schemas of the tables written by a load, using CDM 5.4 column names."""

from __future__ import annotations

from dataclasses import dataclass

from chartloom.model import concepts
from chartloom.model.layout import TableSchema

PROVIDER = TableSchema.of(
    "provider",
    """provider_id* provider_name npi dea specialty_concept_id care_site_id year_of_birth
    gender_concept_id provider_source_value specialty_source_value specialty_source_concept_id
    gender_source_value gender_source_concept_id""",
    lengths={"npi": 20, "dea": 20},
)
PERSON = TableSchema.of(
    "person",
    """person_id* gender_concept_id* year_of_birth* month_of_birth day_of_birth birth_datetime
    race_concept_id* ethnicity_concept_id* location_id provider_id care_site_id
    person_source_value gender_source_value gender_source_concept_id race_source_value
    race_source_concept_id ethnicity_source_value ethnicity_source_concept_id""",
)
VISIT_OCCURRENCE = TableSchema.of(
    "visit_occurrence",
    """visit_occurrence_id* person_id* visit_concept_id* visit_start_date* visit_start_datetime
    visit_end_date* visit_end_datetime visit_type_concept_id* provider_id care_site_id
    visit_source_value visit_source_concept_id admitted_from_concept_id admitted_from_source_value
    discharged_to_concept_id discharged_to_source_value preceding_visit_occurrence_id""",
)
OBSERVATION_PERIOD = TableSchema.of(
    "observation_period",
    """observation_period_id* person_id* observation_period_start_date*
    observation_period_end_date* period_type_concept_id*""",
)
CONDITION_OCCURRENCE = TableSchema.of(
    "condition_occurrence",
    """condition_occurrence_id* person_id* condition_concept_id* condition_start_date*
    condition_start_datetime condition_end_date condition_end_datetime condition_type_concept_id*
    condition_status_concept_id stop_reason provider_id visit_occurrence_id visit_detail_id
    condition_source_value condition_source_concept_id condition_status_source_value""",
)
DRUG_EXPOSURE = TableSchema.of(
    "drug_exposure",
    """drug_exposure_id* person_id* drug_concept_id* drug_exposure_start_date*
    drug_exposure_start_datetime drug_exposure_end_date* drug_exposure_end_datetime
    verbatim_end_date drug_type_concept_id* stop_reason refills quantity days_supply sig
    route_concept_id lot_number provider_id visit_occurrence_id visit_detail_id drug_source_value
    drug_source_concept_id route_source_value dose_unit_source_value""",
    lengths={"lot_number": 50},
    types={"quantity": "double"},
)
PROCEDURE_OCCURRENCE = TableSchema.of(
    "procedure_occurrence",
    """procedure_occurrence_id* person_id* procedure_concept_id* procedure_date*
    procedure_datetime procedure_end_date procedure_end_datetime procedure_type_concept_id*
    modifier_concept_id quantity provider_id visit_occurrence_id visit_detail_id
    procedure_source_value procedure_source_concept_id modifier_source_value""",
)
DEVICE_EXPOSURE = TableSchema.of(
    "device_exposure",
    """device_exposure_id* person_id* device_concept_id* device_exposure_start_date*
    device_exposure_start_datetime device_exposure_end_date device_exposure_end_datetime
    device_type_concept_id* unique_device_id production_id quantity provider_id
    visit_occurrence_id visit_detail_id device_source_value device_source_concept_id
    unit_concept_id unit_source_value unit_source_concept_id""",
    lengths={"unique_device_id": 255, "production_id": 255},
    types={"unique_device_id": "string", "production_id": "string"},
)
MEASUREMENT = TableSchema.of(
    "measurement",
    """measurement_id* person_id* measurement_concept_id* measurement_date* measurement_datetime
    measurement_time measurement_type_concept_id* operator_concept_id value_as_number
    value_as_concept_id unit_concept_id range_low range_high provider_id visit_occurrence_id
    visit_detail_id measurement_source_value measurement_source_concept_id unit_source_value
    unit_source_concept_id value_source_value measurement_event_id meas_event_field_concept_id""",
    lengths={"measurement_time": 10},
)
OBSERVATION = TableSchema.of(
    "observation",
    """observation_id* person_id* observation_concept_id* observation_date* observation_datetime
    observation_type_concept_id* value_as_number value_as_string value_as_concept_id
    qualifier_concept_id unit_concept_id provider_id visit_occurrence_id visit_detail_id
    observation_source_value observation_source_concept_id unit_source_value
    qualifier_source_value value_source_value observation_event_id obs_event_field_concept_id""",
    lengths={"value_as_string": 60},
)
COST = TableSchema.of(
    "cost",
    """cost_id* cost_event_id* cost_domain_id* cost_type_concept_id* currency_concept_id
    total_charge total_cost total_paid paid_by_payer paid_by_patient paid_patient_copay
    paid_patient_coinsurance paid_patient_deductible paid_by_primary paid_ingredient_cost
    paid_dispensing_fee payer_plan_period_id amount_allowed revenue_code_concept_id
    revenue_code_source_value drg_concept_id drg_source_value""",
    lengths={"drg_source_value": 3},
)
NOTE = TableSchema.of(
    "note",
    """note_id* person_id* note_date* note_datetime note_type_concept_id* note_class_concept_id*
    note_title note_text* encoding_concept_id* language_concept_id* provider_id
    visit_occurrence_id visit_detail_id note_source_value note_event_id
    note_event_field_concept_id""",
    lengths={"note_title": 250},
)

# The twelve output tables, with parent tables before the tables that reference them.
CDM_TABLES = {
    schema.name: schema
    for schema in (
        PROVIDER,
        PERSON,
        VISIT_OCCURRENCE,
        OBSERVATION_PERIOD,
        CONDITION_OCCURRENCE,
        DRUG_EXPOSURE,
        PROCEDURE_OCCURRENCE,
        DEVICE_EXPOSURE,
        MEASUREMENT,
        OBSERVATION,
        COST,
        NOTE,
    )
}


@dataclass(frozen=True)
class EventTable:
    """A clinical event table and its domain-specific names for the common event columns."""

    layout: TableSchema
    domain: str
    date_column: str
    end_date_column: str | None = None

    @property
    def name(self) -> str:
        return self.layout.name

    def column(self, suffix: str) -> str:
        """Return a domain-prefixed column name, such as ``drug_`` + ``concept_id``."""
        return f"{self.domain.lower()}_{suffix}"


EVENT_TABLES = {
    table.name: table
    for table in (
        EventTable(
            CONDITION_OCCURRENCE,
            concepts.CONDITION,
            "condition_start_date",
            "condition_end_date",
        ),
        EventTable(
            DRUG_EXPOSURE,
            concepts.DRUG,
            "drug_exposure_start_date",
            "drug_exposure_end_date",
        ),
        EventTable(
            PROCEDURE_OCCURRENCE,
            concepts.PROCEDURE,
            "procedure_date",
            "procedure_end_date",
        ),
        EventTable(
            DEVICE_EXPOSURE,
            concepts.DEVICE,
            "device_exposure_start_date",
            "device_exposure_end_date",
        ),
        EventTable(MEASUREMENT, concepts.MEASUREMENT, "measurement_date"),
        EventTable(OBSERVATION, concepts.OBSERVATION, "observation_date"),
    )
}
