"""Jobs that build one ID map or one CDM table.

Each job reads the extract at ``source``. Jobs that take a ``target`` update their table and its
required ID maps in that warehouse, and return the columns populated from the extract. The stored
table has the full CDM schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chartloom.cdm.conditions import CONDITION_ORDER, conditions_by_two_maps
from chartloom.cdm.conversion import CdmBuilder
from chartloom.cdm.ids import (
    CHARGE_ONLY_DOMAINS,
    EVENT_IDS,
    MEASUREMENT_IDS,
    PERSON_IDS,
    PROVIDER_IDS,
    VISIT_IDS,
)
from chartloom.cdm.line_events import build_line_event_rows
from chartloom.cdm.measurements import (
    enrich_readings,
    get_first_readings,
    join_readings_to_all_visits,
)
from chartloom.cdm.periods import PERIOD_ORDER, build_periods_to_last_discharge
from chartloom.cdm.storage import (
    IN_PLACE_RULES,
    STANDARD_RULES,
    append_conditions,
    append_missing_ids,
    append_unmatched,
    get_new_notes,
    write_table,
    writing,
)
from chartloom.cdm.visits import build_inpatient_visits, build_outpatient_visits
from chartloom.mapping.code_maps import CodeMaps
from chartloom.model.tables import EVENT_TABLES, NOTE, OBSERVATION_PERIOD
from chartloom.operators.frames import union_all
from chartloom.operators.id_map import IdMap
from chartloom.runtime.scratch import temporary_tables
from chartloom.sources import pipe_text
from chartloom.sources.hospital_tables import open_extract
from chartloom.sources.records import LINE_KEY
from chartloom.sources.warehouse import Warehouse


def _build_id_maps(
    spark: SparkSession, source: str, target: str | None, *id_maps: IdMap
) -> list[DataFrame]:
    warehouse = Warehouse(spark, target)
    with temporary_tables(spark):
        CdmBuilder.with_ids(
            open_extract(spark, source), warehouse, id_maps, keys_only=True
        )
    return [warehouse.read(id_map.name) for id_map in id_maps]


def person_id_map(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Assign a dense, stable person ID to each patient number."""
    return _build_id_maps(spark, source, target, PERSON_IDS)[0]


def provider_id_map(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Assign a dense, stable provider ID to each doctor account referenced by a record."""
    return _build_id_maps(spark, source, target, PROVIDER_IDS)[0]


def visit_id_map(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Assign a dense, stable visit ID to each outpatient day and each admission."""
    (id_map_df,) = _build_id_maps(spark, source, target, VISIT_IDS)
    return id_map_df.select("pt", "visit_date", "src", "visit_occurrence_id")


def line_event_id_maps(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Assign IDs to drug, procedure, device and observation events, starting at 1 per domain."""
    id_map_dfs = _build_id_maps(
        spark, source, target, *map(EVENT_IDS.get, CHARGE_ONLY_DOMAINS)
    )
    return union_all(
        id_map_df.select(
            lit(domain).alias("domain"),
            *LINE_KEY,
            "map_index",
            col(EVENT_IDS[domain].id_column).alias("event_id"),
        )
        for domain, id_map_df in zip(CHARGE_ONLY_DOMAINS, id_map_dfs)
    )


def measurement_id_map(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Assign IDs to device readings and charged tests from one shared ID space."""
    (id_map_df,) = _build_id_maps(spark, source, target, MEASUREMENT_IDS)
    columns = "measurement_id pt event_date src lab_id item_no lr seq serial_no order_no map_index"
    return id_map_df.select(*columns.split())


def _table(
    spark: SparkSession, source: str, target: str | None, table: str, columns: str
) -> DataFrame:
    warehouse = Warehouse(spark, target)
    with temporary_tables(spark), writing(warehouse, [table], STANDARD_RULES):
        builder = CdmBuilder.for_tables(open_extract(spark, source), warehouse, [table])
        write_table(warehouse, table, builder.rows(table), append_missing_ids)
    return warehouse.read(table).select(*columns.split())


def _build_line_event_table(
    spark: SparkSession, source: str, target: str | None, table: str, extra_columns: str
) -> DataFrame:
    prefix = table.split("_")[0]
    columns = f"""{table}_id person_id {prefix}_concept_id {prefix}_source_concept_id
        {prefix}_type_concept_id provider_id visit_occurrence_id {prefix}_source_value
        {extra_columns}"""
    return _table(spark, source, target, table, columns)


def cdm_person(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the person table from the latest record of each patient who has a birth year."""
    columns = """person_id person_source_value gender_concept_id gender_source_value year_of_birth
        month_of_birth day_of_birth birth_datetime race_concept_id ethnicity_concept_id"""
    return _table(spark, source, target, "person", columns)


def cdm_provider(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the provider table from the referenced doctors and their latest staff accounts."""
    columns = """provider_id provider_name provider_source_value specialty_source_value
        year_of_birth specialty_concept_id gender_concept_id"""
    return _table(spark, source, target, "provider", columns)


def cdm_visit_occurrence(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the visit table from outpatient days and admissions."""
    columns = """visit_occurrence_id person_id visit_concept_id visit_start_date
        visit_start_datetime visit_end_date visit_end_datetime visit_type_concept_id provider_id
        visit_source_value admitted_from_concept_id admitted_from_source_value
        discharged_to_concept_id discharged_to_source_value"""
    return _table(spark, source, target, "visit_occurrence", columns)


def cdm_observation_period(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build each person's observation period from their first and last visit dates."""
    return _table(
        spark,
        source,
        target,
        "observation_period",
        " ".join(OBSERVATION_PERIOD.columns),
    )


def cdm_condition_occurrence(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the condition table from confirmed diagnoses, deduplicated by visit, date and code."""
    columns = """condition_occurrence_id person_id condition_start_date condition_end_date
        condition_concept_id condition_source_concept_id condition_status_concept_id
        condition_type_concept_id condition_source_value provider_id visit_occurrence_id"""
    return _table(spark, source, target, "condition_occurrence", columns)


def cdm_drug_exposure(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the drug table from drug lines, including the supply end date and daily quantity."""
    columns = "drug_exposure_start_date drug_exposure_end_date days_supply quantity"
    return _build_line_event_table(spark, source, target, "drug_exposure", columns)


def cdm_procedure_occurrence(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the procedure table from charge lines mapped or classified as procedures."""
    return _build_line_event_table(
        spark, source, target, "procedure_occurrence", "procedure_date"
    )


def procedures_by_stay(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the procedure table, linking procedures after the admission date to their stay."""
    extract = open_extract(spark, source)
    warehouse = Warehouse(spark, target)
    table = EVENT_TABLES["procedure_occurrence"]
    with temporary_tables(spark):
        builder = CdmBuilder.for_tables(extract, warehouse, [table.name])
        events = builder.events[table.domain]
        procedures_df = build_line_event_rows(
            table, events, builder.links, stays_in=extract["encounters"]
        )
        with writing(
            warehouse, [table.name], STANDARD_RULES, anew=True
        ) as overwrite_target:
            append_missing_ids(overwrite_target, table.layout, procedures_df)
    return warehouse.read(table.name).select(
        *"procedure_occurrence_id person_id procedure_date visit_occurrence_id".split()
    )


def cdm_device_exposure(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the device table from material lines, keeping the model name of a lens or implant."""
    return _build_line_event_table(
        spark, source, target, "device_exposure", "device_exposure_start_date"
    )


def cdm_observation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the observation table from charge lines mapped or classified as observations."""
    return _build_line_event_table(
        spark, source, target, "observation", "observation_date"
    )


def cdm_measurement(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the measurement table from device readings and charged tests."""
    columns = """measurement_id person_id measurement_concept_id measurement_source_concept_id
        measurement_type_concept_id measurement_date value_as_number value_source_value
        measurement_source_value provider_id visit_occurrence_id"""
    return _table(spark, source, target, "measurement", columns)


def cdm_cost(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Build the cost table, allocating receipts to lines and linking each line to its event."""
    columns = """cost_id cost_domain_id cost_event_id cost_type_concept_id currency_concept_id
        total_cost total_charge total_paid paid_by_payer paid_by_patient
        revenue_code_source_value"""
    return _table(spark, source, target, "cost", columns)


def cdm_note(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Build the note table from outpatient and inpatient free text."""
    columns = """note_id person_id note_date note_text visit_occurrence_id note_type_concept_id
        note_class_concept_id encoding_concept_id language_concept_id"""
    return _table(spark, source, target, "note", columns)


def cdm_text_transfer(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load new notes into the note table via a lossless round trip through pipe-delimited text."""
    warehouse = Warehouse(spark, target)
    columns = ("note_id", "person_id", "note_date", "note_text", "visit_occurrence_id")
    with temporary_tables(spark):
        builder = CdmBuilder.for_tables(
            open_extract(spark, source), warehouse, ["note"]
        )
        return pipe_text.export_and_load(
            get_new_notes(warehouse, builder.rows("note")), NOTE, columns, warehouse
        )


def outpatient_visits(spark: SparkSession, source: str) -> DataFrame:
    """Merge each patient's same-day registrations into one outpatient or emergency visit."""
    return build_outpatient_visits(open_extract(spark, source)["encounters"])


def inpatient_visits(spark: SparkSession, source: str) -> DataFrame:
    """Merge admission rows and their doctor history into one visit per stay."""
    return build_inpatient_visits(open_extract(spark, source)["encounters"])


def observation_period_from_visits(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append an observation period, extending to the last discharge, for each person without one."""
    extract = open_extract(spark, source)
    warehouse = Warehouse(spark, target)
    with temporary_tables(spark):
        links = CdmBuilder.with_ids(extract, warehouse, [PERSON_IDS]).links
        periods = build_periods_to_last_discharge(
            extract["encounters"], extract["patients"], links
        )
        append_unmatched(
            warehouse, OBSERVATION_PERIOD, periods, PERIOD_ORDER, PERIOD_ORDER
        )
    return warehouse.read(OBSERVATION_PERIOD.name)


def condition_occurrence_two_maps(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the condition table using the in-place load's rules, including its fallback map."""
    extract = open_extract(spark, source)
    warehouse = Warehouse(spark, target)
    builder = CdmBuilder.with_ids(extract, warehouse, [PERSON_IDS, VISIT_IDS])
    conditions_df = conditions_by_two_maps(
        extract["diagnoses"], extract["encounters"], builder.maps, builder.links
    )
    with writing(
        warehouse, ["condition_occurrence"], IN_PLACE_RULES, anew=True
    ) as overwrite_target:
        stored_df = append_conditions(overwrite_target, conditions_df, CONDITION_ORDER)
    return stored_df.select(
        *"""condition_occurrence_id person_id condition_start_date code visit_occurrence_id
        condition_end_date condition_concept_id condition_source_concept_id
        condition_status_concept_id condition_type_concept_id condition_source_value""".split()
    )


def lab_measurements(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot wide device runs into one row per value, with the concept for the measured eye."""
    extract = open_extract(spark, source)
    readings = get_first_readings(extract["lab_results"])
    return enrich_readings(
        readings, extract["lab_devices"], CodeMaps.of(extract)
    ).select(
        "pt",
        col("reg_date").alias("measurement_date"),
        *"lab_id item_no lr seq eye".split(),
        col("concept_id").alias("measurement_concept_id"),
        col("value").alias("value_source_value"),
        "value_as_number",
        col("source_value").alias("measurement_source_value"),
    )


def lab_measurements_all_visits(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Join each device reading to all of its patient's same-day visits, like the in-place load."""
    extract = open_extract(spark, source)
    builder = CdmBuilder.with_ids(
        extract, Warehouse(spark, target), [PERSON_IDS, VISIT_IDS]
    )
    return join_readings_to_all_visits(
        extract["lab_results"], extract["lab_devices"], builder.maps, builder.links
    ).select(
        *"""person_id visit_occurrence_id measurement_date lab_id item_no eye
        measurement_concept_id value_as_number value_source_value""".split()
    )
