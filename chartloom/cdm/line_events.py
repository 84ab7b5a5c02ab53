"""Build the drug, procedure, device and observation tables and charged tests from charge lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_from_unix_date,
    lit,
    replace,
    substring,
    unix_date,
    when,
)

from chartloom.billing.stays import with_stay_dates
from chartloom.cdm.links import ForeignKeyResolver
from chartloom.functions.parsing import as_integer, as_number, as_text, text_or_empty
from chartloom.model import concepts
from chartloom.model.layout import SOURCE_VALUE_LENGTH
from chartloom.model.tables import EventTable
from chartloom.operators.frames import union_all
from chartloom.sources.extract import INPATIENT


def with_line_details(events: DataFrame) -> DataFrame:
    """Replace each event's raw ``entry`` struct with the columns that its domain's table needs."""
    is_drug = col("domain") == concepts.DRUG
    is_device = col("domain") == concepts.DEVICE
    return events.withColumns(
        {
            "doctor": as_text("entry.doctor"),
            "source_value": as_text("entry.claim_code", SOURCE_VALUE_LENGTH),
            "days_supply": when(is_drug, as_integer("entry.days_supply")),
            "quantity": when(
                is_drug, as_number("entry.dose") * as_number("entry.freq")
            ),
            "device_label": when(is_device, _device_label()),
        }
    ).drop("entry", "code", "line_count")


def _device_label() -> Column:
    """Concatenate the code and item name, since only the name identifies the implanted lens model."""
    label = concat_ws(
        " - ", text_or_empty("entry.claim_code"), text_or_empty("entry.item_name")
    )
    return substring(replace(label, lit("|"), lit("/")), 1, SOURCE_VALUE_LENGTH)


def _supply_end_date() -> Column:
    """Return the last supply date, counting the start as day one, or null if it is out of range."""
    end_epoch_day = (
        unix_date("svc_date") + coalesce("days_supply", lit(1)).cast("bigint") - 1
    )
    min_day, max_day = (
        (limit - date(1970, 1, 1)).days for limit in (date.min, date.max)
    )
    return when(
        end_epoch_day.between(min_day, max_day),
        date_from_unix_date(end_epoch_day.try_cast("int")),
    )


def common_event_columns(table: EventTable, date_col: str) -> dict[str, Column]:
    """Return the columns common to all event tables, keyed by their names in ``table``."""
    return {
        table.date_column: col(date_col),
        table.column("concept_id"): col("concept_id"),
        table.column("source_concept_id"): col("source_concept_id"),
        table.column("type_concept_id"): lit(concepts.EHR_RECORD),
        table.column("source_value"): col("source_value"),
    }


def build_line_event_rows(
    table: EventTable,
    events: DataFrame,
    links: ForeignKeyResolver,
    stays_in: DataFrame | None = None,
) -> DataFrame:
    """Build the rows of ``table`` from its domain's events.

    By default an event only matches a visit that started on the same date, so events after a
    stay's admission date have no visit. If the encounters are passed as ``stays_in``, each
    inpatient event is linked to the stay it is billed to.
    """
    links = links.for_numbered(events, table.layout.id_column)
    columns = common_event_columns(table, "svc_date")
    if table.domain == concepts.DRUG:
        columns["drug_exposure_end_date"] = _supply_end_date()
    if table.domain == concepts.DEVICE:
        columns["device_source_value"] = col("device_label")
    if stays_in is None:
        return links.to_all(events, "svc_date", keys_like=events).withColumns(columns)
    outpatient_df = events.filter(col("src") != INPATIENT)
    inpatient_df = with_stay_dates(
        events.filter(col("src") == INPATIENT), stays_in, links.visits
    )
    linked_df = union_all(
        [links.to_visit(outpatient_df, "svc_date", outpatient_df), inpatient_df]
    )
    return links.to_provider(links.to_person(linked_df, keys_like=events)).withColumns(
        columns
    )
