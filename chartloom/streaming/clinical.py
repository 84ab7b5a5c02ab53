"""Streams that incrementally update persons, visits and clinical events."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when

from chartloom.cdm.ids import PERSON_IDS, VISIT_IDS
from chartloom.cdm.person import demographic_columns, get_patient_entries
from chartloom.cdm.visits import (
    REGISTRATION_AGGREGATIONS,
    VISIT_DAY_KEY,
    build_registrations,
)
from chartloom.mapping.code_maps import CONCEPT_ID_COLUMNS
from chartloom.mapping.routing import DomainRouter
from chartloom.sources.extract import OUTPATIENT
from chartloom.sources.records import LINE_KEY, has, rejected_lines, typed_lines
from chartloom.sources.warehouse import Transaction
from chartloom.streaming.feed import Feed, MergedTable, DeduplicationStore

_PERSON_COLUMNS = (
    "gender_concept_id",
    "gender_source_value",
    "year_of_birth",
    "month_of_birth",
    "day_of_birth",
    "birth_datetime",
)


class PersonFeed(Feed):
    """Upserts persons from patient registrations and corrections.

    Attributes come from the latest record, and birth year from the latest record that has one. Both
    records are stored with the person, so late-arriving data cannot overwrite newer values.
    """

    name = "persons"
    inputs = ("patients",)
    table = MergedTable(
        "live_persons",
        ("person_source_value", "person_id"),
        {
            **dict.fromkeys(_PERSON_COLUMNS, lambda column: max_by(column, "entry")),
            "year_of_birth": lambda column: max_by(column, "entry_with_year"),
            "entry": F.max,
            "entry_with_year": F.max,
        },
    )

    def prepare(self, patients: DataFrame) -> DataFrame:
        demographics_df = get_patient_entries(patients).withColumns(
            demographic_columns(col("entry"))
        )
        return demographics_df.withColumn(
            "entry_with_year", when(has("year_of_birth"), col("entry"))
        )

    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        latest_df = self.table.fold(batch_df, ["pt", "person_source_value"])
        self.table.merge(
            self.warehouse, txn, PERSON_IDS.assign(self.warehouse, latest_df)
        )

    def current(self) -> DataFrame:
        persons_df = self.table.read(self.warehouse).filter(has("year_of_birth"))
        return persons_df.select(*self.table.key, *_PERSON_COLUMNS)


class OutpatientVisitFeed(Feed):
    """Upserts outpatient visits. A late registration updates its visit without changing the ID."""

    name = "outpatient_visits"
    inputs = ("encounters",)
    table = MergedTable(
        "live_outpatient_visits",
        (*VISIT_DAY_KEY, "visit_occurrence_id"),
        REGISTRATION_AGGREGATIONS,
    )

    def prepare(self, encounters: DataFrame) -> DataFrame:
        return build_registrations(encounters)

    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        visits_df = self.table.fold(batch_df, VISIT_DAY_KEY).withColumn(
            "src", lit(OUTPATIENT)
        )
        self.table.merge(
            self.warehouse, txn, VISIT_IDS.assign(self.warehouse, visits_df)
        )

    def current(self) -> DataFrame:
        return self.table.read(self.warehouse)


class LineEventFeed(Feed):
    """Routes charge lines to their domains, dropping duplicate events however late they arrive."""

    name = "line_events"
    inputs = ("charge_lines",)
    events = DeduplicationStore(
        "live_line_events",
        ("domain", *LINE_KEY, "code", *CONCEPT_ID_COLUMNS),
        "svc_date",
    )
    set_aside = "live_rejected_lines"
    appends_to = (events.name, set_aside)

    def prepare(self, charge_lines: DataFrame) -> DataFrame:
        return charge_lines

    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        lines_df = typed_lines(batch_df)
        routed_df = self.router.with_concepts(self.router.route(lines_df))
        self.events.admit(self.warehouse, txn, routed_df.select(*self.events.key))
        txn.append(self.set_aside, rejected_lines(lines_df))

    def current(self) -> DataFrame:
        return self.warehouse.read(self.events.name)

    @cached_property
    def router(self) -> DomainRouter:
        return DomainRouter.of(self.masters)
