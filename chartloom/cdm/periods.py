"""Build observation periods: the date range in which the hospital would record a person's events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from chartloom.cdm.links import ForeignKeyResolver
from chartloom.cdm.person import persons
from chartloom.cdm.visits import build_inpatient_visits, build_registrations
from chartloom.model import concepts
from chartloom.sources.extract import CARE_SETTINGS, is_from_sources
from chartloom.sources.records import has, parse_encounters

PERIOD_ORDER = ("person_id",)


def _aggregate_periods(visits: DataFrame, end_date_column: str) -> DataFrame:
    return visits.groupBy("pt").agg(
        F.min("visit_date").alias("observation_period_start_date"),
        F.max(end_date_column).alias("observation_period_end_date"),
        lit(concepts.EHR_RECORD).alias("period_type_concept_id"),
    )


def build_periods_from_visit_dates(
    encounters: DataFrame, links: ForeignKeyResolver
) -> DataFrame:
    """Build one period per patient, from the earliest to the latest visit start date."""
    visits = parse_encounters(encounters.filter(is_from_sources(*CARE_SETTINGS)))
    periods = _aggregate_periods(visits, "visit_date").filter(
        has("observation_period_start_date")
    )
    return links.to_person(periods)


def build_periods_to_last_discharge(
    encounters: DataFrame, patients: DataFrame, links: ForeignKeyResolver
) -> DataFrame:
    """Build one period per patient, from the earliest visit start to the latest visit end.

    Only patients in the person table are included.
    """
    stays = build_inpatient_visits(encounters).select(
        "pt", "visit_date", "visit_end_date"
    )
    visits = stays.union(
        build_registrations(encounters).select("pt", "visit_date", "visit_date")
    )
    person_ids = persons(patients, links).select("pt", "person_id")
    return _aggregate_periods(visits, "visit_end_date").join(person_ids, "pt")
