"""Build the person table from the patient master."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, substring, trim, when

from chartloom.cdm.ids import PERSON_IDS
from chartloom.cdm.links import ForeignKeyResolver
from chartloom.functions.parsing import (
    ColumnOrName,
    as_code,
    as_compact_date,
    as_integer,
    as_text,
    null_if_zero,
)
from chartloom.model import concepts
from chartloom.model.tables import PERSON
from chartloom.operators.frames import create_empty_df
from chartloom.runtime.scratch import materialize
from chartloom.sources.extract import entry_order_struct
from chartloom.sources.records import has
from chartloom.sources.warehouse import Warehouse

# Sex values used in the patient master, in upper case.
MALE_SPELLINGS = ("M", "MALE", "남", "남자", "1")
FEMALE_SPELLINGS = ("F", "FEMALE", "여", "여자", "2")


def _parse_birth_date_part(birth_date: ColumnOrName, start: int, length: int) -> Column:
    return null_if_zero(as_integer(substring(trim(birth_date), start, length)))


def parse_birth_year(birth_date: ColumnOrName) -> Column:
    return _parse_birth_date_part(birth_date, 1, 4)


def demographic_columns(entry: Column) -> dict[str, Column]:
    """Derive person columns from a raw patient row. Partial birth dates keep their known parts."""
    sex = as_code(entry["sex"])
    birth_date = entry["birth"]
    return {
        "gender_concept_id": when(sex.isin(*MALE_SPELLINGS), concepts.MALE)
        .when(sex.isin(*FEMALE_SPELLINGS), concepts.FEMALE)
        .otherwise(concepts.UNKNOWN_GENDER),
        "gender_source_value": as_text(entry["sex"]),
        "year_of_birth": parse_birth_year(birth_date),
        "month_of_birth": _parse_birth_date_part(birth_date, 5, 2),
        "day_of_birth": _parse_birth_date_part(birth_date, 7, 2),
        "birth_datetime": as_compact_date(birth_date).cast("timestamp_ntz"),
        "race_concept_id": lit(concepts.NO_MATCH),
        "ethnicity_concept_id": lit(concepts.NO_MATCH),
        "person_source_value": col("pt"),
    }


def get_patient_entries(patients: DataFrame) -> DataFrame:
    """Return patient master rows that have a patient id, as ``pt`` and a raw ``entry`` struct."""
    entries = patients.select(
        as_text("pt").alias("pt"), entry_order_struct("patients").alias("entry")
    )
    return entries.filter(has("pt"))


def get_latest_patients(patients: DataFrame) -> DataFrame:
    """Return the latest record for each patient, since corrections arrive as new rows."""
    latest_entries = (
        get_patient_entries(patients).groupBy("pt").agg(F.max("entry").alias("entry"))
    )
    return latest_entries.withColumns(demographic_columns(col("entry"))).drop("entry")


def persons(patients: DataFrame, links: ForeignKeyResolver) -> DataFrame:
    """Build person rows for patients with a birth year, which the CDM requires.

    Ids assigned to the excluded patients remain unused.
    """
    return links.to_person(get_latest_patients(patients).filter(has("year_of_birth")))


def merge_persons(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` persons into ``stored`` and add a ``merge_action`` column.

    An update overwrites every column, even with nulls, except that a null birth year falls back
    to the stored value.
    """
    old, new = col("old"), col("new")
    join_sides = [
        PERSON.conform(df).select("person_id", struct("*").alias(alias))
        for alias, df in (("old", stored), ("new", incoming))
    ]
    birth_year = coalesce(new["year_of_birth"], old["year_of_birth"])
    action = (
        when(new.isNull(), "kept").when(old.isNull(), "inserted").otherwise("updated")
    )
    return (
        join_sides[0]
        .join(join_sides[1], "person_id", "full")
        .filter(birth_year.isNotNull())
        .select(
            coalesce(new, old).withField("year_of_birth", birth_year).alias("person"),
            action.alias("merge_action"),
        )
        .select("person.*", "merge_action")
    )


def upsert_persons(warehouse: Warehouse, patients: DataFrame) -> DataFrame:
    """Upsert a batch of patient rows into the stored person table; see ``merge_persons``."""
    incoming = PERSON_IDS.assign(warehouse, get_latest_patients(patients))
    merged = materialize(merge_persons(read_stored_persons(warehouse), incoming))
    warehouse.replace(PERSON.name, PERSON.conform(merged))
    return merged


def read_stored_persons(warehouse: Warehouse) -> DataFrame:
    stored = warehouse.find(PERSON.name)
    return create_empty_df(warehouse.spark, PERSON.schema) if stored is None else stored
