"""Resolve source patient, visit and doctor keys to CDM foreign keys."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    get,
    struct,
    unix_date,
    when,
)

from chartloom.operators.frames import repartition_by_key
from chartloom.operators.hot_keys import (
    is_small,
    salted_lookup_join,
    salted_lookup_join_many,
    estimate_num_partitions,
)
from chartloom.operators.joins import lookup_join
from chartloom.sources.extract import INPATIENT, OUTPATIENT

# The src value in the ID map key for device readings; charged tests use OP and IP.
DEVICE_READING_SRC = "LAB"

# Visit types that can occur on one date, in priority order for matching device readings.
_VISIT_TYPES = _STAY, _OUTPATIENT_DAY, _OTHER = range(3)


def _kind() -> Column:
    src = col("src")
    return when(src == INPATIENT, _STAY).when(src == OUTPATIENT, _OUTPATIENT_DAY)


def _encode_visit_key(date_col: str, visit_type: Column | int) -> Column:
    return unix_date(date_col) * len(_VISIT_TYPES) + visit_type


def group_visits_by_patient(visits: DataFrame) -> DataFrame:
    """Aggregate the visit map into one row per patient, with arrays of visit keys and IDs.

    Array length is bounded because a patient has only a few visit keys per date.
    """
    visit_key = _encode_visit_key("visit_date", _kind().otherwise(_OTHER)).alias("slot")
    encoded_df = visits.select("pt", visit_key, col("visit_occurrence_id").alias("id"))
    return (
        repartition_by_key(encoded_df, estimate_num_partitions(visits), "pt")
        .groupBy("pt")
        .agg(collect_list(struct("slot", "id")).alias("visits"))
        .select(
            "pt",
            col("visits.slot").alias("_slots"),
            col("visits.id").alias("_visit_ids"),
        )
    )


def _lookup_visit_id(date_col: str) -> Column:
    """Look up a row's visit ID in its patient's arrays from ``group_visits_by_patient``."""

    def lookup_by_type(visit_type: Column | int) -> Column:
        return get(
            "_visit_ids",
            array_position("_slots", _encode_visit_key(date_col, visit_type)).cast(
                "int"
            )
            - 1,
        )

    reading_visit_id = coalesce(*map(lookup_by_type, _VISIT_TYPES))
    return when(col("src") == DEVICE_READING_SRC, reading_visit_id).otherwise(
        lookup_by_type(_kind())
    )


@dataclass(frozen=True)
class ForeignKeyResolver:
    """Adds foreign keys from the shared ID maps. Visit and provider IDs are skipped without a map.

    The person and visit maps grow with the data. When rows may be skewed toward one patient or
    visit, pass ``keys_like`` as the DataFrame to scan for hot keys; see ``salted_lookup_join``.
    If ``visit_lists`` holds the output of ``group_visits_by_patient``, person and visit IDs are
    resolved in a single shuffle.
    """

    persons: DataFrame
    visits: DataFrame | None = None
    providers: DataFrame | None = None
    row_id: str | None = None
    visit_lists: DataFrame | None = None

    def for_numbered(self, df: DataFrame, id_column: str) -> ForeignKeyResolver:
        """Return a resolver that avoids joining rows of ``df`` that are later filtered out by ID."""
        return (
            replace(self, row_id=id_column)
            if (id_column, "bigint") in df.dtypes
            else self
        )

    def to_person(
        self,
        df: DataFrame,
        keys_like: DataFrame | None = None,
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Add ``person_id``, dropping rows whose patient is not in the patient master."""
        return self._lookup(
            df, self.persons, ["pt"], "inner", keys_like, num_partitions
        )

    def to_visit(
        self, df: DataFrame, date_col: str, keys_like: DataFrame | None = None
    ) -> DataFrame:
        """Add the ID of the patient's visit that started on ``date_col`` with the same ``src``."""
        if self.visits is None:
            return df
        visits = self.visits.withColumnRenamed("visit_date", date_col)
        return self._lookup(df, visits, ["pt", date_col, "src"], "left", keys_like)

    def to_visit_and_person(
        self, df: DataFrame, date_col: str, keys_like: DataFrame | None = None
    ) -> DataFrame:
        """Add both the visit and person IDs, combining ``to_visit`` and ``to_person``."""
        if self.visit_lists is None:
            return self.to_person(self.to_visit(df, date_col, keys_like), keys_like)
        is_small_input = keys_like is not None and is_small(keys_like)
        joined_df = salted_lookup_join_many(
            df,
            [(self.persons, "inner"), (self.visit_lists, "left")],
            ["pt"],
            keys_like=keys_like,
            row_id=self.row_id,
            tasks=(
                None
                if is_small_input
                else estimate_num_partitions(self.persons, self.visit_lists)
            ),
        )
        resolved_df = joined_df.withColumn(
            "visit_occurrence_id", _lookup_visit_id(date_col)
        )
        return resolved_df.drop("_slots", "_visit_ids")

    def to_provider(self, df: DataFrame) -> DataFrame:
        if self.providers is None:
            return df
        return lookup_join(
            df, self.providers.withColumnRenamed("user_id", "doctor"), ["doctor"]
        )

    def to_all(
        self, df: DataFrame, date_col: str, keys_like: DataFrame | None = None
    ) -> DataFrame:
        return self.to_provider(self.to_visit_and_person(df, date_col, keys_like))

    def _lookup(
        self,
        df: DataFrame,
        id_map_df: DataFrame,
        on: list[str],
        how: str,
        keys_like: DataFrame | None,
        num_partitions: int | None = None,
    ) -> DataFrame:
        if num_partitions is None and keys_like is not None and not is_small(keys_like):
            num_partitions = estimate_num_partitions(id_map_df)
        return salted_lookup_join(
            df,
            id_map_df,
            on,
            how,
            keys_like=keys_like,
            row_id=self.row_id,
            tasks=num_partitions,
        )
