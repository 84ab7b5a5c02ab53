"""Test load guarantees: idempotency, restartability and stable IDs."""

import pytest

from chartloom.cdm import sql
from chartloom.cdm.ids import ID_MAPS
from chartloom.cdm.person import upsert_persons
from chartloom.model.tables import CDM_TABLES
from chartloom.runtime.steps import run_for_each
from chartloom.sources.extract import Extract
from chartloom.sources.warehouse import Warehouse
from tests.support import collect_row_counts

ID_MAP_NAMES = [id_map.name for id_map in ID_MAPS]
ALL_TABLES = [*CDM_TABLES, *ID_MAP_NAMES]


def snapshot_tables(warehouse: Warehouse, table_names=ALL_TABLES) -> dict:
    return run_for_each(
        warehouse.spark,
        table_names,
        lambda name: collect_row_counts(warehouse.read(name)),
    )


def test_upsert_overwrites_with_nulls_but_preserves_birth_year(
    spark, source_of, warehouse
):
    def upsert_and_collect(*patients: dict) -> set:
        upsert_persons(
            warehouse, Extract.at(spark, source_of(patients=patients))["patients"]
        )
        return set(
            collect_row_counts(
                warehouse.read("person"), "person_id", "year_of_birth", "day_of_birth"
            )
        )

    assert upsert_and_collect(
        {"pt": "B", "birth": "19700203"}, {"pt": "C", "birth": ""}
    ) == {(1, 1970, 3)}
    corrections = ({"pt": "B", "birth": "?"}, {"pt": "C", "birth": "1980"}, {"pt": "A"})
    assert upsert_and_collect(*corrections) == {
        (1, 1970, None),
        (2, 1980, None),
        (3, 1970, 1),
    }
    assert upsert_and_collect(*corrections) == {
        (1, 1970, None),
        (2, 1980, None),
        (3, 1970, 1),
    }
