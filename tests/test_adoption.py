"""Tests that legacy ID maps are imported atomically. All entries are synthetic."""

from datetime import date

import pytest

from chartloom.cdm.ids import MEASUREMENT_IDS, PERSON_IDS, VISIT_IDS
from chartloom.plans.adoption import IdMapValidationError, import_id_maps
from chartloom.sources.extract import MissingInputError
from chartloom.sources.warehouse import Warehouse
from tests.support import collect_row_counts


def create_entries_df(spark, columns: str, values: str):
    return spark.sql(f"SELECT * FROM VALUES {values} AS entries({columns})")


def test_one_invalid_map_aborts_import_and_reports_all_errors(spark, warehouse):
    conflicting = "('A', '1'), (' A', '2'), ('B', '3'), ('C', '3'), ('D', '4')"
    malformed = "(' ', '5'), ('E', '0'), ('F', '6.0'), ('G', NULL), ('G', NULL)"
    legacy_maps = {
        VISIT_IDS: create_entries_df(
            spark,
            "pt, visit_date, src, visit_occurrence_id",
            "('A', '20230105', 'OP', 1)",
        ),
        PERSON_IDS: create_entries_df(
            spark, "pt, person_id", f"{conflicting}, {malformed}"
        ),
    }
    with pytest.raises(IdMapValidationError) as exc_info:
        import_id_maps(warehouse, legacy_maps)
    assert set(
        collect_row_counts(exc_info.value.faults, "fault", "entry", "count")
    ) == {
        ("key_with_several_ids", '{"pt":"A"}', 2),
        ("id_with_several_keys", '{"person_id":3}', 2),
        ("unreadable", '{"pt":" ","person_id":"5"}', 1),
        ("unreadable", '{"pt":"E","person_id":"0"}', 1),
        ("unreadable", '{"pt":"F","person_id":"6.0"}', 1),
        ("unreadable", '{"pt":"G"}', 2),
    }
    assert not Warehouse(spark, warehouse.root).tables()


def test_legacy_schema_import_fills_defaults_and_normalizes_blanks(spark, warehouse):
    columns = (
        "event_date, src, order_no, item_no, pt, lab_id, lr, serial_no, measurement_id"
    )
    legacy_df = create_entries_df(
        spark, columns, "(DATE '2023-01-05', 'OP', 2, NULL, 'A', '', NULL, 1, 9)"
    )
    assert import_id_maps(warehouse, {MEASUREMENT_IDS: legacy_df}) == {
        MEASUREMENT_IDS.name: 1
    }
    expected_row = (date(2023, 1, 5), "OP", 2, "", "A", None, "", "", 1, 1, 9)
    assert collect_row_counts(warehouse.read(MEASUREMENT_IDS.name)) == {expected_row: 1}
    with pytest.raises(MissingInputError, match="measurement_id_map.lab_id"):
        import_id_maps(warehouse, {MEASUREMENT_IDS: legacy_df.drop("lab_id")})


def test_importing_lower_id_does_not_decrease_next_id(spark, warehouse):
    for entry in ("('A', 9)", "('B', 2)"):
        import_id_maps(
            warehouse, {PERSON_IDS: create_entries_df(spark, "pt, person_id", entry)}
        )
    extended_df = PERSON_IDS.extend(
        warehouse, create_entries_df(spark, "pt", "('B'), ('C')")
    )
    assert dict(extended_df.collect()) == {"A": 9, "B": 2, "C": 10}
