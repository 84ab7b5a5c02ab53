"""Test ingestion of source files, pipe-delimited text and hospital source tables."""

from datetime import date, datetime

import pytest

from chartloom.model.tables import NOTE
from chartloom.sources import pipe_text
from chartloom.sources.delivery import SourceFileSet, read_text_folder
from chartloom.sources.extract import Extract
from chartloom.sources.hospital_tables import extract_from_layout
from chartloom.sources.jobs import charge_lines_intake, delimited_file_staging
from chartloom.sources.staging import COLUMN_PROFILE_TABLE, MALFORMED_LINES_TABLE
from tests.support import make_reference_file_rows, collect_row_counts


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    folder = tmp_path / "release 1+2"
    (folder / "sub dir").mkdir(parents=True)
    lines = [
        "n\tname\r",
        *(f"{number}\t눈\r{number}\r" for number in range(2, 2_000)),
        "",
        "last",
    ]
    (folder / "sub dir" / "a+b%20.tsv").write_bytes(
        "\n".join(lines).encode("utf-8-sig")
    )
    (folder / "b.csv").write_text("x\n1\n")

    expected = make_reference_file_rows(
        "sub dir/a+b%20.tsv", *lines
    ) + make_reference_file_rows("b.csv", "x", "1")
    actual = collect_row_counts(read_text_folder(spark, str(folder)))
    assert actual == {tuple(row.values()): 1 for row in expected}


def test_unpacking_preserves_lines(spark, source_of):
    lines = make_reference_file_rows(
        "a/b.csv", "\N{BYTE ORDER MARK}h\r", "", "\\n\t\\", "x\ny", step=1_000
    )
    packed_df = Extract.at(spark, source_of(reference_files=lines))["reference_files"]
    assert collect_row_counts(
        SourceFileSet(packed_df).unpacked().lines, *packed_df.columns
    ) == collect_row_counts(packed_df)


def test_staging_stores_raw_rows_and_quarantines_malformed_lines(
    spark, source_of, warehouse
):
    lines = make_reference_file_rows(
        "x.csv", 'id, ,ID,"id_2"', ' 1,"a, ""b""",,z', "2,3", '4,"open,5,6', ""
    )
    source = source_of(reference_files=lines)
    delimited_file_staging(spark, source, warehouse.root)
    profile_df = delimited_file_staging(spark, source, warehouse.root)

    column_names = [
        row.column_name for row in profile_df.orderBy("column_no").collect()
    ]
    assert column_names == ["id", "COL_2", "ID_2", "id_2"]
    assert collect_row_counts(
        warehouse.read(COLUMN_PROFILE_TABLE)
    ) == collect_row_counts(profile_df)
    (staging_table,) = set(warehouse.tables()) - {
        MALFORMED_LINES_TABLE,
        COLUMN_PROFILE_TABLE,
    }
    assert collect_row_counts(warehouse.read(staging_table)) == {
        (" 1", 'a, "b"', None, "z"): 1
    }
    assert collect_row_counts(warehouse.read(MALFORMED_LINES_TABLE), "line_no") == {
        (3,): 1,
        (4,): 1,
    }


def test_intake_casts_accepted_lines_and_keeps_rejected_lines_raw(
    spark, source_of, warehouse
):
    lines = [
        {"src": "IP", "serial_no": "?"},
        {"pt": " A", "svc_date": "0", "order_no": "2.0"},
    ]
    charge_lines_intake(spark, source_of(charge_lines=lines), warehouse.root)
    accepted = collect_row_counts(
        warehouse.read("accepted_lines"), "svc_date", "serial_no"
    )
    assert accepted == {(date(2023, 1, 5), 0): 1}
    rejected = collect_row_counts(
        warehouse.read("rejected_lines"), "pt", "order_no", "reject_reason"
    )
    assert rejected == {(" A", "2.0", "svc_date"): 1}


def test_pipe_text_round_trips_all_types(spark, warehouse):
    df = spark.createDataFrame(
        [
            (
                2**40,
                -1e-7,
                date.min,
                datetime(2023, 1, 5, 9, 30, 0, 7),
                " a|b\\|\r\n\\n\\",
                1,
            ),
            (None, None, None, None, "|\\" * 40_000, None),
            (1, 0.1 + 0.2, date.max, None, "\N{LINE SEPARATOR}end", -1),
        ],
        "id bigint, x double, day date, moment timestamp_ntz, text string, n int",
    )
    loaded_df = pipe_text.from_lines(
        pipe_text.export(df, "t", warehouse), dict(df.dtypes)
    )
    assert collect_row_counts(loaded_df, *df.columns) == collect_row_counts(df)


# Synthetic lines that are intentionally malformed.
@pytest.mark.parametrize("line", ["1", "1|a|b", "one|a", "1|a\\", "1|\\x", "1|a|end"])
def test_malformed_line_fails_load(spark, line):
    lines_df = spark.createDataFrame([("1|fine",), (line,)], "line_text string")
    with pytest.raises(Exception, match="Cannot load the line"):
        pipe_text.from_lines(lines_df, {"id": "bigint", "text": "string"}).collect()


def test_export_and_load_appends_selected_columns_and_skips_empty_export(
    spark, warehouse
):
    notes_df = spark.createDataFrame(
        [(1, 5, "a|b")], "note_id int, person_id int, note_text string"
    )
    pipe_text.export_and_load(
        notes_df.limit(0), NOTE, ["note_id", "note_text"], warehouse
    )
    assert NOTE.name not in warehouse.tables()
    pipe_text.export_and_load(notes_df, NOTE, ["note_id", "note_text"], warehouse)
    stored_df = warehouse.read(NOTE.name)
    assert stored_df.columns == NOTE.columns
    assert collect_row_counts(stored_df, *notes_df.columns) == {(1, None, "a|b"): 1}


def test_source_layout_unions_outpatient_and_inpatient_tables(spark, tmp_path):
    # Synthetic notes.
    (tmp_path / "clinic.csv").write_text(
        "No.,내용,SVC_DATE\n007,red eye,20230105\n", "utf-8"
    )
    (tmp_path / "ward.csv").write_text(
        "pt,body,entered_at\n8,calm,2023-01-06 10:00\n", "utf-8"
    )
    source_configs = [
        {"src": "OP", "options": {"path": f"{tmp_path}/clinic.csv"}},
        {"src": "IP", "options": {"path": f"{tmp_path}/ward.csv"}},
    ]
    source_configs[0] |= {
        "columns": {"pt": "No.", "body": "내용"},
        "absent": ["entered_at"],
    }
    layout = {
        "format": "csv",
        "options": {"header": "true"},
        "tables": {"clinical_notes": source_configs},
    }
    assert extract_from_layout(spark, layout).lacking(["clinical_notes"]) == [
        "clinical_notes.svc_date"
    ]
    source_configs[1]["absent"] = ["svc_date"]
    extract = extract_from_layout(spark, layout)
    assert set(collect_row_counts(extract["clinical_notes"])) == {
        ("007", "OP", "20230105", "red eye", datetime(1970, 1, 1)),
        ("8", "IP", None, "calm", datetime(2023, 1, 6, 10)),
    }
    with pytest.raises(LookupError, match="patients"):
        extract["patients"]
