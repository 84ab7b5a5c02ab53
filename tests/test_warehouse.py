"""Warehouse writes are atomic and never delete existing data files."""

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, raise_error, when

from chartloom.sources.formats import CSV, TSV
from chartloom.sources.warehouse import Warehouse
from tests.support import collect_row_counts


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_table_can_be_overwritten_with_rows_read_from_itself(spark, warehouse):
    warehouse.append("t", spark.range(2))
    warehouse.append("t", spark.range(5, 6))
    snapshot_df = warehouse.read("t")
    old_dirs = warehouse.folders("t")
    warehouse.replace("t", snapshot_df.select((col("id") + 10).alias("id")))
    assert ids(Warehouse(spark, warehouse.root).read("t")) == [10, 11, 15]
    assert ids(snapshot_df) == [0, 1, 5]
    assert warehouse.superseded() == sorted(old_dirs)


def test_compaction_preserves_rows(spark, warehouse):
    for start in range(3):
        warehouse.append("t", spark.range(start, 3))
        warehouse.compact("t", max_folders=2)
    assert len(warehouse.folders("t")) == 1
    assert ids(warehouse.read("t")) == [0, 1, 1, 2, 2, 2]


def test_partitions_are_read_and_compacted_independently(spark, warehouse):
    for start, end in ((8, 12), (12, 14), (0, 0)):
        with warehouse.transaction() as txn:
            txn.append_in_parts("t", spark.range(start, end), expr("id div 10"))
    (unchanged_dir,), fragmented_dirs = (
        [path for path in warehouse.folders("t") if path[-1] == partition]
        for partition in "01"
    )
    warehouse.compact("t")

    assert unchanged_dir in warehouse.folders("t") and len(warehouse.folders("t")) == 2
    assert ids(warehouse.read("t")) == list(range(8, 14))
    assert (
        ids(warehouse.read("t", ["0"])) == [8, 9]
        and ids(warehouse.read("t", ["7"])) == []
    )
    (empty_batch_dir,) = set(warehouse.superseded()) ^ {
        fragmented_dirs[0],
        str(Path(fragmented_dirs[1]).parent),
    }
    assert not list(Path(empty_batch_dir).rglob("*.parquet"))


def test_failed_transaction_leaves_tables_unchanged(spark, warehouse):
    warehouse.replace("kept", spark.range(1))
    failing_df = spark.range(9).select(
        when(col("id") == 8, raise_error("no")).otherwise(1)
    )
    with pytest.raises(Exception, match="no"), warehouse.transaction() as txn:
        txn.empty("kept")
        txn.replace("whole", spark.range(3))
        txn.replace("half", failing_df.toDF("id"))
    assert warehouse.tables() == ["kept"]
    assert ids(warehouse.read("kept")) == [0]


def test_existing_reader_sees_later_commits(spark, warehouse):
    reader = Warehouse(spark, warehouse.root)
    assert reader.find("t") is None and reader.highest("t", "id") == 0
    warehouse.append("t", spark.range(4))
    assert reader.highest("t", "id") == 3
    with warehouse.transaction() as txn:
        txn.empty("t")
    assert reader.find("t") is None and ids(reader.read("t")) == []


def test_schema_mismatch_and_unknown_table_raise_errors(spark, warehouse):
    warehouse.append("t", spark.range(1))
    with pytest.raises(ValueError, match="columns"):
        warehouse.append("t", spark.range(1).select(col("id").cast("string")))
    with pytest.raises(LookupError):
        warehouse.read("unknown")


@pytest.mark.parametrize(("sheet", "separator"), [(TSV, "\t"), (CSV, ",")])
def test_delimited_formats_round_trip_strings_with_spark_and_csv_reader(
    spark, warehouse, sheet, separator
):
    values = [
        "a\tb,c",
        'say "hi"',
        '"',
        "a\r\nb",
        "\r",
        "\n",
        " 눈 😀 ",
        "\\",
        '\\"',
        "#x",
        "",
        None,
    ]
    df = spark.createDataFrame(
        [(value, 1, value) for value in values], "a string, n int, z string"
    )
    assert collect_row_counts(
        warehouse.replace("sheet", df.coalesce(1), sheet)
    ) == collect_row_counts(df)

    (part_file,) = Path(*warehouse.folders("sheet")).glob("part-*")
    with part_file.open(encoding="utf-8", newline="") as f:
        parsed_values = [row["a"] for row in csv.DictReader(f, delimiter=separator)]
    assert parsed_values == [value or "" for value in values]
