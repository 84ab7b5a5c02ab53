"""Tests that a stored ID map is joined once without being shuffled, however it was written."""

import re

import pytest
from pyspark.sql import DataFrame
from chartloom.operators import id_map
from chartloom.operators.id_map import IdMap
from chartloom.runtime.scratch import materialize
from chartloom.sources.warehouse import Warehouse
from tests.support import get_executed_plan, collect_row_counts

pytestmark = pytest.mark.usefixtures("as_if_large")

SAMPLE_ID_MAP = IdMap("thing_ids", "thing_id", ("name", "part"))


def keys(spark, start: int, end: int) -> DataFrame:
    return spark.range(start, end).selectExpr("string(null) AS name", "int(id) AS part")


def collect_ids_by_part(entries_df: DataFrame) -> dict:
    return dict(entries_df.select("part", "thing_id").collect())


@pytest.fixture
def join_plans(monkeypatch) -> list[str]:
    """Record the executed plan of each ID map join and force the full bucket count on tiny maps."""
    plans = []

    def record_plan_and_materialize(df: DataFrame) -> DataFrame:
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(id_map, "materialize", record_plan_and_materialize)
    monkeypatch.setattr(id_map, "BYTES_PER_BUCKET", 1)
    return plans


def assert_id_map_not_shuffled_or_broadcast(plan: str) -> None:
    assert (
        plan.count("Bucketed: true") == 1 and "SelectedBucketsCount: 8 out of 8" in plan
    )
    assert not re.search(
        r"Exchange hashpartitioning\(_key_hash|BroadcastExchange", plan
    )


def test_incremental_load_scans_map_once_and_shuffles_only_incoming_rows(
    spark, warehouse, join_plans, monkeypatch
):
    SAMPLE_ID_MAP.extend(warehouse, keys(spark, 0, 100))
    SAMPLE_ID_MAP.extend(warehouse, keys(spark, 50, 200))
    join_plans.clear()
    monkeypatch.delattr(Warehouse, "highest")

    assigned_df = SAMPLE_ID_MAP.assign(warehouse, keys(spark, 90, 300))
    assert collect_ids_by_part(assigned_df) == {
        part: part + 1 for part in range(90, 300)
    }
    (plan,) = join_plans
    assert_id_map_not_shuffled_or_broadcast(plan)
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (1, 1)
    assert not any(SAMPLE_ID_MAP.name in file for file in assigned_df.inputFiles())
    assert not spark.catalog.listTables(pattern="chartloom*")


def test_keys_with_colliding_hashes_get_distinct_ids(spark, warehouse):
    # Spark's hash skips nulls, so these two keys hash to the same value.
    pair_id_map = IdMap("pair_ids", "pair_id", ("left", "right"))
    for key in ((1, None), (None, 1), (1, None)):
        entries_df = pair_id_map.extend(
            warehouse, spark.createDataFrame([key], "left int, right int")
        )
    assert collect_row_counts(entries_df) == {(1, None, 1): 1, (None, 1, 2): 1}


def test_rewrites_map_with_no_buckets_or_too_few_buckets(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, str(tmp_path / "St. Mary's 100% eye clinic"))
    warehouse.replace(
        SAMPLE_ID_MAP.name,
        keys(spark, 0, 3).selectExpr("*", "bigint(part + 7) thing_id"),
    )
    assert collect_ids_by_part(SAMPLE_ID_MAP.recall(warehouse, keys(spark, 2, 9))) == {
        2: 9
    }

    assert collect_ids_by_part(SAMPLE_ID_MAP.assign(warehouse, keys(spark, 2, 4))) == {
        2: 9,
        3: 10,
    }
    assert warehouse.buckets(SAMPLE_ID_MAP.name) == 1
    monkeypatch.setattr(id_map, "BYTES_PER_BUCKET", 1)
    assert collect_ids_by_part(SAMPLE_ID_MAP.extend(warehouse, keys(spark, 3, 5))) == {
        n: n + 7 for n in range(5)
    }
    assert warehouse.buckets(SAMPLE_ID_MAP.name) == 8
    assert collect_ids_by_part(SAMPLE_ID_MAP.recall(warehouse, keys(spark, 4, 9))) == {
        4: 11
    }


def test_folder_count_does_not_exceed_max_folders(spark, warehouse, monkeypatch):
    monkeypatch.setattr(id_map, "MAX_FOLDERS", 2)
    folder_counts = []
    for end in (1, 1, 2, 3):
        entries_df = SAMPLE_ID_MAP.extend(warehouse, keys(spark, 0, end))
        folder_counts.append(len(warehouse.folders(SAMPLE_ID_MAP.name)))
    assert folder_counts == [1, 1, 2, 2]
    assert collect_ids_by_part(entries_df) == {0: 1, 1: 2, 2: 3}
