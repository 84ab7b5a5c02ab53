"""Test that large-table code paths return the same rows with less shuffling, sorting and memory."""

import re

import pytest
from pyspark.sql.functions import col
from chartloom.cdm import sql as cdm_sql
from chartloom.cdm.conversion import CdmBuilder
from chartloom.cdm.jobs import cdm_cost
from chartloom.cdm.measurements import get_first_readings
from chartloom.mapping.jobs import line_domain_events
from chartloom.mapping.routing import DomainRouter
from chartloom.operators import hot_keys, repeats
from chartloom.sources import buckets
from chartloom.sources.extract import Extract
from chartloom.sources.records import line_key_hash, typed_lines
from tests.support import (
    LATE_TIMESTAMP,
    assert_matches_sql,
    get_executed_plan,
    collect_row_counts,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def untuned(configure):
    """Restore Spark's default of using a sort-merge join for every large join."""
    configure({"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0"})


def test_only_lines_with_duplicate_normalized_keys_need_shuffle(spark, source_of):
    key_variants = [
        {},
        {"pt": " A ", "src": "OP ", "svc_date": " 2023-01-05", "serial_no": "+01 "},
        {"order_no": "0"},
        {"order_no": " -00"},
        {"src": "IP", "serial_no": "7"},
        {"src": "IP", "serial_no": None},
    ]
    unique_lines = [
        {"order_no": "10"},
        {"serial_no": "2"},
        {"pt": "B"},
        {"svc_date": "20230106"},
    ]
    source = source_of(
        charge_lines=key_variants
        + [line | {"item_name": "alone"} for line in unique_lines]
    )
    lines_df = Extract.at(spark, source)["charge_lines"]
    unique_df, candidates_df = repeats.split_by_repeats(lines_df, line_key_hash())
    assert collect_row_counts(unique_df, "item_name") == {("alone",): 4}
    assert collect_row_counts(candidates_df, "item_name") == {(None,): 6}


@pytest.mark.parametrize("words", [1, repeats.BITMAP_WORDS])
def test_split_lines_yield_same_events_regardless_of_bitmap_saturation(
    odd_extract, monkeypatch, words
):
    monkeypatch.setattr(repeats, "BITMAP_WORDS", words)
    router = DomainRouter.of(odd_extract)
    lines_df = odd_extract["charge_lines"]
    unique_df, candidates_df = map(
        typed_lines, repeats.split_by_repeats(lines_df, line_key_hash())
    )
    assert collect_row_counts(
        router.events(candidates_df, lone=unique_df)
    ) == collect_row_counts(router.events(typed_lines(lines_df)))


@pytest.mark.parametrize("table", ["drug_exposure", "measurement"])
def test_high_water_mark_filter_is_pushed_down_to_scan(
    odd_extract, warehouse, as_if_skewed, table
):
    events_df = CdmBuilder.for_tables(odd_extract, warehouse, [table]).rows(table)
    new_events_df = events_df.filter(col(f"{table}_id") > 987_654)
    plan = new_events_df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    filter_children = [
        plan[index + 1] for index, line in enumerate(plan) if "> 987654" in line
    ]
    assert any("_salt" in line for line in plan)
    assert filter_children and all(
        re.search(r"- Relation ", line) for line in filter_children
    )


def test_events_join_visits_and_persons_with_shuffled_hash_join(
    odd_extract, warehouse, untuned
):
    df = CdmBuilder.for_tables(odd_extract, warehouse, ["drug_exposure"]).rows(
        "drug_exposure"
    )
    join_strategies = re.findall(r"(\w+Join) \[[^\]]*\bpt#", get_executed_plan(df))
    assert join_strategies == ["ShuffledHashJoin"] * 2


@pytest.mark.parametrize(
    ("limit", "join"), [(1 << 20, "ShuffledHashJoin"), (1, "SortMergeJoin")]
)
def test_uses_hash_join_only_for_buckets_within_size_limit(
    spark, warehouse, untuned, monkeypatch, limit, join
):
    monkeypatch.setattr(buckets, "MAX_HASHED_BUCKET_BYTES", limit)
    layout = buckets.BucketedParquet(key=("id",), buckets=8)
    stored_df = warehouse.replace(
        "doubles", spark.range(99).selectExpr("id", "id * 2 twice"), layout
    )
    folders = warehouse.folders("doubles")
    with layout.joined(
        spark.range(98, 100), folders, stored_df.schema, "left"
    ) as joined_df:
        assert collect_row_counts(joined_df) == {(98, 196): 1, (99, None): 1}
        assert join in get_executed_plan(joined_df)


def test_partition_estimate_scales_with_input_and_requires_known_size(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(hot_keys, "BYTES_PER_TASK", 10_000)
    small_df, large_df = (
        warehouse.replace("ids", spark.range(num_rows))
        for num_rows in (50_000, 500_000)
    )
    assert hot_keys.estimate_num_partitions(
        large_df
    ) > 8 * hot_keys.estimate_num_partitions(small_df)
    assert (
        hot_keys.estimate_num_partitions(
            large_df, spark.createDataFrame([(1,)], "id bigint")
        )
        is None
    )


def test_routing_partition_size_stays_stable_as_input_grows(
    spark, source_of, monkeypatch
):
    monkeypatch.setattr(hot_keys, "BYTES_PER_TASK", 10_000)

    def get_lines_per_partition(num_lines: int) -> int:
        drug_orders = [{"order_no": str(n), "fee_class": "3"} for n in range(num_lines)]
        events_df = line_domain_events(spark, source_of(charge_lines=drug_orders))
        (num_partitions,) = re.findall(
            r"Exchange \w+\(pt.* (\d+)\), REPARTITION", get_executed_plan(events_df)
        )
        return num_lines // int(num_partitions)

    assert get_lines_per_partition(20_000) < 1.5 * get_lines_per_partition(5_000)


def test_lines_join_events_and_bills_without_partition_coalescing(
    odd_extract, warehouse, untuned
):
    plan = get_executed_plan(
        CdmBuilder.for_tables(odd_extract, warehouse, ["cost"]).rows("cost")
    )
    for last_key in ("order_no", "non_covered"):
        assert re.search(rf"ShuffledHashJoin \[[^\]]*{last_key}#\d+\]", plan)
        assert len(re.findall(rf"{last_key}#\d+, \d+\), REPARTITION_BY_NUM", plan)) == 2


def test_large_table_costs_match_reference_sql(spark, odd_source):
    assert_matches_sql(cdm_cost(spark, odd_source), odd_source, cdm_sql.COST)


def test_merges_only_duplicate_device_runs(spark, source_of):
    runs = [
        {"lab_id": 1, "item1": " lone ", "item2": " "},
        {"lab_id": 2, "item1": "first"},
        {
            "lab_id": 2,
            "item1": "again",
            "item2": "added",
            "pt": " A",
            "entered_at": LATE_TIMESTAMP,
        },
    ]
    readings_df = get_first_readings(
        Extract.at(spark, source_of(lab_results=runs))["lab_results"]
    )
    expected = [(1, "Item1", "lone"), (2, "Item1", "first"), (2, "Item2", "added")]
    assert collect_row_counts(
        readings_df, "lab_id", "item_no", "value"
    ) == dict.fromkeys(expected, 1)
    unshuffled_plan, shuffled_plan = get_executed_plan(readings_df).split(
        "Exchange hashpartitioning(pt"
    )
    assert "LeftAnti" in unshuffled_plan and "LeftSemi" in shuffled_plan
