"""Test sequential IDs, running totals and ID maps."""

from contextlib import contextmanager
from itertools import accumulate
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    input_file_name,
    length,
    lit,
    udf,
    when,
)

from chartloom.operators.id_map import IdMap
from chartloom.operators.numbering import (
    add_sequential_ids,
    running_max,
    running_sum,
    sort_into_partitions,
)
from chartloom.sources.warehouse import Warehouse
from tests.support import collect_row_counts

pytestmark = pytest.mark.usefixtures("as_if_large")

SAMPLE_ID_MAP = IdMap(
    "thing_ids", "thing_id", ("name", "part"), added_later={"part": 0}
)


def create_keys_df(spark, *keys):
    return spark.createDataFrame(list(keys), "name string, part int")


def test_sequential_ids_follow_sort_order_across_partitions(spark):
    values = Random(1).sample(range(100_000), 5_000)
    df = spark.createDataFrame([(value,) for value in values], "value int")
    numbered_df = add_sequential_ids(df, [desc("value")], "n", after=2**40)
    assert len(numbered_df.inputFiles()) > 1
    expected = {
        value: 2**40 + rank for rank, value in enumerate(sorted(values)[::-1], start=1)
    }
    assert dict(numbered_df.collect()) == expected


def test_text_is_ordered_by_code_point_with_nulls_first(spark):
    names = [None, "", "B", "a", "é", "환", "ｚ", "😀"]
    df = spark.createDataFrame([(name,) for name in reversed(names)], "name string")
    assert dict(add_sequential_ids(df, ["name"], "n").collect()) == dict(
        zip(names, range(1, 9))
    )


def test_identical_rows_are_spread_across_partitions(spark):
    df = spark.range(0, 24_000, 1, 24).select(
        greatest(col("id") % 3, lit(1)).alias("v")
    )
    numbered_df = add_sequential_ids(df, ["v"], "n")
    assert sorted(row.n for row in numbered_df.filter("v = 1").collect()) == list(
        range(1, 16_001)
    )
    sizes_df = numbered_df.withColumn("file", input_file_name()).groupBy("file").count()
    assert sizes_df.agg(F.max("count")).first()[0] <= 6_000


def test_sequential_ids_are_stable_across_task_retries(spark, warehouse):
    @udf("boolean")
    def fail_on_first_attempt(value):
        if value % 500 == 250 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return True

    flaky_df = spark.range(0, 4_000, 1, 4).filter(fail_on_first_attempt("id"))
    numbered_df = add_sequential_ids(flaky_df, [desc("id")], "n")
    stored_df = warehouse.replace(
        "numbered", numbered_df.filter(fail_on_first_attempt("n"))
    )
    assert collect_row_counts(stored_df) == {
        (value, 4_000 - value): 1 for value in range(4_000)
    }


def test_running_totals_carry_across_hot_key_partitions(spark):
    rng = Random(2)
    rows = [(rng.choice("AAAABCD"), step, rng.randint(-9, 9)) for step in range(2_000)]
    sorted_df = sort_into_partitions(
        spark.createDataFrame(rows, "k string, step int, v int"), ["k", "step"]
    )
    totals_df = running_sum(sorted_df, "k", col("v"), "total")
    result_df = running_max(
        totals_df, "k", when(col("total") % 50 == 0, col("step")), "last"
    )

    expected = {}
    for key in "ABCD":
        key_rows, last_step = [row for row in rows if row[0] == key], None
        for (_, step, _), total in zip(
            key_rows, accumulate(row[2] for row in key_rows)
        ):
            last_step = step if total % 50 == 0 else last_step
            expected[step] = (total, last_step)
    assert {row.step: (row.total, row.last) for row in result_df.collect()} == expected


def test_extend_preserves_existing_ids_and_appends_new_keys(spark, warehouse):
    SAMPLE_ID_MAP.extend(warehouse, create_keys_df(spark, ("m", 1), ("z", None)))
    batch_df = create_keys_df(spark, ("z", None), ("b", 2), ("a", 9))
    expected = {("m", 1, 1), ("z", None, 2), ("a", 9, 3), ("b", 2, 4)}
    assert collect_row_counts(
        SAMPLE_ID_MAP.extend(warehouse, batch_df)
    ) == dict.fromkeys(expected, 1)
    assert collect_row_counts(
        SAMPLE_ID_MAP.extend(warehouse, batch_df)
    ) == dict.fromkeys(expected, 1)


def test_assign_returns_only_input_rows_with_payload_columns(spark, warehouse):
    SAMPLE_ID_MAP.extend(warehouse, create_keys_df(spark, ("gone", 1), ("kept", 1)))
    df = create_keys_df(spark, ("kept", 1), ("added", 1)).withColumn(
        "size", length("name")
    )
    assigned_df = SAMPLE_ID_MAP.assign(warehouse, df)
    assert set(collect_row_counts(assigned_df, "name", "size", "thing_id")) == {
        ("kept", 4, 2),
        ("added", 5, 3),
    }
    assert warehouse.read(SAMPLE_ID_MAP.name).columns == ["name", "part", "thing_id"]


def test_assigns_ids_to_small_batch_from_large_map(spark, warehouse, configure):
    def create_key_range(start: int, end: int):
        return spark.range(start, end).selectExpr("'n' AS name", "int(id) AS part")

    SAMPLE_ID_MAP.extend(warehouse, create_key_range(0, 20_000))
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    assigned_df = SAMPLE_ID_MAP.assign(warehouse, create_key_range(-1, 2))
    assert collect_row_counts(assigned_df, "part", "thing_id") == {
        (-1, 20_001): 1,
        (0, 1): 1,
        (1, 2): 1,
    }


def test_concurrent_writers_never_assign_duplicate_ids(spark, warehouse):
    class WriteConflictWarehouse(Warehouse):
        @contextmanager
        def transaction(self, unless_changed=()):
            with super().transaction(unless_changed) as txn:
                yield txn
                SAMPLE_ID_MAP.extend(warehouse, create_keys_df(spark, ("quick", 1)))

    with pytest.raises(RuntimeError, match="Another job"):
        SAMPLE_ID_MAP.extend(
            WriteConflictWarehouse(spark, warehouse.root),
            create_keys_df(spark, ("slow", 1)),
        )
    assert collect_row_counts(warehouse.read(SAMPLE_ID_MAP.name)) == {
        ("quick", 1, 1): 1
    }


def test_upgrade_adds_missing_key_column_idempotently(spark, warehouse):
    legacy_df = spark.createDataFrame([("a", 7)], "name string, thing_id bigint")
    warehouse.replace(SAMPLE_ID_MAP.name, legacy_df)
    SAMPLE_ID_MAP.upgrade(warehouse)
    folders = warehouse.folders(SAMPLE_ID_MAP.name)
    SAMPLE_ID_MAP.upgrade(warehouse)
    assert warehouse.folders(SAMPLE_ID_MAP.name) == folders
    extended_df = SAMPLE_ID_MAP.extend(
        warehouse, create_keys_df(spark, ("a", 0), ("a", 1))
    )
    assert set(collect_row_counts(extended_df)) == {("a", 0, 7), ("a", 1, 8)}


@pytest.mark.parametrize("entries", [[("a", 1), ("a", 2)], [("a", 1), ("b", 1)]])
def test_upgrade_with_duplicate_key_or_id_leaves_map_unchanged(
    spark, warehouse, entries
):
    warehouse.replace(
        SAMPLE_ID_MAP.name,
        spark.createDataFrame(entries, "name string, thing_id bigint"),
    )
    with pytest.raises(ValueError, match="repeats"):
        SAMPLE_ID_MAP.upgrade(warehouse)
    assert warehouse.read(SAMPLE_ID_MAP.name).columns == ["name", "thing_id"]
