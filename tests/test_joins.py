"""Test that joins on hot keys match a plain join while keeping partitions balanced."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from chartloom.operators.frames import repeat_rows
from chartloom.operators.hot_keys import salted_lookup_join
from chartloom.operators.joins import lookup_join, filter_new_keys
from tests.support import get_executed_plan, collect_row_counts

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def facts(spark):
    """Return skewed rows: a third with key 0, a third with a null key, the rest evenly spread."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 1_000)
    return spark.range(0, 90_000, 1, 16).withColumn("key", key)


def aggregate_totals(facts_df):
    return facts_df.filter("key < 900").groupBy("key").agg(F.sum("id").alias("total"))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_spreads_hot_key_across_partitions(facts, configure, how):
    configure({"spark.sql.shuffle.partitions": "64"})
    joined_df = salted_lookup_join(
        facts, aggregate_totals(facts), ["key"], how, keys_like=facts
    )
    assert collect_row_counts(joined_df) == collect_row_counts(
        facts.join(aggregate_totals(facts), "key", how)
    )
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(F.count("total"))
    assert max(count for _, count in partition_counts_df.collect()) < 6_000


def test_aqe_skew_join_applies_to_lookup_between_aggregations(facts, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )

    def get_aggregation_plan(joined_df):
        return get_executed_plan(
            joined_df.groupBy("key").agg(F.max(col("id") + col("total")))
        )

    assert "skew=true" in get_aggregation_plan(
        lookup_join(facts, aggregate_totals(facts), ["key"])
    )
    assert "skew=true" not in get_aggregation_plan(
        facts.join(aggregate_totals(facts), "key", "left")
    )


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        lookup_join(
            spark.range(1), spark.range(1).select(col("id").cast("int")), ["id"]
        )


def test_filter_new_keys_is_null_safe(spark):
    incoming_df = spark.createDataFrame([(1, None), (2, None), (1, 0)], "a int, b int")
    stored_df = spark.createDataFrame([(1, None)], "a int, b int")
    assert set(
        collect_row_counts(filter_new_keys(incoming_df, stored_df, ["a", "b"]))
    ) == {(2, None), (1, 0)}


def test_repeat_rows_spreads_large_counts_across_partitions(spark):
    repeat_counts = {"never": 0, "few": 3, "many": 200_001}
    df = repeat_rows(
        spark.createDataFrame(list(repeat_counts.items()), "k string, n bigint"), "n"
    )
    assert dict(df.groupBy("k").count().collect()) == {"few": 3, "many": 200_001}
    assert (
        max(count for _, count in df.groupBy(spark_partition_id()).count().collect())
        < 1e5
    )
