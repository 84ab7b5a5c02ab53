"""Test per-line operations that run in every load and must scale at most linearly."""

import math

from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from chartloom.billing.jobs import cost_allocation
from chartloom.functions import amounts
from chartloom.operators import repeats
from tests.support import get_executed_plan


def test_false_positives_stay_low_with_many_duplicate_keys(
    spark, warehouse, as_if_large, monkeypatch
):
    monkeypatch.setattr(repeats, "BITMAP_WORDS", 256)
    df = warehouse.replace("keys", spark.range(50_000).union(spark.range(1_200)))
    unique_df, candidates_df = repeats.split_by_repeats(df, xxhash64("id"))
    assert unique_df.columns == candidates_df.columns == df.columns
    assert candidates_df.filter("id < 1200").count() == 2_400
    false_positives = candidates_df.filter("id >= 1200").count()
    assert false_positives < 500 and unique_df.count() == 48_800 - false_positives


def test_round_half_up_matches_spark_round(spark):
    edge_cases = [0.0, 0.5, 1.5, 2.5, 1e9 + 0.5, 2.0**52 - 0.5, 2.0**53, 1e300]
    neighbors = [
        math.nextafter(x, toward) for x in edge_cases for toward in (x, 0, math.inf)
    ]
    values = [
        None,
        math.nan,
        *(sign * value for value in (*neighbors, math.inf) for sign in (1, -1)),
    ]
    df = spark.createDataFrame([(value,) for value in values], "value double")
    for actual, expected in df.select(
        amounts.round_half_up(col("value")), F.round("value")
    ).collect():
        assert repr(actual) == repr(expected)


def test_cost_allocation_avoids_string_based_builtin_round(spark, odd_source):
    assert "round(" not in get_executed_plan(cost_allocation(spark, odd_source))
