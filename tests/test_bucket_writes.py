"""Tests that bucketed writes shuffle the key columns but not the key hash column."""

from chartloom.sources.buckets import BucketedParquet
from tests.support import get_executed_plan


def test_adds_key_hash_after_shuffle_and_writes_one_file_per_bucket(spark, warehouse):
    layout = BucketedParquet(key=("id",), buckets=5)
    df = spark.range(500)
    post_shuffle, _, pre_shuffle = get_executed_plan(layout.dealt(df)).partition(
        "Exchange"
    )
    assert "_key_hash" in post_shuffle and "_key_hash" not in pre_shuffle
    assert len(warehouse.replace("dealt", df, layout).inputFiles()) == 5
