"""Test correctness and shuffle counts of the next-row lookup and bitmap join across input sizes."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from chartloom.llm.bitmaps import prefiltered_lookup
from chartloom.llm.neighbours import partition_into_chunks, with_next_value
from tests.support import get_executed_plan


@pytest.mark.parametrize("size", [0, 1, 3_000])
def test_returns_next_value_with_wraparound(spark, size):
    df = spark.range(size).selectExpr(
        "id", "if(id > 0, id * 7919 + 1000000000000, NULL) AS key"
    )
    result_df = with_next_value(df, col("key"), "id", "next").select("id", "next")
    assert sorted(result_df.collect()) == [(n, (n + 1) % size) for n in range(size)]


def test_next_value_preserves_duplicates_without_key_literals_in_plan(spark):
    df = spark.range(3_000).selectExpr("id div 3 * 1000003 * 1000003 AS key")
    result_df = with_next_value(df, col("key"), "key", "next")
    assert sum(row.key == row.next for row in result_df.collect()) == 2_000
    assert result_df.count() == 3_000
    plan = get_executed_plan(result_df)
    assert len(re.findall(r"Exchange \w+\(", plan)) == 1 and not re.search(
        r"\b\d{13}\b", plan
    )


def get_partition_sizes(df) -> list[int]:
    chunked_df = partition_into_chunks(df, col("id")).select(
        spark_partition_id().alias("partition")
    )
    return [size for _, size in chunked_df.groupBy("partition").count().collect()]


def test_partition_skew_is_bounded(spark, configure):
    configure({"spark.sql.shuffle.partitions": "50"})
    sizes = get_partition_sizes(spark.range(200_000))
    assert len(sizes) == 50 and max(sizes) < 1.5 * sum(sizes) / 50


def test_partition_count_scales_with_input_while_chunk_count_is_capped(
    spark, monkeypatch
):
    monkeypatch.setattr("chartloom.llm.neighbours.BYTES_PER_PARTITION", 8_000)
    monkeypatch.setattr("chartloom.llm.neighbours.MAX_CHUNKS", 200)
    for row_count in (20_000, 40_000):
        sizes = get_partition_sizes(spark.range(row_count))
        assert (
            len(sizes) == row_count // 1_000 and sum(sizes) - row_count <= 2 * 200 + 1
        )
    result_df = with_next_value(spark.range(row_count), col("id"), "id", "next")
    assert sorted(result_df.collect()) == [
        (n, (n + 1) % row_count) for n in range(row_count)
    ]


@pytest.mark.parametrize("max_bits", [1 << 28, 64])
def test_lookup_shuffles_texts_at_most_once_regardless_of_key_count(
    spark, as_if_large, monkeypatch, max_bits
):
    monkeypatch.setattr("chartloom.llm.bitmaps.MAX_BITS", max_bits)
    texts_df = spark.range(1_000).selectExpr("id", "string(id) AS text")
    unmatched_df = prefiltered_lookup(
        texts_df, spark.range(0, 1_000, 3), ["id"], "left_anti"
    )
    assert sorted(row.id for row in unmatched_df.collect()) == [
        n for n in range(1_000) if n % 3
    ]
    plan = get_executed_plan(unmatched_df)
    # One of the two exchanges shuffles the lookup keys.
    assert plan.count("Exchange hashpartitioning(_key_hash") == 2
    assert ("_bits" in plan) == (max_bits > 64)
