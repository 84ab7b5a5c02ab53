"""Test interval operators against brute-force results."""

from datetime import date, timedelta
from random import Random

from pyspark.sql.functions import col

from chartloom.operators.intervals import find_latest_covering_interval, merge_into_eras
from tests.support import collect_row_counts

# Day numbers change sign at the epoch; the block arithmetic must handle both signs.
EPOCH = date(1970, 1, 1)


def day(offset: int) -> date:
    return EPOCH + timedelta(offset)


def test_finds_latest_covering_interval_for_each_date(spark):
    rng = Random(3)
    intervals = [("wide", date.min, date.max), ("wide", day(5), day(5))]
    for key in map(str, range(12)):
        for start in rng.sample(range(-5_000, 5_000), 25):
            length = rng.choice([-3, 0, 1, 15, 16, 17, 255, 700, 4_096])
            intervals.append((key, day(start), day(start + length)))
    lookups = {
        ("wide", date.min),
        ("wide", date.max),
        ("wide", day(5)),
        ("other", day(5)),
    }
    for key, start, end in intervals[2:]:
        lookups |= {
            (key, bound + timedelta(offset))
            for bound in (start, end)
            for offset in (-1, 0, 1)
        }
        lookups.add((key, day(rng.randrange(-5_000, 9_000))))

    result_df = find_latest_covering_interval(
        spark.createDataFrame([*lookups, *lookups, ("0", None)], "k string, d date"),
        spark.createDataFrame(intervals, "k string, opens date, closes date"),
        "k",
        "d",
        "opens",
        "closes",
    )
    expected = {
        (key, lookup_date, *max(covering)): 1
        for key, lookup_date in lookups
        if (
            covering := [
                (a, b) for k, a, b in intervals if k == key and a <= lookup_date <= b
            ]
        )
    }
    assert collect_row_counts(result_df) == expected


def test_long_interval_extends_era_past_nested_intervals(spark):
    intervals = [(0, 100), (0, 0), (10, 12), (130, 130), (131, 135), (166, 166)]
    df = spark.createDataFrame(
        [(1, day(a), day(b)) for a, b in intervals], "k int, a date, b date"
    )
    eras_df = merge_into_eras(df, ["k"], col("a"), col("b"), max_gap_days=30)
    assert set(collect_row_counts(eras_df)) == {
        (1, day(0), day(135), 5, 29),
        (1, day(166), day(166), 1, 0),
    }
