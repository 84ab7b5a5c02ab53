"""Operators for date intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    count,
    datediff,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from chartloom.functions.amounts import total

# Block sizes are 1, 16, 256, ... days. Four of the largest blocks cover the years 1 to 9999.
_LEVEL_BITS = 4
_LEVELS = 6


def find_latest_covering_interval(
    dates: DataFrame,
    intervals: DataFrame,
    key_col: str,
    date_col: str,
    start: str,
    end: str,
) -> DataFrame:
    """Return the latest-starting interval that covers each distinct (``key_col``, ``date_col``).

    Bounds are inclusive, and dates with no covering interval are dropped. A range join would pair
    every date with every interval for a key. Instead, each interval is decomposed into a few
    aligned blocks of days, each block keeps its latest interval, and each date looks up one block
    per size. The cost is linear regardless of how much the intervals overlap.
    """
    shift = explode(lit([level * _LEVEL_BITS for level in range(_LEVELS)])).alias(
        "_shift"
    )
    # The first and last blocks of each size that are fully contained in the interval.
    first_block = expr(f"shiftright(unix_date({start}) - 1, _shift) + 1")
    last_block = expr(f"shiftright(unix_date({end}) + 1, _shift) - 1")
    blocks = (
        _explode_uncovered_blocks(
            intervals.select(key_col, start, end, shift), first_block, last_block
        )
        .groupBy(key_col, "_shift", "_block")
        .agg(F.max(struct(start, end)).alias("_best"))
    )
    return (
        dates.select(key_col, date_col)
        .distinct()
        .select(key_col, date_col, shift)
        .withColumn("_block", expr(f"shiftright(unix_date({date_col}), _shift)"))
        .join(blocks, [key_col, "_shift", "_block"])
        .groupBy(key_col, date_col)
        .agg(F.max("_best").alias("_best"))
        .select(key_col, date_col, "_best.*")
    )


def _explode_uncovered_blocks(
    intervals: DataFrame, first_block: Column, last_block: Column
) -> DataFrame:
    """Return a row for each ``_block`` in the inclusive range that no larger block covers."""
    width, block = 1 << _LEVEL_BITS, col("_block")
    boundary_blocks = array_union(
        sequence(first_block, least(last_block, first_block + (width - 1))),
        sequence(greatest(first_block, last_block - (width - 1)), last_block),
    )
    return (
        intervals.filter(first_block <= last_block)
        .withColumn("_block", explode(boundary_blocks))
        .filter(
            (block.bitwiseAND(-width) < first_block)
            | (block.bitwiseOR(width - 1) > last_block)
        )
    )


def merge_into_eras(
    intervals: DataFrame,
    key_cols: Sequence[str],
    start: Column,
    end: Column,
    max_gap_days: int,
) -> DataFrame:
    """Merge each key's intervals into eras, allowing up to ``max_gap_days`` between them.

    The limit applies from the latest preceding end date to the next start date. Returns the key
    columns with ``era_start``, ``era_end``, ``span_count`` and ``gap_days``, the number of days in
    the era that no interval covers. Intervals are pre-aggregated to one row per start date, so the
    size of each window partition is bounded by the number of calendar days.
    """
    daily = intervals.groupBy(*key_cols, start.alias("_start")).agg(
        F.max(end).alias("_end"), count("*").alias("_spans")
    )
    window = Window.partitionBy(*key_cols).orderBy("_start")
    previous_max_end = F.max("_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    distance = col("_distance")
    is_same_era = distance <= max_gap_days
    return (
        daily.withColumn("_distance", datediff("_start", previous_max_end))
        .withColumn("_era", F.sum(when(is_same_era, 0).otherwise(1)).over(window))
        .groupBy(*key_cols, "_era")
        .agg(
            F.min("_start").alias("era_start"),
            F.max("_end").alias("era_end"),
            F.sum("_spans").alias("span_count"),
            total(when(is_same_era & (distance > 1), distance - 1))
            .cast("int")
            .alias("gap_days"),
        )
        .drop("_era")
    )
