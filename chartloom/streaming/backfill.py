"""Backfill a new stream with historical records."""

from __future__ import annotations

import json
import uuid
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.runtime.filesystem import SharedPath
from chartloom.runtime.steps import run_steps
from chartloom.sources.extract import Extract
from chartloom.streaming.feed import Feed

DEFAULT_BATCHES = 3


def backfill(
    feed: Feed, history: Extract, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Replay ``history`` through the feed's inbox in entry order and return the feed's result.

    The history is split into ``num_batches`` equal time ranges to limit batch size. Boundaries are
    persisted and each batch is published once, so the call is idempotent: rerunning resumes an
    interrupted backfill, or just returns the result of a completed one.
    """
    spark = history.spark
    batches = _split_into_batches(
        history, _get_batch_boundaries(feed, history, num_batches)
    )

    # Spark ignores folders whose names start with an underscore.
    def get_batch_path(table: str, index: int, prefix: str = "") -> str:
        return f"{feed.inbox}/{table}/{prefix}history-{index}"

    def stage_batch(table: str, index: int) -> None:
        if not any(
            SharedPath(spark, get_batch_path(table, index, p)).exists()
            for p in ("_", "")
        ):
            temp_path = get_batch_path(table, index, f"_draft-{uuid.uuid4().hex}-")
            batches[index][table].write.parquet(temp_path)
            SharedPath(spark, temp_path).rename(get_batch_path(table, index, "_"))

    batch_indices = range(len(batches))
    tasks = [(table, index) for index in batch_indices for table in feed.inputs]
    run_steps(
        spark, {f"{table} {i}": partial(stage_batch, table, i) for table, i in tasks}
    )
    for index in batch_indices:
        for table in feed.inputs:
            if (
                staged_path := SharedPath(spark, get_batch_path(table, index, "_"))
            ).exists():
                staged_path.rename(get_batch_path(table, index))
        feed.start().awaitTermination()
    return feed.current()


def _get_batch_boundaries(feed: Feed, history: Extract, num_batches: int) -> list[date]:
    """Load saved boundaries, or save an even split of the first input's ``entered_at`` range."""
    boundaries_path = SharedPath(history.spark, f"{feed.checkpoint}-cuts.json")
    if not boundaries_path.exists():
        if feed.warehouse.last_batch(feed.name) >= 0:
            raise ValueError(
                f"The stream '{feed.name}' has already run; history could count twice"
            )
        range_exprs = (agg_fn("entered_at").cast("date") for agg_fn in (F.min, F.max))
        min_date, max_date = (
            day or date.today()
            for day in history[feed.inputs[0]].agg(*range_exprs).first()
        )
        boundaries = [
            min_date + (max_date - min_date) * i / num_batches
            for i in range(1, num_batches)
        ]
        boundaries_path.publish_text(json.dumps(boundaries, default=str))
    return [date.fromisoformat(day) for day in json.loads(boundaries_path.read_text())]


def _split_into_batches(history: Extract, boundaries: list[date]) -> list[Extract]:
    """Split ``history`` at the boundary dates. The first and last batches are open-ended."""
    batches, remaining = [], history
    for boundary in boundaries:
        batches.append(remaining.entered_before(boundary))
        remaining = history.entered_since(boundary)
    return [*batches, remaining]
