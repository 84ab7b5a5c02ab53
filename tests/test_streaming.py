"""Streaming results are independent of batch boundaries, arrival order, and restarts."""

from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from chartloom.sources.sql import CHARGE_LINES_INTAKE
from chartloom.streaming import sql
from chartloom.streaming.backfill import backfill
from chartloom.streaming.clinical import LineEventFeed, OutpatientVisitFeed, PersonFeed
from chartloom.streaming.feed import MergedTable, DeduplicationStore
from chartloom.streaming.jobs import stream_outpatient_visits, stream_person_upsert
from chartloom.streaming.monitors import BillingFeed, LabValueFeed, UnmappedCodeFeed
from tests.odd_extract import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    collect_row_counts,
    fetch_sql_rows,
    write_table,
)

ID_COLUMNS = ("person_id", "visit_occurrence_id")
NUM_DELIVERIES = 3


def write_delivery(feed, delivery_index: int) -> None:
    """Write a random third of the edge-case rows to the feed's input directory."""
    for table in feed.inputs:
        rows = generate_edge_case_tables()[table]
        Random(9).shuffle(rows)
        write_table(
            Path(feed.inbox, table, f"{delivery_index}.parquet"),
            table,
            rows[delivery_index::NUM_DELIVERIES],
        )


def simulate_crash_before_checkpoint_commit(feed, batch_id: int) -> None:
    """Delete the batch's checkpoint commit, as if Spark crashed just after the warehouse commit."""
    commits_dir = Path(feed.checkpoint, "commits")
    for commit_file in commits_dir.glob(f"*{batch_id}*"):
        commit_file.unlink()


def collect_assigned_ids(feed) -> set:
    current_df = feed.current()
    key_columns = {*ID_COLUMNS, "person_source_value", "pt", "visit_date"}
    present_id_columns = set(ID_COLUMNS) & set(current_df.columns)
    return (
        set(
            collect_row_counts(
                current_df, *sorted(key_columns & set(current_df.columns))
            )
        )
        if present_id_columns
        else set()
    )


@pytest.mark.parametrize(
    ("feed_class", "statement"),
    [
        (PersonFeed, sql.CURRENT_PERSONS),
        (OutpatientVisitFeed, sql.CURRENT_OUTPATIENT_VISITS),
        (LineEventFeed, sql.ROUTED_LINES),
        (BillingFeed, sql.BILLING_BALANCES),
        (LabValueFeed, sql.MONTHLY_LAB_VALUES),
        (UnmappedCodeFeed, sql.WEEKLY_UNMAPPED_CODES),
    ],
    ids=lambda value: getattr(value, "name", "sql"),
)
def test_out_of_order_rows_are_processed_exactly_once_across_crashes(
    odd_extract, odd_source, warehouse, feed_class, statement
):
    class CrashingFeed(feed_class):
        def absorb(self, batch_df, txn):
            super().absorb(batch_df, txn)
            raise OSError("crashed before the commit")

    feed = feed_class(odd_extract, warehouse)
    write_delivery(feed, 0)
    feed.start().awaitTermination()
    initial_ids = collect_assigned_ids(feed)

    write_delivery(feed, 1)
    with pytest.raises(StreamingQueryException, match="crashed"):
        CrashingFeed(odd_extract, warehouse).start().awaitTermination()
    feed.start().awaitTermination()
    simulate_crash_before_checkpoint_commit(feed, 1)
    write_delivery(feed, 2)
    feed.start().awaitTermination()

    assert warehouse.last_batch(feed.name) == NUM_DELIVERIES - 1
    assert_matches_sql(feed.current().drop(*ID_COLUMNS), odd_source, statement)
    assert initial_ids <= collect_assigned_ids(feed)
    if feed_class is LineEventFeed:
        rejected_count_sql = f"SELECT count(reject_reason) FROM ({CHARGE_LINES_INTAKE})"
        assert [(warehouse.read(feed.set_aside).count(),)] == fetch_sql_rows(
            odd_source, rejected_count_sql
        )


def test_backfilled_visits_get_contiguous_ids(spark, sample_source):
    visits_df = stream_outpatient_visits(spark, sample_source)
    assert_matches_sql(
        visits_df.drop(*ID_COLUMNS), sample_source, sql.CURRENT_OUTPATIENT_VISITS
    )
    visit_ids = sorted(row.visit_occurrence_id for row in visits_df.collect())
    assert visit_ids == list(range(1, len(visit_ids) + 1))


def test_backfilled_persons_get_unique_ids(spark, odd_source):
    persons_df = stream_person_upsert(spark, odd_source)
    assert_matches_sql(persons_df.drop(*ID_COLUMNS), odd_source, sql.CURRENT_PERSONS)
    assert set(collect_row_counts(persons_df, "person_id").values()) == {1}


def test_backfill_rejects_stream_started_without_history(odd_extract, warehouse):
    feed = UnmappedCodeFeed(odd_extract, warehouse)
    write_delivery(feed, 0)
    feed.start().awaitTermination()
    with pytest.raises(ValueError, match="already run"):
        backfill(feed, odd_extract)


def test_deduplication_reads_only_month_partitions_in_batch(spark, warehouse):
    dedup_store = DeduplicationStore("seen", ("day",), "day")

    def deduplicate_batch(*days: date) -> set:
        batch_df = spark.createDataFrame([(day,) for day in days], "day date")
        with warehouse.transaction() as txn:
            return {
                row.day for row in dedup_store.admit(warehouse, txn, batch_df).collect()
            }

    jan_5 = date(2023, 1, 5)
    feb_5 = date(2023, 2, 5)
    feb_6 = date(2023, 2, 6)
    assert deduplicate_batch(jan_5, feb_5, feb_5) == {jan_5, feb_5}
    # Corrupt the January partition so that any attempt to read it fails.
    (january_file,) = Path(warehouse.root).glob("seen/*/part=2023-01-01/*.parquet")
    january_file.write_bytes(b"unreadable")
    assert deduplicate_batch(feb_5, feb_6) == {feb_6}


def test_compacting_merged_batches_preserves_aggregates(spark, warehouse):
    table = MergedTable("sums", ("k",), {"n": F.sum}, max_parts=2)
    for batch_id in range(5):
        batch_df = spark.createDataFrame(
            [("all", 1), (str(batch_id % 2), 1)], "k string, n bigint"
        )
        with warehouse.transaction() as txn:
            table.merge(warehouse, txn, batch_df)
        assert len(warehouse.folders("sums")) <= 2
    assert dict(table.read(warehouse).collect()) == {"all": 5, "0": 3, "1": 2}
