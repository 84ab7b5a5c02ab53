"""Backfills: each job streams the extract at ``source`` into ``target`` and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartloom.sources.hospital_tables import open_extract
from chartloom.sources.warehouse import Warehouse
from chartloom.streaming.backfill import backfill
from chartloom.streaming.clinical import LineEventFeed, OutpatientVisitFeed, PersonFeed
from chartloom.streaming.feed import Feed
from chartloom.streaming.monitors import BillingFeed, LabValueFeed, UnmappedCodeFeed

FEEDS = {
    feed_cls.name: feed_cls
    for feed_cls in (
        PersonFeed,
        OutpatientVisitFeed,
        LineEventFeed,
        BillingFeed,
        LabValueFeed,
        UnmappedCodeFeed,
    )
}


def _run_backfill(
    spark: SparkSession, source: str, target: str | None, feed_cls: type[Feed]
) -> DataFrame:
    extract = open_extract(spark, source)
    return backfill(feed_cls(extract, Warehouse(spark, target)), extract)


def stream_person_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert person records from a stream of registrations and corrections."""
    return _run_backfill(spark, source, target, PersonFeed)


def stream_outpatient_visits(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update outpatient visits and their IDs from registrations, including late-arriving ones."""
    return _run_backfill(spark, source, target, OutpatientVisitFeed)


def stream_charge_line_routing(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Deduplicate incoming charge lines and route them to clinical domains."""
    return _run_backfill(spark, source, target, LineEventFeed)


def stream_billing_balances(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reconcile incoming outpatient charge lines and receipts, flagging unmatched billing units."""
    return _run_backfill(spark, source, target, BillingFeed)


def stream_lab_values(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Track monthly value counts and ranges per lab device as readings arrive."""
    return _run_backfill(spark, source, target, LabValueFeed)


def stream_unmapped_code_watch(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count incoming charge lines with unmapped codes per week to detect mapping gaps early."""
    return _run_backfill(spark, source, target, UnmappedCodeFeed)
