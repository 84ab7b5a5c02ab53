"""Billing jobs. Each reads the extract at ``source``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartloom.billing.allocation import (
    allocate_extract_costs,
    aggregate_receipts_by_unit,
)
from chartloom.billing.reports import (
    find_misrouted_amounts,
    reconcile_allocations,
    aggregate_monthly_revenue,
    compute_running_balances,
)
from chartloom.billing.stays import build_stays, with_stay_dates
from chartloom.cdm.ids import VISIT_IDS, visit_keys
from chartloom.mapping.routing import DomainRouter
from chartloom.sources.extract import INPATIENT, is_from_sources
from chartloom.sources.hospital_tables import open_extract
from chartloom.sources.records import has, typed_lines
from chartloom.sources.warehouse import Warehouse


def receipt_totals(spark: SparkSession, source: str) -> DataFrame:
    """Sum receipts per outpatient bill and per inpatient stay."""
    return aggregate_receipts_by_unit(open_extract(spark, source)["receipts"])


def hospital_stays(spark: SparkSession, source: str) -> DataFrame:
    """List each stay with its billing date range; open stays end on 9999-12-31."""
    return build_stays(open_extract(spark, source)["encounters"])


def inpatient_line_stays(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Match each inpatient charge line to its stay and visit."""
    extract = open_extract(spark, source)
    lines = typed_lines(
        extract["charge_lines"].filter(is_from_sources(INPATIENT))
    ).filter(has("pt"))
    visit_ids = VISIT_IDS.extend(Warehouse(spark, target), visit_keys(extract))
    return with_stay_dates(lines, extract["encounters"], visit_ids).select(
        *"pt svc_date order_no code amount admit_date discharge_date visit_occurrence_id".split()
    )


def cost_allocation(spark: SparkSession, source: str) -> DataFrame:
    """Allocate each bill's receipts to its lines pro rata by amount within each coverage class."""
    return allocate_extract_costs(open_extract(spark, source))


def cost_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each bill's allocated charges and payments against its receipts."""
    extract = open_extract(spark, source)
    return reconcile_allocations(
        allocate_extract_costs(extract), aggregate_receipts_by_unit(extract["receipts"])
    )


def cost_routing_audit(spark: SparkSession, source: str) -> DataFrame:
    """List amounts that the cost table counts in multiple domains or omits entirely."""
    extract = open_extract(spark, source)
    return find_misrouted_amounts(
        DomainRouter.of(extract).with_domains(typed_lines(extract["charge_lines"]))
    )


def monthly_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Report charged, paid and unpaid amounts by month, care setting and coverage class."""
    return aggregate_monthly_revenue(
        allocate_extract_costs(open_extract(spark, source))
    )


def patient_unpaid_balances(spark: SparkSession, source: str) -> DataFrame:
    """Compute each patient's running unpaid balance after every bill."""
    return compute_running_balances(
        aggregate_receipts_by_unit(open_extract(spark, source)["receipts"])
    )
