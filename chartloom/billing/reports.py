"""Finance reports over receipts and allocated lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    trunc,
    when,
)

from chartloom.functions.amounts import total
from chartloom.functions.parsing import null_if_empty
from chartloom.model.concepts import LINE_DOMAINS
from chartloom.operators.numbering import running_max, running_sum, sort_into_partitions
from chartloom.sources.records import BILLING_UNIT_KEY, LINE_KEY, has


def reconcile_allocations(allocated: DataFrame, receipt_totals: DataFrame) -> DataFrame:
    """Reconcile each billing unit's allocated amounts against its receipt totals.

    Lines are rounded independently, so the tolerance is half a won per line. A unit is
    ``unallocatable`` if a coverage class was billed but has no lines, or its lines sum to 0.
    """
    non_covered = col("non_covered")
    allocated_totals = allocated.groupBy(*BILLING_UNIT_KEY).agg(
        count("*").alias("line_count"),
        F.sum("total_charge").alias("allocated_charge"),
        F.sum("total_paid").alias("allocated_paid"),
        F.sum(when(non_covered, col("amount"))).alias("non_covered_amount"),
        F.sum(when(~non_covered, col("amount"))).alias("covered_amount"),
    )

    def is_within_tolerance(metric: str) -> Column:
        abs_diff = F.abs(col(f"allocated_{metric}") - col(f"expected_{metric}"))
        return abs_diff <= col("line_count") / 2

    def is_unallocatable(charge: Column, amount_col: str) -> Column:
        return (charge != 0) & (col(amount_col) == 0)

    non_covered_charge = col("nonpay_charge")
    status = (
        when(col("line_count") == 0, "no_lines")
        .when(is_within_tolerance("charge") & is_within_tolerance("paid"), "ok")
        .when(
            is_unallocatable(non_covered_charge, "non_covered_amount"), "unallocatable"
        )
        .when(
            is_unallocatable(
                col("expected_charge") - non_covered_charge, "covered_amount"
            ),
            "unallocatable",
        )
        .otherwise("mismatch")
    )
    return (
        receipt_totals.join(allocated_totals, list(BILLING_UNIT_KEY), "left")
        .fillna(0)
        .withColumn("expected_charge", col("payer_charge") + col("patient_charge"))
        .withColumn("expected_paid", col("payer_charge") + col("patient_paid"))
        .select(
            *BILLING_UNIT_KEY,
            *"line_count expected_charge expected_paid allocated_charge allocated_paid".split(),
            status.alias("status"),
        )
    )


def aggregate_monthly_revenue(allocated: DataFrame) -> DataFrame:
    """Aggregate lines, patients and amounts by service month, care setting and coverage class."""
    is_unallocated = (col("amount") != 0) & col("total_charge").isNull()
    return (
        allocated.filter(has("svc_date"))
        .groupBy(trunc("svc_date", "month").alias("month_start"), "src", "non_covered")
        .agg(
            count("*").alias("line_count"),
            count_distinct("pt").alias("patient_count"),
            count_if(is_unallocated).alias("unallocated_lines"),
            total("amount").alias("amount_total"),
            *(
                total(name).alias(name)
                for name in ("total_charge", "total_paid", "paid_by_payer")
            ),
        )
        .withColumn("unpaid", col("total_charge") - col("total_paid"))
    )


def compute_running_balances(receipt_totals: DataFrame) -> DataFrame:
    """Return each patient's balance after every bill, and the date it last became positive.

    Running sums are computed across partitions of the sorted bills, so a hot key such as the
    walk-in account is spread over multiple tasks.
    """
    bills = sort_into_partitions(
        receipt_totals.select(
            *BILLING_UNIT_KEY,
            (col("patient_charge") - col("patient_paid")).alias("unpaid"),
        ),
        ["pt", "unit_date", "src", "serial_no"],
    )
    balances = running_sum(bills, "pt", col("unpaid"), "balance")
    has_debt = col("balance") > 0
    debt_start_date = when(
        has_debt & (col("balance") <= col("unpaid")), col("unit_date")
    )
    return running_max(balances, "pt", debt_start_date, "latest_debt").select(
        *BILLING_UNIT_KEY,
        "unpaid",
        "balance",
        when(has_debt, col("latest_debt")).alias("owing_since"),
    )


def find_misrouted_amounts(lines: DataFrame) -> DataFrame:
    """Return the line keys whose amounts are routed to no domain or to multiple domains.

    ``lines`` must have a ``domains`` column. ``overstated`` is the error that the key would
    introduce into the cost table's total.
    """
    has_charge = col("amount") != 0
    matched_domains = [
        when(bool_or(array_contains("domains", domain)), domain)
        for domain in sorted(LINE_DOMAINS)
    ]
    domain_count = sum(domain.isNotNull().cast("int") for domain in matched_domains)
    return (
        lines.groupBy(*LINE_KEY)
        .agg(
            domain_count.alias("domain_count"),
            null_if_empty(concat_ws(",", *matched_domains)).alias("domains"),
            count_if(has_charge).alias("line_count"),
            F.sum("amount").alias("amount_total"),
        )
        .filter((col("line_count") > 0) & (col("domain_count") != 1))
        .withColumn("overstated", col("amount_total") * (col("domain_count") - 1))
    )
