"""Allocate billed and paid amounts across the charge lines of each bill.

Receipts record amounts per *billing unit*: a single-day outpatient bill or an entire stay. Each
line receives a pro rata share by amount among the unit's lines in the same coverage class, so a
unit's allocations sum to its receipts, up to rounding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from chartloom.billing.stays import with_stay_dates
from chartloom.functions.amounts import round_half_up, total
from chartloom.operators.hot_keys import salted_lookup_join
from chartloom.runtime.scratch import materialize
from chartloom.sources.extract import INPATIENT, OUTPATIENT, Extract, is_from_sources
from chartloom.sources.records import (
    BILLING_UNIT_KEY,
    LINE_KEY,
    RECEIPT_AMOUNTS,
    filter_complete_keys,
    has,
    typed_lines,
    parse_receipts,
)

COVERAGE_CLASS_KEY = (*BILLING_UNIT_KEY, "non_covered")


def aggregate_receipts_by_unit(receipts: DataFrame) -> DataFrame:
    """Sum receipt amounts per billing unit, including interim bills and later payments."""
    return (
        filter_complete_keys(parse_receipts(receipts), *BILLING_UNIT_KEY)
        .groupBy(*BILLING_UNIT_KEY)
        .agg(
            *(total(name).alias(name) for name in RECEIPT_AMOUNTS),
            count("*").alias("receipt_count"),
        )
    )


def lines_in_units(extract: Extract) -> DataFrame:
    """Return the charge lines that have a patient, with the ``unit_date`` of their billing unit.

    The result is materialized so that lines are parsed only once. Only inpatient lines need a
    stay lookup, so the much larger set of outpatient lines avoids a shuffle.
    """
    outpatient, inpatient = (
        typed_lines(extract["charge_lines"].filter(is_from_sources(src))).filter(
            has("pt")
        )
        for src in (OUTPATIENT, INPATIENT)
    )
    inpatient_with_stays = with_stay_dates(inpatient, extract["encounters"])

    def select_billing_columns(lines: DataFrame, date_col: str) -> DataFrame:
        return lines.select(
            *LINE_KEY, col(date_col).alias("unit_date"), "non_covered", "amount"
        )

    return materialize(
        select_billing_columns(outpatient, "svc_date").union(
            select_billing_columns(inpatient_with_stays, "admit_date")
        )
    )


def _aggregate_by_coverage_class(
    lines: DataFrame, receipt_totals: DataFrame
) -> DataFrame:
    """Sum line amounts per billing unit and coverage class, and attach the unit's receipt totals.

    Grouping by billing unit alone lets the aggregation and the join share one shuffle.
    """
    class_structs = (
        struct(
            lit(is_non_covered).alias("non_covered"),
            F.sum(when(col("non_covered") == is_non_covered, col("amount"))).alias(
                "class_amount"
            ),
        )
        for is_non_covered in (False, True)
    )
    return (
        lines.groupBy(*BILLING_UNIT_KEY)
        .agg(array(*class_structs).alias("classes"))
        .join(receipt_totals, list(BILLING_UNIT_KEY))
        .select(*receipt_totals.columns, inline("classes"))
        .filter(has("class_amount"))
    )


def allocate_costs(
    lines: DataFrame,
    receipt_totals: DataFrame,
    target_rows: DataFrame | None = None,
    num_tasks: int | None = None,
) -> DataFrame:
    """Add each line's allocated charge and payments, rounded to whole won.

    The insurer's charge is treated as fully paid; the patient's portion is scaled by the fraction
    of the unit's bill that the patient paid. Amounts are null if there is no receipt or the
    coverage class sums to 0. Totals are aggregated and joined back instead of computed over a
    window, because a single stay can be very large.

    If ``target_rows`` (rows derived from a subset of ``lines``) is given, the amounts are added to
    it instead; shares are still computed over all ``lines``. ``num_tasks`` is passed to
    ``salted_lookup_join``.
    """
    rows = lines if target_rows is None else target_rows
    class_totals = _aggregate_by_coverage_class(lines, receipt_totals)
    payer_charge, patient_charge, patient_paid, non_covered_total = (
        col(name).cast("double") for name in RECEIPT_AMOUNTS
    )
    share = try_divide("amount", "class_amount")
    paid_ratio = when(patient_charge == 0, 1.0).otherwise(
        try_divide(patient_paid, patient_charge)
    )
    non_covered_charge = share * non_covered_total
    # Output column -> (expression for non-covered lines, expression for covered lines).
    formulas = {
        "total_charge": (
            non_covered_charge,
            share * (payer_charge + patient_charge - non_covered_total),
        ),
        "total_paid": (
            non_covered_charge * paid_ratio,
            share * (payer_charge + (patient_charge - non_covered_total) * paid_ratio),
        ),
        "paid_by_payer": (0.0, share * payer_charge),
        "paid_by_patient": (non_covered_charge * paid_ratio, None),
    }
    unrounded = salted_lookup_join(
        rows, class_totals, COVERAGE_CLASS_KEY, keys_like=lines, tasks=num_tasks
    ).select(
        *rows.columns,
        *(
            when(col("non_covered"), non_covered_expr)
            .otherwise(covered_expr)
            .alias(name)
            for name, (non_covered_expr, covered_expr) in formulas.items()
        ),
    )
    return unrounded.withColumns({name: round_half_up(col(name)) for name in formulas})


def allocate_extract_costs(extract: Extract) -> DataFrame:
    """Run ``allocate_costs`` on an entire extract."""
    return allocate_costs(
        lines_in_units(extract), aggregate_receipts_by_unit(extract["receipts"])
    )
