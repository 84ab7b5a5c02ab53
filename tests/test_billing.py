"""Tests for cost allocation and balances, using bills small enough to verify by hand."""

from datetime import date

from chartloom.billing import jobs
from tests.support import collect_row_counts

AMOUNT_COLUMNS = ("total_charge", "total_paid", "paid_by_payer", "paid_by_patient")


def make_receipt(payer=0, patient=0, paid=0, non_covered=0, **overrides) -> dict:
    amounts = {"payer_charge": payer, "patient_charge": patient, "patient_paid": paid}
    return {**amounts, "nonpay_charge": non_covered, **overrides}


def test_allocates_covered_and_non_covered_amounts_separately(spark, source_of):
    source = source_of(
        charge_lines=[
            {"amount": "30"},
            {"amount": "10"},
            {"amount": "7", "ins_class": "01"},
        ],
        receipts=[
            make_receipt(700, 500, 100, 200),
            make_receipt(paid=150, unit_date="2023-01-05"),
        ],
    )
    assert set(
        collect_row_counts(
            jobs.cost_allocation(spark, source), "amount", *AMOUNT_COLUMNS
        )
    ) == {
        (30, 750, 638, 525, None),
        (10, 250, 213, 175, None),
        (7, 200, 100, 0, 100),
    }
    assert collect_row_counts(
        jobs.cost_reconciliation(spark, source), "allocated_paid", "status"
    ) == {(951, "ok"): 1}


def test_rounds_half_away_from_zero_and_keeps_unallocated_lines(spark, source_of):
    source = source_of(
        charge_lines=[
            *[{"amount": "1"}] * 2,
            {"amount": "5", "serial_no": "2"},
            {"amount": "-5", "serial_no": "2"},
            {"amount": "9", "serial_no": "3", "ins_class": "01"},
        ],
        receipts=[
            make_receipt(-5),
            make_receipt(40, serial_no="2"),
            make_receipt(1, serial_no="4"),
        ],
    )
    assert collect_row_counts(
        jobs.cost_allocation(spark, source), "serial_no", *AMOUNT_COLUMNS
    ) == {
        (1, -3, -3, -3, None): 2,
        (2, None, None, None, None): 2,
        (3, None, None, 0, None): 1,
    }
    statuses_df = jobs.cost_reconciliation(spark, source).select("serial_no", "status")
    assert dict(statuses_df.collect()) == {1: "ok", 2: "unallocatable", 4: "no_lines"}


def test_lines_fall_back_to_older_open_stay_after_newer_stay_ends(spark, source_of):
    source = source_of(
        encounters=[
            {"src": "IP", "start_date": "20230102", "end_date": ""},
            {"src": "IP", "start_date": "20230110", "end_date": "20230112"},
        ],
        charge_lines=[
            {"src": "IP", "svc_date": f"202301{day:02}"} for day in (1, 9, 12, 13)
        ],
    )
    rows = jobs.inpatient_line_stays(spark, source).collect()
    visit_by_day = {row.svc_date.day: row.visit_occurrence_id for row in rows}
    assert visit_by_day == {1: None, 9: 1, 12: 2, 13: 1}


def test_owing_since_resets_when_balance_is_paid_off(spark, source_of, as_if_large):
    bills = [(10, 0), (5, 0), (0, 15), (0, 5), (9, 0), (0, 1)]
    receipts = [
        make_receipt(patient=due, paid=paid, unit_date=f"2023010{day}")
        for day, (due, paid) in enumerate(bills, start=1)
    ]
    balances_df = jobs.patient_unpaid_balances(spark, source_of(receipts=receipts))
    actual = [
        (row.balance, row.owing_since)
        for row in balances_df.orderBy("unit_date").collect()
    ]
    jan_1, jan_5 = date(2023, 1, 1), date(2023, 1, 5)
    assert actual == [
        (10, jan_1),
        (15, jan_1),
        (0, None),
        (-5, None),
        (4, jan_5),
        (3, jan_5),
    ]
