"""SQL implementations of receipt totals, stays, cost allocation and the finance reports."""

from chartloom.functions.sql import Statement, row_number_over
from chartloom.mapping.sql import EVENTS, LINE_KEY
from chartloom.sources.sql import ENCOUNTER_ROWS, LINES, RECEIPT_ROWS

_BILLING_UNIT_KEY = "pt, src, unit_date, serial_no"

RECEIPT_TOTALS = Statement(
    f"""
    SELECT {_BILLING_UNIT_KEY}, sum(payer_charge)::BIGINT AS payer_charge,
           sum(patient_charge)::BIGINT AS patient_charge, sum(patient_paid)::BIGINT AS patient_paid,
           sum(nonpay_charge)::BIGINT AS nonpay_charge, count(*) AS receipt_count
    FROM receipt_rows WHERE pt IS NOT NULL AND unit_date IS NOT NULL AND serial_no IS NOT NULL
    GROUP BY ALL
    """,
    receipt_rows=RECEIPT_ROWS,
)

STAYS = Statement(
    """
    SELECT pt, visit_date AS admit_date, max(coalesce(end_day, DATE '9999-12-31')) AS discharge_date
    FROM encounter_rows WHERE src = 'IP' AND pt IS NOT NULL AND visit_date IS NOT NULL GROUP BY ALL
    """,
    encounter_rows=ENCOUNTER_ROWS,
)

LINES_WITH_STAY = Statement(
    """
    SELECT lines.*, admit_date, discharge_date
    FROM lines LEFT JOIN stays
      ON stays.pt = lines.pt AND svc_date BETWEEN admit_date AND discharge_date
    WHERE lines.pt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entry_no ORDER BY admit_date DESC) = 1
    """,
    lines=LINES,
    stays=STAYS,
)

INPATIENT_LINE_STAYS = Statement(
    f"""
    WITH visits AS (
        SELECT *, {row_number_over("admit_date pt src")} AS visit_occurrence_id
        FROM (SELECT DISTINCT pt, visit_date AS admit_date, src FROM encounter_rows
              WHERE src IN ('OP', 'IP') AND pt IS NOT NULL AND visit_date IS NOT NULL))
    SELECT pt, svc_date, order_no, code, amount, admit_date, discharge_date, visit_occurrence_id
    FROM lines_with_stay LEFT JOIN visits USING (pt, admit_date, src) WHERE src = 'IP'
    """,
    lines_with_stay=LINES_WITH_STAY,
)

COST_ALLOCATION = Statement(
    f"""
    WITH billed AS (
        SELECT {LINE_KEY}, CASE src WHEN 'IP' THEN admit_date ELSE svc_date END AS unit_date,
               coalesce(ins_class = '01', false) AS non_covered, amount
        FROM lines_with_stay),
    terms AS (
        SELECT billed.*,
               amount / nullif(sum(amount) OVER (PARTITION BY {_BILLING_UNIT_KEY}, non_covered), 0) AS w,
               payer_charge::DOUBLE AS p, patient_charge::DOUBLE AS c, nonpay_charge::DOUBLE AS n,
               CASE patient_charge WHEN 0 THEN 1 ELSE patient_paid / patient_charge END AS r
        FROM billed LEFT JOIN receipt_totals USING ({_BILLING_UNIT_KEY}))
    SELECT {LINE_KEY}, unit_date, non_covered, amount,
           round(if(non_covered, w * n, w * (p + c - n))) + 0 AS total_charge,
           round(if(non_covered, (w * n) * r, w * (p + (c - n) * r))) + 0 AS total_paid,
           round(if(non_covered, 0, w * p)) + 0 AS paid_by_payer,
           round(if(non_covered, (w * n) * r, NULL)) + 0 AS paid_by_patient
    FROM terms
    """,
    lines_with_stay=LINES_WITH_STAY,
    receipt_totals=RECEIPT_TOTALS,
)

COST_RECONCILIATION = Statement(
    f"""
    WITH compared AS (
        SELECT {_BILLING_UNIT_KEY}, count(non_covered) AS line_count,
               payer_charge + patient_charge AS expected_charge,
               payer_charge + patient_paid AS expected_paid,
               coalesce(sum(total_charge), 0) AS allocated_charge,
               coalesce(sum(total_paid), 0) AS allocated_paid, nonpay_charge,
               coalesce(sum(amount) FILTER (non_covered), 0) AS own_amount,
               coalesce(sum(amount) FILTER (NOT non_covered), 0) AS covered_amount
        FROM receipt_totals LEFT JOIN allocation USING ({_BILLING_UNIT_KEY}) GROUP BY ALL)
    SELECT * EXCLUDE (nonpay_charge, own_amount, covered_amount),
           CASE WHEN line_count = 0 THEN 'no_lines'
                WHEN abs(allocated_charge - expected_charge) <= line_count / 2
                 AND abs(allocated_paid - expected_paid) <= line_count / 2 THEN 'ok'
                WHEN (nonpay_charge <> 0 AND own_amount = 0)
                  OR (expected_charge <> nonpay_charge AND covered_amount = 0) THEN 'unallocatable'
                ELSE 'mismatch' END AS status
    FROM compared
    """,
    allocation=COST_ALLOCATION,
)

COST_ROUTING_AUDIT = Statement(
    f"""
    WITH charged AS (
        SELECT {LINE_KEY}, count(*) AS line_count, sum(amount) AS amount_total
        FROM keyed_lines WHERE amount <> 0 GROUP BY ALL),
    reached AS (
        SELECT {LINE_KEY}, count(*) AS n, string_agg(domain, ',' ORDER BY domain) AS domains
        FROM line_events WHERE map_index = 1 GROUP BY ALL)
    SELECT {LINE_KEY}, coalesce(n, 0)::INTEGER AS domain_count, domains, line_count, amount_total,
           amount_total * (domain_count - 1) AS overstated
    FROM charged LEFT JOIN reached USING ({LINE_KEY}) WHERE domain_count <> 1
    """,
    line_events=EVENTS,
)

MONTHLY_REVENUE = Statement(
    """
    SELECT *, total_charge - total_paid AS unpaid
    FROM (SELECT date_trunc('month', svc_date)::DATE AS month_start, src, non_covered,
                 count(*) AS line_count, count(DISTINCT pt) AS patient_count,
                 count(*) FILTER (amount <> 0 AND total_charge IS NULL) AS unallocated_lines,
                 coalesce(sum(amount), 0) AS amount_total,
                 coalesce(sum(total_charge), 0) AS total_charge,
                 coalesce(sum(total_paid), 0) AS total_paid,
                 coalesce(sum(paid_by_payer), 0) AS paid_by_payer
          FROM allocation WHERE svc_date IS NOT NULL GROUP BY ALL)
    """,
    allocation=COST_ALLOCATION,
)

PATIENT_UNPAID_BALANCES = Statement(
    f"""
    WITH balances AS (
        SELECT {_BILLING_UNIT_KEY}, patient_charge - patient_paid AS unpaid,
               (sum(unpaid) OVER bills)::BIGINT AS balance
        FROM receipt_totals WINDOW bills AS (PARTITION BY pt ORDER BY unit_date, src, serial_no)),
    runs AS (
        SELECT *, count(*) FILTER (balance <= 0) OVER bills AS settlements
        FROM balances WINDOW bills AS (PARTITION BY pt ORDER BY unit_date, src, serial_no))
    SELECT * EXCLUDE (settlements),
           CASE WHEN balance > 0
                THEN min(unit_date) OVER (PARTITION BY pt, settlements, balance > 0)
           END AS owing_since
    FROM runs
    """,
    receipt_totals=RECEIPT_TOTALS,
)
