"""SQL equivalents of the streaming results after all input has arrived, excluding generated IDs."""

from chartloom.cdm.sql import DECODED_PATIENTS, OUTPATIENT_VISITS
from chartloom.functions.sql import Statement
from chartloom.mapping.sql import EVENTS, LINE_KEY, VALID_CLAIMS
from chartloom.sources.sql import LAB_ITEMS, LINES, RECEIPT_ROWS, build_lab_values

CURRENT_PERSONS = Statement(
    """
    SELECT pt AS person_source_value, gender_concept_id, gender_source_value,
           last_year AS year_of_birth, month_of_birth, day_of_birth, birth_datetime
    FROM decoded_patients
    JOIN (SELECT pt, arg_max(year_of_birth, entry_no) AS last_year FROM decoded_patients
          WHERE year_of_birth IS NOT NULL GROUP BY pt) USING (pt)
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY pt)
    """,
    decoded_patients=DECODED_PATIENTS,
)

CURRENT_OUTPATIENT_VISITS = Statement(
    "SELECT * EXCLUDE (visit_source_value) FROM outpatient_visits",
    outpatient_visits=OUTPATIENT_VISITS,
)

ROUTED_LINES = Statement(
    f"SELECT domain, {LINE_KEY}, code, concept_id, source_concept_id FROM line_events",
    line_events=EVENTS,
)

BILLING_BALANCES = Statement(
    """
    SELECT pt, unit_date, serial_no, count(entry_no) AS line_count,
           count(payer_charge) AS receipt_count, coalesce(sum(amount), 0) AS line_total,
           coalesce(sum(payer_charge + patient_charge), 0)::BIGINT AS billed,
           coalesce(sum(payer_charge + patient_paid), 0)::BIGINT AS paid,
           CASE WHEN receipt_count = 0 THEN 'no_receipt' WHEN line_count = 0 THEN 'no_lines'
                ELSE 'matched' END AS status
    FROM (SELECT *, svc_date AS unit_date FROM lines UNION ALL BY NAME SELECT * FROM receipt_rows)
    WHERE src = 'OP' AND pt IS NOT NULL AND unit_date IS NOT NULL AND serial_no IS NOT NULL
    GROUP BY pt, unit_date, serial_no
    """,
    lines=LINES,
    receipt_rows=RECEIPT_ROWS,
)

MONTHLY_LAB_VALUES = Statement(
    """
    SELECT date_trunc('month', reg_date)::DATE AS month_start, lab_id, item_no,
           count(*) AS value_count, count(value_as_number) AS numeric_count,
           min(value_as_number) AS min_value, max(value_as_number) AS max_value
    FROM distinct_values SEMI JOIN lab_items USING (lab_id, item_no)
    WHERE reg_date IS NOT NULL GROUP BY ALL
    """,
    distinct_values=build_lab_values("(SELECT DISTINCT * FROM lab_results)"),
    lab_items=LAB_ITEMS,
)

WEEKLY_UNMAPPED_CODES = Statement(
    """
    SELECT date_trunc('week', entered_at)::DATE AS week_start, code, count(*) AS line_count,
           count(*) FILTER (entered_at::DATE - svc_date > 7) AS late_lines,
           coalesce(sum(amount), 0) AS amount_total, min(entered_at) AS first_entered_at
    FROM lines ANTI JOIN valid_claims USING (code)
    WHERE pt IS NOT NULL AND code IS NOT NULL GROUP BY ALL
    """,
    lines=LINES,
    valid_claims=VALID_CLAIMS,
)
