"""SQL definitions of the id maps and CDM tables produced by a load into an empty warehouse."""

from chartloom.billing.sql import COST_ALLOCATION, INPATIENT_LINE_STAYS
from chartloom.functions.sql import (
    Statement,
    ascending,
    code,
    date,
    descending,
    integer,
    row_number_over,
    text,
)
from chartloom.mapping.sql import EVENTS, LINE_KEY, MAP_ROWS, VALID_CLAIMS
from chartloom.sources.sql import (
    DIAGNOSIS_ROWS,
    ENCOUNTER_ROWS,
    LAB_ITEMS,
    LAB_VALUES,
    LINES,
    PATIENT_ROWS,
)

VISIT_ORDER = "visit_date pt src"
EVENT_ORDER = "svc_date order_no map_index pt src serial_no"
MEASUREMENT_ORDER = (
    "event_date src order_no item_no pt lab_id lr seq serial_no map_index"
)

PERSON_ID_MAP = Statement(
    f"""
    SELECT pt, {row_number_over("pt")} AS person_id
    FROM (SELECT DISTINCT pt FROM patient_rows WHERE pt IS NOT NULL)
    """,
    patient_rows=PATIENT_ROWS,
)

PROVIDER_ID_MAP = Statement(
    f"""
    SELECT doctor AS user_id, {row_number_over("doctor")} AS provider_id
    FROM (SELECT doctor FROM lines UNION SELECT doctor FROM diagnosis_rows
          UNION SELECT doctor FROM patient_rows
          UNION SELECT doctor FROM encounter_rows WHERE src IN ('OP', 'HISTORY'))
    WHERE doctor IS NOT NULL
    """,
    lines=LINES,
    diagnosis_rows=DIAGNOSIS_ROWS,
    patient_rows=PATIENT_ROWS,
    encounter_rows=ENCOUNTER_ROWS,
)

VISIT_ROWS = Statement(
    """
    SELECT * FROM encounter_rows
    WHERE src IN ('OP', 'IP') AND pt IS NOT NULL AND visit_date IS NOT NULL
    """,
    encounter_rows=ENCOUNTER_ROWS,
)

VISIT_ID_MAP = Statement(
    f"""
    SELECT *, {row_number_over(VISIT_ORDER)} AS visit_occurrence_id
    FROM (SELECT DISTINCT pt, visit_date, src FROM visit_rows)
    """,
    visit_rows=VISIT_ROWS,
)

_SHARED_ID_MAPS = {
    "person_ids": PERSON_ID_MAP,
    "provider_ids": PROVIDER_ID_MAP,
    "visit_ids": VISIT_ID_MAP,
}

NUMBERED_EVENTS = Statement(
    f"""
    SELECT *, row_number() OVER (PARTITION BY domain ORDER BY {ascending(EVENT_ORDER)}) AS event_id
    FROM line_events
    """,
    line_events=EVENTS,
)

LINE_EVENT_ID_MAPS = Statement(
    f"""
    SELECT domain, {LINE_KEY}, map_index, event_id
    FROM numbered_events WHERE domain <> 'Measurement'
    """,
    numbered_events=NUMBERED_EVENTS,
)

MEASUREMENT_ID_MAP = Statement(
    f"""
    SELECT {row_number_over(MEASUREMENT_ORDER)} AS measurement_id, *
    FROM (SELECT pt, reg_date AS event_date, 'LAB' AS src, lab_id, item_no, lr, seq,
                 0 AS serial_no, 0 AS order_no, 1 AS map_index
          FROM lab_values WHERE pt IS NOT NULL AND reg_date IS NOT NULL AND lab_id IS NOT NULL
          UNION
          SELECT pt, svc_date, src, NULL, '', '', '', serial_no, order_no, map_index
          FROM line_events WHERE domain = 'Measurement')
    """,
    lab_values=LAB_VALUES,
    line_events=EVENTS,
)

DECODED_PATIENTS = Statement(
    f"""
    SELECT pt, entered_at, entry_no,
           CASE WHEN upper(sex) IN ('M', 'MALE', '남', '남자', '1') THEN 8507
                WHEN upper(sex) IN ('F', 'FEMALE', '여', '여자', '2') THEN 8532
                ELSE 8551 END AS gender_concept_id,
           sex AS gender_source_value,
           nullif({integer("birth[1:4]")}, 0) AS year_of_birth,
           nullif({integer("birth[5:6]")}, 0) AS month_of_birth,
           nullif({integer("birth[7:8]")}, 0) AS day_of_birth,
           {date("birth", "[0-9]{8}")}::TIMESTAMP AS birth_datetime
    FROM patient_rows WHERE pt IS NOT NULL
    """,
    patient_rows=PATIENT_ROWS,
)

PERSON = Statement(
    """
    SELECT person_id, pt AS person_source_value, latest.* EXCLUDE (pt, entered_at, entry_no),
           0 AS race_concept_id, 0 AS ethnicity_concept_id
    FROM (SELECT * FROM decoded_patients QUALIFY entry_no = max(entry_no) OVER (PARTITION BY pt))
         latest JOIN person_ids USING (pt)
    WHERE year_of_birth IS NOT NULL
    """,
    decoded_patients=DECODED_PATIENTS,
    person_ids=PERSON_ID_MAP,
)

PROVIDER = Statement(
    f"""
    SELECT provider_id, coalesce({text("user_name")}, ids.user_id) AS provider_name,
           ids.user_id AS provider_source_value, {text("dept")} AS specialty_source_value,
           nullif({integer("trim(birth, ' ')[1:4]")}, 0) AS year_of_birth,
           0 AS specialty_concept_id, 0 AS gender_concept_id
    FROM provider_ids ids LEFT JOIN staff_accounts staff ON {text("staff.user_id")} = ids.user_id
    QUALIFY row_number() OVER (
        PARTITION BY provider_id ORDER BY {descending("modified_at user_name dept birth")}) = 1
    """,
    provider_ids=PROVIDER_ID_MAP,
)

OUTPATIENT_VISITS = Statement(
    """
    SELECT pt, visit_date, if(bool_or(visit_kind = 'E'), 9203, 9201) AS visit_concept_id,
           min(start_moment) AS visit_start_datetime, max(start_moment) AS visit_end_datetime,
           string_agg(visit_kind, ',' ORDER BY visit_kind) AS visit_source_value,
           max(doctor) AS doctor, count(*) AS registration_count
    FROM visit_rows WHERE src = 'OP' GROUP BY ALL
    """,
    visit_rows=VISIT_ROWS,
)

INPATIENT_VISITS = Statement(
    """
    SELECT pt, visit_date, 9202 AS visit_concept_id, min(start_moment) AS visit_start_datetime,
           coalesce(max(end_day), visit_date) AS visit_end_date,
           max(end_moment) AS visit_end_datetime, max(admit_route) AS admitted_from_source_value,
           max(discharge_reason) AS discharged_to_source_value,
           (SELECT max(doctor) FROM encounter_rows history
            WHERE history.src = 'HISTORY' AND history.pt = stay.pt
              AND history.visit_date = stay.visit_date) AS doctor
    FROM visit_rows stay WHERE src = 'IP' GROUP BY pt, visit_date
    """,
    visit_rows=VISIT_ROWS,
)

ALL_VISITS = Statement(
    """
    SELECT *, 'OP' AS src, visit_date AS visit_end_date FROM outpatient_visits
    UNION ALL BY NAME SELECT *, 'IP' AS src FROM inpatient_visits
    """,
    outpatient_visits=OUTPATIENT_VISITS,
    inpatient_visits=INPATIENT_VISITS,
)

VISIT_OCCURRENCE = Statement(
    """
    SELECT visit_occurrence_id, person_id, visit_concept_id, visit_date AS visit_start_date,
           visit_start_datetime, visit_end_date, visit_end_datetime,
           32817 AS visit_type_concept_id, provider_id, visit_source_value,
           (SELECT min(concept_id) FROM map_rows
            WHERE map_name = 'admit_from' AND code = upper(admitted_from_source_value)
           ) AS admitted_from_concept_id, admitted_from_source_value,
           (SELECT min(concept_id) FROM map_rows
            WHERE map_name = 'discharge_to' AND code = upper(discharged_to_source_value)
           ) AS discharged_to_concept_id, discharged_to_source_value
    FROM all_visits JOIN visit_ids USING (pt, visit_date, src) JOIN person_ids USING (pt)
    LEFT JOIN provider_ids ON user_id = doctor
    """,
    all_visits=ALL_VISITS,
    map_rows=MAP_ROWS,
    **_SHARED_ID_MAPS,
)


def _build_period_statement(
    from_clause: str, end_date_column: str, **dependencies: Statement
) -> Statement:
    return Statement(
        f"""
        SELECT {row_number_over("person_id")} AS observation_period_id, person_id,
               min(visit_date) AS observation_period_start_date,
               max({end_date_column}) AS observation_period_end_date, 32817 AS period_type_concept_id
        FROM {from_clause} GROUP BY person_id
        """,
        **dependencies,
    )


OBSERVATION_PERIOD = _build_period_statement(
    "visit_rows JOIN person_ids USING (pt)",
    "visit_date",
    visit_rows=VISIT_ROWS,
    person_ids=PERSON_ID_MAP,
)

OBSERVATION_PERIOD_FROM_VISITS = _build_period_statement(
    "all_visits JOIN person ON person_source_value = pt",
    "visit_end_date",
    all_visits=ALL_VISITS,
    person=PERSON,
)

_VISIT_JOIN = "LEFT JOIN visit_ids v(pt, svc_date, src) USING (pt, svc_date, src)"


def _deduplicated_diagnoses_sql(code_expr: str) -> str:
    return f"""
        SELECT {row_number_over("person_id svc_date code visit_occurrence_id")} AS condition_occurrence_id,
               *, if(row_i = 0, 32902, 32908) AS condition_status_concept_id,
               32817 AS condition_type_concept_id, {text("dx_code", 50)} AS condition_source_value
        FROM (SELECT *
              FROM (SELECT * REPLACE ({code_expr} AS code) FROM diagnosis_rows)
              JOIN person_ids USING (pt) {_VISIT_JOIN}
              WHERE svc_date IS NOT NULL AND code IS NOT NULL
                AND rule_out IS DISTINCT FROM '1' AND dx_kind IS DISTINCT FROM '5'
              QUALIFY row_number() OVER (PARTITION BY pt, svc_date, code, visit_occurrence_id
                                         ORDER BY row_i IS DISTINCT FROM 0, entry_no) = 1)
    """


CONDITION_OCCURRENCE_WITH_CODE = Statement(
    f"""
    WITH chosen AS ({_deduplicated_diagnoses_sql("code")}),
    best AS (
        SELECT * FROM valid_claims WHERE domain = 'Condition'
        QUALIFY row_number() OVER (
            PARTITION BY code ORDER BY {ascending("concept_id source_concept_id")}) = 1)
    SELECT condition_occurrence_id, person_id, svc_date AS condition_start_date,
           svc_date AS condition_end_date, coalesce(concept_id, 0) AS condition_concept_id,
           source_concept_id AS condition_source_concept_id, condition_status_concept_id,
           condition_type_concept_id, condition_source_value, provider_id, visit_occurrence_id, code
    FROM chosen LEFT JOIN best USING (code) LEFT JOIN provider_ids ON user_id = doctor
    """,
    valid_claims=VALID_CLAIMS,
    **_SHARED_ID_MAPS,
)

CONDITION_OCCURRENCE = Statement(
    "SELECT * EXCLUDE (code) FROM coded_conditions",
    coded_conditions=CONDITION_OCCURRENCE_WITH_CODE,
)

CONDITION_OCCURRENCE_TWO_MAPS = Statement(
    f"""
    WITH chosen AS ({_deduplicated_diagnoses_sql("replace(code, '.', '')")}),
    best AS (
        SELECT *
        FROM (SELECT 1 AS priority, code, concept_id, source_concept_id FROM valid_claims
              WHERE domain = 'Condition'
              UNION ALL
              SELECT 2, replace(code, '.', ''), concept_id, source_concept_id FROM map_rows
              WHERE map_name = 'condition' AND invalid_reason IS NULL)
        QUALIFY row_number() OVER (
            PARTITION BY code
            ORDER BY priority, concept_id NULLS LAST, source_concept_id NULLS FIRST) = 1),
    stay_ends AS (
        SELECT visit_occurrence_id, visit_end_date
        FROM inpatient_visits JOIN visit_ids USING (pt, visit_date) WHERE src = 'IP')
    SELECT condition_occurrence_id, person_id, svc_date AS condition_start_date, code,
           visit_occurrence_id, coalesce(visit_end_date, svc_date) AS condition_end_date,
           coalesce(concept_id, 0) AS condition_concept_id,
           source_concept_id AS condition_source_concept_id, condition_status_concept_id,
           condition_type_concept_id, condition_source_value
    FROM chosen LEFT JOIN best USING (code) LEFT JOIN stay_ends USING (visit_occurrence_id)
    """,
    diagnosis_rows=DIAGNOSIS_ROWS,
    valid_claims=VALID_CLAIMS,
    inpatient_visits=INPATIENT_VISITS,
    person_ids=PERSON_ID_MAP,
    visit_ids=VISIT_ID_MAP,
)

NOTE = Statement(
    f"""
    SELECT {row_number_over("pt svc_date src body")} AS note_id, person_id, svc_date AS note_date,
           body AS note_text, visit_occurrence_id, 32817 AS note_type_concept_id,
           706391 AS note_class_concept_id, 32678 AS encoding_concept_id,
           4175771 AS language_concept_id
    FROM (SELECT {text("pt")} AS pt, {text("src")} AS src, {date("svc_date")} AS svc_date, body
          FROM clinical_notes)
    JOIN person_ids USING (pt) {_VISIT_JOIN}
    WHERE src IN ('OP', 'IP') AND {text("body")} IS NOT NULL
    """,
    person_ids=PERSON_ID_MAP,
    visit_ids=VISIT_ID_MAP,
)

TEXT_TRANSFER = Statement(
    r"""
    SELECT note_id, person_id, note_date, note_text, visit_occurrence_id,
           concat(note_id, '|', person_id, '|', note_date, '|',
                  note_text.replace('\', '\\').replace(chr(13), '\r').replace(chr(10), '\n')
                           .replace('|', '\|'),
                  '|', visit_occurrence_id) AS line_text
    FROM note
    """,
    note=NOTE,
)

LINKED_EVENTS = Statement(
    f"""
    SELECT *, {text("claim_code", 50)} AS source_value
    FROM numbered_events JOIN person_ids USING (pt) {_VISIT_JOIN}
    LEFT JOIN provider_ids ON user_id = doctor
    """,
    numbered_events=NUMBERED_EVENTS,
    **_SHARED_ID_MAPS,
)


def _build_line_event_statement(
    table: str, extra_columns: str, source_value_expr: str = "source_value"
) -> Statement:
    domain = table.split("_")[0]
    return Statement(
        f"""
        SELECT event_id AS {table}_id, person_id, concept_id AS {domain}_concept_id,
               source_concept_id AS {domain}_source_concept_id, 32817 AS {domain}_type_concept_id,
               provider_id, visit_occurrence_id, {source_value_expr} AS {domain}_source_value,
               {extra_columns}
        FROM linked_events WHERE domain = '{domain.title()}'
        """,
        linked_events=LINKED_EVENTS,
    )


DRUG_EXPOSURE = _build_line_event_statement(
    "drug_exposure",
    """svc_date AS drug_exposure_start_date,
    CASE WHEN coalesce(days_supply, 1)::BIGINT - 1
              BETWEEN DATE '0001-01-01' - svc_date AND DATE '9999-12-31' - svc_date
         THEN svc_date + coalesce(days_supply, 1) - 1 END AS drug_exposure_end_date,
    days_supply, dose * freq AS quantity""",
)
PROCEDURE_OCCURRENCE = _build_line_event_statement(
    "procedure_occurrence", "svc_date AS procedure_date"
)
OBSERVATION = _build_line_event_statement("observation", "svc_date AS observation_date")
DEVICE_EXPOSURE = _build_line_event_statement(
    "device_exposure",
    "svc_date AS device_exposure_start_date",
    "left(replace(concat(trim(claim_code, ' '), ' - ', item_name), '|', '/'), 50)",
)

PROCEDURES_BY_STAY = Statement(
    """
    SELECT event_id AS procedure_occurrence_id, person_id, svc_date AS procedure_date,
           CASE src WHEN 'OP' THEN visit_occurrence_id ELSE (
               SELECT max(line.visit_occurrence_id) FROM line_stays line
               WHERE line.pt = event.pt AND line.svc_date = event.svc_date)
           END AS visit_occurrence_id
    FROM linked_events event WHERE domain = 'Procedure'
    """,
    linked_events=LINKED_EVENTS,
    line_stays=INPATIENT_LINE_STAYS,
)

ENRICHED_LAB_VALUES = Statement(
    f"""
    WITH lab_map AS (
        SELECT lab_key, item_key, min(concept_id) AS either, min(left_concept) AS left_eye,
               min(right_concept) AS right_eye
        FROM map_rows WHERE map_name = 'lab' GROUP BY ALL)
    SELECT lab_values.*,
           CASE WHEN upper(lr) IN ('R', 'OD', '우', 'RIGHT', 'RIGHTEYE', 'RIGHT EYE', 'OD(우)')
                THEN 'R'
                WHEN upper(lr) IN ('L', 'OS', '좌', 'LEFT', 'LEFTEYE', 'LEFT EYE', 'OS(좌)')
                THEN 'L' END AS eye,
           coalesce(CASE eye WHEN 'R' THEN right_eye WHEN 'L' THEN left_eye END, either, 0)
               AS measurement_concept_id,
           concat(lab_name, ' - ', item_name, ' - ', symbol, ' - ', lr) AS measurement_source_value
    FROM lab_values JOIN lab_items USING (lab_id, item_no)
    LEFT JOIN lab_map ON lab_key = {code("lab_name")} AND item_key = {code("item_name")}
    WHERE pt IS NOT NULL AND reg_date IS NOT NULL
    """,
    map_rows=MAP_ROWS,
    lab_values=LAB_VALUES,
    lab_items=LAB_ITEMS,
)

LAB_MEASUREMENTS = Statement(
    """
    SELECT pt, reg_date AS measurement_date, lab_id, item_no, lr, seq, eye, measurement_concept_id,
           value AS value_source_value, value_as_number, measurement_source_value
    FROM described_values
    QUALIFY row_number() OVER (
        PARTITION BY pt, reg_date, lab_id, item_no, lr, seq ORDER BY entered_at, value) = 1
    """,
    described_values=ENRICHED_LAB_VALUES,
)

LAB_MEASUREMENTS_ALL_VISITS = Statement(
    """
    SELECT person_id, visit_occurrence_id, reg_date AS measurement_date, lab_id, item_no, eye,
           measurement_concept_id, value_as_number, raw_value AS value_source_value
    FROM described_values JOIN person_ids USING (pt)
    JOIN visit_ids v(pt, reg_date) USING (pt, reg_date)
    """,
    described_values=ENRICHED_LAB_VALUES,
    person_ids=PERSON_ID_MAP,
    visit_ids=VISIT_ID_MAP,
)

MEASUREMENT = Statement(
    f"""
    SELECT measurement_id, person_id, measurement_concept_id,
           NULL::INTEGER AS measurement_source_concept_id, 32817 AS measurement_type_concept_id,
           measurement_date, value_as_number, value_source_value, measurement_source_value,
           NULL::BIGINT AS provider_id,
           (SELECT arg_min(visit_occurrence_id, v.src) FROM visit_ids v
            WHERE v.pt = readings.pt AND visit_date = measurement_date) AS visit_occurrence_id
    FROM readings JOIN person_ids USING (pt)
    JOIN measurement_ids m(measurement_id, pt, measurement_date)
      USING (pt, measurement_date, lab_id, item_no, lr, seq)
    UNION ALL
    SELECT measurement_id, person_id, concept_id, source_concept_id, 32817, svc_date, NULL, NULL,
           source_value, provider_id, visit_occurrence_id
    FROM linked_events
    JOIN measurement_ids m(measurement_id, pt, svc_date) USING ({LINE_KEY}, map_index)
    WHERE domain = 'Measurement'
    """,
    readings=LAB_MEASUREMENTS,
    linked_events=LINKED_EVENTS,
    measurement_ids=MEASUREMENT_ID_MAP,
)

COST = Statement(
    f"""
    WITH first_events AS (
        SELECT domain, {LINE_KEY}, event_id FROM line_event_ids WHERE map_index = 1
        UNION ALL
        SELECT 'Measurement', pt, event_date, src, serial_no, order_no, measurement_id
        FROM measurement_ids WHERE map_index = 1)
    SELECT {row_number_over("domain event_id amount label")} AS cost_id, domain AS cost_domain_id,
           event_id AS cost_event_id, 32817 AS cost_type_concept_id,
           44818598 AS currency_concept_id, amount AS total_cost, total_charge, total_paid,
           paid_by_payer, paid_by_patient, label AS revenue_code_source_value
    FROM (SELECT *, if(non_covered, '비급여', '급여') AS label FROM allocation WHERE amount <> 0)
    JOIN first_events USING ({LINE_KEY})
    """,
    line_event_ids=LINE_EVENT_ID_MAPS,
    measurement_ids=MEASUREMENT_ID_MAP,
    allocation=COST_ALLOCATION,
)

TABLES = {
    "provider": PROVIDER,
    "person": PERSON,
    "visit_occurrence": VISIT_OCCURRENCE,
    "observation_period": OBSERVATION_PERIOD,
    "condition_occurrence": CONDITION_OCCURRENCE,
    "drug_exposure": DRUG_EXPOSURE,
    "procedure_occurrence": PROCEDURE_OCCURRENCE,
    "device_exposure": DEVICE_EXPOSURE,
    "measurement": MEASUREMENT,
    "observation": OBSERVATION,
    "cost": COST,
    "note": NOTE,
}

# The concept id column and date column of each event table.
EVENT_COLUMNS = {
    "condition_occurrence": ("condition_concept_id", "condition_start_date"),
    "drug_exposure": ("drug_concept_id", "drug_exposure_start_date"),
    "procedure_occurrence": ("procedure_concept_id", "procedure_date"),
    "device_exposure": ("device_concept_id", "device_exposure_start_date"),
    "measurement": ("measurement_concept_id", "measurement_date"),
    "observation": ("observation_concept_id", "observation_date"),
}
