"""SQL implementations of counts, eras, cohorts and outcomes, plus exact baselines for estimates."""

from chartloom.cdm.sql import (
    CONDITION_OCCURRENCE,
    DRUG_EXPOSURE,
    EVENT_COLUMNS,
    LAB_MEASUREMENTS,
    OBSERVATION_PERIOD,
    PERSON,
    PROCEDURE_OCCURRENCE,
    TABLES,
    VISIT_ROWS,
)
from chartloom.functions.sql import Statement, union_all
from chartloom.mapping.sql import EVENTS
from chartloom.sources.sql import LINES
from chartloom.vocabulary.sql import CONCEPT_ANCESTOR_CLOSURE, TYPED_TABLES

CLINICAL_EVENTS = Statement(
    union_all(
        f"""SELECT '{table}' AS table_name, person_id, {concept_col} AS concept_id,
            year({date_col})::INTEGER AS event_year FROM {table}"""
        for table, (concept_col, date_col) in EVENT_COLUMNS.items()
    ),
    **{table: TABLES[table] for table in EVENT_COLUMNS},
)

CONCEPT_PREVALENCE = Statement(
    """
    SELECT table_name, concept_id, event_year, count(*) AS record_count,
           count(DISTINCT person_id) AS person_count, person_count / everyone AS person_share
    FROM clinical_events
    JOIN (SELECT table_name, event_year, count(DISTINCT person_id) AS everyone
          FROM clinical_events GROUP BY ALL) USING (table_name, event_year)
    GROUP BY table_name, concept_id, event_year, everyone HAVING person_count > 5
    """,
    clinical_events=CLINICAL_EVENTS,
)

CONCEPT_COUNTS_WITH_DESCENDANTS = Statement(
    """
    WITH family(head, concept_id) AS (
        SELECT ancestor_concept_id, descendant_concept_id FROM concept_ancestor
        UNION SELECT ancestor_concept_id, descendant_concept_id FROM closure
        UNION SELECT concept_id, concept_id FROM clinical_events)
    SELECT head AS concept_id, count(*) FILTER (family.concept_id = head) AS record_count,
           count(*) AS family_record_count, count(DISTINCT person_id) AS family_person_count
    FROM clinical_events JOIN family USING (concept_id)
    WHERE family.concept_id <> 0 AND head IS NOT NULL GROUP BY head
    """,
    clinical_events=CLINICAL_EVENTS,
    concept_ancestor=TYPED_TABLES["concept_ancestor"],
    closure=CONCEPT_ANCESTOR_CLOSURE,
)

OBSERVED_PERSONS = Statement(
    """
    SELECT person.*, observation_period_start_date AS first_day,
           observation_period_end_date AS last_day
    FROM person JOIN observation_period USING (person_id)
    """,
    person=PERSON,
    observation_period=OBSERVATION_PERIOD,
)

OBSERVED_POPULATION = Statement(
    """
    SELECT y::INTEGER AS calendar_year, gender_concept_id,
           (floor((y - year_of_birth) / 10) * 10)::INTEGER AS age_band,
           if(count(*) > 5, count(*), NULL) AS person_count,
           if(count(*) > 5, sum(least(last_day, make_date(y, 12, 31))
                                - greatest(first_day, make_date(y, 1, 1)) + 1), NULL)::BIGINT
               AS person_days
    FROM (SELECT *, unnest(generate_series(year(first_day), year(last_day))) AS y
          FROM observed_persons)
    GROUP BY calendar_year, gender_concept_id, age_band
    """,
    observed_persons=OBSERVED_PERSONS,
)

CONDITION_ERAS = Statement(
    """
    WITH days AS (
        SELECT person_id, condition_concept_id, condition_start_date AS day, count(*) AS n
        FROM condition_occurrence WHERE condition_concept_id <> 0 GROUP BY ALL),
    marked AS (
        SELECT *, coalesce(day - lag(day) OVER course > 30, true) AS opens FROM days
        WINDOW course AS (PARTITION BY person_id, condition_concept_id ORDER BY day)),
    placed AS (
        SELECT *, max(day) FILTER (opens) OVER course AS condition_era_start_date FROM marked
        WINDOW course AS (PARTITION BY person_id, condition_concept_id ORDER BY day))
    SELECT person_id, condition_concept_id, condition_era_start_date,
           max(day) AS condition_era_end_date, sum(n)::BIGINT AS condition_occurrence_count
    FROM placed GROUP BY ALL
    """,
    condition_occurrence=CONDITION_OCCURRENCE,
)

DRUG_ERAS = Statement(
    """
    WITH covered AS (
        SELECT person_id, ingredient_concept_id, day,
               count(*) FILTER (day = drug_exposure_start_date) AS starts
        FROM (SELECT *, drug_exposure_start_date + unnest(generate_series(
                         0, greatest(drug_exposure_end_date - drug_exposure_start_date, 0)
                     ))::INTEGER AS day
              FROM drug_exposure
              JOIN (SELECT DISTINCT drug_concept_id, ingredient_concept_id FROM drug_strength
                    WHERE ingredient_concept_id IS NOT NULL) USING (drug_concept_id))
        GROUP BY ALL),
    marked AS (
        SELECT *, coalesce(day - lag(day) OVER course > 30, true) AS opens FROM covered
        WINDOW course AS (PARTITION BY person_id, ingredient_concept_id ORDER BY day)),
    placed AS (
        SELECT *, max(day) FILTER (opens) OVER course AS drug_era_start_date FROM marked
        WINDOW course AS (PARTITION BY person_id, ingredient_concept_id ORDER BY day))
    SELECT person_id, ingredient_concept_id, drug_era_start_date, max(day) AS drug_era_end_date,
           sum(starts)::BIGINT AS drug_exposure_count,
           (max(day) - min(day) + 1 - count(*))::INTEGER AS gap_days
    FROM placed GROUP BY ALL
    """,
    drug_exposure=DRUG_EXPOSURE,
    drug_strength=TYPED_TABLES["drug_strength"],
)

FIRST_PROCEDURE_COHORTS = Statement(
    """
    SELECT procedure_concept_id AS cohort_definition_id, person_id AS subject_id,
           min(procedure_date) AS cohort_start_date, last_day AS cohort_end_date
    FROM procedure_occurrence JOIN observed_persons USING (person_id)
    WHERE procedure_concept_id <> 0 GROUP BY procedure_concept_id, person_id, first_day, last_day
    HAVING cohort_start_date - first_day >= 365 AND cohort_start_date <= last_day
    """,
    procedure_occurrence=PROCEDURE_OCCURRENCE,
    observed_persons=OBSERVED_PERSONS,
)

COHORT_INCIDENCE_RATES = Statement(
    """
    WITH onsets AS (
        SELECT person_id AS subject_id, condition_concept_id AS outcome_concept_id,
               min(condition_start_date) AS onset
        FROM condition_occurrence WHERE condition_concept_id <> 0 GROUP BY ALL
    ), risks AS (
        SELECT *, least(cohort_start_date + 365, cohort_end_date, onset) AS last_day
        FROM cohort_entries CROSS JOIN (SELECT DISTINCT outcome_concept_id FROM onsets)
        LEFT JOIN onsets USING (subject_id, outcome_concept_id))
    SELECT cohort_definition_id, outcome_concept_id, count(*) AS persons_at_risk,
           sum(last_day - cohort_start_date)::BIGINT AS days_at_risk,
           count(*) FILTER (onset = last_day) AS case_count,
           case_count / persons_at_risk AS incidence_proportion,
           case_count * 365250 / days_at_risk AS incidence_rate
    FROM risks WHERE last_day > cohort_start_date
    GROUP BY cohort_definition_id, outcome_concept_id HAVING case_count > 0
    """,
    cohort_entries=FIRST_PROCEDURE_COHORTS,
    condition_occurrence=CONDITION_OCCURRENCE,
)

LAB_CHANGE_AROUND_DEVICE = Statement(
    """
    WITH daily AS (
        SELECT pt, lab_id, item_no, eye, index_date, measurement_date AS day,
               median(value_as_number) AS value
        FROM readings JOIN (SELECT pt, min(svc_date) AS index_date FROM line_events
                            WHERE domain = 'Device' GROUP BY pt) USING (pt)
        WHERE eye IS NOT NULL AND value_as_number IS NOT NULL GROUP BY ALL)
    SELECT pt, lab_id, item_no, eye, index_date, b.day AS before_date, a.day AS after_date,
           b.value AS before_value, a.value AS after_value,
           round(a.value - b.value, 6) + 0 AS value_change
    FROM daily b JOIN daily a USING (pt, lab_id, item_no, eye, index_date)
    WHERE index_date - b.day BETWEEN 1 AND 180 AND a.day - index_date BETWEEN 1 AND 180
    QUALIFY row_number() OVER (PARTITION BY pt, lab_id, item_no, eye ORDER BY b.day DESC, a.day) = 1
    """,
    readings=LAB_MEASUREMENTS,
    line_events=EVENTS,
)

EXACT_PERSONS_PER_CODE = Statement(
    """
    SELECT code, coalesce(year_text, 'all') AS period, count(*) AS line_count,
           count(DISTINCT pt) AS patients
    FROM (SELECT *, lpad(year(svc_date)::VARCHAR, 4, '0') AS year_text FROM lines)
    WHERE pt IS NOT NULL AND svc_date IS NOT NULL AND code IS NOT NULL
    GROUP BY GROUPING SETS ((code, year_text), (code))
    """,
    lines=LINES,
)

SORTED_LAB_VALUES = Statement(
    """
    SELECT lab_id, item_no, coalesce(eye, 'none') AS eye,
           list_sort(list(value_as_number)) AS numbers
    FROM readings WHERE value_as_number IS NOT NULL GROUP BY ALL
    """,
    readings=LAB_MEASUREMENTS,
)

ADMISSION_OUTCOMES = Statement(
    """
    SELECT person_id, bool_or(src = 'IP' AND year(visit_date) = 2024) AS admitted
    FROM visit_rows JOIN person ON person_source_value = pt
    GROUP BY person_id HAVING bool_or(src = 'OP' AND year(visit_date) = 2023)
    """,
    visit_rows=VISIT_ROWS,
    person=PERSON,
)
