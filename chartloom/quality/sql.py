"""Data quality checks in SQL, run on tables after all surrogate keys have been assigned."""

from chartloom.cdm.sql import EVENT_COLUMNS, PERSON, TABLES
from chartloom.functions.sql import Statement, date, text, union_all
from chartloom.mapping.sql import ROUTES, VALID_CLAIMS
from chartloom.model.tables import CDM_TABLES
from chartloom.model.vocabulary import VOCABULARY_TABLES
from chartloom.sources.sql import (
    DIAGNOSIS_ROWS,
    ENCOUNTER_ROWS,
    LAB_ITEMS,
    LAB_VALUES,
    LINES,
    PATIENT_ROWS,
)
from chartloom.vocabulary.sql import TYPED_TABLES, VOCABULARY_CONCEPTS

_REQUIRED_COLUMNS = {
    "provider": "",
    "person": "gender_concept_id year_of_birth race_concept_id ethnicity_concept_id",
    "visit_occurrence": """person_id visit_type_concept_id visit_concept_id visit_start_date
        visit_end_date""",
    "observation_period": """person_id period_type_concept_id observation_period_start_date
        observation_period_end_date""",
    **{
        table: f"person_id {concept_col.replace('_concept', '_type_concept')} {concept_col} {date_col}"
        + (" drug_exposure_end_date" if table == "drug_exposure" else "")
        for table, (concept_col, date_col) in EVENT_COLUMNS.items()
    },
    "cost": "cost_type_concept_id cost_event_id cost_domain_id",
    "note": """person_id note_type_concept_id note_date note_text note_class_concept_id
        encoding_concept_id language_concept_id""",
}

CHECK_NOT_NULL = Statement(
    union_all(
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
            count(*) - count({column}) AS null_count FROM {table}"""
        for table, columns in _REQUIRED_COLUMNS.items()
        for column in (f"{table}_id", *columns.split())
    ),
    **TABLES,
)

_TEXT_COLUMNS = {
    "person": "person_source_value gender_source_value",
    "provider": "provider_name provider_source_value specialty_source_value",
    "visit_occurrence": "visit_source_value admitted_from_source_value discharged_to_source_value",
    "condition_occurrence": "condition_source_value",
    "drug_exposure": "drug_source_value",
    "procedure_occurrence": "procedure_source_value",
    "device_exposure": "device_source_value",
    "measurement": "measurement_source_value value_source_value",
    "observation": "observation_source_value",
}


def _text_lengths_sql(table: str, column: str) -> str:
    limit = 255 if column == "provider_name" else 50
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {limit} AS length_limit,
        count({column}) AS value_count,
        count(*) FILTER (length({column}) > {limit}) AS too_long_count,
        coalesce(max(length({column})), 0)::INTEGER AS max_length FROM {table}"""


CHECK_TEXT_LENGTHS = Statement(
    union_all(
        _text_lengths_sql(table, c)
        for table, columns in _TEXT_COLUMNS.items()
        for c in columns.split()
    ),
    **{table: TABLES[table] for table in _TEXT_COLUMNS},
)


def _orphan_counts_sql(labels: str, table: str, column: str, parent: str) -> str:
    return f"""SELECT {labels}, count(*) AS checked_rows, count(*) FILTER (lost) AS orphan_rows,
        count(DISTINCT value) FILTER (lost) AS orphan_values
        FROM (SELECT {column} AS value,
                     NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent}_id = c.{column}) AS lost
              FROM {table} c WHERE value IS NOT NULL)"""


_PARENT_TABLES = {
    **dict.fromkeys(EVENT_COLUMNS, "person visit_occurrence provider concept"),
    "note": "person visit_occurrence",
    "visit_occurrence": "person provider",
    "observation_period": "person",
}

CHECK_FOREIGN_KEYS = Statement(
    union_all(
        _orphan_counts_sql(
            f"'{table}' AS table_name, '{parent}' AS parent_table",
            table,
            EVENT_COLUMNS[table][0] if parent == "concept" else f"{parent}_id",
            parent,
        )
        for table, parents in _PARENT_TABLES.items()
        for parent in parents.split()
    ),
    concept=VOCABULARY_CONCEPTS,
    **{table: statement for table, statement in TABLES.items() if table != "cost"},
)

_VOCABULARY_FOREIGN_KEYS = (
    ("concept", "domain_id", "domain"),
    ("concept", "vocabulary_id", "vocabulary"),
    ("concept", "concept_class_id", "concept_class"),
    ("concept_relationship", "relationship_id", "relationship"),
    ("concept_relationship", "concept_id_1", "concept"),
    ("concept_relationship", "concept_id_2", "concept"),
    ("concept_ancestor", "ancestor_concept_id", "concept"),
    ("concept_ancestor", "descendant_concept_id", "concept"),
    ("concept_synonym", "concept_id", "concept"),
    ("drug_strength", "drug_concept_id", "concept"),
    ("drug_strength", "ingredient_concept_id", "concept"),
    ("code_maps", "target_concept", "concept"),
)
_CLAIM_TARGETS = "(SELECT concept_id AS target_concept FROM valid_claims)"

CHECK_VOCABULARY_REFERENCES = Statement(
    union_all(
        _orphan_counts_sql(
            f"'{table}' AS table_name, '{column}' AS column_name",
            _CLAIM_TARGETS if table == "code_maps" else table,
            column,
            parent,
        )
        for table, column, parent in _VOCABULARY_FOREIGN_KEYS
    ),
    valid_claims=VALID_CLAIMS,
    **TYPED_TABLES,
)


def _key_uniqueness_sql(label: str, table: str, key: str) -> str:
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key.split(", "))
    return f"""SELECT '{label}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
        (SELECT count(*) FROM {table} WHERE NOT ({key_not_null})) AS null_key_rows,
        count(*) AS distinct_keys, count(*) FILTER (copies > 1) AS repeated_keys,
        coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows, coalesce(max(copies), 0) AS max_copies
        FROM (SELECT count(*) AS copies FROM {table} WHERE {key_not_null} GROUP BY {key})"""


LAB_RUNS = Statement(f"""
    SELECT {text("pt")} AS pt, {date("reg_date")} AS reg_date, lab_id,
           coalesce({text("lr")}, '') AS lr, coalesce({text("seq")}, '') AS seq
    FROM lab_results
""")

CHECK_UNIQUE_KEYS = Statement(
    union_all(
        [
            _key_uniqueness_sql("patients", "patient_rows", "pt"),
            _key_uniqueness_sql(
                "charge_lines", "lines", "pt, svc_date, src, serial_no, order_no"
            ),
            _key_uniqueness_sql(
                "lab_results", "lab_runs", "pt, reg_date, lab_id, lr, seq"
            ),
            _key_uniqueness_sql("concept", "concept", "concept_id"),
            _key_uniqueness_sql("person", "person", "person_id"),
        ]
    ),
    lines=LINES,
    lab_runs=LAB_RUNS,
    concept=VOCABULARY_CONCEPTS,
    person=PERSON,
)

_TABLE_SCHEMAS = {**CDM_TABLES, **VOCABULARY_TABLES}


def _pad_missing_columns(table: str, statement: Statement) -> Statement:
    null_columns = ", ".join(
        f"NULL::{field.data_type.removesuffix('_ntz')} AS {field.name}"
        for field in _TABLE_SCHEMAS[table].fields
    )
    return Statement(
        f"FROM {table} UNION ALL BY NAME SELECT {null_columns} WHERE false",
        **{table: statement},
    )


def _violations_sql(table: str) -> str:
    violation_structs = []
    for field in _TABLE_SCHEMAS[table].fields:
        name, parent = field.name, field.parent
        parent_exists = (
            f"{name} IN (SELECT {parent}_id FROM {parent})"
            if parent in _TABLE_SCHEMAS
            else "false"
        )
        rules = {
            "not_null": field.required and f"count(*) - count({name})",
            "length": field.max_length
            and f"count(*) FILTER (length({name}) > {field.max_length})",
            "primary_key": name == f"{table}_id"
            and f"count({name}) - count(DISTINCT {name})",
            "foreign_key": parent
            and f"count({name}) - count(*) FILTER ({parent_exists})",
        }
        violation_structs += [
            f"{{column_name: '{name}', rule: '{rule}', violating_rows: {count_sql}}}"
            for rule, count_sql in rules.items()
            if count_sql
        ]
    return f"""SELECT '{table}' AS table_name, unnest([{", ".join(violation_structs)}], recursive := true)
        FROM full_{table}"""


CONSTRAINT_REPORT = Statement(
    union_all(map(_violations_sql, _TABLE_SCHEMAS)),
    **{
        f"full_{name}": _pad_missing_columns(name, statement)
        for name, statement in (TABLES | TYPED_TABLES).items()
    },
)

_END_DATE_COLUMNS = {
    "condition_occurrence": "condition_end_date",
    "drug_exposure": "drug_exposure_end_date",
}

CHECK_EVENT_DATES = Statement(
    union_all(
        f"""SELECT '{table}' AS table_name, count(*) AS row_count,
            count(*) FILTER (observation_period_id IS NULL) AS no_period,
            count(*) FILTER ({date_col} < observation_period_start_date
                             OR {date_col} > observation_period_end_date) AS outside_period,
            count(*) FILTER (year({date_col}) < year_of_birth) AS before_birth,
            count(*) FILTER ({_END_DATE_COLUMNS.get(table, date_col)} < {date_col}) AS end_before_start,
            count(*) FILTER (visit_occurrence_id IS NULL) AS no_visit
        FROM {table} LEFT JOIN observation_period USING (person_id)
        LEFT JOIN person USING (person_id)"""
        for table, (_, date_col) in EVENT_COLUMNS.items()
    ),
    **{
        table: TABLES[table]
        for table in ("person", "observation_period", *EVENT_COLUMNS)
    },
)

_EXCLUSION_RULES = {
    "encounter": (
        "WHEN visit_date IS NULL THEN 'no_date'",
        "encounter_rows WHERE src IN ('OP', 'IP')",
    ),
    "diagnosis": (
        """WHEN svc_date IS NULL THEN 'no_date' WHEN code IS NULL THEN 'no_code'
        WHEN rule_out = '1' OR dx_kind = '5' THEN 'unconfirmed'""",
        "diagnosis_rows",
    ),
    "charge_line": (
        """WHEN svc_date IS NULL THEN 'no_date'
        WHEN serial_no IS NULL OR order_no IS NULL THEN 'no_line_number'
        WHEN (fee_class = 3 OR route_code IN (SELECT code FROM routes)) IS NOT TRUE
        THEN 'no_domain'""",
        "lines",
    ),
    "lab_value": (
        "WHEN reg_date IS NULL THEN 'no_date' WHEN slot IS NULL THEN 'unnamed_slot'",
        "lab_values LEFT JOIN lab_items USING (lab_id, item_no)",
    ),
    "note": (
        f"WHEN {text('body')} IS NULL THEN 'no_text'",
        f"""(SELECT {text("pt")} AS pt, body FROM clinical_notes
        WHERE {text("src")} IN ('OP', 'IP'))""",
    ),
}

SOURCE_RECORD_ATTRITION = Statement(
    union_all(
        f"""SELECT '{record_kind}' AS record_kind, outcome, count(*) AS record_count,
            count(DISTINCT pt) AS patient_count
        FROM (SELECT pt, CASE WHEN pt IS NULL THEN 'no_patient' {exclusion_clauses}
                              WHEN pt IN (SELECT pt FROM patient_rows) THEN 'converted'
                              ELSE 'unknown_patient' END AS outcome
              FROM {source_sql})
        GROUP BY outcome"""
        for record_kind, (exclusion_clauses, source_sql) in _EXCLUSION_RULES.items()
    ),
    patient_rows=PATIENT_ROWS,
    encounter_rows=ENCOUNTER_ROWS,
    diagnosis_rows=DIAGNOSIS_ROWS,
    lines=LINES,
    routes=ROUTES,
    lab_values=LAB_VALUES,
    lab_items=LAB_ITEMS,
)
