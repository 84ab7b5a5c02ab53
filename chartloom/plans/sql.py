"""SQL for the expected warehouse state after full loads and two-stage loads.

A second run is derived from two fresh builds, one over historical data and one over all data.
Existing keys keep their ids from the first build, and new keys get subsequent ids in the order
of the second build.
"""

from chartloom.cdm import sql as cdm
from chartloom.functions.sql import Statement, union_all
from chartloom.mapping.sql import LINE_KEY
from chartloom.sources.sql import LINES

BEFORE_CUTOFF = "entered_at < TIMESTAMP '2024-01-01'"
_INCREMENTAL_TABLES = (
    "patients encounters diagnoses charge_lines receipts lab_results clinical_notes"
)


def restrict_to_history(statement: Statement) -> Statement:
    """Restrict the statement to source rows entered before the cutoff."""
    history_ctes = ", ".join(
        f"{table} AS (SELECT * FROM {table} WHERE {BEFORE_CUTOFF})"
        for table in _INCREMENTAL_TABLES.split()
    )
    return Statement(f"WITH {history_ctes} SELECT * FROM ({statement})")


def _stable_ids_after_history(id_map: Statement, *id_args: str) -> Statement:
    return build_stable_ids(restrict_to_history(id_map), id_map, *id_args)


def build_stable_ids(
    initial_map: str, id_map: str, id_column: str, key: str, partition_by: str = "1"
) -> Statement:
    """Add the ``kept_id`` and ``run_no`` that ``id_map`` rows get when loaded after ``initial_map``."""
    join_condition = " AND ".join(
        f"new.{c} IS NOT DISTINCT FROM old.{c}" for c in key.split()
    )
    return Statement(f"""
        WITH old AS (SELECT *, {partition_by} AS space FROM ({initial_map})),
        new AS (SELECT *, {partition_by} AS space FROM ({id_map}))
        SELECT new.*, if(old.{id_column} IS NULL, 2, 1) AS run_no,
               coalesce(old.{id_column}, coalesce(highest, 0) + row_number() OVER (
                   PARTITION BY new.space, old.{id_column} IS NULL ORDER BY new.{id_column})
               ) AS kept_id
        FROM new LEFT JOIN old ON {join_condition} AND new.space = old.space
        LEFT JOIN (SELECT space, max({id_column}) AS highest FROM old GROUP BY space) marks
          ON marks.space = new.space
    """)


_STABLE_ID_CTES = {
    "kept_providers": _stable_ids_after_history(
        cdm.PROVIDER_ID_MAP, "provider_id", "user_id"
    ),
    "kept_persons": _stable_ids_after_history(cdm.PERSON_ID_MAP, "person_id", "pt"),
    "kept_visits": _stable_ids_after_history(
        cdm.VISIT_ID_MAP, "visit_occurrence_id", cdm.VISIT_ORDER
    ),
    "kept_events": _stable_ids_after_history(
        cdm.LINE_EVENT_ID_MAPS, "event_id", cdm.EVENT_ORDER, "domain"
    ),
    "kept_measurements": _stable_ids_after_history(
        cdm.MEASUREMENT_ID_MAP, "measurement_id", cdm.MEASUREMENT_ORDER
    ),
}
_HISTORY_CTES = {
    f"old_{table}": restrict_to_history(query) for table, query in cdm.TABLES.items()
}


def _get_stable_id_ctes(*names: str) -> dict[str, Statement]:
    return {name: _STABLE_ID_CTES[name] for name in names}


def _join_stable_ids(table: str) -> str:
    """Return SQL that joins a freshly built table to its id map to add ``kept_id``."""
    entity = table.split("_")[0]
    if f"kept_{entity}s" in _STABLE_ID_CTES:
        return f"{table} JOIN kept_{entity}s USING ({table}_id)"
    return f"{table} JOIN kept_events ON event_id = {table}_id AND domain = '{entity.title()}'"


def _person_count_sql(table: str) -> str:
    return (
        "NULL::BIGINT" if table in ("provider", "cost") else "count(DISTINCT person_id)"
    )


def _unmapped_count_sql(table: str) -> str:
    if table not in cdm.EVENT_COLUMNS:
        return "NULL::BIGINT"
    return f"count(*) FILTER ({cdm.EVENT_COLUMNS[table][0]} = 0)"


FULL_RELOAD = Statement(
    union_all(
        f"""SELECT '{table}' AS table_name, count(*) AS row_count,
            coalesce(max({table}_id), 0) AS max_id, {_person_count_sql(table)} AS person_count,
            {_unmapped_count_sql(table)} AS unmapped_count FROM {table}"""
        for table in cdm.TABLES
    ),
    **cdm.TABLES,
)

_IN_PLACE_SOURCES = {
    **{table: table for table in cdm.TABLES if table not in ("provider", "note")},
    "observation_period": "periods_from_visits",
    "condition_occurrence": "conditions_by_two_maps",
    "measurement": """(SELECT person_id FROM readings_per_visit
        UNION ALL SELECT person_id FROM measurement WHERE value_source_value IS NULL)""",
    "cost": "cost WHERE cost_domain_id <> 'Measurement'",
}

IN_PLACE_LOAD = Statement(
    union_all(
        f"""SELECT '{table}' AS table_name, count(*) AS row_count,
            {_person_count_sql(table)} AS person_count, 0::BIGINT AS added_by_rerun FROM {source}"""
        for table, source in _IN_PLACE_SOURCES.items()
    ),
    periods_from_visits=cdm.OBSERVATION_PERIOD_FROM_VISITS,
    conditions_by_two_maps=cdm.CONDITION_OCCURRENCE_TWO_MAPS,
    readings_per_visit=cdm.LAB_MEASUREMENTS_ALL_VISITS,
    **cdm.TABLES,
)

_MATCH_KEYS = {
    "condition_occurrence": ("coded_conditions", "person_id condition_start_date code"),
    "note": ("note", "person_id note_date note_text"),
}


def _ids_after_incremental_load_sql(table: str) -> str:
    if table in ("observation_period", "cost"):
        return f"SELECT {table}_id FROM {table}"
    max_id_sql = f"(SELECT coalesce(max({table}_id), 0) FROM old_{table})"
    if table in _MATCH_KEYS:
        source, key = _MATCH_KEYS[table]
        join_condition = " AND ".join(
            f"new.{c} IS NOT DISTINCT FROM old.{c}" for c in key.split()
        )
        new_ids_sql = f"""SELECT {max_id_sql} + row_number() OVER ()
            FROM (SELECT * REPLACE (kept_id AS person_id)
                  FROM {source} JOIN kept_persons USING (person_id)) new
            ANTI JOIN old_{source} old ON {join_condition}"""
    else:
        new_ids_sql = f"SELECT kept_id FROM {_join_stable_ids(table)} WHERE kept_id > {max_id_sql}"
    return f"SELECT {table}_id FROM old_{table} UNION ALL {new_ids_sql}"


INCREMENTAL_LOAD = Statement(
    union_all(
        f"""SELECT unnest({runs}) AS run_no, *
        FROM (SELECT '{table}' AS table_name, count(*) AS row_count, coalesce(max(id), 0) AS max_id
              FROM ({ids_sql}) stored(id))"""
        for table in cdm.TABLES
        for runs, ids_sql in (
            ([1], f"SELECT {table}_id FROM old_{table}"),
            ([2, 3], _ids_after_incremental_load_sql(table)),
        )
    ),
    old_coded_conditions=restrict_to_history(cdm.CONDITION_OCCURRENCE_WITH_CODE),
    **_HISTORY_CTES,
    **_STABLE_ID_CTES,
    **cdm.TABLES,
)

PUBLISHING = Statement(
    """
    SELECT run_no AS publish_no, table_name,
           if(replaced, NULL, lag(max_id, 1, 0) OVER runs) AS high_water,
           row_count - if(replaced, 0, lag(row_count, 1, 0) OVER runs) AS sent_rows,
           row_count, max_id
    FROM (SELECT *, table_name IN ('observation_period', 'cost') AS replaced FROM loads)
    WINDOW runs AS (PARTITION BY table_name ORDER BY run_no)
    UNION ALL
    SELECT n, 'cdm_source', NULL, (n = 1)::INTEGER, 1, NULL FROM (VALUES (1), (2), (3)) runs(n)
    """,
    loads=INCREMENTAL_LOAD,
)

_REFERENCE_COLUMNS = {"provider": "1", "cost": "cost_event_id"}
_COST_WITH_STABLE_EVENT_IDS = """cost
    JOIN (SELECT domain, event_id, kept_id FROM kept_events
          UNION ALL SELECT 'Measurement', measurement_id, kept_id FROM kept_measurements)
      ON domain = cost_domain_id AND event_id = cost_event_id"""


def _fresh_references_sql(table: str, source: str) -> str:
    return (
        f"SELECT {table}_id, {_REFERENCE_COLUMNS.get(table, 'person_id')} FROM {source}"
    )


def _stable_references_sql(table: str) -> str:
    """Return SQL for each row's primary and foreign key after a full reload that keeps id maps."""
    if table == "provider":
        return f"SELECT kept_id, 1 FROM {_join_stable_ids(table)}"
    if table == "cost":
        return f"""SELECT row_number() OVER (ORDER BY cost_domain_id, kept_id), kept_id
            FROM {_COST_WITH_STABLE_EVENT_IDS}"""
    if table in ("observation_period", "condition_occurrence"):
        id_expr = "row_number() OVER (ORDER BY kept_id)"
        source = table
    elif table == "note":
        id_expr, source = "note_id", table
    else:
        id_expr = "id"
        source = f"(SELECT kept_id AS id, person_id FROM {_join_stable_ids(table)})"
    return (
        f"SELECT {id_expr}, kept_id FROM {source} JOIN kept_persons USING (person_id)"
    )


TARGET_RELOAD = Statement(
    union_all(
        f"""SELECT {run_no} AS run_no, '{table}' AS table_name, count(*) AS row_count,
            coalesce(max(id), 0) AS max_id,
            coalesce(sum(id * linked % 1000003), 0)::BIGINT AS link_total
        FROM ({references_sql}) delivered(id, linked)"""
        for table in cdm.TABLES
        for run_no, references_sql in (
            (1, _fresh_references_sql(table, f"old_{table}")),
            (2, _stable_references_sql(table)),
            (3, _fresh_references_sql(table, table)),
        )
    ),
    **_HISTORY_CTES,
    **_STABLE_ID_CTES,
    **cdm.TABLES,
)

_RENUMBERED_QUERIES = {
    "observation_period": """SELECT observation_period.* REPLACE (
            row_number() OVER (ORDER BY kept_id) AS observation_period_id, kept_id AS person_id)
        FROM observation_period JOIN kept_persons USING (person_id)""",
    "cost": f"""SELECT cost.* REPLACE (kept_id AS cost_event_id,
            row_number() OVER (ORDER BY cost_domain_id, kept_id, cost.cost_id) AS cost_id)
        FROM {_COST_WITH_STABLE_EVENT_IDS}""",
}


def _drift_sql(table: str) -> str:
    """Return SQL for each drifted id, its presence in warehouse and target, and changed columns."""
    id_column = f"{table}_id"
    if table not in _RENUMBERED_QUERIES:
        return f"""SELECT id, true, false, NULL FROM ({_ids_after_incremental_load_sql(table)}) stored(id)
            ANTI JOIN old_{table} ON id = {id_column}"""
    return f"""SELECT id, loaded IS NOT NULL, sent IS NOT NULL, array_to_string(list_sort([
            name FOR name IN json_keys(loaded)
            IF (loaded ->> name) IS DISTINCT FROM (sent ->> name)]), ',')
        FROM (SELECT {id_column} AS id, to_json(new) AS loaded FROM ({_RENUMBERED_QUERIES[table]}) new)
        FULL JOIN (SELECT {id_column} AS id, to_json(old) AS sent FROM old_{table} old) USING (id)
        WHERE loaded IS DISTINCT FROM sent"""


TARGET_DRIFT = Statement(
    union_all(
        f"""SELECT '{table}' AS table_name, row_id,
            CASE WHEN NOT is_sent THEN 'missing' WHEN is_loaded THEN 'changed' ELSE 'surplus' END
                AS difference,
            is_loaded::BIGINT AS expected_rows, is_sent::BIGINT AS found_rows,
            if(is_loaded AND is_sent, changed::VARCHAR, NULL) AS changed_columns
        FROM ({_drift_sql(table)}) drifted(row_id, is_loaded, is_sent, changed)"""
        for table in cdm.TABLES
    ),
    old_coded_conditions=restrict_to_history(cdm.CONDITION_OCCURRENCE_WITH_CODE),
    **_HISTORY_CTES,
    **_STABLE_ID_CTES,
    **cdm.TABLES,
)

_CONCEPT_AND_DATE_COLUMNS = {
    "person": ("NULL::INTEGER", "NULL::DATE"),
    "visit_occurrence": ("visit_concept_id", "visit_start_date"),
    **{
        table: columns
        for table, columns in cdm.EVENT_COLUMNS.items()
        if table not in _MATCH_KEYS
    },
}

HIGH_WATER_GAPS = Statement(
    union_all(
        f"""SELECT '{table}' AS table_name, row_id, high_water, pt, kept_id AS person_id,
            (SELECT min(entered_at) FROM patient_rows p WHERE p.pt = kept_persons.pt)
                AS patient_entered_at,
            event_date, concept_id,
            '{"late_birth_year" if table == "person" else "late_patient"}' AS reason
        FROM (SELECT kept_id AS row_id, person_id, {date_expr} AS event_date, {concept_expr} AS concept_id
              FROM {_join_stable_ids(table)}) JOIN kept_persons USING (person_id),
             (SELECT max({table}_id) AS high_water FROM old_{table})
        WHERE row_id <= high_water AND row_id NOT IN (SELECT {table}_id FROM old_{table})"""
        for table, (concept_expr, date_expr) in _CONCEPT_AND_DATE_COLUMNS.items()
    ),
    **{
        f"old_{table}": _HISTORY_CTES[f"old_{table}"]
        for table in _CONCEPT_AND_DATE_COLUMNS
    },
    **_STABLE_ID_CTES,
    **{table: cdm.TABLES[table] for table in _CONCEPT_AND_DATE_COLUMNS},
)

# Foreign key columns of the appended tables, mapped to the id maps of their parent tables.
_TO_PERSON = {"person_id": "kept_persons"}
_TO_PROVIDER = {"provider_id": "kept_providers"}
_VISIT_REFERENCES = {**_TO_PERSON, "visit_occurrence_id": "kept_visits"}
_REFERENCES = {
    "provider": {},
    "person": {},
    "visit_occurrence": _TO_PERSON | _TO_PROVIDER,
    **dict.fromkeys(cdm.EVENT_COLUMNS, _VISIT_REFERENCES | _TO_PROVIDER),
    "note": _VISIT_REFERENCES,
}


def _stale_rows_sql(table: str) -> str:
    """Return SQL that finds stale rows by comparing first-run and second-run rows as JSON.

    Only rows from the first run can be stale.
    """
    id_column = f"{table}_id"
    stable_references = [
        f"(SELECT kept_id FROM {id_map} WHERE {id_map}.{column} = {table}.{column}) AS {column}"
        for column, id_map in _REFERENCES[table].items()
    ]
    person_expr = "NULL::BIGINT" if table == "provider" else "old.person_id"
    select_clause = f"SELECT '{table}' AS table_name, old.{id_column} AS row_id, {person_expr} AS person_id"
    if table in _MATCH_KEYS:
        current_sql = f"SELECT * EXCLUDE ({id_column}) REPLACE ({', '.join(stable_references)}) FROM {table}"
        return f"""{select_clause}, NULL AS changed_columns FROM old_{table} old
            WHERE json_merge_patch(to_json(old), '{{"{id_column}": null}}')::VARCHAR
                  NOT IN (SELECT to_json(new)::VARCHAR FROM ({current_sql}) new)"""
    current_sql = f"""SELECT {table}.* REPLACE ({", ".join([f"kept_id AS {id_column}", *stable_references])})
        FROM {_join_stable_ids(table)}"""
    return f"""{select_clause}, if(new.{id_column} IS NULL, NULL, array_to_string(list_sort([
            name FOR name IN json_keys(to_json(old))
            IF (to_json(old) ->> name) IS DISTINCT FROM (to_json(new) ->> name)]), ','))
            AS changed_columns
        FROM old_{table} old LEFT JOIN ({current_sql}) new ON old.{id_column} = new.{id_column}
        WHERE to_json(old) <> to_json(new)"""


STALE_ROWS = Statement(
    union_all(map(_stale_rows_sql, _REFERENCES)),
    **{f"old_{table}": _HISTORY_CTES[f"old_{table}"] for table in _REFERENCES},
    **_STABLE_ID_CTES,
    **{table: cdm.TABLES[table] for table in _REFERENCES},
)

_SELECTED_TABLES = ("person", "visit_occurrence", "drug_exposure")


def _added_row_count_sql(table: str) -> str:
    if table not in _SELECTED_TABLES:
        return "0"
    return f"""(SELECT count(*) FROM {_join_stable_ids(table)}
        WHERE kept_id NOT IN (SELECT {table}_id FROM old_{table}))"""


SELECTED_TABLES_LOAD = Statement(
    union_all(
        f"""SELECT '{table}' AS table_name, {table in _SELECTED_TABLES} AS selected,
            count(*) AS rows_before, count(*) + {_added_row_count_sql(table)} AS rows_after
        FROM old_{table}""" for table in cdm.TABLES
    ),
    **_HISTORY_CTES,
    **_get_stable_id_ctes("kept_persons", "kept_visits", "kept_events"),
    **{table: cdm.TABLES[table] for table in _SELECTED_TABLES},
)

RELOAD_WITH_MAP_RESET = Statement(
    """
    SELECT pt, visit_date, src, p.kept_id AS kept_person_id, v.kept_id AS kept_visit_id,
           person_id AS reset_person_id, visit_occurrence_id AS reset_visit_id
    FROM kept_visits v JOIN kept_persons p USING (pt)
    """,
    **_get_stable_id_ctes("kept_persons", "kept_visits"),
)

VISIT_ID_MAP_APPEND = Statement(
    "SELECT pt, visit_date, src, kept_id AS visit_occurrence_id, run_no FROM kept_visits",
    **_get_stable_id_ctes("kept_visits"),
)

PERSON_UPSERT = Statement(
    f"""
    WITH versions AS (
        SELECT *, {BEFORE_CUTOFF} AS early FROM decoded_patients
        QUALIFY entry_no = max(entry_no) OVER (PARTITION BY pt, early)),
    stored AS (
        SELECT pt, year_of_birth AS stored_year FROM versions
        WHERE early AND year_of_birth IS NOT NULL),
    newest AS (SELECT * FROM versions QUALIFY entry_no = max(entry_no) OVER (PARTITION BY pt))
    SELECT kept_id AS person_id, pt AS person_source_value, gender_concept_id, gender_source_value,
           coalesce(year_of_birth, stored_year) AS year_of_birth, month_of_birth, day_of_birth,
           birth_datetime,
           CASE WHEN early THEN 'kept' WHEN stored_year IS NULL THEN 'inserted' ELSE 'updated'
           END AS merge_action
    FROM newest LEFT JOIN stored USING (pt) JOIN kept_persons USING (pt)
    WHERE coalesce(year_of_birth, stored_year) IS NOT NULL
    """,
    **_get_stable_id_ctes("kept_persons"),
    decoded_patients=cdm.DECODED_PATIENTS,
)

KNOWN_PROCEDURES = Statement(
    f"""
    SELECT domain, event_id, {LINE_KEY}, map_index, concept_id
    FROM numbered_events SEMI JOIN person_ids USING (pt) WHERE domain = 'Procedure'
    """,
    numbered_events=cdm.NUMBERED_EVENTS,
    person_ids=cdm.PERSON_ID_MAP,
)

PROCEDURE_HIGH_WATER_APPEND = Statement(
    f"""
    SELECT event_id AS procedure_occurrence_id, {LINE_KEY}, map_index, concept_id, 1 AS run_no,
           0::BIGINT AS high_water
    FROM old_procedures
    UNION ALL
    SELECT kept_id, known_procedures.* EXCLUDE (domain, event_id), 2, mark
    FROM known_procedures JOIN kept_events USING (domain, event_id),
         (SELECT coalesce(max(event_id), 0) AS mark FROM old_procedures)
    WHERE kept_id > mark
    """,
    old_procedures=restrict_to_history(KNOWN_PROCEDURES),
    **_get_stable_id_ctes("kept_events"),
    known_procedures=KNOWN_PROCEDURES,
)

COST_LINE_AMOUNTS = Statement(
    f"""
    SELECT domain AS cost_domain_id, kept_id AS cost_event_id, amount AS total_cost,
           first_chance AS run_no, 32817 AS cost_type_concept_id, 44818598 AS currency_concept_id
    FROM (SELECT *, if({BEFORE_CUTOFF}, run_no, 2) AS first_chance
          FROM lines JOIN kept_events USING ({LINE_KEY}) WHERE amount <> 0 AND map_index = 1)
    QUALIFY first_chance = min(first_chance) OVER (PARTITION BY domain, kept_id)
    """,
    **_get_stable_id_ctes("kept_events"),
    lines=LINES,
)
