"""SQL equivalents of the vocabulary tables, load counts, hierarchies and replacement chains."""

from chartloom.functions.sql import Statement, date, integer, number, text, union_all
from chartloom.mapping.sql import VALID_CLAIMS
from chartloom.model.vocabulary import VOCABULARY_TABLES
from chartloom.sources.sql import select_file_rows


def _file_name_sql(table: str) -> str:
    return f"""(SELECT min(file_name) FROM reference_files WHERE file_name LIKE 'vocab/%'
        AND regexp_matches(lower(file_name), '/{table}[.](csv|tsv|txt)$'))"""


def _cast_column_sql(column: str) -> str:
    if "concept_id" in column or "levels" in column or column == "box_size":
        return integer(column)
    if column.endswith("_value"):
        return number(column)
    return date(column) if column.endswith("_date") else text(column)


_RAW_CTES = {
    f"raw_{name}": select_file_rows(_file_name_sql(name), " ".join(schema.columns))
    for name, schema in VOCABULARY_TABLES.items()
}


def _build_typed_table(table: str) -> Statement:
    cte_name = f"raw_{table}"
    select_list = ", ".join(
        f"{_cast_column_sql(name)} AS {name}"
        for name in VOCABULARY_TABLES[table].columns
    )
    return Statement(
        f"SELECT line_no, {select_list} FROM {cte_name}",
        **{cte_name: _RAW_CTES[cte_name]},
    )


TYPED_TABLES = {table: _build_typed_table(table) for table in VOCABULARY_TABLES}

VOCABULARY_CONCEPTS = TYPED_TABLES["concept"]


def _load_counts_sql(table: str) -> str:
    columns = VOCABULARY_TABLES[table].columns
    failed_casts_sql = " + ".join(
        f"count({text(column)}) - count({_cast_column_sql(column)})"
        for column in columns
    )
    return f"""
        SELECT '{table}' AS table_name, {_file_name_sql(table)} AS file_name, count(*) AS loaded_rows,
               (SELECT count(*) FROM file_records
                WHERE NOT well_formed AND file_name = {_file_name_sql(table)}) AS malformed_lines,
               {failed_casts_sql} AS unreadable_values
        FROM raw_{table}
    """


VOCABULARY_LOAD = Statement(
    union_all(map(_load_counts_sql, VOCABULARY_TABLES)), **_RAW_CTES
)

LINKS = Statement(
    """
    SELECT DISTINCT relationship_id, concept_id_1 AS tail, concept_id_2 AS head
    FROM concept_relationship WHERE invalid_reason IS NULL AND tail IS NOT NULL AND head IS NOT NULL
    """,
    concept_relationship=TYPED_TABLES["concept_relationship"],
)

CONCEPT_ANCESTOR_CLOSURE = Statement(
    """
    WITH RECURSIVE parents AS (SELECT * FROM links WHERE relationship_id = 'Is a' AND tail <> head),
    walks(path) AS (
        SELECT [tail, head] FROM parents
        UNION ALL
        SELECT list_append(path, head) FROM walks JOIN parents ON tail = path[-1]
        WHERE NOT list_contains(path, head))
    SELECT path[-1] AS ancestor_concept_id, path[1] AS descendant_concept_id,
           min(len(path) - 1)::INTEGER AS min_levels_of_separation,
           max(len(path) - 1)::INTEGER AS max_levels_of_separation
    FROM walks GROUP BY ALL
    """,
    links=LINKS,
)

CONCEPT_REPLACEMENT_CHAINS = Statement(
    """
    WITH RECURSIVE successors AS (
        SELECT tail, min(head) AS head FROM links WHERE relationship_id = 'Concept replaced by'
        GROUP BY tail),
    walks(path) AS (
        SELECT [tail] FROM successors
        UNION ALL
        SELECT list_append(path, head) FROM walks JOIN successors ON tail = path[-1]
        WHERE NOT list_contains(path, head)),
    ends AS (
        SELECT path[1] AS concept_id, arg_max(path[-1], len(path)) AS last_id,
               max(len(path) - 1)::INTEGER AS steps
        FROM walks GROUP BY ALL)
    SELECT concept_id, if(tail IS NULL, last_id, NULL) AS final_concept_id,
           if(tail IS NULL, steps, NULL) AS hops, tail IS NOT NULL AS loops,
           (SELECT count(DISTINCT code) FROM valid_claims claims
            WHERE claims.concept_id = ends.concept_id) AS mapped_codes
    FROM ends LEFT JOIN successors ON tail = last_id
    """,
    links=LINKS,
    valid_claims=VALID_CLAIMS,
)

CONCEPT_HIERARCHY = Statement(
    """
    WITH RECURSIVE defined AS (
        SELECT * FROM concept WHERE concept_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY concept_id ORDER BY line_no) = 1),
    parents AS (
        SELECT tail, min(head) AS head
        FROM (SELECT tail, head FROM links WHERE relationship_id = 'Is a' UNION
              SELECT descendant_concept_id, ancestor_concept_id FROM concept_ancestor
              WHERE min_levels_of_separation = 1)
        WHERE tail <> head AND head IN (SELECT concept_id FROM defined) GROUP BY tail),
    walks(path, names) AS (
        SELECT [concept_id], coalesce(concept_name, '') FROM defined
        UNION ALL
        SELECT list_append(path, head), concat(concept_name, ' > ', names)
        FROM walks JOIN parents ON tail = path[-1] JOIN defined ON concept_id = head
        WHERE NOT list_contains(path, head))
    SELECT concept_id, concept_name, domain_id, head AS parent_concept_id,
           path[-1] AS root_concept_id, (len(path) - 1)::INTEGER AS depth, names AS concept_path
    FROM defined LEFT JOIN parents ON tail = concept_id
    LEFT JOIN (FROM walks ANTI JOIN parents ON tail = path[-1]) ON path[1] = concept_id
    WHERE domain_id IN ('Condition', 'Drug', 'Procedure', 'Device', 'Measurement', 'Observation')
    """,
    concept=TYPED_TABLES["concept"],
    concept_ancestor=TYPED_TABLES["concept_ancestor"],
    links=LINKS,
)
