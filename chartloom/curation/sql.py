"""SQL implementations of the worklists, master extracts, draft maps and name matching."""

from chartloom.functions.sql import Statement, code, date, integer, text, union_all
from chartloom.mapping.sql import (
    CLAIM_FILE,
    CLAIM_FILE_TARGETS,
    EVENTS,
    MAP_ROWS,
    VALID_CLAIMS,
)
from chartloom.sources.sql import (
    DIAGNOSIS_ROWS,
    LAB_ITEMS,
    LAB_VALUES,
    LINES,
    select_file_rows,
)
from chartloom.vocabulary.sql import VOCABULARY_CONCEPTS

_AMOUNT_TOTAL = "trunc(coalesce(sum(amount), 0))::BIGINT AS amount_total"
_USAGE_DATE_RANGE = "min(svc_date) AS first_used, max(svc_date) AS last_used"


def _build_ranked_statement(
    query: str, order_by: str, **dependencies: Statement
) -> Statement:
    return Statement(
        f"SELECT *, row_number() OVER (ORDER BY {order_by}) AS list_rank FROM ({query})",
        **dependencies,
    )


def _unmapped_predicate(claim_filter: str) -> str:
    return f"""pt IS NOT NULL AND code IS NOT NULL
        AND code NOT IN (SELECT code FROM valid_claims WHERE {claim_filter})"""


def _build_unmapped_charge_statement(
    columns: str, lines: str, master: str = "true", keep: str = "true"
) -> Statement:
    return _build_ranked_statement(
        f"""
        SELECT code, item_name, {columns}
        FROM (SELECT code, max({text("raw_item_name", 200)}) AS item_name, count(*) AS use_count,
                     {_AMOUNT_TOTAL}, {_USAGE_DATE_RANGE}
              FROM lines WHERE {lines} GROUP BY code)
        LEFT JOIN (SELECT {code("claim_code")} AS code, true AS in_master,
                          max({text("name_local", 200)}) AS name_local,
                          max({text("name_en", 200)}) AS name_en, max({text("spec")}) AS spec,
                          max({text("maker")}) AS maker, max({text("ingredient")}) AS ingredient,
                          max({text("ins_class")}) AS ins_class,
                          max({text("fee_class")}) AS fee_class
                   FROM code_master WHERE {master} GROUP BY ALL) USING (code)
        WHERE {keep}
        """,
        "amount_total DESC, code",
        lines=LINES,
        valid_claims=VALID_CLAIMS,
    )


UNMAPPED_CONDITIONS = _build_ranked_statement(
    f"""
    SELECT code, max({text("dx_name", 200)}) AS dx_name, count(*) AS use_count, {_USAGE_DATE_RANGE}
    FROM diagnosis_rows WHERE {_unmapped_predicate("domain = 'Condition'")} GROUP BY code
    """,
    "use_count DESC, code",
    diagnosis_rows=DIAGNOSIS_ROWS,
    valid_claims=VALID_CLAIMS,
)

UNMAPPED_DRUGS = _build_unmapped_charge_statement(
    "name_local, ingredient, maker, use_count, amount_total, last_used",
    lines="fee_class = 3 AND " + _unmapped_predicate("domain = 'Drug'"),
)

UNMAPPED_DEVICES = _build_unmapped_charge_statement(
    "name_local, name_en, spec, maker, ins_class, use_count, amount_total, last_used",
    lines=_unmapped_predicate("domain = 'Device'"),
    master=f"{integer('fee_class')} = 8",
    keep="in_master",
)

UNMAPPED_PROCEDURES = _build_unmapped_charge_statement(
    "name_local, ins_class, fee_class, use_count, amount_total, first_used, last_used",
    lines="fee_class IS DISTINCT FROM 3 AND " + _unmapped_predicate("true"),
    keep="fee_class IS NULL OR fee_class NOT IN ('3', '8')",
)

UNMAPPED_LAB_ITEMS = _build_ranked_statement(
    f"""
    SELECT lab_id, item_no, {text("lab_name")} AS lab_name, {text("item_name")} AS item_name,
           {text("symbol")} AS symbol, count(value) AS use_count, max(reg_date) AS last_used
    FROM lab_items LEFT JOIN lab_values USING (lab_id, item_no)
    WHERE NOT EXISTS (
        SELECT 1 FROM map_rows
        WHERE map_name = 'lab' AND lab_key = {code("lab_name")} AND item_key = {code("item_name")}
          AND coalesce(concept_id, left_concept, right_concept) IS NOT NULL)
    GROUP BY ALL
    """,
    "use_count DESC, lab_id, item_no[5:]::INTEGER",
    lab_items=LAB_ITEMS,
    lab_values=LAB_VALUES,
    map_rows=MAP_ROWS,
)

UNCODED_LINES = _build_ranked_statement(
    f"""
    SELECT coalesce({text("raw_item_name", 200)}, '') AS item_name, src,
           coalesce(ins_class, '') AS ins_class, count(*) AS use_count, {_AMOUNT_TOTAL},
           {_USAGE_DATE_RANGE}
    FROM lines WHERE pt IS NOT NULL AND code IS NULL GROUP BY ALL
    """,
    "amount_total DESC, item_name, src, ins_class",
    lines=LINES,
)

LATEST_DRUG_MASTER = Statement(f"""
    SELECT * FROM code_master version
    WHERE {date("apply_date")} = (
        SELECT max({date("drug.apply_date")}) FROM code_master drug
        WHERE {integer("drug.fee_class")} = 3
          AND {code("drug.claim_code")} = {code("version.claim_code")})
""")

LAB_ITEM_MASTER = Statement(
    "SELECT * EXCLUDE (slot) FROM lab_items", lab_items=LAB_ITEMS
)

DIAGNOSIS_FILE = select_file_rows(
    "'master/diagnosis_codes.csv'", "dx_code dx_name apply_date"
)

DIAGNOSIS_MASTER = Statement(
    "SELECT * EXCLUDE (line_no) FROM diagnosis_file", diagnosis_file=DIAGNOSIS_FILE
)

_WORK_LISTS = {
    "unmapped_conditions": UNMAPPED_CONDITIONS,
    "unmapped_drugs": UNMAPPED_DRUGS,
    "unmapped_devices": UNMAPPED_DEVICES,
    "unmapped_procedures": UNMAPPED_PROCEDURES,
    "unmapped_lab_items": UNMAPPED_LAB_ITEMS,
    "uncoded_lines": UNCODED_LINES,
}
_REPORT_STATEMENTS = {
    **_WORK_LISTS,
    "latest_drug_master": LATEST_DRUG_MASTER,
    "lab_item_master": LAB_ITEM_MASTER,
    "diagnosis_master": DIAGNOSIS_MASTER,
}
MAPPING_WORKLISTS_EXPORT = Statement(
    union_all(f"""SELECT '{name}' AS report, count(*) AS row_count,
            {"coalesce(sum(use_count), 0)" if name in _WORK_LISTS else "NULL"}::BIGINT AS use_total
        FROM {name}""" for name in _REPORT_STATEMENTS),
    **_REPORT_STATEMENTS,
)

CONDITION_CODE_MATCH = Statement(
    f"""
    SELECT own.line_no, claims.line_no AS map_line_no, dx_code, dx_name,
           {integer("SOURCE_CONCEPT_ID")} AS source_concept_id
    FROM diagnosis_file own
    LEFT JOIN (SELECT * FROM claim_file WHERE {code("SOURCE_DOMAIN_ID")} = 'CONDITION') claims
      ON dx_code = LOCAL_CD1
    """,
    diagnosis_file=DIAGNOSIS_FILE,
    claim_file=CLAIM_FILE,
)

DRUG_CODE_MATCH = Statement(
    f"""
    SELECT claim_code, name_local,
           nullif({integer("TARGET_CONCEPT_ID_1")}, 0) AS target_concept_id,
           nullif({integer("SOURCE_CONCEPT_ID")}, 0) AS source_concept_id
    FROM latest_drug_master
    LEFT JOIN (SELECT * FROM claim_file
               WHERE {code("SOURCE_DOMAIN_ID")} = 'DRUG' AND {text("INVALID_REASON")} IS NULL)
      ON claim_code = LOCAL_CD1
    """,
    latest_drug_master=LATEST_DRUG_MASTER,
    claim_file=CLAIM_FILE,
)

MAPPING_COVERAGE = Statement(
    """
    SELECT domain, year(svc_date)::INTEGER AS event_year, count(*) AS event_count,
           count(*) FILTER (concept_id = 0) AS unmapped_events,
           count(DISTINCT nullif(code, '')) AS code_count,
           code_count - count(DISTINCT nullif(code, '')) FILTER (concept_id <> 0) AS unmapped_codes,
           (event_count - unmapped_events) / event_count AS mapped_share
    FROM line_events GROUP BY domain, event_year
    """,
    line_events=EVENTS,
)

MAP_EDITION_IMPACT = Statement(
    """
    WITH old AS (
        SELECT code, list_sort(list(DISTINCT (domain, concept_id))) AS targets FROM valid_claims
        WHERE domain IS NOT NULL GROUP BY code),
    new AS (
        SELECT code, list_sort(list(DISTINCT (domain, concept_id))) AS targets
        FROM claim_file_targets GROUP BY code),
    uses AS (SELECT pt, code FROM lines UNION ALL SELECT pt, code FROM diagnosis_rows)
    SELECT code, CASE WHEN old.targets IS NULL THEN 'added' WHEN new.targets IS NULL THEN 'removed'
                      ELSE 'changed' END AS change_kind,
           coalesce(len(old.targets), 0)::INTEGER AS old_targets,
           coalesce(len(new.targets), 0)::INTEGER AS new_targets,
           count(*) AS use_count, count(DISTINCT pt) AS patient_count
    FROM uses LEFT JOIN old USING (code) LEFT JOIN new USING (code)
    WHERE pt IS NOT NULL AND old.targets IS DISTINCT FROM new.targets GROUP BY ALL
    """,
    valid_claims=VALID_CLAIMS,
    claim_file_targets=CLAIM_FILE_TARGETS,
    lines=LINES,
    diagnosis_rows=DIAGNOSIS_ROWS,
)


def _to_single_byte_sql(column: str) -> str:
    """Re-encode ``column`` as single-byte characters, as DuckDB counts edit distance in bytes."""
    encoded_chars = (
        f"[chr(list_position(letters, c)) FOR c IN string_split({column}, '')]"
    )
    return f"array_to_string({encoded_chars}, '')"


UNCODED_NAME_GROUPS = Statement(
    f"""
    WITH RECURSIVE names AS (
        SELECT upper(replace(item_name, ' ', '')) AS name_key, count(*) AS use_count FROM lines
        WHERE pt IS NOT NULL AND code IS NULL AND item_name IS NOT NULL GROUP BY ALL),
    linked AS MATERIALIZED (
        SELECT one, other
        FROM (SELECT one, other, list_distinct(string_split(one || other, '')) AS letters
              FROM names a(one), names b(other) WHERE abs(length(one) - length(other)) <= 2)
        WHERE levenshtein({_to_single_byte_sql("one")}, {_to_single_byte_sql("other")}) <= 2),
    reached(origin, member) AS (
        SELECT name_key, name_key FROM names
        UNION SELECT origin, other FROM reached JOIN linked ON one = member)
    SELECT own.name_key, own.use_count,
           first(member ORDER BY peer.use_count DESC, member) AS group_name,
           count(*) AS group_size, sum(peer.use_count)::BIGINT AS group_use_count
    FROM reached JOIN names own ON own.name_key = origin JOIN names peer ON peer.name_key = member
    GROUP BY ALL
    """,
    lines=LINES,
)

_TRIGRAMS = "unnest(list_distinct([name[i:i + 2] FOR i IN range(1, length(name) - 1)]))"
CONCEPT_NAME_SUGGESTIONS = Statement(
    f"""
    WITH code_grams AS (
        SELECT code, {_TRIGRAMS} AS gram
        FROM (SELECT code, lower(item_name) AS name FROM lines
              WHERE item_name IS NOT NULL AND {_unmapped_predicate("true")} GROUP BY code, item_name
              QUALIFY row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, item_name) = 1)),
    concept_grams AS (
        SELECT concept_id, {_TRIGRAMS} AS gram
        FROM (SELECT concept_id, lower(arg_min(concept_name, line_no)) AS name FROM concept
              WHERE concept_id IS NOT NULL AND concept_name IS NOT NULL AND standard_concept = 'S'
              GROUP BY concept_id)),
    scored AS (
        SELECT code, concept_id, count(*) / (a.size + b.size - count(*)) AS similarity
        FROM (SELECT *, count(*) OVER (PARTITION BY code) AS size FROM code_grams) a
        JOIN (SELECT *, count(*) OVER (PARTITION BY concept_id) AS size FROM concept_grams) b
          USING (gram)
        GROUP BY code, concept_id, a.size, b.size)
    SELECT code, row_number() OVER (PARTITION BY code ORDER BY similarity DESC, concept_id)::INTEGER
               AS suggestion_rank, concept_id, similarity
    FROM scored WHERE similarity >= 0.4 QUALIFY suggestion_rank <= 3
    """,
    lines=LINES,
    valid_claims=VALID_CLAIMS,
    concept=VOCABULARY_CONCEPTS,
)

CLASSIFIER_EXAMPLES = Statement(
    """
    SELECT code, if(min(line_no) % 5 = 0, 'test', 'train') AS data_role,
           arg_min(domain, line_no) AS known_domain
    FROM claim_file_targets GROUP BY code
    UNION ALL
    SELECT DISTINCT code, 'unmapped', NULL FROM lines
    WHERE code IS NOT NULL AND code NOT IN (SELECT code FROM claim_file_targets)
    """,
    claim_file_targets=CLAIM_FILE_TARGETS,
    lines=LINES,
)
