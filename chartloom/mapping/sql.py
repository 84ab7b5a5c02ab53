"""SQL implementations of the code maps, charge line routing and map file loads."""

from chartloom.functions.sql import Statement, ascending, code, date, integer, text
from chartloom.sources.sql import KEYED_LINES, LINES, select_file_rows

LINE_KEY = "pt, svc_date, src, serial_no, order_no"

MAP_ROWS = Statement(f"""
    SELECT {text("map_name")} AS map_name, {code("local_code")} AS code,
           {text("target_domain")} AS domain, {integer("target_concept")} AS concept_id,
           {integer("source_concept")} AS source_concept_id,
           {text("invalid_reason")} AS invalid_reason, {code("lab_name")} AS lab_key,
           {code("item_name")} AS item_key, {integer("left_concept")} AS left_concept,
           {integer("right_concept")} AS right_concept
    FROM code_maps
""")

VALID_CLAIMS = Statement(
    """
    SELECT domain, code, concept_id, source_concept_id FROM map_rows
    WHERE map_name = 'claim' AND code IS NOT NULL AND concept_id IS NOT NULL
      AND invalid_reason IS NULL
    """,
    map_rows=MAP_ROWS,
)

VALID_CODE_MAP = Statement(
    """
    SELECT domain, code, concept_id, source_concept_id, bool_or(claimed) AS in_claim_map
    FROM (SELECT *, true AS claimed FROM valid_claims WHERE domain IS NOT NULL
          UNION ALL
          SELECT 'Drug', code, concept_id, source_concept_id, false FROM map_rows
          WHERE map_name = 'drug' AND code IS NOT NULL AND concept_id IS NOT NULL)
    GROUP BY ALL
    """,
    valid_claims=VALID_CLAIMS,
)

ROUTES = Statement(
    f"""
    WITH master AS (
        SELECT upper(trim(claim_code, ' ')) AS code, {integer("ins_class")} AS ins,
               {integer("rev_class")} AS rev, {integer("fee_class")} AS fee
        FROM code_master WHERE claim_code IS NOT NULL),
    reasons AS (
        SELECT domain, code, 'map' AS reason FROM valid_claims
        WHERE domain IN ('Procedure', 'Device', 'Measurement', 'Observation')
        UNION ALL SELECT 'Procedure', code, 'master' FROM master
        WHERE (ins IN (26, 27) OR rev IN (9, 10)) AND fee NOT IN (3, 8)
        UNION ALL SELECT 'Device', code, 'master' FROM master WHERE fee = 8 AND code <> ''
        UNION ALL SELECT unnest(['Measurement', 'Observation']), code, 'master' FROM master
        WHERE (ins = 9999 OR rev = 9999) AND fee <> 3)
    SELECT domain, code, bool_or(reason = 'map') AS by_map, bool_or(reason = 'master') AS by_master
    FROM reasons GROUP BY ALL
    """,
    valid_claims=VALID_CLAIMS,
)

CODE_DOMAIN_ROUTES = Statement(
    """
    SELECT *, (SELECT count(*) FROM lines WHERE route_code = routes.code) AS line_count FROM routes
    """,
    routes=ROUTES,
    lines=LINES,
)

EVENTS = Statement(
    f"""
    WITH routed AS (
        SELECT 'Drug' AS domain, * FROM keyed_lines WHERE fee_class = 3
        UNION ALL
        SELECT domain, keyed_lines.* FROM keyed_lines JOIN routes ON routes.code = route_code),
    collapsed AS (
        SELECT * REPLACE (route_code AS code), count(*) OVER alike AS line_count FROM routed
        WINDOW alike AS (PARTITION BY domain, {LINE_KEY}, route_code)
        QUALIFY entry_no = min(entry_no) OVER alike),
    fanned AS (
        SELECT collapsed.*, coalesce(concept_id, 0) AS concept_id, source_concept_id
        FROM collapsed LEFT JOIN concept_pairs USING (domain, code))
    SELECT *, row_number() OVER (
        PARTITION BY domain, {LINE_KEY} ORDER BY {ascending("concept_id source_concept_id code")}
    )::INTEGER AS map_index
    FROM fanned
    """,
    keyed_lines=KEYED_LINES,
    routes=ROUTES,
    concept_pairs=VALID_CODE_MAP,
)

LINE_DOMAIN_EVENTS = Statement(
    f"""
    SELECT domain, {LINE_KEY}, map_index, code, concept_id, source_concept_id, line_count
    FROM line_events
    """,
    line_events=EVENTS,
)

_CODE_COLUMNS = "LOCAL_CD1 LOCAL_CD1_NM TARGET_CONCEPT_ID_1 SOURCE_CONCEPT_ID"
CLAIM_FILE = select_file_rows(
    "'mapping/claim_map.tsv'",
    f"""{_CODE_COLUMNS} SOURCE_DOMAIN_ID TARGET_DOMAIN_ID INVALID_REASON SEQ VALID_START_DATE
    VALID_END_DATE""",
)

CLAIM_FILE_TARGETS = Statement(
    f"""
    SELECT line_no, {code("LOCAL_CD1")} AS code, {text("TARGET_DOMAIN_ID")} AS domain,
           {integer("TARGET_CONCEPT_ID_1")} AS concept_id
    FROM claim_file
    WHERE {text("INVALID_REASON")} IS NULL
      AND code IS NOT NULL AND domain IS NOT NULL AND concept_id IS NOT NULL
    """,
    claim_file=CLAIM_FILE,
)

_NAME_AND_CONCEPTS = f"""left(LOCAL_CD1_NM, 500) AS local_name,
    {integer("TARGET_CONCEPT_ID_1")} AS target_concept_id,
    {integer("SOURCE_CONCEPT_ID")} AS source_concept_id"""
MAPPING_FILES_LOAD = Statement(
    f"""
    SELECT 'claim' AS map_name, line_no, left(LOCAL_CD1, 100) AS local_code, {_NAME_AND_CONCEPTS},
           NULL::INTEGER AS left_concept_id, NULL::INTEGER AS right_concept_id,
           left(SOURCE_DOMAIN_ID, 50) AS source_domain, left(TARGET_DOMAIN_ID, 50) AS target_domain,
           left(INVALID_REASON, 10) AS invalid_reason, {integer("SEQ")} AS seq,
           {date("VALID_START_DATE")} AS valid_start, {date("VALID_END_DATE")} AS valid_end
    FROM claim_file
    UNION ALL BY NAME
    SELECT 'condition' AS map_name, line_no, left(LOCAL_CD1, 200) AS local_code,
           {_NAME_AND_CONCEPTS}
    FROM condition_file WHERE {text("INVALID_REASON")} IS NULL
    UNION ALL BY NAME
    SELECT 'drug' AS map_name, line_no, left(LOCAL_CD1, 200) AS local_code, {_NAME_AND_CONCEPTS}
    FROM drug_file
    UNION ALL BY NAME
    SELECT 'lab' AS map_name, line_no, left(LABNM, 500) AS local_code,
           left(ItemName, 500) AS local_name, {integer("COMMON_ID")} AS target_concept_id,
           {integer("LEFT_EYE_ID")} AS left_concept_id,
           {integer("RIGHT_EYE_ID")} AS right_concept_id
    FROM lab_file
    """,
    claim_file=CLAIM_FILE,
    condition_file=select_file_rows(
        "'mapping/condition_map.csv'", f"{_CODE_COLUMNS} INVALID_REASON"
    ),
    drug_file=select_file_rows("'mapping/drug_map.tsv'", _CODE_COLUMNS),
    lab_file=select_file_rows(
        "'mapping/lab_map.tsv'", "LABNM ItemName COMMON_ID LEFT_EYE_ID RIGHT_EYE_ID"
    ),
)

CLAIM_MAP_SPLIT = Statement(
    f"""
    SELECT lower({text("SOURCE_DOMAIN_ID")}) AS source_domain, count(*) AS row_count,
           count(DISTINCT {code("LOCAL_CD1")}) AS code_count
    FROM claim_file WHERE source_domain IS NOT NULL GROUP BY ALL
    """,
    claim_file=CLAIM_FILE,
)
