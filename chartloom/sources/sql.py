"""SQL implementations of the typed source tables, source file parsing and ingestion jobs."""

from chartloom.functions.sql import (
    Statement,
    code,
    date,
    integer,
    timestamp,
    number,
    row_number_over,
    text,
)

_SERIAL_NO = f"CASE {text('src')} WHEN 'IP' THEN 0 ELSE {integer('serial_no')} END"
_IS_CARE_SETTING = f"{text('src')} IN ('OP', 'IP')"


def _with_entry_no(table: str, columns: str) -> str:
    """Build a subquery that adds ``entry_no``, the row number in entry order, to a raw table."""
    return f"(SELECT *, {row_number_over(f'entered_at {columns}')} AS entry_no FROM {table})"


def _unnest_slots(prefix: str) -> str:
    return f"unnest([{', '.join(f'{prefix}{slot}' for slot in range(1, 41))}])"


PATIENT_ROWS = Statement(f"""
    SELECT {text("pt")} AS pt, {text("sex")} AS sex, {text("birth")} AS birth,
           {text("doctor")} AS doctor, entered_at, entry_no
    FROM {_with_entry_no("patients", "pt sex birth doctor")}
""")

ENCOUNTER_ROWS = Statement(f"""
    SELECT {text("pt")} AS pt, {text("src")} AS src, {date("start_date")} AS visit_date,
           {date("end_date")} AS end_day, {text("visit_kind")} AS visit_kind,
           {timestamp(date("start_date"), "start_hhmm")} AS start_moment,
           {timestamp(date("end_date"), "end_hhmm")} AS end_moment, {text("doctor")} AS doctor,
           {text("admit_route")} AS admit_route, {text("discharge_reason")} AS discharge_reason
    FROM encounters
""")

_DIAGNOSIS_COLUMNS = "pt src svc_date dx_code dx_name dx_kind rule_out row_i doctor"
DIAGNOSIS_ROWS = Statement(f"""
    SELECT {text("pt")} AS pt, {text("src")} AS src, {date("svc_date")} AS svc_date,
           {code("dx_code")} AS code, dx_code, dx_name, {text("dx_kind")} AS dx_kind,
           {text("rule_out")} AS rule_out, {integer("row_i")} AS row_i,
           {text("doctor")} AS doctor, entry_no
    FROM {_with_entry_no("diagnoses", _DIAGNOSIS_COLUMNS)} WHERE {_IS_CARE_SETTING}
""")

_LINE_COLUMNS = """pt src svc_date serial_no order_no claim_code item_name fee_class ins_class
    days_supply dose freq amount doctor"""
LINES = Statement(f"""
    SELECT {text("pt")} AS pt, {date("svc_date")} AS svc_date, {text("src")} AS src,
           {_SERIAL_NO} AS serial_no, {integer("order_no")} AS order_no,
           {code("claim_code")} AS code, upper(trim(claim_code, ' ')) AS route_code, claim_code,
           {text("item_name")} AS item_name, item_name AS raw_item_name,
           {integer("fee_class")} AS fee_class, {text("ins_class")} AS ins_class,
           {integer("days_supply")} AS days_supply, {number("dose")} AS dose,
           {number("freq")} AS freq, {number("amount")} AS amount, {text("doctor")} AS doctor,
           entered_at, entry_no
    FROM {_with_entry_no("charge_lines", _LINE_COLUMNS)} WHERE {_IS_CARE_SETTING}
""")

KEYED_LINES = Statement(
    """
    SELECT * FROM lines
    WHERE pt IS NOT NULL AND svc_date IS NOT NULL AND serial_no IS NOT NULL AND order_no IS NOT NULL
    """,
    lines=LINES,
)

RECEIPT_ROWS = Statement(f"""
    SELECT {text("pt")} AS pt, {text("src")} AS src, {date("unit_date")} AS unit_date,
           {_SERIAL_NO} AS serial_no, coalesce(payer_charge, 0) AS payer_charge,
           coalesce(patient_charge, 0) AS patient_charge, coalesce(patient_paid, 0) AS patient_paid,
           coalesce(nonpay_charge, 0) AS nonpay_charge
    FROM receipts WHERE {_IS_CARE_SETTING}
""")


def build_lab_values(runs_table: str) -> Statement:
    return Statement(f"""
        SELECT {text("pt")} AS pt, {date("reg_date")} AS reg_date, lab_id,
               coalesce({text("lr")}, '') AS lr, coalesce({text("seq")}, '') AS seq,
               'Item' || slot AS item_no, raw_value, {text("raw_value")} AS value,
               {number("replace(raw_value, ' ', '')")} AS value_as_number, entered_at
        FROM (SELECT *, unnest(range(1, 41)) AS slot, {_unnest_slots("item")} AS raw_value FROM {runs_table})
        WHERE {text("raw_value")} IS NOT NULL
    """)


LAB_VALUES = build_lab_values("lab_results")

LAB_ITEMS = Statement(f"""
    SELECT lab_id, 'Item' || slot AS item_no, lab_name, item_name, symbol, slot
    FROM (SELECT lab_id, lab_name, unnest(range(1, 41)) AS slot, {_unnest_slots("item")} AS item_name,
                 {_unnest_slots("symbol")} AS symbol
          FROM lab_devices)
    WHERE {text("item_name")} IS NOT NULL
""")

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|'
_QUOTED_FIELD_PATTERN = '^"((?:[^"]|"")*)"(.*)'
FILE_LINES = Statement(rf"""
    WITH cleaned AS (
        SELECT file_name, line_no, line_no = min(line_no) OVER by_file AS is_header,
               contains(arg_min(line_text, line_no) OVER by_file, chr(9)) AS tabbed,
               regexp_replace(
                   CASE WHEN is_header THEN regexp_replace(line_text, '^\x{{FEFF}}', '')
                        ELSE line_text END, '\r$', '') AS line
        FROM reference_files WINDOW by_file AS (PARTITION BY file_name))
    SELECT file_name, line_no, is_header, tabbed,
           CASE WHEN tabbed THEN string_split(line, chr(9))
                WHEN regexp_full_match(line || ',', '(({_CSV_FIELD_PATTERN}),)*') THEN [
                    CASE WHEN field LIKE '"%'
                         THEN replace(regexp_extract(field, '{_QUOTED_FIELD_PATTERN}', 1), '""', '"')
                              || regexp_extract(field, '{_QUOTED_FIELD_PATTERN}', 2)
                         ELSE field END
                    FOR field IN regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1)]
           END AS fields
    FROM cleaned WHERE is_header OR line <> ''
""")

FILE_RECORDS = Statement(
    """
    SELECT file_name, data.line_no, data.fields,
           [trim(heading, ' ') FOR heading IN header.fields] AS headings,
           coalesce(len(data.fields) = len(header.fields), false) AS well_formed
    FROM file_lines data JOIN file_lines header USING (file_name)
    WHERE header.is_header AND NOT data.is_header
    """,
    file_lines=FILE_LINES,
)


def select_file_rows(file_name_expr: str, column_names: str) -> Statement:
    """Select the well-formed raw rows of the file named by SQL expression ``file_name_expr``."""
    select_list = ", ".join(
        f"nullif(fields[nullif(list_position(headings, '{name}'), 0)], '') AS {name}"
        for name in column_names.split()
    )
    return Statement(
        f"""
        SELECT line_no, {select_list} FROM file_records WHERE well_formed AND file_name = {file_name_expr}
        """,
        file_records=FILE_RECORDS,
    )


CHARGE_LINES_INTAKE = Statement(
    """
    SELECT pt, svc_date, src, serial_no, order_no, code, item_name, fee_class, ins_class,
           days_supply, dose, freq, amount, doctor,
           CASE WHEN pt IS NULL THEN 'pt' WHEN svc_date IS NULL THEN 'svc_date'
                WHEN serial_no IS NULL THEN 'serial_no' WHEN order_no IS NULL THEN 'order_no'
           END AS reject_reason
    FROM lines
    """,
    lines=LINES,
)

DELIMITED_FILE_STAGING = Statement(
    f"""
    WITH headed AS (
        SELECT file_name, tabbed, column_no,
               coalesce({text("heading")}, 'COL_' || column_no) AS name
        FROM (SELECT *, unnest(fields) AS heading, generate_subscripts(fields, 1) AS column_no
              FROM file_lines WHERE is_header)),
    named AS (
        SELECT *, row_number() OVER (PARTITION BY file_name, lower(name) ORDER BY column_no) AS k
        FROM headed)
    SELECT file_name, column_no::INTEGER AS column_no,
           CASE k WHEN 1 THEN name ELSE name || '_' || k END AS column_name,
           CASE WHEN tabbed THEN 'tab' ELSE 'comma' END AS delimiter,
           count(*) FILTER (well_formed) AS row_count,
           count(*) FILTER (NOT well_formed) AS malformed_lines,
           count(*) FILTER (well_formed AND fields[column_no] = '') AS null_count,
           coalesce(max(length(fields[column_no])) FILTER (well_formed), 0)::INTEGER AS max_length
    FROM named LEFT JOIN file_records USING (file_name) GROUP BY ALL
    """,
    file_records=FILE_RECORDS,
)
