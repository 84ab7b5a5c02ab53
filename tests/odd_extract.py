"""A small synthetic extract in which nearly every row is an edge case.

Values are sampled from short lists to produce key collisions, tied entry timestamps, and
combinations of padded, blank, malformed and extreme values.
"""

from __future__ import annotations

from datetime import datetime
from random import Random

from chartloom.sources.records import RECEIPT_AMOUNTS
from tests.support import make_reference_file_rows

PATIENT_IDS = [
    *"ABCDEFGHIJKL",
    "A",
    "A",
    "A",
    " A",
    "a",
    "007",
    "7",
    "환자",
    "😀",
    "ｚ",
    "",
    " ",
    None,
]
DATES = [
    *[
        "20230105",
        "2023-01-05",
        " 20230105 ",
        "20230106",
        "20230204",
        "20230205",
        "20230307",
    ]
    * 2,
    *["20211231", "20220701", "20240229", "20240301", "15821010"],
    *[
        "20230229",
        "00000000",
        "00000101",
        "2023015",
        "2023-1-5",
        "2023-0105",
        "20230105\n",
    ],
    *["", None],
]
ENTRY_TIMESTAMPS = [
    datetime(2022, 7, 1),
    datetime(2023, 1, 5, 9, 30),
    datetime(2023, 1, 5, 9, 30, 0, 1),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    datetime(2025, 3, 9, 2, 30),
]
BIRTH_DATES = ["19700101"] * 4 + [
    " 19851340",
    "1990",
    "1990-11-05",
    "00000000",
    "21000229",
    None,
]
CARE_SETTINGS = ["OP"] * 6 + ["IP"] * 4 + ["OP ", " IP", "op", "ER", ""]
DOCTORS = ["dr1", " dr1", "DR1", "dr2", "dr3", "의사", "x" * 60, "", None]
TIMES = ["0930", " 1400", "2430", "0975", "930", "9:30", "-930", "１２３４", "", None]
SMALL_NUMBERS = ["1"] * 3 + [
    " 1",
    "01",
    "+2",
    "2",
    "2",
    "0",
    "-1",
    "2.0",
    "4294967297",
    "",
    None,
]
AMOUNTS = [
    "100",
    "100",
    "-100",
    "250.5",
    "1e3",
    ".5",
    "7",
    "0",
    "1,200",
    "NaN",
    "1e999",
    "",
    None,
]
CODES = [
    "D1",
    " d1",
    "D2",
    "D3",
    "P1",
    "p2 ",
    "P3",
    "V1",
    "V2",
    "T1",
    "T2",
    "O1",
    "X|" * 30,
    "NEW",
]
DIAGNOSES = [
    "H251",
    "H25.1",
    "h251 ",
    "H40",
    "H4.0",
    "E1.1",
    "E11",
    "Z" * 55,
    "Z" * 56,
    "",
    None,
]
FEE_CLASSES = ["3", "3", " 3", "03", "8", "8", "1", "1", "x", "", None]
NAMES = [
    *[
        "Eye drops",
        "eye  drops",
        "Eye drop",
        "Eye drip 2",
        "EYEDROPS",
        "Lens R|L",
        "ab",
        "c",
    ],
    *[
        "보호 안대",
        "보호안대 😀",
        'tab\tand "quote"',
        "two\r\nlines",
        " " * 201 + "late",
        "",
        None,
    ],
]
CONCEPT_IDS = ["10", "11", " 12", "13", "14", "0", "99", "1.0", "", None]
MEASUREMENT_VALUES = [
    "1.5",
    "- 1.25",
    " 17 ",
    "3",
    "20/40",
    "NaN",
    "1d",
    "clear " * 10,
    " ",
    "",
    None,
]
NOTES = [
    "fine",
    " fine ",
    "a|b\\n\r\nc\\",
    "\n",
    '"눈"\t😀',
    "\\\\|",
    "x" * 3000,
    " ",
    "",
    None,
]
DOMAINS = [
    "Drug",
    "Procedure",
    "Device",
    "Measurement",
    "Observation",
    "Visit",
    "drug",
    " ",
    None,
]
INVALID_REASONS = [None, None, "", " ", "D"]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)

    def generate_rows(count: int, **choices: list) -> list[dict]:
        rows = [
            {name: rng.choice(pool) for name, pool in choices.items()}
            for _ in range(count)
        ]
        return rows + rng.sample(rows, count // 10)

    def generate_mappings(count: int, map_name: list[str], **keys: list) -> list[dict]:
        concept_columns = (
            "target_concept",
            "source_concept",
            "left_concept",
            "right_concept",
        )
        concepts = dict.fromkeys(concept_columns, CONCEPT_IDS)
        return generate_rows(
            count, map_name=map_name, **keys, **concepts, invalid_reason=INVALID_REASONS
        )

    common_columns = {"pt": [*PATIENT_IDS, "stranger"], "entered_at": ENTRY_TIMESTAMPS}
    amounts_krw = [0, 0, 1, 333, 1000, -50, None]
    item_columns = dict.fromkeys(
        ("item1", "item2", "item3", "item10", "item40"), MEASUREMENT_VALUES
    )
    lab_names = {
        "lab_name": ["tonometer", " CHART", None],
        "item_name": ["axis", "IOP ", ""],
    }
    return {
        "patients": generate_rows(
            45,
            pt=PATIENT_IDS,
            sex=["M", " male", "남자", "2", "f", "U", "", None],
            birth=BIRTH_DATES,
            doctor=DOCTORS,
            entered_at=ENTRY_TIMESTAMPS,
        ),
        "encounters": generate_rows(
            400,
            **common_columns,
            src=[*CARE_SETTINGS, "HISTORY", "HISTORY"],
            start_date=DATES,
            start_hhmm=TIMES,
            visit_kind=["R", "R", "E", " E", "e", "R,N", "long " * 12, "", None],
            doctor=DOCTORS,
            end_date=[*DATES, "99991230"],
            end_hhmm=TIMES,
            admit_route=["1", "er", " 2", "", None],
            discharge_reason=["1", "9", "", None],
        ),
        "diagnoses": generate_rows(
            900,
            **common_columns,
            src=CARE_SETTINGS,
            svc_date=DATES,
            dx_code=DIAGNOSES,
            dx_name=NAMES,
            dx_kind=["1", "1", " 5", "05", None],
            rule_out=["0", "0", "1 ", "", None],
            row_i=SMALL_NUMBERS,
            doctor=DOCTORS,
        ),
        "charge_lines": generate_rows(
            2500,
            **common_columns,
            src=CARE_SETTINGS,
            svc_date=[*DATES, "00010101", "99991231"],
            serial_no=SMALL_NUMBERS,
            order_no=SMALL_NUMBERS,
            claim_code=[*CODES, "", " ", None],
            item_name=NAMES,
            fee_class=FEE_CLASSES,
            ins_class=["01", "01 ", "1", "04", "", None],
            days_supply=[
                "1",
                "30",
                "31",
                "0",
                "-5",
                "2147483647",
                "-2147483648",
                "7일",
                None,
            ],
            dose=AMOUNTS,
            freq=AMOUNTS,
            amount=AMOUNTS,
            doctor=DOCTORS,
        ),
        "receipts": generate_rows(
            500,
            **common_columns,
            src=CARE_SETTINGS,
            unit_date=DATES,
            serial_no=SMALL_NUMBERS,
            **dict.fromkeys(RECEIPT_AMOUNTS, amounts_krw),
        ),
        "lab_results": generate_rows(
            700,
            **common_columns,
            reg_date=DATES,
            lab_id=[1, 1, 1, 2, 0, 404, None],
            lr=["R", "r ", "OD(우)", "left eye", "좌", "OU", "", None],
            seq=["1", " 1", "2", "", None],
            **item_columns,
        ),
        "clinical_notes": generate_rows(
            200, **common_columns, src=CARE_SETTINGS, svc_date=DATES, body=NOTES
        ),
        "staff_accounts": generate_rows(
            14,
            user_id=["dr1", "dr1 ", "DR1", "dr2", "nobody", None],
            user_name=["Kim", "Lee", "n" * 300, " ", None],
            dept=["CAT", "", None],
            birth=["19700101", "0000", "n/a", None],
            modified_at=[*ENTRY_TIMESTAMPS[:2], None],
        ),
        "code_master": generate_rows(
            45,
            claim_code=[*CODES[:-1], "", None],
            ins_class=["26", "027", "9999", "4", "4", None],
            rev_class=["9", "10", "1", "1", "1", ""],
            fee_class=FEE_CLASSES,
            apply_date=["20200101", "2020-01-01", "20210101", "soon", None],
            **dict.fromkeys(
                ("name_local", "name_en", "spec", "maker", "ingredient"), NAMES
            ),
        ),
        "lab_devices": [
            {
                "lab_id": 1,
                "lab_name": " Tonometer",
                "item1": "IOP",
                "item2": " Axis",
                "item3": " ",
            }
            | {"item10": "IOP", "item40": "Note", "symbol1": "mmHg", "symbol2": ""},
            {
                "lab_id": 2,
                "lab_name": "Chart",
                "item2": "axis",
                "item10": "x",
                "item39": "unused",
            },
            {"lab_id": 0, "item1": "IOP"},
        ],
        "code_maps": [
            *generate_mappings(
                60, ["claim"], local_code=[*CODES[:-2], ""], target_domain=DOMAINS
            ),
            *generate_mappings(
                8, ["claim"], local_code=DIAGNOSES[:4], target_domain=["Condition"]
            ),
            *generate_mappings(10, ["condition"], local_code=DIAGNOSES),
            *generate_mappings(8, ["drug", " drug"], local_code=CODES[:5]),
            *generate_mappings(
                12, ["admit_from", "discharge_to"], local_code=["1", "ER", "", None]
            ),
            *generate_mappings(14, ["lab"], **lab_names),
        ],
        "reference_files": _generate_reference_files(rng),
    }


def _generate_reference_files(rng: Random) -> list[dict]:
    def generate_file(
        name: str, count: int, separator: str, *columns: tuple[str, list]
    ) -> list[dict]:
        def generate_field(pool: list) -> str:
            value = (rng.choice(pool) or "").replace("\r\n", " ").replace("\t", " ")
            should_quote = separator == "," and (
                '"' in value or "," in value or rng.random() < 0.2
            )
            return '"' + value.replace('"', '""') + '"' if should_quote else value

        lines = [
            separator.join(generate_field(pool) for _, pool in columns)
            for _ in range(count)
        ]
        lines += [*lines[:3], "", "short", lines[0] + separator, '"open' + separator]
        rng.shuffle(lines)
        header = rng.choice(["", "\N{BYTE ORDER MARK}"]) + separator.join(
            n for n, _ in columns
        )
        line_ending = rng.choice(["", "\r"])
        return make_reference_file_rows(
            name, *(line + line_ending for line in [header, *lines]), step=3
        )

    ids = [*CONCEPT_IDS, *map(str, range(20, 30))]
    dates = ["20200101", "2020-01-01", "20200230", ""]
    names = [*NAMES, "a, b", "back\\slash\\n"]
    validity_columns = (
        ("valid_start_date", dates),
        ("valid_end_date", dates),
        ("invalid_reason", INVALID_REASONS),
    )
    concept_columns = (
        ("TARGET_CONCEPT_ID_1", CONCEPT_IDS),
        (" SOURCE_CONCEPT_ID ", CONCEPT_IDS),
    )
    relationships = [
        f"{low}\t{high}\t Is a\t\t\t{rng.choice(INVALID_REASONS) or ''}"
        for low, high in (sorted(rng.choices(range(10, 30), k=2)) for _ in range(45))
    ] + [
        f"{rng.randrange(10, 30)}\t{rng.choice(ids) or ''}\tConcept replaced by\t\t\t"
        for _ in range(22)
    ]
    return [
        *generate_file(
            "mapping/claim_map.tsv",
            70,
            "\t",
            (
                "SOURCE_DOMAIN_ID",
                ["Drug", " DRUG", "Condition", "condition", "a/b=c", "12", ""],
            ),
            ("LOCAL_CD1", CODES[:-2] + DIAGNOSES),
            ("LOCAL_CD1_NM", names),
            *concept_columns,
            ("TARGET_DOMAIN_ID", DOMAINS),
            ("VALID_START_DATE", dates),
            ("INVALID_REASON", [*INVALID_REASONS, "withdrawn for good"]),
            ("SEQ", SMALL_NUMBERS),
            *(
                ("MEMO", names),
                ("", names),
                ("memo", names),
                ("MEMO_2", names),
                ("a.`b`", names),
            ),
        ),
        *generate_file(
            "mapping/condition_map.csv",
            20,
            ",",
            *(("LOCAL_CD1", DIAGNOSES), ('"LOCAL_CD1_NM"', names), *concept_columns),
            ("INVALID_REASON", INVALID_REASONS),
        ),
        *make_reference_file_rows(
            "mapping/drug_map.tsv", "TARGET_CONCEPT_ID_1\tLOCAL_CD1", "7\t d1", "\t"
        ),
        *generate_file(
            "mapping/lab_map.tsv",
            5,
            "\t",
            ("LABNM", names),
            ("LEFT_EYE_ID", CONCEPT_IDS),
        ),
        *generate_file(
            "master/diagnosis_codes.csv",
            25,
            ",",
            *(("dx_code", DIAGNOSES), ("dx_name", names), ("apply_date", dates)),
        ),
        *generate_file(
            "vocab/CONCEPT.CSV",
            60,
            "\t",
            *(("concept_id", ids), ("concept_name", names), ("domain_id", DOMAINS)),
            *(
                ("standard_concept", ["S", " S", "s", ""]),
                ("concept_code", CODES),
                *validity_columns,
            ),
        ),
        *generate_file(
            "vocab/old/concept.tsv",
            3,
            "\t",
            ("concept_id", ids),
            ("concept_name", names),
        ),
        *generate_file("vocab/my_domain.csv", 3, ",", ("domain_id", DOMAINS)),
        *generate_file(
            "vocab/x/Domain.txt",
            6,
            ",",
            ("domain_id", DOMAINS),
            ("domain_concept_id", ids),
        ),
        *generate_file(
            "vocab/drug_strength.csv",
            25,
            "\t",
            *(
                ("drug_concept_id", CONCEPT_IDS),
                ("ingredient_concept_id", ["20", "21", "x", ""]),
            ),
            *(
                ("amount_value", AMOUNTS),
                ("box_size", SMALL_NUMBERS),
                *validity_columns,
            ),
        ),
        *generate_file(
            "vocab/concept_ancestor.csv",
            20,
            "\t",
            *(("ancestor_concept_id", ids), ("descendant_concept_id", CONCEPT_IDS)),
        ),
        *make_reference_file_rows(
            "vocab/concept_relationship.csv",
            "concept_id_1\tconcept_id_2\trelationship_id\t"
            + "\t".join(n for n, _ in validity_columns),
            *relationships,
        ),
        *make_reference_file_rows(
            "vocab/relationship.csv", "relationship_id\trelationship_name"
        ),
        *make_reference_file_rows("읽어 보세요.txt", " note ", "text", " "),
    ]
