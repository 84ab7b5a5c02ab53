"""Tests for the column functions that parse, escape and split values."""

import csv
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import array, col, lit

from chartloom.functions.delimited import comma_fields
from chartloom.functions.escaping import escape, unescape
from chartloom.functions.parsing import (
    as_code,
    as_date,
    as_integer,
    as_timestamp,
    as_number,
    as_text,
)


def evaluate(spark, column_fn, values) -> dict:
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return dict(df.select("value", column_fn(col("value"))).collect())


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(p)
        for length in range(max_length + 1)
        for p in product(alphabet, repeat=length)
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (as_text, {" a b ": "a b", "\ta\n": "\ta\n", "\N{NBSP}": "\N{NBSP}"}, []),
        (as_code, {" h25.1 ": "H25.1", "ıß": "ISS"}, []),
        (
            as_integer,
            {" 007 ": 7, "+2": 2, "-2147483648": -(2**31)},
            ["2.0", "2147483648", "1e1", "\t1", "1\n", "１", "- 1", "+"],
        ),
        (
            as_number,
            {".5": 0.5, "+1.2E1": 12.0, "5.": 5.0, " -3 ": -3.0},
            ["NaN", "Infinity", "1d", "1f", "1,200", "1e999", "0x10", ".", "1e"],
        ),
        (
            as_date,
            {
                "20240229": date(2024, 2, 29),
                " 2024-02-29 ": date(2024, 2, 29),
                "00010101": date.min,
                "15821010": date(1582, 10, 10),
            },
            [
                "20230229",
                "00000101",
                "2024022",
                "2024-2-9",
                "2024-0229",
                "2024",
                "2024-02-29T1",
            ],
        ),
    ],
)
def test_parses_valid_values_and_returns_null_otherwise(
    spark, configure, ansi, parse, readable, unreadable
):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = readable | dict.fromkeys([*unreadable, "", "  ", None])
    assert evaluate(spark, parse, expected) == expected


def test_timestamps_roll_over_and_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    expected = {
        # This local time does not exist in the session time zone because of the DST transition.
        "0230": datetime(2023, 3, 12, 2, 30),
        "2430": datetime(2023, 3, 13, 0, 30),
        " 0975": datetime(2023, 3, 12, 10, 15),
    } | dict.fromkeys(["930", "9:30", "-930", "", None], datetime(2023, 3, 12))
    date_col = as_date(lit("20230312"))
    assert (
        evaluate(spark, lambda hhmm: as_timestamp(date_col, hhmm), expected) == expected
    )


def test_escaped_text_round_trips_and_has_no_line_breaks(spark):
    def round_trip(text):
        return array(escape(text), unescape(escape(text)))

    texts = generate_all_strings("\\nr|\n\r", 5)
    for text, (escaped, restored) in evaluate(spark, round_trip, texts).items():
        assert restored == text
        assert not {"\n", "\r"} & set(escaped)


def test_comma_fields_matches_csv_module(spark):
    def parse_with_csv_module(line: str) -> list[str] | None:
        # An unclosed quote makes the reader consume the next line as part of the same record.
        records = list(csv.reader([line + "\n", "next\n"]))
        return records[0] if len(records) == 2 else None

    lines = generate_all_strings('a",', 7)[1:]
    assert evaluate(spark, comma_fields, lines) == {
        line: parse_with_csv_module(line) for line in lines
    }


def test_parses_long_quoted_field_without_truncation(spark):
    line = 'a,"' + 'x"",' * 50_000 + '",b'
    assert evaluate(spark, comma_fields, [line])[line] == ["a", 'x",' * 50_000, "b"]
