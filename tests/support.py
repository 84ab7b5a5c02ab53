"""Helpers for writing small test extracts and comparing Spark results with DuckDB."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from chartloom.sources.extract import COLUMN_TYPES

EARLY_TIMESTAMP = datetime(2023, 6, 1)
LATE_TIMESTAMP = datetime(2024, 6, 1)

# Shared extract fixtures. The edge-case extract catches the most bugs, so it always runs.
EDGE_CASE_SOURCE = "odd_source"
SAMPLE_SOURCE = pytest.param("sample_source", marks=pytest.mark.thorough)
EMPTY_SOURCE = pytest.param("empty_source", marks=pytest.mark.thorough)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}
# Default values for columns that a test row omits.
_DEFAULTS = {
    "pt": "A",
    "src": "OP",
    "svc_date": "20230105",
    "start_date": "20230105",
    "unit_date": "20230105",
    "reg_date": "20230105",
    "serial_no": "1",
    "order_no": "1",
    "birth": "19700101",
    "entered_at": EARLY_TIMESTAMP,
}


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in COLUMN_TYPES[table].items()
    )
    assert all(set(row) <= set(schema.names) for row in rows)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([_DEFAULTS | row for row in rows], schema), path
    )


def write_extract(output_dir: Path, **tables: list[dict]) -> str:
    for table in COLUMN_TYPES:
        write_table(output_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(output_dir)


def make_reference_file_rows(file_name: str, *lines: str, step: int = 1) -> list[dict]:
    """Convert the lines of a file to ``reference_files`` rows."""
    return [
        {"file_name": file_name, "line_no": line_number * step, "line_text": line}
        for line_number, line in enumerate(lines, start=1)
    ]


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as tuples and count the occurrences of each."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def create_duckdb_session(source: str) -> duckdb.DuckDBPyConnection:
    session = duckdb.connect()
    for table in COLUMN_TYPES:
        session.execute(f"CREATE VIEW {table} AS FROM '{source}/{table}.parquet'")
    return session


def fetch_sql_rows(source: str, query: str) -> list[tuple]:
    with create_duckdb_session(source) as session:
        return session.sql(str(query)).fetchall()


def assert_matches_sql(actual_df: DataFrame, source: str, query: str) -> None:
    """Assert that the DataFrame matches the query's schema and rows, including duplicates."""
    with create_duckdb_session(source) as session:
        session.register("actual", actual_df.toArrow())
        session.execute(f"CREATE TABLE expected AS {query}")
        actual, expected = (
            [column[:2] for column in session.sql(f"DESCRIBE {name}").fetchall()]
            for name in ("actual", "expected")
        )
        assert actual == expected, f"columns {actual} instead of {expected}"
        extra = session.sql(
            "FROM actual EXCEPT ALL FROM expected ORDER BY ALL"
        ).fetchall()
        missing = session.sql(
            "FROM expected EXCEPT ALL FROM actual ORDER BY ALL"
        ).fetchall()
        assert not extra and not missing, f"extra {extra[:3]}, missing {missing[:3]}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
