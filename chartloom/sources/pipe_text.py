"""Pipe-delimited text with no header or quoting, for database bulk loaders.

Each row is one line. Nulls are empty fields; line breaks and pipes are backslash-escaped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    raise_error,
    regexp_extract_all,
    when,
)

from chartloom.functions.escaping import escape, unescape
from chartloom.functions.parsing import as_type, null_if_empty
from chartloom.model.layout import TableSchema
from chartloom.sources.formats import LINES
from chartloom.sources.warehouse import Warehouse

_FIELD_PATTERN = r"\G((?:[^\\|]++|\\[\\rn|])*+)\|"
_END_MARKER = "end"


def to_lines(df: DataFrame) -> DataFrame:
    """Serialize each row to a pipe-delimited ``line_text``, preserving column order."""
    fields = [
        coalesce(
            escape(name) if data_type == "string" else col(name).cast("string"), lit("")
        )
        for name, data_type in df.dtypes
    ]
    return df.select(concat_ws("|", *fields).alias("line_text"))


def from_lines(lines_df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse ``line_text`` into the columns in ``types``. Malformed lines raise an error."""
    line = col("line_text")
    # Matching stops at an invalid escape, so only a valid line has the end marker as its last field.
    fields = regexp_extract_all(
        concat(line, lit(f"|{_END_MARKER}\n|")), lit(_FIELD_PATTERN), 1
    )
    is_well_formed = get("_fields", len(types)).eqNullSafe(f"{_END_MARKER}\n")
    error = raise_error(concat(lit("Cannot load the line: "), line))

    def parse_field(index: int, data_type: str):
        field = null_if_empty(get("_fields", index))
        parsed = unescape(field) if data_type == "string" else as_type(field, data_type)
        return when(~is_well_formed, error).when(
            field.isNotNull(), coalesce(parsed, error)
        )

    return lines_df.withColumn("_fields", fields).select(
        *(
            parse_field(index, types[name]).alias(name)
            for index, name in enumerate(types)
        ),
        line,
    )


def export_table_name(table: str) -> str:
    return f"{table}_export"


def export(df: DataFrame, table: str, warehouse: Warehouse) -> DataFrame:
    """Overwrite the text export of ``table`` with ``df`` and return the written lines."""
    return warehouse.replace(export_table_name(table), to_lines(df), LINES)


def export_and_load(
    df: DataFrame, schema: TableSchema, columns: Sequence[str], warehouse: Warehouse
) -> DataFrame:
    """Export ``columns`` of ``df`` as text, then parse it and append it to the schema's table.

    Unlisted columns are null, and the load is skipped if the export is empty. Returns the loaded
    rows, each with its source line.
    """
    export_df = schema.conform(df).select(*columns)
    lines_df = export(export_df, schema.name, warehouse)
    loaded_df = from_lines(lines_df, dict(export_df.dtypes))
    if not lines_df.isEmpty():
        warehouse.append(schema.name, schema.conform(loaded_df))
    return loaded_df
