"""Table schemas, with data types and keys inferred from the CDM's column naming conventions."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

SOURCE_VALUE_LENGTH = 50

_TEXT_ID = r"(domain|vocabulary|concept_class|relationship)_id$"

# The first pattern matching a column name determines its type. Row IDs are 64-bit rather than the
# standard's 32-bit because a large extract holds more than two billion events.
_TYPE_RULES = (
    (r"concept_id|levels|_of_birth$", "int"),
    (r"^(refills|days_supply|gap_days|box_size|quantity|cohort_definition_id)$", "int"),
    (_TEXT_ID, "string"),
    (r"_(id|count)$", "bigint"),
    (r"_date$", "date"),
    (r"_datetime$", "timestamp_ntz"),
    (r"^(total|paid|range|amount|numerator|denominator)_|_as_number$", "double"),
    (r"", "string"),
)

# Maximum string lengths for columns that have the same limit throughout the CDM.
_LENGTH_RULES = (
    (r"_source_value$", SOURCE_VALUE_LENGTH),
    (r"_name$|_reference$", 255),
    (_TEXT_ID + r"|^stop_reason$", 20),
    (r"^(standard_concept|invalid_reason|is_hierarchical|defines_ancestry)$", 1),
)

# CDM tables that foreign keys reference but that an extract has no rows for.
UNPOPULATED_TABLES = ("care_site", "location", "visit_detail")

# Foreign key column patterns and the tables they reference.
_FOREIGN_KEY_RULES = (
    *((f"^{table}_id$", table) for table in UNPOPULATED_TABLES),
    (r"concept_id", "concept"),
    (r"^person_id$", "person"),
    (r"^provider_id$", "provider"),
    (r"visit_occurrence_id$", "visit_occurrence"),
    (r"domain_id$", "domain"),
    (r"^vocabulary_id$", "vocabulary"),
    (r"^concept_class_id$", "concept_class"),
    (r"^relationship_id$", "relationship"),
)


def _match_rule(rules, name: str):
    return next((value for pattern, value in rules if re.search(pattern, name)), None)


@dataclass(frozen=True)
class Field:
    name: str
    data_type: str
    required: bool
    max_length: int | None
    parent: str | None


@dataclass(frozen=True)
class TableSchema:
    """The column definitions of a table, in CDM order."""

    name: str
    fields: tuple[Field, ...]

    @classmethod
    def of(
        cls,
        name: str,
        columns: str,
        lengths: Mapping[str, int] | None = None,
        types: Mapping[str, str] | None = None,
    ) -> TableSchema:
        """Build a schema from its column names; ``*`` marks a required column.

        ``lengths`` and ``types`` override the values inferred from the naming rules.
        """

        def parse_field(spec: str) -> Field:
            column = spec.rstrip("*")
            return Field(
                name=column,
                data_type=(types or {}).get(column) or _match_rule(_TYPE_RULES, column),
                required=spec.endswith("*"),
                max_length=(lengths or {}).get(column)
                or _match_rule(_LENGTH_RULES, column),
                parent=(
                    None
                    if column == f"{name}_id"
                    else _match_rule(_FOREIGN_KEY_RULES, column)
                ),
            )

        return cls(name, tuple(map(parse_field, columns.split())))

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def id_column(self) -> str | None:
        """The primary key, if the table has one."""
        return f"{self.name}_id" if f"{self.name}_id" in self.columns else None

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to this schema, filling missing columns with null and dropping extra ones."""
        input_columns = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({field.name if field.name in input_columns else 'NULL'} AS {field.data_type})"
                f" AS {field.name}"
                for field in self.fields
            )
        )
