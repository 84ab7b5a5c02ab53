"""Database-style constraint checks that count violations instead of raising errors.

Each check takes tables keyed by name and returns one row per rule, including rules that pass. Rows
are reduced to a few numeric columns with a common schema, so all tables share one pre-aggregated
shuffle per report.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    col,
    count,
    count_if,
    lit,
    when,
)

from chartloom.functions.amounts import null_to_zero, total
from chartloom.model.layout import TableSchema
from chartloom.operators.frames import create_literal_df, union_all
from chartloom.operators.hot_keys import is_small
from chartloom.operators.id_sets import filter_new_ids
from chartloom.sources.records import has

Tables = Mapping[str, DataFrame]

NOT_NULL = "not_null"
LENGTH = "length"
PRIMARY_KEY = "primary_key"
FOREIGN_KEY = "foreign_key"

_LABEL_COLUMNS = ("table_name", "column_name")


@dataclass(frozen=True)
class Constraint:
    """A single-column constraint. A foreign key references the id column of ``parent_table``."""

    table_name: str
    column_name: str
    rule: str
    length_limit: int | None = None
    parent_table: str | None = None


def foreign_key(table: str, column: str, parent: str) -> Constraint:
    return Constraint(table, column, FOREIGN_KEY, parent_table=parent)


def get_constraints(
    schemas: Iterable[TableSchema], tables: Tables, *rules: str
) -> list[Constraint]:
    """Return the schemas' constraints of the types given in ``rules``.

    Constraints are skipped if their column or referenced parent table is missing from ``tables``.
    """
    constraints = []
    for schema in schemas:
        columns = set(tables[schema.name].columns)
        for field in schema.fields:
            applies = {
                NOT_NULL: field.required,
                LENGTH: field.max_length is not None,
                PRIMARY_KEY: field.name == schema.id_column,
                FOREIGN_KEY: field.parent in tables,
            }
            constraints += [
                Constraint(
                    schema.name, field.name, rule, field.max_length, field.parent
                )
                for rule in rules
                if applies[rule] and field.name in columns
            ]
    return constraints


def _group_by_table(
    constraints: Sequence[Constraint],
) -> dict[str, dict[int, Constraint]]:
    """Group constraints by table, keyed by the index that rows hold in their ``number`` column."""
    by_table: dict[str, dict[int, Constraint]] = {}
    for index, constraint in enumerate(constraints):
        by_table.setdefault(constraint.table_name, {})[index] = constraint
    return by_table


def _build_report(
    constraints: Sequence[Constraint], df: DataFrame, *metrics: Column
) -> DataFrame:
    """Aggregate ``metrics`` by constraint ``number``, reporting 0 for constraints with no rows."""
    constraints_df = create_literal_df(
        df.sparkSession,
        [
            {"number": index, **asdict(constraint)}
            for index, constraint in enumerate(constraints)
        ],
        """number int, table_name string, column_name string, rule string, length_limit int,
        parent_table string""",
    )
    return constraints_df.join(
        df.groupBy("number").agg(*metrics), "number", "left"
    ).fillna(0)


def _unpivot_values(
    tables: Tables, by_table: Mapping[str, Mapping[int, Constraint]], template: str
) -> DataFrame:
    """Unpivot to one (``number``, ``value``) pair per row and constraint, dropping null values.

    ``template`` is a SQL expression with ``{}`` as the placeholder for the column name.
    """

    def unpivot_table(table: str) -> DataFrame:
        pairs = (
            f"{index}, {template.format(c.column_name)}"
            for index, c in by_table[table].items()
        )
        stack_expr = (
            f"stack({len(by_table[table])}, {', '.join(pairs)}) AS (number, value)"
        )
        return tables[table].selectExpr(stack_expr)

    return union_all(
        unpivot_table(table) for table in by_table if by_table[table]
    ).filter(has("value"))


def broken_rows(tables: Tables, constraints: Sequence[Constraint]) -> DataFrame:
    """Report ``row_count`` and ``violating_rows`` for not-null and length constraints.

    Each row is encoded as a bitmask with one bit per constraint on its table. Nearly all rows have
    the same bitmask, so grouping by it leaves only a few rows per table.
    """

    def encode_violations(
        table: str, table_constraints: Mapping[int, Constraint]
    ) -> DataFrame:
        predicates = (
            (
                f"{c.column_name} IS NULL"
                if c.rule == NOT_NULL
                else f"length({c.column_name}) > {c.length_limit}"
            )
            for c in table_constraints.values()
        )
        bitmask = " + ".join(
            f"IF({predicate}, {1 << bit}L, 0L)"
            for bit, predicate in enumerate(predicates)
        )
        return tables[table].selectExpr(
            f"{table_names.index(table)} AS table_no", f"{bitmask} AS bits"
        )

    by_table = _group_by_table(constraints)
    table_names = list(by_table)
    index_arrays = ", ".join(
        f"array({', '.join(map(str, indexes))})" for indexes in by_table.values()
    )
    counts_df = (
        union_all(encode_violations(*entry) for entry in by_table.items())
        .groupBy("table_no", "bits")
        .count()
        .selectExpr(
            "bits",
            "count",
            f"posexplode(array({index_arrays})[table_no]) AS (bit, number)",
        )
    )
    return _build_report(
        constraints,
        counts_df,
        F.sum("count").alias("row_count"),
        F.sum(col("count") * bit_get("bits", "bit")).alias("violating_rows"),
    )


def count_missing_values(tables: Tables, schemas: Iterable[TableSchema]) -> DataFrame:
    """Count the nulls in each required column."""
    report_df = broken_rows(tables, get_constraints(schemas, tables, NOT_NULL))
    return report_df.select(
        *_LABEL_COLUMNS, "row_count", col("violating_rows").alias("null_count")
    )


def profile_text_lengths(tables: Tables, schemas: Iterable[TableSchema]) -> DataFrame:
    """Compare value lengths, in code points, with the limit of each length-constrained column."""
    constraints = get_constraints(schemas, tables, LENGTH)
    limit = lit([constraint.length_limit for constraint in constraints])[col("number")]
    metrics = {
        "value_count": count("*"),
        "too_long_count": count_if(col("value") > limit),
        "max_length": F.max("value"),
    }
    lengths_df = _unpivot_values(tables, _group_by_table(constraints), "length({})")
    report_df = _build_report(
        constraints,
        lengths_df,
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    return report_df.select(*_LABEL_COLUMNS, "length_limit", *metrics)


def orphans(tables: Tables, keys: Sequence[Constraint]) -> DataFrame:
    """Count non-null references, orphan rows and distinct orphan values for each foreign key.

    References are aggregated by value before the join to the parent to avoid skew. References to a
    large parent with numeric ids are checked against its id bitmap, so only orphans are shuffled.
    """

    def check_references(parent: str) -> DataFrame:
        by_table = {
            table: {
                index: key
                for index, key in table_keys.items()
                if key.parent_table == parent
            }
            for table, table_keys in _group_by_table(keys).items()
        }
        values_df = _unpivot_values(tables, by_table, "{}")
        parent_df = tables[parent].select(col(f"{parent}_id").alias("value"))
        if all(
            ("value", "bigint") in df.dtypes for df in (values_df, parent_df)
        ) and not is_small(parent_df):
            counts_df = values_df.groupBy("number").agg(count("*").alias("checked"))
            grouped_orphans = filter_new_ids(values_df, parent_df, "value").groupBy(
                "value", "number"
            )
            return union_all(
                [
                    counts_df,
                    grouped_orphans.agg(count("*").alias("orphans")).drop("value"),
                ]
            )
        return (
            values_df.groupBy("value", "number")
            .agg(count("*").alias("checked"))
            .join(
                parent_df.toDF("known").distinct(), col("value") == col("known"), "left"
            )
            .selectExpr(
                "number", "checked", "IF(known IS NULL, checked, NULL) AS orphans"
            )
        )

    return _build_report(
        keys,
        union_all(
            map(check_references, dict.fromkeys(key.parent_table for key in keys))
        ),
        F.sum("checked").alias("checked_rows"),
        F.sum("orphans").alias("orphan_rows"),
        count("orphans").alias("orphan_values"),
    ).drop("number", "length_limit")


def repeated_ids(tables: Tables, keys: Sequence[Constraint]) -> DataFrame:
    """Count duplicates per primary key as ``violating_rows``, excluding each value's first row.

    Numeric ids are dense, so they are shuffled as bitmaps of 64 consecutive ids.
    """

    def encode_ids(index: int, key: Constraint) -> DataFrame:
        df = tables[key.table_name]
        column = key.column_name
        if dict(df.dtypes)[column] == "string":
            bitmap_exprs = (f"{column} AS text", "1L AS bit")
        else:
            bitmap_exprs = (
                f"bigint({column}) >> 6 AS word",
                f"1L << int({column} & 63) AS bit",
            )
        return df.filter(has(column)).selectExpr(f"{index} AS number", *bitmap_exprs)

    encoded_df = union_all(encode_ids(index, key) for index, key in enumerate(keys))
    duplicate_counts_df = encoded_df.groupBy(*encoded_df.drop("bit").columns).agg(
        (count("*") - bit_count(bit_or("bit"))).alias("surplus")
    )
    return _build_report(
        keys, duplicate_counts_df, F.sum("surplus").alias("violating_rows")
    )


def count_violations(tables: Tables, schemas: Sequence[TableSchema]) -> DataFrame:
    """Report ``violating_rows`` for every constraint in ``schemas``.

    A foreign key is only checked if its parent table is in ``tables``.
    """
    checks = (
        (broken_rows, NOT_NULL, LENGTH),
        (repeated_ids, PRIMARY_KEY),
        (orphans, FOREIGN_KEY),
    )
    return union_all(
        check(tables, constraints)
        .withColumnRenamed("orphan_rows", "violating_rows")
        .select(*_LABEL_COLUMNS, "rule", "violating_rows")
        for check, *rules in checks
        if (constraints := get_constraints(schemas, tables, *rules))
    )


def profile_key_uniqueness(
    table: str, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Summarize the null, distinct and duplicate keys formed by ``key_columns``."""
    rows_per_key = when(has(*key_columns), col("count"))
    return (
        df.groupBy(*key_columns)
        .count()
        .agg(
            lit(table).alias("table_name"),
            total("count").alias("row_count"),
            (total("count") - total(rows_per_key)).alias("null_key_rows"),
            count(rows_per_key).alias("distinct_keys"),
            count_if(rows_per_key > 1).alias("repeated_keys"),
            total(rows_per_key - 1).alias("surplus_rows"),
            null_to_zero(F.max(rows_per_key)).alias("max_copies"),
        )
    )
