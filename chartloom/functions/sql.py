"""Helpers for the ``sql`` modules, which define each job's expected output in DuckDB SQL.

These reference queries deliberately favor simplicity over speed, using global windows, range joins
and cross joins. They share no code with the Spark jobs that are tested against them.
"""

from __future__ import annotations

from collections.abc import Iterable
from textwrap import dedent


class Statement(str):
    """A complete SELECT statement. Each dependency becomes a CTE named after its keyword."""

    body: str
    parts: dict[str, str]

    def __new__(cls, body: str, **dependencies: Statement) -> Statement:
        body = dedent(body).strip()
        ctes: dict[str, str] = {}
        for name, dependency in dependencies.items():
            for cte_name, definition in {
                **dependency.parts,
                name: dependency.body,
            }.items():
                if ctes.setdefault(cte_name, definition) != definition:
                    raise ValueError(
                        f"Two different statements are both named {cte_name}"
                    )
        cte_sql = ",\n".join(
            f"{name} AS (\n{definition}\n)" for name, definition in ctes.items()
        )
        query = f"WITH {cte_sql}\nSELECT * FROM (\n{body}\n)" if cte_sql else body
        statement = super().__new__(cls, query)
        statement.body, statement.parts = body, ctes
        return statement


def union_all(selects: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(selects)


def ascending(columns: str) -> str:
    """Build an ORDER BY list that sorts nulls first, matching Spark."""
    return ", ".join(f"{column} NULLS FIRST" for column in columns.split())


def descending(columns: str) -> str:
    return ", ".join(f"{column} DESC NULLS LAST" for column in columns.split())


def row_number_over(order_by: str) -> str:
    return f"row_number() OVER (ORDER BY {ascending(order_by)})"


def text(value: str, limit: int | None = None) -> str:
    return f"nullif(trim({value if limit is None else f'left({value}, {limit})'}, ' '), '')"


def code(value: str) -> str:
    return f"upper({text(value)})"


def _cast_if_matches(value: str, pattern: str, data_type: str) -> str:
    return f"try_cast(nullif(regexp_extract({value}, '^ *({pattern}) *$', 1), '') AS {data_type})"


def integer(value: str) -> str:
    return _cast_if_matches(value, "[+-]?[0-9]+", "INTEGER")


def number(value: str) -> str:
    parsed = _cast_if_matches(
        value, "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", "DOUBLE"
    )
    return f"nullif(nullif({parsed}, 'inf'), '-inf')"


def date(value: str, pattern: str = "[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}") -> str:
    digits = f"replace(regexp_extract({value}, '^ *({pattern}) *$', 1), '-', '')"
    iso_date = rf"regexp_replace({digits}, '(....)(..)(..)', '\1-\2-\3')"
    return f"try_cast(regexp_replace({iso_date}, '^0000.*', '') AS DATE)"


def timestamp(day: str, hhmm: str) -> str:
    hhmm_int = f"coalesce({_cast_if_matches(hhmm, '[0-9]{4}', 'INTEGER')}, 0)"
    return f"({day})::TIMESTAMP + to_minutes({hhmm_int} // 100 * 60 + {hhmm_int} % 100)"
