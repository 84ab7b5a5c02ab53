"""Helpers for generating synthetic text and test corpora."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import zip_longest
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from chartloom.llm.tables import COLUMNS

# Syllables for each synthetic language. Some overlap, as they do between real languages.
SYLLABLES = {
    "aa": "ta na ka mi ro su the ing o".split(),
    "bb": "sch ei un ber gen lü ta zw o".split(),
    "cc": "ção eu qui lé ou na vé ç o".split(),
}
_TEXT_COLUMNS = {"text", "lang", "source", "url", "html", "role"}
# Unexpected input columns whose names collide with columns that the operators create.
CONFLICTING_COLUMNS = (
    """score Label words secrets key document digest node size piece length count
    held_out n_words features restored lang_pred fingerprint _key_hash id""".split()
)


def prose(seed: object, words: int = 60, lang: str = "aa") -> str:
    rng = Random(f"{seed}")
    random_words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(random_words)


def to_arrow_table(table: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with ``CONFLICTING_COLUMNS`` appended, padding short rows with nulls."""
    columns = (*COLUMNS[table], *CONFLICTING_COLUMNS)
    schema = pa.schema(
        (c, pa.string() if c in _TEXT_COLUMNS else pa.int64()) for c in columns
    )
    return pa.Table.from_pylist(
        [dict(zip_longest(columns, row)) for row in rows], schema
    )


def create_df(spark: SparkSession, table: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows)).repartition(3)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return create_df(spark, "documents", enumerate(texts))


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda r: r[0])
    ]


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    for table in COLUMNS:
        pq.write_table(
            to_arrow_table(table, tables.get(table, [])),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def odd_corpus() -> dict[str, list[tuple]]:
    """Build a corpus with nulls in every column, empty and long texts, and duplicate rows and IDs."""
    long_text = prose("long", 200_000)
    texts = [
        None,
        "",
        " \n",
        "?!",
        "😀",
        "x" * 100_000,
        long_text,
        prose(1),
        prose(1),
        prose(2),
    ]
    rows = [(doc_id, text, "aa", "web", None) for doc_id, text in enumerate(texts)]
    return {
        "documents": [
            *rows,
            rows[-1],
            (0, prose(3, lang="bb"), "bb"),
            (None, prose(4)),
            (None,),
        ],
        "labels": [
            (7, 1, 0),
            (7, 0, 1),
            (9, 1, 1),
            (9, 1, 1),
            (1, 0, 0),
            (2,),
            (None, 1, 1),
        ],
        "benchmark": [
            (1, prose(2, 20)),
            (1, prose(2, 20)),
            (None, prose(4, 5)),
            (2,),
            (3, ""),
        ],
        "pages": [
            (1, "u", "<p>a"),
            (1, "u", "<p>a"),
            (None,),
            (2, None, ""),
            (3, "u", long_text),
        ],
        "conversations": [
            (1, 0, "user", long_text),
            (1, 0, "user", "a"),
            (1, 0),
            (1,),
            (None,),
        ],
    }
