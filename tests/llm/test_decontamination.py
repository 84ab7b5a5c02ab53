"""Test the prefix-filtered join against a brute-force sliding-window search."""

import re
from collections import Counter
from random import Random

import duckdb
import pytest

from chartloom.llm import decontamination, sql
from chartloom.llm.decontamination import compute_contamination
from chartloom.llm.jobs import benchmark_overlap
from tests.llm.support import create_df, prose
from tests.support import collect_row_counts


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_overlap(doc_id, text, items, window_words: int) -> tuple:
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        width = min(len(item), window_words)
        windows = {tuple(item[n : n + width]) for n in range(len(item) - width + 1)} - {
            ()
        }
        for pos in range(len(words)):
            if tuple(words[pos : pos + width]) in windows:
                hit_positions.update(range(pos, pos + width))
                matched_ids.add(item_id)
    item_ids = tuple(sorted(map(str, matched_ids - {None})))
    return (
        doc_id,
        len(words),
        len(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(("window_words", "bitmap_bits"), [(13, 1 << 28), (3, 64)])
def test_finds_all_window_occurrences(
    spark, as_if_skewed, monkeypatch, window_words, bitmap_bits
):
    monkeypatch.setattr("chartloom.llm.decontamination._MAX_BITMAP_BITS", bitmap_bits)
    rng = Random(4)

    def generate_text(word_count: int) -> str:
        return "".join(rng.choices(["a ", "A, ", "é-"], k=word_count))

    items = [
        (n, generate_text(length))
        for n, length in enumerate((9, 12, 13, 14, 40, 60), 7)
    ]
    items += [
        (1, "Solo"),
        (2, "two É"),
        (2, "two É"),
        (None, "no id"),
        (3, None),
        (4, "..."),
    ]
    texts = [None, "", "SOLO", "two é", "two\nÉ no id", "x two", "É", items[4][1] * 3]
    texts += [f"solo {prose(0, count)}" for count in (19, 20)] + [
        generate_text(n) for n in range(99)
    ]
    rows = [*enumerate(texts), (2, "clean"), (2, "SOLO"), (None, "solo"), (None, None)]

    result_df = compute_contamination(
        create_df(spark, "documents", rows),
        create_df(spark, "benchmark", items),
        window_words,
    )
    actual = [
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r[-1])
        for r in result_df.collect()
    ]
    assert Counter(actual) == Counter(
        brute_force_overlap(*row, items, window_words) for row in rows
    )


def test_window_shared_by_many_items_is_verified_once(spark, monkeypatch):
    occurrence_dfs = []
    original_occurrences = decontamination._occurrences

    def occurrences_spy(*args):
        occurrence_dfs.append(original_occurrences(*args))
        return occurrence_dfs[-1]

    monkeypatch.setattr(decontamination, "_occurrences", occurrences_spy)
    shared_prefix = " ".join(f"w{n}" for n in range(40))
    documents_df, benchmark_df = (
        create_df(
            spark, table, [(n, f"{shared_prefix} {table}{n}") for n in range(500)]
        )
        for table in ("documents", "benchmark")
    )
    result_df = compute_contamination(documents_df, benchmark_df).selectExpr(
        "n_hit", "size(item_ids)"
    )
    assert collect_row_counts(result_df) == {(40, 500): 500}
    assert occurrence_dfs[0].count() == 500 * 28


def test_benchmark_overlap_matches_reference_sql(spark, sample_source):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.execute(
                f"CREATE VIEW {table} AS FROM '{sample_source}/{table}.parquet'"
            )
        expected = conn.sql(sql.BENCHMARK_OVERLAP).fetchall()
    assert any(row[-1] for row in expected)
    assert collect_row_counts(benchmark_overlap(spark, sample_source)) == Counter(
        expected
    )
