"""Test periodic run detection against a brute-force search. All texts are synthetic."""

from fractions import Fraction
from hashlib import sha256
from operator import mul
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartloom.llm.jobs import summarize_periodic_runs
from chartloom.llm.periodic_runs import RunFinder, find_runs
from chartloom.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import create_documents_df, prose
from tests.support import get_executed_plan


def reference_runs(
    words: list, min_words: int = 24, min_repeats: int = 3
) -> list[tuple]:
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(min_words, min_repeats * period):
                    periods.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def reference_collapsed_text(words: list[str], runs: list[tuple]) -> str:
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return " ".join(word for index, word in enumerate(words) if index not in dropped)


def reference_report(words: list[str]) -> tuple:
    runs = reference_runs(words)
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    top_run_fields = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    serialized = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    digests = (
        sha256(text.encode()).hexdigest()
        for text in (serialized, reference_collapsed_text(words, runs))
    )
    return len(runs), *top_run_fields, *digests


def fibonacci_word(length: int) -> list[str]:
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return list(current[:length])


# Short strings, recursively concatenated and repeated.
REPETITIVE_TEXTS = st.recursive(
    st.text("abc", max_size=5),
    lambda inner: st.builds(mul, st.lists(inner).map("".join), st.integers(1, 5)),
    max_leaves=6,
).map(lambda chars: list(chars[:150]))


@given(st.text("ab", max_size=40) | REPETITIVE_TEXTS.map("".join))
@settings(deadline=None, max_examples=300)
def test_automaton_reports_previous_occurrence_of_each_suffix(text):
    automaton = SuffixAutomaton()
    for end, char in enumerate(text, start=1):
        last_starts = {
            n: text.rfind(text[end - n : end], 0, end - 1) for n in range(1, end)
        }
        longest = {end - start - n: n for n, start in last_starts.items() if start >= 0}
        assert sorted(automaton.append(char)) == sorted(longest.items())


@given(
    st.lists(REPETITIVE_TEXTS, max_size=4),
    st.sampled_from([(24, 3), (1, 2), (7, 2), (10, 4)]),
)
@settings(deadline=None, max_examples=300)
def test_finds_all_runs_without_crossing_text_boundaries(texts, thresholds):
    actual = RunFinder(*thresholds).columns(pa.array(map(" ".join, texts), pa.string()))
    for words, runs, collapsed in zip(
        texts, actual["runs"], actual["collapsed"], strict=True
    ):
        expected = reference_runs(words, *thresholds)
        assert [tuple(run.values()) for run in runs.as_py()] == expected
        assert collapsed.as_py() == reference_collapsed_text(words, expected)


@pytest.mark.parametrize("period", [1, 7, 8, 9, 40])
def test_minimum_run_length_is_inclusive(period):
    min_len = max(24, 3 * period)
    texts = [
        f"x {' '.join(str(n % period) for n in range(size))} y"
        for size in (min_len - 1, min_len)
    ]
    runs = RunFinder(24, 3).columns(pa.array(texts))["runs"].to_pylist()
    assert runs == [[], [{"start": 1, "length": min_len, "period": period}]]


def test_report_matches_reference(spark):
    rng = Random(0)
    tied = ["a", "b"] * 12 + ["c"] + ["d", "e", "f"] * 12
    nested = (["la"] * 30 + ["é 😀"]) * 4
    texts = [[], tied, tied, nested, fibonacci_word(700), prose(1, 300).split()]
    spaced = [
        "".join(w + rng.choice([" ", "\t\n", "\r", "\v\f"]) for w in t) for t in texts
    ]
    report_df = summarize_periodic_runs(create_documents_df(spark, [*spaced, None]))
    expected = [
        (doc_id, *reference_report(words)) for doc_id, words in enumerate([*texts, []])
    ]
    assert sorted(map(tuple, report_df.collect())) == expected


def test_long_repetition_yields_single_run_without_shuffle(spark):
    line = " ".join(map(str, range(1_000)))
    texts_df = spark.createDataFrame(
        [(f"start {f'{line} ' * 100}", 0)], "text string, RUNS int"
    )
    runs_df = find_runs(texts_df).drop("text")
    assert runs_df.collect() == [(100_001, [(1, 100_000, 1_000)], f"start {line}")]
    assert "Exchange" not in get_executed_plan(runs_df)
