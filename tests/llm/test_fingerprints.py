"""Test that fingerprint collision rates approximate generalised Jaccard similarity."""

from collections import Counter
from random import Random
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence, struct

from chartloom.llm.fingerprints import (
    estimate_similarity,
    compute_text_fingerprints,
    compute_weighted_fingerprints,
)
from tests.llm.support import create_documents_df, create_df, prose


def jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def signature_similarity(left: str, right: str) -> float:
    return mean(left[n : n + 4] == right[n : n + 4] for n in range(0, len(left), 4))


def test_collision_rate_approximates_weighted_jaccard(spark):
    # Each case lists a (left, right) weight pair per term. Each trial uses different terms.
    cases = [
        [(1, 2)],
        [(0.01, 0.1)],
        [(900, 100), (1, 1), (0, 99)],
        [(1, 3), (2, 0)] * 300,
    ]
    weights_df = spark.createDataFrame(
        [
            (case_id, side, term, float(pair[side]))
            for case_id, weight_pairs in enumerate(cases)
            for term, pair in enumerate(weight_pairs)
            for side in (0, 1)
        ],
        "example int, side int, term int, weight double",
    )
    terms_df = weights_df.withColumn("trial", explode(sequence(lit(1), lit(400))))
    terms_df = terms_df.withColumn("term", struct("trial", "term"))
    fingerprints_df = compute_weighted_fingerprints(
        terms_df, ["example", "trial", "side"], samples=16
    )
    rates_df = fingerprints_df.groupBy("example", "trial").agg(
        estimate_similarity(F.min("fingerprint"), F.max("fingerprint")).alias("rate")
    )
    for case_id, rate in rates_df.groupBy("example").avg("rate").collect():
        expected = sum(map(min, cases[case_id])) / sum(map(max, cases[case_id]))
        assert rate == pytest.approx(expected, abs=0.025)


def test_text_fingerprints_are_weighted_by_term_frequency(spark):
    rng, texts = Random(3), []
    for seed in range(100):
        words = [f"{word}{seed}" for word in prose(seed, 30).split()]
        texts += [words, rng.choices(words, k=rng.randrange(10, 90))]
    fingerprints = dict(
        compute_text_fingerprints(
            create_documents_df(spark, map(" ".join, texts))
        ).collect()
    )
    errors = [
        signature_similarity(fingerprints[n], fingerprints[n + 1])
        - jaccard(Counter(texts[n]), Counter(texts[n + 1]))
        for n in range(0, len(texts), 2)
    ]
    assert abs(mean(errors)) < 0.02 and max(map(abs, errors)) < 0.25


def test_fingerprints_handle_edge_case_texts_and_ids(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "É b, b"),
        (None, "b é B"),
        (4, "c"),
        (4, "c"),
    ]
    actual = compute_text_fingerprints(create_df(spark, "documents", rows)).collect()
    ids_by_fingerprint = {
        row[1]: {other[0] for other in actual if other[1] == row[1]} for row in actual
    }
    assert len(actual) == 6 and {
        len(fingerprint) for fingerprint in ids_by_fingerprint
    } == {256}
    assert set(map(frozenset, ids_by_fingerprint.values())) == set(
        map(frozenset, ([1, 2], [3], [4, None], [4]))
    )
