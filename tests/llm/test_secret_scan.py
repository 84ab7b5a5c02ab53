"""Test secret patterns against Python's re, and Markov models on known values and held-out tokens.

All credentials in this module are fake.
"""

import math
import re
import string
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col

from chartloom.llm.jobs import secret_spans
from chartloom.llm.markov import fit_randomness_model
from chartloom.llm.secret_scan import (
    SECRET_KINDS,
    find_secrets,
    redacted,
    build_training_samples,
)
from tests.llm.support import collect_by_doc_id, create_documents_df, prose

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
# Secret kind -> (regex, capture group to length-check, minimum length).
PATTERNS = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}
IDENTIFIERS = (
    """getUserAccountName AbstractSingletonProxyFactoryBean internationalization
    MAX_BUFFER_SIZE_BYTES src/main/scala/org/example/jobs Donaudampfschifffahrtsgesellschaft
    XMLHttpRequestUpload 2024-01-15-release-notes test_parse_ipv6_address ------------------
    onAnimationFinished 0000000000000000""".split()
)


@pytest.fixture(scope="module")
def model(spark):
    return fit_randomness_model(
        build_training_samples(create_documents_df(spark, map(prose, range(20))))
    )


def by_pattern(text: str) -> list[tuple]:
    spans = [
        (match.start(), kind, match.end())
        for kind, (pattern, group, min_len) in PATTERNS.items()
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_len
    ]
    return sorted(spans, key=lambda span: (span[0], SECRET_KINDS.index(span[1])))


def test_finds_and_redacts_leftmost_matches_by_code_point(spark, model):
    parts = [
        "Token",
        "API_KEY",
        "apikey=",
        "paſſwd",
        "secret: '",
        "AKIA",
        "AKIAQ1W2E3R4",
    ]
    parts += ["T5Y6U7I8", "0a1b2c3d4e5f", "0a1b2c3d4e5f", "abc", *"=:\"' \n😀é"]
    rng = Random(9)
    texts = [None, "", "😀 token=abcdef; " * 700]
    texts += ["".join(rng.choices(parts, k=40)) for _ in range(300)]
    secrets_df = find_secrets(create_documents_df(spark, texts), model)
    rows = secrets_df.withColumn(
        "rest", redacted(col("text"), col("secrets"), "")
    ).collect()
    for row in rows:
        assert [span for span in row.secrets if span.kind != "random"] == by_pattern(
            row.text
        )
        covered = {
            index for span in row.secrets for index in range(span.start, span.end)
        }
        expected = row.text and "".join(
            c for index, c in enumerate(row.text) if index not in covered
        )
        assert row.rest == expected
    assert len(rows) == len(texts) and {
        s.kind for row in rows for s in row.secrets
    } == set(SECRET_KINDS)


def test_detects_random_tokens_and_ignores_identifiers(spark, model):
    rng = Random(10)
    alphabets = (string.ascii_letters, string.ascii_lowercase, string.ascii_uppercase)
    tokens = [
        "".join(rng.choices(alphabet + string.digits, k=24))
        for alphabet in alphabets * 70
    ]
    texts = [f"see {token} here" for token in (*tokens, *IDENTIFIERS)]
    secrets = collect_by_doc_id(
        find_secrets(create_documents_df(spark, texts), model), "secrets"
    )
    assert sum(spans == [(4, "random", 28)] for spans in secrets) >= 0.95 * len(tokens)
    assert not any(secrets[len(tokens) :])


def test_redaction_merges_overlapping_spans(spark, model):
    texts = ["a token=0123456789abcdef9e8d7c6b5a b Zx8Qw3Rt6Yp1Lm4Nk7Jv"]
    secrets_df = find_secrets(create_documents_df(spark, texts), model)
    kinds, text = secrets_df.select(
        "secrets.kind", redacted(col("text"), col("secrets"))
    ).first()
    assert (kinds, text) == (["assign", "hex", "random"], "a [REDACTED] b [REDACTED]")


def test_log_likelihood_ratio_uses_smoothed_counts(spark):
    rows = [
        ("ab", True),
        ("ab", True),
        ("aa", False),
        ("", True),
        (None, True),
        ("ab", None),
    ]
    model = fit_randomness_model(
        spark.createDataFrame(rows, "sample string, is_random boolean")
    )
    tokens_df = spark.createDataFrame([("ab",), ("",), (None,)], "token string")
    ratios = [
        row[0]
        for row in tokens_df.select(model.log_likelihood_ratio(col("token"))).collect()
    ]

    def smoothed_prob(
        bigram_count: int, context_count: int, unigram_prob: float
    ) -> float:
        return (
            0.9 * (bigram_count + unigram_prob) / (context_count + 1)
            + 0.1 * unigram_prob
        )

    expected = smoothed_prob(2, 2, 3 / 72) ** 2 / (
        smoothed_prob(1, 1, 3 / 70) * smoothed_prob(0, 1, 1 / 70)
    )
    assert ratios == [pytest.approx(math.log(expected)), 0, None]


def test_training_words_are_capped_and_sampled_across_full_text(spark):
    corpus_df = create_documents_df(spark, ["early " * 500 + "late " * 500, None, "42"])
    samples_df = build_training_samples(corpus_df, max_words=10).filter(
        "sample IN ('early', 'late')"
    )
    assert dict(samples_df.groupBy("sample").count().collect()) == {
        "early": 5,
        "late": 5,
    }


def test_job_reports_counts_and_digest_of_pattern_matches(spark, corpus_of):
    texts = [
        None,
        prose(1),
        f"😀 token={'0a1b' * 7} AKIA{'Q1' * 8}, Passwd: 'hunter22' secret=x",
    ]
    rows = sorted(
        secret_spans(spark, corpus_of(documents=list(enumerate(texts)))).collect()
    )
    for row, spans in zip(rows, map(by_pattern, texts), strict=True):
        serialized = ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)
        counts = (sum(span[1] == kind for span in spans) for kind in PATTERNS)
        assert row[1:] == (*counts, sha256(serialized.encode()).hexdigest(), serialized)
