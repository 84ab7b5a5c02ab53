"""Test the quality and language jobs against row-by-row Python reference implementations."""

import math
import re
import string
import unicodedata
import zlib
from itertools import groupby, pairwise
from random import Random

import numpy as np
import pytest

from chartloom.llm.jobs import document_languages, quality_scores
from chartloom.llm.language import LanguageModel, fit_language_model
from chartloom.llm.rule_ensemble import fit_rule_ensemble
from tests.llm.support import SYLLABLES, create_df, prose

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "12 ?!",
    "😀",
    "눈 o",
    "l’eau\xa0CLAIRE",
    prose("copy"),
    prose("copy"),
]


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(b"%d" % doc_id) % n_folds


def reference_statistics(text: str) -> dict[str, float]:
    runs = groupby(text.lower(), lambda char: unicodedata.category(char)[0] in "LNM")
    words = ["".join(run) for is_word, run in runs if is_word]
    n_words = max(len(words), 1)
    punctuation = set(".,;:?'\"()-")

    def duplicate_ratio(items: list) -> float:
        return (len(items) - len(set(items))) / max(len(items), 1)

    def char_ratio(charset) -> float:
        return sum(char in charset for char in text) / max(len(text), 1)

    return {
        "n_words": float(len(words)),
        "mean_word_length": sum(map(len, words)) / n_words,
        "short_word_share": sum(len(word) <= 3 for word in words) / n_words,
        "stutter_share": sum(a == b for a, b in pairwise(words)) / n_words,
        "repeated_word_share": duplicate_ratio(words),
        "repeated_trigram_share": duplicate_ratio(
            list(zip(words, words[1:], words[2:]))
        ),
        "repeated_line_share": duplicate_ratio(
            [line for line in text.split("\n") if line]
        ),
        "upper_share": char_ratio(string.ascii_uppercase),
        "digit_share": char_ratio(string.digits),
        "punctuation_share": char_ratio(punctuation),
        "symbol_share": char_ratio(set(string.punctuation) - punctuation),
        "line_break_share": char_ratio("\n"),
    }


def test_quality_scores_match_reference(spark, corpus_of):
    # Apply a synthetic corruption to every other text.
    corruptions = [
        str.upper,
        lambda text: f"{text}\n" * 5,
        lambda text: text.replace("a", "#4"),
    ]
    clean = [prose(n, Random(n).randint(20, 90)) + "." for n in range(240)]
    texts = [
        text if n % 2 else corruptions[n % 3](text) for n, text in enumerate(clean)
    ] + EDGE_CASE_TEXTS
    labels = {n: n % 2 for n in range(len(texts)) if n % 7}
    source = corpus_of(documents=list(enumerate(texts)), labels=list(labels.items()))

    stats = [reference_statistics(text or "") for text in texts]
    train_ids = [n for n in labels if assign_fold(n, 5)]
    columns = {name: np.array([stats[n][name] for n in train_ids]) for name in stats[0]}
    model = fit_rule_ensemble(columns, np.array([labels[n] for n in train_ids]))
    expected = []
    for n, values in enumerate(stats):
        margin = model.intercept + sum(
            weight
            for rule, weight in model.weights.items()
            if all(
                (values[cond.statistic] > cond.threshold) == cond.above for cond in rule
            )
        )
        score = 1 / (1 + math.exp(-margin))
        expected.append(
            (n, assign_fold(n, 5) == 0, pytest.approx(score), int(score >= 0.3))
        )

    assert sorted(map(tuple, quality_scores(spark, source).collect())) == expected
    assert [row[3] for row in expected[:240]] == [n % 2 for n in range(240)]


def mix_hash(value: int) -> int:
    # The output function of the SplitMix64 generator.
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def reference_features(word: str, lexicon: dict[str, int]) -> list[int]:
    def hash_feature(chars: str, kind: int) -> int:
        value = len(chars)
        for char in chars:
            value = (value * 0xBF58476D1CE4E5B9 + mix_hash(ord(char))) % 2**64
        return mix_hash(value) >> 16 * kind & 0xFFFF

    sizes = range(1, min(len(word), 4) + 1)
    ngrams = [
        word[i : i + size] for size in sizes[:3] for i in range(len(word) - size + 1)
    ]
    return [
        *(hash_feature(word[:size], 0) for size in sizes),
        *(hash_feature(word[-size:], 1) for size in sizes),
        *(hash_feature(ngram, 2) for ngram in ngrams),
        2**16 + lexicon.get(word, len(lexicon)),
    ]


def reference_posteriors(words: list[str], model: LanguageModel) -> list[np.ndarray]:
    """Compute per-word posteriors with log-space forward-backward over the full text."""
    lexicon = {word: index for index, word in enumerate(model.lexicon.to_pylist())}
    weights = model.chain.weights.astype(float)
    transitions = model.chain.transitions
    scores = [
        weights[:, reference_features(word, lexicon)].sum(axis=1) for word in words
    ]
    forward = [scores[0]]
    backward = [np.zeros(len(transitions))]
    for fwd_score, bwd_score in zip(scores[1:], scores[:0:-1]):
        forward.append(
            fwd_score + np.logaddexp.reduce(forward[-1][:, None] + transitions, axis=0)
        )
        backward.append(
            np.logaddexp.reduce(transitions + bwd_score + backward[-1], axis=1)
        )
    log_z = np.logaddexp.reduce(forward[-1])
    return [np.exp(a + b - log_z) for a, b in zip(forward, reversed(backward))]


def reference_language(text: str, model: LanguageModel) -> tuple[str, float]:
    runs = re.findall(r"[a-z\x80-\U0010ffff]+", text.lower())
    if not (words := [run for run in runs if any(map(str.isalpha, run))]):
        return "und", 0.0
    posteriors = reference_posteriors(words, model)
    best = int(sum(posteriors).argmax())
    known_trigrams = set(
        model.spelling.trigrams.filter(model.spelling.has[best, :-1]).to_pylist()
    )
    observed = expected = 0.0
    for word, probs in zip(words, posteriors):
        points = [0, *map(ord, word), 0]
        trigrams = [
            a << 42 | b << 21 | c for a, b, c in zip(points, points[1:], points[2:])
        ]
        observed += probs[best] * sum(trigram in known_trigrams for trigram in trigrams)
        expected += probs[best] * len(word) * model.spelling.coverage[best]
    return model.languages[best], sum(posteriors)[best] / len(words) * min(
        observed / expected, 1
    )


def test_document_languages_match_full_text_reference(spark, corpus_of):
    labelled = [(prose(n, lang=lang), lang) for n in range(30) for lang in SYLLABLES]
    multilingual = [
        f"{prose(n, n, 'bb')}, {prose(n, 150, 'cc')} {prose(n, 9)}"
        for n in (3, 128, 700)
    ]
    unlabelled = [(text, None) for text in (*multilingual, *EDGE_CASE_TEXTS)]
    rows = [(n, *row) for n, row in enumerate(labelled + unlabelled)]
    train_rows = [row for row in rows if assign_fold(row[0], 4) != 2]
    model = fit_language_model(create_df(spark, "documents", train_rows))

    expected = []
    for n, text, _ in rows:
        lang, score = reference_language(text or "", model)
        expected.append(
            (n, assign_fold(n, 4) == 2, lang, pytest.approx(score, abs=1e-4))
        )
    result_df = document_languages(spark, corpus_of(documents=rows))
    assert sorted(map(tuple, result_df.collect())) == expected
