"""Test forward-backward against brute-force enumeration and the fitted model on held-out texts."""

import zlib
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from chartloom.llm.crf import LinearChainCRF
from chartloom.llm.jobs import document_languages
from chartloom.llm.language import fit_language_model, identify_languages, label_words
from tests.llm.support import (
    SYLLABLES,
    collect_by_doc_id,
    create_documents_df,
    create_df,
    prose,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, prose(n, lang=lang), lang) for n in range(60) for lang in SYLLABLES]
    edge_cases = [(None, None, "aa"), (1, "123", "dd"), (2, "unlabelled")]
    return fit_language_model(create_df(spark, "documents", rows + edge_cases))


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(11)
    bounds = np.array([0, 1, 6, 9])
    potentials = rng.random((9, 3), np.float32)
    transitions = rng.normal(size=(3, 3))
    posteriors = np.zeros((9, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        paths = [list(path) for path in product(range(3), repeat=end - start)]
        positions = np.arange(start, end)
        weights = np.exp([transitions[path[:-1], path[1:]].sum() for path in paths])
        weights *= [potentials[positions, path].prod() for path in paths]
        for path, weight in zip(paths, weights / weights.sum()):
            posteriors[positions, path] += weight
            np.add.at(transition_counts, (path[:-1], path[1:]), weight)
    actual = LinearChainCRF(np.empty((3, 0)), transitions).forward_backward(
        potentials, bounds
    )
    assert np.allclose(actual[0], posteriors, atol=1e-5) and np.allclose(
        actual[1], transition_counts, atol=1e-5
    )


@pytest.mark.parametrize(
    ("section", "stickiness", "evidence"), [(128, 3, 4), (3, 12, 0.05)]
)
def test_chunked_posteriors_match_full_sequence_posteriors(
    section, stickiness, evidence
):
    rng = np.random.default_rng(12)
    bounds = np.array([0, 0, 128, 257, 257, 259, 1_000])
    potentials = rng.random((1_000, 3)) ** evidence
    crf = LinearChainCRF(
        np.empty((3, 0)), stickiness * np.eye(3) + rng.normal(size=(3, 3))
    )
    expected = crf.forward_backward(potentials, bounds)[0]
    assert np.allclose(
        crf.posteriors(potentials, bounds, section), expected, rtol=0, atol=1e-12
    )


def test_learns_language_from_two_long_documents(spark):
    rows = [(n, prose(n, lang=lang), lang) for n in range(450) for lang in ("aa", "bb")]
    rows += [(n, prose(n, 2_800, "cc"), "cc") for n in range(2)]
    model = fit_language_model(create_df(spark, "documents", rows))
    predictions = model.identify(
        pa.array([prose(f"new {n}", 20, "cc") for n in range(200)])
    )
    assert set(predictions["lang_pred"]) == {"cc"} and predictions["score"].min() > 0.8


@pytest.mark.parametrize(("first", "last"), ["ая", "가힣", "az"])
def test_unknown_languages_have_low_scores(model, first, last):
    rng = Random(3)
    letters = list(map(chr, range(ord(first), ord(last) + 1)))
    words = ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(3_000)]
    unknown = model.identify(pa.array([" ".join(words[n::100]) for n in range(100)]))
    known = model.identify(pa.array([prose(f"new {n}", 30, "bb") for n in range(100)]))
    assert unknown["score"].max() < 0.2 and known["score"].min() > 0.9


def test_labels_code_switched_text_per_word(spark, model):
    segments = [(lang, 5 + n % 9) for n, lang in enumerate(list(SYLLABLES) * 20)]
    text = ". ".join(
        prose(f"new {n}", count, lang) for n, (lang, count) in enumerate(segments)
    )
    words, *empty_results = collect_by_doc_id(
        label_words(create_documents_df(spark, [text, None, "42"]), model), "words"
    )
    expected = [lang for lang, count in segments for _ in range(count)]
    correct = [word.lang == lang for word, lang in zip(words, expected, strict=True)]
    assert np.mean(correct) > 0.97 and empty_results == [[], []]
    # The word "o" occurs in all three languages, so only its context can disambiguate it.
    assert (
        np.mean(
            [is_correct for is_correct, word in zip(correct, words) if word.word == "o"]
        )
        > 0.7
    )


def test_predicts_majority_language_of_full_document(spark, model):
    mixed_text = f"{prose('a', 5_000)} {prose('b', 15_000, 'cc').upper()}"
    result_df = identify_languages(
        create_documents_df(spark, [mixed_text, None, "", "12 😀 … ½", "눈"]), model
    )
    *languages, unseen_script_lang = collect_by_doc_id(result_df, "lang_pred")
    assert languages == ["cc", "und", "und", "und"]
    assert model.languages == list(SYLLABLES) and unseen_script_lang in SYLLABLES
    assert collect_by_doc_id(result_df, "score")[:4] == [
        pytest.approx(0.75, abs=0.02),
        0,
        0,
        0,
    ]


def test_predicts_undetermined_without_training_labels(spark):
    unlabelled_df = create_documents_df(spark, ["some words", None])
    result_df = identify_languages(unlabelled_df, fit_language_model(unlabelled_df))
    assert collect_by_doc_id(result_df, "lang_pred") == ["und", "und"]


def test_held_out_labels_do_not_leak_into_training(spark, corpus_of):
    held_out = [zlib.crc32(b"%d" % n) % 4 == 2 for n in range(40)]
    languages = ["bb" if is_held_out else "aa" for is_held_out in held_out]
    rows = [(n, prose(n, lang=lang), lang) for n, lang in enumerate(languages)]
    actual = sorted(document_languages(spark, corpus_of(documents=rows)).collect())
    assert [row[1:3] for row in actual] == [
        (is_held_out, "aa") for is_held_out in held_out
    ]
