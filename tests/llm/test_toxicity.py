"""Test Viterbi decoding against exhaustive search, and toxicity scores on held-out texts.

The insults and their obfuscated forms are synthetic test data.
"""

import re
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from chartloom.llm.deobfuscation import CharNgramModel, build_lattice
from chartloom.llm.jobs import toxicity_scores
from chartloom.llm.toxicity import fit_toxicity_model, score_toxicity
from chartloom.llm.words import to_code_points
from tests.llm.support import collect_by_doc_id, create_documents_df, create_df, prose

INSULTS = ("idiot", "loser", "useless", "fool")
OBFUSCATION_CASES = {
    "1D10T": "idiot",
    "l0$3r!": "loser!",
    "u53l355": "useless",
    "i d i o t.": "idiot.",
    "f 0 0 l": "fool",
    "l.o.s.e.r": "loser",
    "id-i_ot": "idiot",
    "foooooolll": "fool",
    "iddiot": "idiot",
    "uuuseeelessss": "useless",
    "k a m i   f o o l !   t h e\nl 0 s e r": "kami fool! the loser",
}


@pytest.fixture(scope="module")
def model(spark):
    toxic = [f"{prose(n, 30)} {INSULTS[n % 4]} {prose(-n, 30)}" for n in range(60)]
    clean = [f"{prose(n)} tool closer" for n in range(60, 300)]
    labels_df = create_df(spark, "labels", [(n, None, int(n < 60)) for n in range(300)])
    return fit_toxicity_model(create_documents_df(spark, toxic + clean), labels_df)


@pytest.mark.parametrize("lockstep_chars", [64, 4])
def test_viterbi_finds_minimum_cost_path(monkeypatch, lockstep_chars):
    monkeypatch.setattr("chartloom.llm.deobfuscation._LOCKSTEP_CHARS", lockstep_chars)
    char_model = CharNgramModel(
        10 * np.random.default_rng(14).random(32**4, np.float32)
    )
    tokens = ["a", "1d!0t", "b a 1 1", "x..aaa$", "ll|1", "é-é", "a 1\tb !\tc"]
    points, bounds = to_code_points(pa.array(tokens))
    candidates, costs = build_lattice(points, bounds)

    def compute_path_cost(start: int, arcs) -> float:
        positions = np.arange(start, start + len(arcs))
        context = 0
        total = costs[positions, arcs].sum()
        for point in [
            *(p for p in candidates[positions, arcs].tolist() if p < 0x110000),
            ord(" "),
        ]:
            symbol = (point - 96 if point < 128 else 27 + point % 5) * chr(
                point
            ).isalpha()
            total += char_model.costs[context * 32 + symbol]
            context = (context * 32 + symbol) % 32**3 if symbol else 0
        return total

    best_path = char_model.viterbi(candidates, costs, bounds)
    for start, end in pairwise(bounds):
        paths = product(*(np.flatnonzero(arcs < np.inf) for arcs in costs[start:end]))
        min_cost = min(compute_path_cost(start, list(path)) for path in paths)
        assert compute_path_cost(start, best_path[start:end]) == pytest.approx(
            min_cost, abs=1e-3
        )


@pytest.mark.parametrize(("written", "meant"), OBFUSCATION_CASES.items())
def test_restores_obfuscated_text(model, written, meant):
    assert model.characters.restore(pa.array([f"tana {written}\nrosu"]))[0].as_py() == (
        f"tana {meant} rosu"
    )


def test_long_lattice_path_cost_matches_lockstep_decoding(monkeypatch):
    char_model = CharNgramModel(
        np.random.default_rng(15).integers(1, 999, 32**4).astype("f4")
    )
    points, bounds = to_code_points(
        pa.array([" ".join(prose(1, 1_200).replace(" ", ""))[:10_001]])
    )
    candidates, costs = build_lattice(points, bounds)
    default_path = char_model.viterbi(candidates, costs, bounds)
    monkeypatch.setattr("chartloom.llm.deobfuscation._LOCKSTEP_CHARS", len(points))

    def compute_path_cost(arcs: np.ndarray) -> float:
        decoded = candidates[np.arange(len(arcs)), arcs]
        words = "".join(chr(point) for point in decoded if point < 128).split()
        padded = (
            [0, 0, 0, *(ord(letter) - 96 for letter in word), 0] for word in words
        )
        ngrams = np.concatenate(
            [np.convolve(word, 32 ** np.arange(4), "valid") for word in padded]
        )
        return char_model.costs[ngrams].sum(dtype=float)

    assert compute_path_cost(default_path) == compute_path_cost(
        char_model.viterbi(candidates, costs, bounds)
    )


TEXT_OBFUSCATORS = {
    "spaced": " ".join,
    "evenly spaced": lambda text: " ".join(text.replace(" ", "")),
    "leetspeak": lambda text: text.translate(str.maketrans("aeios", "43105")),
    "stretched": lambda text: re.sub("([aeiou])", r"\1\1\1", text),
}


@pytest.mark.parametrize("disguise", TEXT_OBFUSCATORS)
def test_classifies_fully_obfuscated_texts(model, disguise):
    toxic = [
        f"{prose(f'a{n}', 30)} {INSULTS[n % 4]} {prose(f'b{n}', 30)}" for n in range(40)
    ]
    clean = [f"{prose(f'c{n}')} tool closer" for n in range(40)]
    obfuscated = pa.array(map(TEXT_OBFUSCATORS[disguise], toxic + clean))
    flagged = model.score(model.characters.restore(obfuscated)) >= 0.5
    assert flagged[:40].mean() >= 0.95 and not flagged[40:].any()


def test_unobfuscated_text_is_unchanged(model):
    texts = ["tool, closer. (tana) 2024 3.14 😀", "", "tana" * 5_000 + "-"]
    assert model.characters.restore(pa.array(texts)).to_pylist() == texts


def test_detects_obfuscated_insults_at_end_of_long_text(spark, model):
    toxic = [
        f"{prose(f'new {insult}', 3_000)} tana {insult}" for insult in OBFUSCATION_CASES
    ]
    clean = [None, "", "t00l cl0ser", *(prose(f"new {n}", 3_000) for n in range(10))]
    scores = collect_by_doc_id(
        score_toxicity(create_documents_df(spark, toxic + clean), model), "score"
    )
    assert [score >= 0.5 for score in scores] == [True] * len(toxic) + [False] * len(
        clean
    )


def test_term_repeated_in_long_clean_texts_is_toxic_only_at_high_frequency(spark):
    def make_text(seed: object, n_words: int) -> str:
        return f"trash {prose(seed, n_words)} trash"

    texts = [make_text(n, 40 if n < 20 else 2_000) for n in range(60)] + list(
        map(prose, range(60, 300))
    )
    labels_df = create_df(spark, "labels", [(n, None, int(n < 20)) for n in range(300)])
    model = fit_toxicity_model(create_documents_df(spark, texts), labels_df)
    held_out_df = create_documents_df(
        spark, [make_text("short", 40), make_text("long", 2_000)]
    )
    short_score, long_score = collect_by_doc_id(
        score_toxicity(held_out_df, model), "score"
    )
    assert long_score < 0.5 < short_score


def test_scores_default_to_half_without_labels(spark):
    unlabelled_df = create_documents_df(spark, ["some w0rds", None])
    model = fit_toxicity_model(unlabelled_df, create_df(spark, "labels", []))
    assert collect_by_doc_id(score_toxicity(unlabelled_df, model), "score") == [
        0.5,
        0.5,
    ]


def test_scores_match_term_count_reference(model):
    def reference_score(text: str) -> float:
        words = text.split()
        term_counts = Counter(
            words + [f"{w[:n]}-" for w in words for n in (4, 6) if len(w) >= n]
        )
        counts = np.array([term_counts[term] for term in model.terms.to_pylist()])
        features = np.column_stack(
            [counts > 0, (counts > 1) & (200 * counts >= len(words))]
        )
        return 1 / (1 + np.exp(-model.intercept - model.weights[features].sum()))

    texts = [f"{prose(n, 40 * n)} {f'{INSULTS[n % 4]} ' * (n % 3)}" for n in range(20)]
    assert model.score(pa.array(texts)) == pytest.approx(
        list(map(reference_score, texts))
    )


def test_held_out_labels_are_excluded_from_training(spark, corpus_of):
    held_out = [zlib.crc32(b"%d" % n) % 5 == 0 for n in range(100)]
    source = corpus_of(
        documents=[
            (n, prose(n) + " idiot" * toxic) for n, toxic in enumerate(held_out)
        ],
        labels=[(n, None, int(toxic)) for n, toxic in enumerate(held_out)],
    )
    actual = sorted(toxicity_scores(spark, source).collect())
    assert [(row.held_out, row.predicted) for row in actual] == [
        (toxic, 0) for toxic in held_out
    ]
