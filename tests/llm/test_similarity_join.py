"""Test the similarity join against brute force, and pruning against its expected probabilities."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest

from chartloom.llm import tiles
from chartloom.llm.minhash import SimilarityConfig
from chartloom.llm.similarity_join import SimilarityJoin
from chartloom.runtime.scratch import materialize
from tests.llm.support import create_documents_df, create_df, prose
from tests.support import collect_row_counts


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[n : n + 5]) or text or "" for n in range(max(len(words) - 4, 1))
    }


def apply_random_edits(text: str, rng: Random, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}".replace(".", "")
    return " ".join(words)


def build_corpus() -> list[str | None]:
    """Build duplicates, a near-threshold cluster, a long chain, a shared passage and edge cases."""
    rng = Random(12)
    numbered_words = [f"w{n}" for n in range(400)]
    texts = [
        None,
        "",
        "?",
        "!",
        "a b",
        "A, b!",
        "b a",
        prose(1),
        prose(1),
        prose(1).upper(),
    ]
    texts += [
        apply_random_edits(prose(2, 120), rng, rng.randrange(4)) for _ in range(90)
    ]
    texts += [" ".join(numbered_words[n : n + 49]) for n in range(0, 300, 5)]
    texts += [f"{prose(3)} {prose(n, 15)}" for n in range(100, 130)]
    clauses = [
        "".join(chr(0x4E00 + rng.randrange(999)) for _ in range(9)) for _ in range(200)
    ]
    texts += [
        "，".join(clauses),
        "。".join(["眼", *clauses[1:]]),
        prose(8).replace(" ", "\xa0"),
    ]
    texts += [
        prose(8),
        *(f"{prose(9, 12)} it{mark}s {prose(10, 12)}" for mark in "'’—"),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_nodes", [7, 512])
def test_links_and_classes_match_brute_force(spark, configure, block_nodes):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    texts = build_corpus()
    sets = list(map(shingles, texts))
    similarities = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(range(len(sets)), 2)
    }
    links = [pair for pair, similarity in similarities.items() if similarity >= 0.8]
    classes = list(range(len(sets)))
    for a, b in links:
        low, high = sorted((classes[a], classes[b]))
        classes = [low if class_id == high else class_id for class_id in classes]
    assert 0.8 in similarities.values()

    join = SimilarityJoin(create_documents_df(spark, texts), block_nodes=block_nodes)
    assert collect_row_counts(
        join.classes(), "doc_id", "copy_of", "class_id", "n_links"
    ) == {
        (n, sets.index(sets[n]), classes[n], sum(n in link for link in links)): 1
        for n in range(len(sets))
    }
    expected_duplicates = {(n, classes[n]): 1 for link in links for n in link}
    assert (
        collect_row_counts(join.duplicates(), "doc_id", "class_id")
        == expected_duplicates
    )
    canonical_links = (
        link for link in links if all(sets.index(sets[n]) == n for n in link)
    )
    assert collect_row_counts(join.pairs()) == {
        (*link, similarities[link]): 1 for link in canonical_links
    }


def test_rows_with_null_or_duplicate_ids_are_compared_by_text(spark, as_if_skewed):
    text = prose(4, 100)
    rows = [
        (None, text),
        (5, f"{text} more"),
        (5, f"{text} more"),
        (5, prose(5)),
        (None, prose(6)),
    ]
    classes_df = SimilarityJoin(create_df(spark, "documents", rows)).classes()
    assert collect_row_counts(
        classes_df, "doc_id", "class_id", "n_links", "is_first"
    ) == {
        (None, 5, 2, False): 1,
        (5, 5, 2, True): 2,
        (5, 5, 0, True): 1,
        (None, None, 0, True): 1,
    }


def test_grouping_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original_spanning = tiles.spanning
    candidate_count = spark.sparkContext.accumulator(0)

    def spanning_spy(*tile):
        candidate_count.add(
            sum(pairs.shape[1] for pairs in tiles.generate_candidate_pairs(*tile))
        )
        return original_spanning(*tile)

    monkeypatch.setattr(tiles, "spanning", spanning_spy)
    cluster_df = create_documents_df(
        spark, (f"{prose(7, 100)} page{n}" for n in range(1_000))
    )
    assert collect_row_counts(
        SimilarityJoin(cluster_df, block_nodes=16).duplicates(), "class_id"
    ) == {(0,): 1_000}
    assert 0 < candidate_count.value < 50 * 1_000


def test_counting_links_in_large_cluster_does_not_materialize_pairs(spark, monkeypatch):
    materialized = []

    def materialize_spy(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr("chartloom.llm.similarity_join.materialize", materialize_spy)
    cluster_df = create_documents_df(
        spark, (f"{prose(7, 100)} page{n}" for n in range(2_000))
    )
    assert collect_row_counts(
        SimilarityJoin(cluster_df).classes(), "class_id", "n_links"
    ) == {(0, 1_999): 2_000}
    # Adjacency lists alone would take 8,000 bytes per node.
    assert sum(table.toArrow().nbytes for table in materialized) < 3_000 * 2_000


def test_posteriors_match_beta_tail_probabilities():
    grid = np.linspace(0, 1, 200_001)
    for matches, posterior in enumerate(SimilarityConfig().posteriors(32)):
        density = grid**matches * (1 - grid) ** (32 - matches)
        assert posterior == pytest.approx(
            density[grid >= 0.8].sum() / density.sum(), rel=0.01
        )


@pytest.mark.parametrize(("shared", "survivors"), [(80, 1_000), (35, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, survivors):
    config = SimilarityConfig()
    n_unique = (100 - shared) // 2
    unions = np.random.default_rng(13).integers(
        2**63, size=(1_000, 100), dtype=np.uint64
    )
    signatures = config.signatures(
        [*unions[:, : n_unique + shared], *unions[:, n_unique:]]
    )
    assert (
        config.promising(signatures, np.arange(2_000).reshape(2, -1)).shape[1]
        == survivors
    )
