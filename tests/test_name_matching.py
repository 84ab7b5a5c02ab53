"""Test the filtered fuzzy name joins against a brute-force comparison of all pairs."""

from fractions import Fraction
from itertools import combinations, product
from random import Random

import pytest

from chartloom.operators.edit_distance import find_edges_within_two_edits
from chartloom.operators.trigrams import find_similar_names


def create_names_df(spark, names):
    return spark.createDataFrame([(name,) for name in names], "name string")


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, a in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for col, b in enumerate(right):
            costs.append(
                min(prev_costs[col] + (a != b), prev_costs[col + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


def add_typos(rng: Random, name: str, alphabet: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(name))
        name = (
            name[:pos] + rng.choice(["", *alphabet]) + name[pos + rng.randint(0, 1) :]
        )
    return name


def find_connected_components(names, edges) -> set[frozenset]:
    components = {name: frozenset([name]) for name in names}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def test_edges_are_exactly_the_pairs_within_two_edits(spark):
    # Each pair has its own alphabet, so a path through a third name cannot mask a missing edge.
    rng, pairs = Random(6), []
    for i in range(600):
        alphabet = chr(0xAC00 + i) + chr(0x20000 + i)
        name = "".join(rng.choices(alphabet, k=rng.choice([6, 7, 9, 40])))
        pairs.append((name, add_typos(rng, name, alphabet, rng.randint(1, 3))))
    edges_df = find_edges_within_two_edits(
        create_names_df(spark, {name for pair in pairs for name in pair})
    )
    expected = {frozenset(pair) for pair in pairs if 0 < edit_distance(*pair) <= 2}
    assert set(map(frozenset, edges_df.collect())) == expected


def test_connected_components_match_brute_force(spark):
    rng = Random(7)
    stems = ["".join(rng.choices("ABC", k=rng.randint(4, 14))) for _ in range(60)]
    names = {add_typos(rng, stem, "AB\0", rng.randint(0, 3)) for stem in stems * 3}
    names |= {"X", "YZ", "L" * 600, "L" * 300 + "눈" + "L" * 298}
    edges = find_edges_within_two_edits(create_names_df(spark, names)).collect()
    brute_force_edges = [
        (left, right)
        for left, right in combinations(names, 2)
        if abs(len(left) - len(right)) <= 2 and edit_distance(left, right) <= 2
    ]
    assert find_connected_components(names, edges) == find_connected_components(
        names, brute_force_edges
    )


@pytest.mark.parametrize("at_least", [Fraction(2, 5), Fraction(3, 4)])
def test_trigram_filters_have_no_false_negatives(spark, at_least):
    rng = Random(8)
    words = [
        "lens",
        "eye",
        "drops",
        "안약",
        "😀😀",
        "ab",
        "a\nb",
        "left",
        "kit",
        "sterile holder",
    ]

    def generate_names(count: int) -> set[str]:
        long_name = "".join(Random(0).choices("abcdefghij", k=700))
        short_names = {
            " ".join(rng.choices(words, k=rng.randint(1, 4))) for _ in range(count)
        }
        return short_names | {add_typos(rng, long_name, "xyz", 60)}

    def jaccard_similarity(left: str, right: str) -> float:
        a, b = (
            {name[pos : pos + 3] for pos in range(len(name) - 2)}
            for name in (left, right)
        )
        return len(a & b) / max(len(a | b), 1)

    queries = generate_names(60)
    candidates = generate_names(400)
    scores = {pair: jaccard_similarity(*pair) for pair in product(queries, candidates)}
    expected = {
        pair: score for pair, score in scores.items() if score >= float(at_least)
    }
    matches_df = find_similar_names(
        create_names_df(spark, queries), create_names_df(spark, candidates), at_least
    )
    assert {
        (row.query, row.candidate): row.similarity for row in matches_df.collect()
    } == expected
    assert float(at_least) in expected.values()
