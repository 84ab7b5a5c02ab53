"""Tests that compare the graph operators with results computed in plain Python."""

from functools import cache
from random import Random

from chartloom.operators.graphs import (
    connected_components,
    resolve_chains,
    transitive_closure,
)


def create_edges_df(spark, edges):
    return spark.createDataFrame(list(edges), "source int, target int")


def collect_closure(spark, edges) -> dict:
    rows = transitive_closure(create_edges_df(spark, edges)).collect()
    return {(row.source, row.target): (row.shortest, row.longest) for row in rows}


def test_closure_returns_shortest_and_longest_path_lengths(spark):
    rng = Random(4)
    edges = [(node, node + 1) for node in range(40)] + [(3, 3), (0, 1)]
    edges += [tuple(sorted(rng.sample(range(60), 2))) for _ in range(50)]

    @cache
    def get_path_lengths(start: int) -> set[tuple[int, int]]:
        successors = {target for source, target in edges if source == start != target}
        return {
            (end, n + 1)
            for node in successors
            for end, n in {(node, 0), *get_path_lengths(node)}
        }

    expected = {}
    for start in range(60):
        for end, length in get_path_lengths(start):
            bounds = expected.get((start, end), (length, length))
            expected[start, end] = (min(bounds[0], length), max(bounds[1], length))
    assert collect_closure(spark, edges) == expected


def test_closure_terminates_on_cycles_and_is_exact_for_acyclic_components(spark):
    cyclic_edges = [(100, 101), (101, 102), (102, 100), (99, 100), (102, 103)]
    # Every pair has a direct edge, so the longest paths converge well after all pairs are found.
    dag_edges = [(low, high) for high in range(20) for low in range(high)]
    closure = collect_closure(spark, cyclic_edges + dag_edges)
    assert all(closure[low, high] == (1, high - low) for low, high in dag_edges)
    assert closure[99, 103] == (4, 4) and closure[102, 101] == (2, 2)
    assert len(closure) == len(dag_edges) + 13


def test_resolves_long_chains_and_detects_cycles(spark):
    chain_edges = [(node, node + 1) for node in range(70)]
    cyclic_edges = [
        (100, 100),
        (101, 100),
        (200, 201),
        (201, 202),
        (202, 203),
        (203, 201),
    ]
    resolved = {
        row[0]: row[1:]
        for row in resolve_chains(
            create_edges_df(spark, chain_edges + cyclic_edges)
        ).collect()
    }
    assert resolved == {node: (70, 70 - node, False) for node, _ in chain_edges} | {
        node: (None, None, True) for node, _ in cyclic_edges
    }


def test_finds_connected_components_in_shuffled_path_and_star_graphs(spark):
    nodes = Random(5).sample(range(400), 400)
    paths = [nodes[:250], nodes[250:252]]
    star = nodes[252:]
    edges = [pair for path in paths for pair in zip(path, path[1:])]
    edges += [(star[0], node) for node in star]
    expected = {
        node: min(component)
        for component in (*paths, star)
        for node in component
        if node != min(component)
    }
    assert (
        dict(connected_components(create_edges_df(spark, edges)).collect()) == expected
    )
