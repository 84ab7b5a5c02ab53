"""Graph algorithms implemented as iterative joins.

Each runs to convergence in a number of iterations logarithmic in the length of the longest path.
Every iteration is materialized to shared storage to truncate the lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from chartloom.functions.amounts import null_to_zero
from chartloom.operators.hot_keys import salted_lookup_join
from chartloom.operators.joins import lookup_join
from chartloom.runtime.scratch import materialize


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return all pairs of distinct nodes connected by a path of (``source``, ``target``) edges.

    ``shortest`` and ``longest`` are path lengths in edges. A cycle makes the longest path
    unbounded; ``longest`` is then the length of the longest path that avoids all cycles, and is
    never less than ``shortest``.
    """
    edges = (
        edges.filter(col("source") != col("target"))
        .select("source", "target")
        .distinct()
    )
    paths, has_cycle = _paths(edges)
    if not has_cycle:
        return paths
    cycle_nodes = paths.filter(col("source") == col("target"))
    acyclic_edges = paths.filter(col("shortest") == 1).select("source", "target")
    for endpoint in ("source", "target"):
        acyclic_edges = lookup_join(
            acyclic_edges, cycle_nodes.select(endpoint), [endpoint], "left_anti"
        )
    acyclic_paths = _paths(acyclic_edges)[0].drop("shortest")
    return (
        paths.filter(col("source") != col("target"))
        .drop("longest")
        .join(acyclic_paths, ["source", "target"], "left")
        .withColumn("longest", greatest("shortest", "longest"))
    )


def _paths(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Return the path lengths between connected nodes and whether the graph has a cycle.

    Each iteration doubles the length covered by prepending paths of that length to all known paths.
    """
    paths = materialize(edges.withColumns({"shortest": lit(1), "longest": lit(1)}))
    covered_length = 1
    while True:
        max_shortest, max_longest, num_cycle_nodes = paths.agg(
            null_to_zero(F.max("shortest")),
            null_to_zero(F.max("longest")),
            count_if(col("source") == col("target")),
        ).first()
        if max_longest < covered_length or (
            num_cycle_nodes and max_shortest < covered_length
        ):
            return paths, num_cycle_nodes > 0
        prefixes = paths.filter(col("longest") == covered_length).select(
            "source", col("target").alias("_via"), col("shortest").alias("_head")
        )
        extended = lookup_join(
            prefixes, paths.withColumnRenamed("source", "_via"), ["_via"], "inner"
        ).select(
            "source",
            "target",
            (col("_head") + col("shortest")).alias("shortest"),
            (col("longest") + covered_length).alias("longest"),
        )
        paths = materialize(
            paths.unionByName(extended)
            .groupBy("source", "target")
            .agg(F.min("shortest").alias("shortest"), F.max("longest").alias("longest"))
        )
        covered_length *= 2


def resolve_chains(successors: DataFrame, mark: Column | None = None) -> DataFrame:
    """Resolve each ``source`` to its terminal node by following each node's single ``target``.

    Returns ``source``, the final ``target``, the number of ``hops``, and a ``loops`` flag. Chains
    that enter a cycle have null ``target`` and ``hops``. Each iteration doubles the distance
    covered (pointer jumping); if it resolves no chain, only cyclic chains remain.

    If ``mark`` is given, ``trail`` concatenates its value for each hop in reverse order.
    """
    initial_columns = {
        "hops": lit(1).cast("bigint"),
        "trail": lit("") if mark is None else mark,
        "ended": lit(False),
    }
    chains = materialize(
        successors.withColumns(initial_columns).select(
            "source", "target", *initial_columns
        )
    )
    active_count = chains.count()
    previous_count = None
    while active_count not in (0, previous_count):
        next_hops = chains.toDF("target", "_next", "_hops", "_trail", "_ended")
        extended = lookup_join(
            chains.filter(~col("ended")), next_hops, ["target"]
        ).select(
            "source",
            coalesce("_next", "target").alias("target"),
            (col("hops") + null_to_zero("_hops")).alias("hops"),
            concat_ws("", "_trail", "trail").alias("trail"),
            coalesce("_ended", lit(True)).alias("ended"),
        )
        chains = materialize(chains.filter("ended").unionByName(extended))
        active_count, previous_count = (
            chains.filter(~col("ended")).count(),
            active_count,
        )
    is_resolved = col("ended")
    return chains.select(
        "source",
        when(is_resolved, col("target")).alias("target"),
        when(is_resolved, col("hops")).alias("hops"),
        (~is_resolved).alias("loops"),
        *(() if mark is None else (when(is_resolved, col("trail")).alias("trail"),)),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected (``source``, ``target``) edges to its ``component``.

    A component is identified by its minimum node, which has no row of its own. Uses the alternating
    large-star and small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), with each neighborhood reduced to its minimum instead of being collected.
    """
    oriented_edges = materialize(
        edges.filter(col("source") != col("target"))
        .select(
            greatest("source", "target").alias("node"),
            least("source", "target").alias("peer"),
        )
        .distinct()
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
    return oriented_edges.withColumnRenamed("peer", "component")


def _get_min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("peer").alias("_least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint's neighborhood."""
    min_neighbors = _get_min_neighbors(edges).withColumnRenamed("node", "peer")
    joined = salted_lookup_join(edges, min_neighbors, ["peer"], keys_like=edges)
    return joined.select("node", coalesce("_least", "peer").alias("peer")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to its minimum neighbor."""
    min_neighbors = _get_min_neighbors(edges)
    siblings = lookup_join(edges, min_neighbors, ["node"], "inner").filter(
        col("peer") != col("_least")
    )
    return (
        min_neighbors.union(siblings.select("peer", "_least"))
        .toDF("node", "peer")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbor has degree one."""
    endpoints = edges.select(posexplode(array("node", "peer")).alias("_side", "_end"))
    degrees = endpoints.groupBy("_end").agg(
        count("*").alias("_links"), F.min("_side").alias("_side")
    )
    return degrees.filter((col("_side") == 0) & (col("_links") > 1)).isEmpty()
