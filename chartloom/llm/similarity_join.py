"""A self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with the same shingle set collapse into one *node*, so duplicates need no comparisons.
2. Nodes that match on a MinHash band share an LSH bucket. Large buckets are split into blocks, and
   each pair of blocks forms a *tile*, so no task holds more than two blocks of a bucket.
3. Within a tile, MinHash values are compared incrementally, and a pair is pruned once its posterior
   probability of reaching the threshold falls below the tolerance (Satuluri and Parthasarathy,
   "Bayesian Locality Sensitive Hashing for Fast Similarity Search", 2012).
4. Text is shuffled to a bucket's tiles only for nodes that still have a candidate pair there. The
   pairs are then regenerated, verified, and reduced to counts and edges that preserve connectivity.

Pairs therefore never leave a task unless explicitly requested, and their number is never capped.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_min,
    array_prepend,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from chartloom.functions.amounts import null_to_zero
from chartloom.llm import tiles
from chartloom.llm.batches import (
    BatchColumns,
    map_groups,
    sanitize_text,
    with_text_columns,
)
from chartloom.llm.bitmaps import prefiltered_lookup
from chartloom.llm.minhash import SimilarityConfig
from chartloom.llm.words import to_list_array
from chartloom.operators.graphs import connected_components
from chartloom.operators.hot_keys import salted_lookup_join
from chartloom.operators.joins import lookup_join
from chartloom.runtime.scratch import materialize

BLOCK_NODES = 512
BLOCK_BYTES = 4 << 20

_BUCKET_KEY = ("band", "bucket")
_BLOCK_COLUMNS = ("band", "block", "blocks", "probing")


class SimilarityJoin:
    """Links documents (``doc_id``, ``text``) whose shingle sets meet the similarity threshold.

    Null text is treated as empty, and texts with no words link only to identical texts. Duplicate
    rows count as copies of each other. Rows that share an id are each compared by their own text,
    and null ids sort last. Other columns are ignored, and empty input gives empty output. Texts are
    compared in full, so longer texts mean fewer nodes per block. Each intermediate result is
    materialized to the shared directory on first use.
    """

    def __init__(
        self,
        documents: DataFrame,
        similarity: SimilarityConfig | None = None,
        block_nodes: int = BLOCK_NODES,
    ):
        key = struct(
            isnull("doc_id").alias("no_id"),
            "doc_id",
            xxhash64("text").alias("text_hash"),
        )
        self._texts = documents.select(
            key.alias("document"), sanitize_text("text").alias("text")
        )
        self._similarity = similarity or SimilarityConfig()
        self._block_nodes = block_nodes

    def classes(self) -> DataFrame:
        """Return one row per input row, with ``doc_id``, ``text_hash`` (``xxhash64``) and:

        - ``copy_of``: the minimum id with the same shingle set, which represents it in ``pairs``;
        - ``class_id``: the minimum id in its connected component;
        - ``is_first``: true for one id and text per class, that of ``class_id``;
        - ``n_links``: the number of other rows it is linked to, including copies.
        """
        return self._classes(self._links(self._all_probing))

    def duplicates(self) -> DataFrame:
        """Return the rows of ``classes`` that have at least one link, without ``n_links``.

        Counting links in a near-duplicate cluster is quadratic in its size. Instead, each member is
        first compared with one block of its bucket, and members connected by that pass need not be
        compared with each other.
        """
        links = self._links(self._buckets.withColumn("probing", lit(1)))
        large_buckets = self._buckets.filter(col("blocks") > 1)
        if not large_buckets.isEmpty():
            links = links.union(
                self._links(
                    self._outsiders_first(large_buckets, _find_components(links))
                )
            )
        return self._classes(links).filter(col("n_links") > 0).drop("n_links")

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``similarity`` once per pair of linked nodes."""
        pairs = materialize(self._verified(self._all_probing, tiles.links, tiles.LINKS))
        for endpoint in ("node", "partner"):
            ids = self._nodes.select("node", "first.doc_id").toDF(
                endpoint, f"{endpoint}_id"
            )
            pairs = lookup_join(pairs, ids, [endpoint], "inner")
        pair_ids = array_sort(array("node_id", "partner_id"))
        return pairs.select(
            pair_ids[0].alias("left_id"), pair_ids[1].alias("right_id"), "similarity"
        )

    @cached_property
    def _sketches(self) -> DataFrame:
        with_sizes = self._texts.withColumn("n_bytes", octet_length("text"))
        schema = "digest binary, n_shingles bigint, signature array<bigint>"
        sketches = with_text_columns(
            with_sizes, partial(_compute_sketches, self._similarity), schema
        )
        return materialize(sketches.drop("text"))

    @cached_property
    def _nodes(self) -> DataFrame:
        """The distinct shingle sets. Node ids are arbitrary and only used after materialization."""
        return materialize(
            self._sketches.groupBy("digest")
            .agg(
                F.min("document").alias("first"),
                count("*").alias("copies"),
                F.max("n_bytes").alias("n_bytes"),
                *(any_value(name).alias(name) for name in ("n_shingles", "signature")),
            )
            .withColumn("node", monotonically_increasing_id())
        )

    @cached_property
    def _buckets(self) -> DataFrame:
        """One row per ``node`` in each multi-node bucket, with its ``block`` out of ``blocks``."""
        members = self._nodes.select(
            "node", "n_bytes", posexplode("signature").alias(*_BUCKET_KEY)
        )
        n_blocks = self._blocks_for(count("*"), F.sum("n_bytes")).alias("blocks")
        bucket_sizes = members.groupBy(*_BUCKET_KEY).agg(
            count("*").alias("size"), n_blocks
        )
        shared_buckets = materialize(bucket_sizes.filter(col("size") > 1).drop("size"))
        candidates = prefiltered_lookup(
            members, shared_buckets, _BUCKET_KEY, keys_like=members
        )
        return materialize(candidates.withColumn("block", _assign_block(col("blocks"))))

    @property
    def _all_probing(self) -> DataFrame:
        return self._buckets.withColumn("probing", col("blocks"))

    def _blocks_for(self, n_nodes: Column, n_bytes: Column) -> Column:
        return ceil(greatest(n_nodes / self._block_nodes, n_bytes / BLOCK_BYTES))

    def _outsiders_first(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Reassign blocks so only nodes outside a bucket's largest component are probing."""
        labelled = materialize(
            lookup_join(members, components, ["node"]).withColumn(
                "component", coalesce("component", "node")
            )
        )
        largest = F.max(struct("nodes", "n_bytes", "component"))
        remaining_totals = (
            F.sum(name) - largest[name] for name in ("nodes", "n_bytes")
        )
        bucket_stats = materialize(
            labelled.groupBy(*_BUCKET_KEY, "component")
            .agg(count("*").alias("nodes"), F.sum("n_bytes").alias("n_bytes"))
            .groupBy(*_BUCKET_KEY)
            .agg(
                largest["component"].alias("crowd"),
                self._blocks_for(largest["nodes"], largest["n_bytes"]).alias("settled"),
                self._blocks_for(*remaining_totals).alias("probing"),
            )
        )
        n_probe_blocks = col("probing")
        n_connected_blocks = col("settled")
        block = when(
            col("component") == col("crowd"),
            n_probe_blocks + _assign_block(n_connected_blocks),
        )
        return (
            salted_lookup_join(
                labelled,
                bucket_stats.filter(n_probe_blocks > 0),
                _BUCKET_KEY,
                "inner",
                keys_like=labelled,
            )
            .withColumn("block", block.otherwise(_assign_block(n_probe_blocks)))
            .withColumn("blocks", n_probe_blocks + n_connected_blocks)
        )

    def _links(self, members: DataFrame) -> DataFrame:
        """Return each linked node with its ``linked_documents`` and the minimum node it reached.

        The other nodes it reached get an edge to that minimum node, which many nodes share.
        """
        reached = collect_set("least_reached")
        return materialize(
            self._verified(members, tiles.spanning, tiles.SPANNING_EDGE_SCHEMA)
            .groupBy("node")
            .agg(F.sum("linked_documents").alias("documents"), reached.alias("reached"))
            .withColumn("least_reached", array_min("reached"))
            .select(
                "*", posexplode(array_prepend("reached", col("node"))).alias("n", "end")
            )
            .groupBy(col("end").alias("node"), "least_reached")
            .agg(F.sum(when(col("n") == 0, col("documents"))).alias("linked_documents"))
        )

    def _verified(
        self, members: DataFrame, tile_func: Callable, schema: str
    ) -> DataFrame:
        """Join text onto members that have candidate pairs, then apply ``tile_func`` per tile."""
        sketch_cols = ("node", "n_shingles", "signature")
        with_sketches = lookup_join(
            members.select("node", *_BLOCK_COLUMNS),
            self._nodes.select(*sketch_cols),
            ["node"],
        )
        candidates = materialize(
            self._in_tiles(with_sketches, tiles.involved, tiles.BLOCK_ASSIGNMENT_SCHEMA)
            .groupBy("node")
            .agg(collect_set(struct(*_BLOCK_COLUMNS)).alias("places"))
            .join(
                self._nodes.select(
                    *sketch_cols, "copies", col("first").alias("document")
                ),
                "node",
            )
        )
        texts = prefiltered_lookup(
            self._texts, candidates, ["document"]
        ).dropDuplicates(["node"])
        block_members = texts.select(*sketch_cols, "copies", "text", inline("places"))
        return self._in_tiles(block_members, tile_func, schema)

    def _in_tiles(
        self, members: DataFrame, tile_func: Callable, schema: str
    ) -> DataFrame:
        """Apply ``tile_func`` to each tile.

        Tiles pair each of a bucket's first ``probing`` blocks with every block in that bucket.
        """
        block = col("block")
        other_block = col("other")
        bucket = col("signature")[col("band")]
        n_tiles = when(block < col("probing"), col("blocks")).otherwise(col("probing"))
        tiled = members.withColumn(
            "other", explode(sequence(lit(0), n_tiles - 1))
        ).select(
            xxhash64(
                "band", bucket, least(block, other_block), greatest(block, other_block)
            ).alias("tile"),
            signum(block - other_block).cast("int").alias("side"),
            *members.columns,
        )
        return map_groups(
            tiled, "tile", partial(tile_func, self._similarity), schema, ["side"]
        )

    def _classes(self, links: DataFrame) -> DataFrame:
        degrees = links.groupBy("node").agg(F.sum("linked_documents").alias("degree"))
        nodes = materialize(
            self._nodes.select("node", "digest", "first", "copies")
            .join(degrees, "node", "left")
            .join(_find_components(links), "node", "left")
            .withColumn("component", coalesce("component", "node"))
        )
        representatives = (
            nodes.filter(col("degree").isNotNull())
            .groupBy("component")
            .agg(F.min("first").alias("head"))
        )
        labelled_nodes = salted_lookup_join(
            nodes, representatives, ["component"], keys_like=nodes
        )
        members = self._sketches.select("document", "digest")
        representative = coalesce("head", "first")
        return salted_lookup_join(
            members, labelled_nodes, ["digest"], keys_like=self._sketches
        ).select(
            "document.doc_id",
            "document.text_hash",
            col("first.doc_id").alias("copy_of"),
            representative["doc_id"].alias("class_id"),
            (col("document") == representative).alias("is_first"),
            (col("copies") - 1 + null_to_zero("degree")).alias("n_links"),
        )


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("node", "band"), n_blocks)


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(
        links.selectExpr("node AS source", "least_reached AS target")
    )


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> BatchColumns:
    shingle_sets = similarity.shingle_sets(texts)
    signatures = similarity.signatures(shingle_sets)
    return {
        "digest": [xxh3_128_digest(shingles) for shingles in shingle_sets],
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "signature": to_list_array(
            signatures.ravel(), np.arange(len(shingle_sets) + 1) * similarity.bands
        ),
    }
