"""Prune and verify candidate pairs within the tiles of a similarity join.

Each step receives the rows of many complete tiles and the offsets that delimit them. A tile's
candidate pairs exist only inside the task that processes it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartloom.llm.batches import (
    CHUNK_BYTES,
    BatchColumns,
    chunk_by_weight,
    chunk_texts,
)
from chartloom.llm.minhash import SimilarityConfig
from chartloom.llm.words import lengths_to_bounds, bounds_to_segment_ids, concat_ranges

BLOCK_ASSIGNMENT_SCHEMA = (
    "node bigint, band int, block bigint, blocks bigint, probing bigint"
)
SPANNING_EDGE_SCHEMA = "node bigint, linked_documents bigint, least_reached bigint"
LINKS = "node bigint, partner bigint, similarity double"

_PAIR_BATCH_SIZE = 1 << 15
_MASK_BITS = 63


def involved(
    similarity: SimilarityConfig, rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[BatchColumns]:
    """Yield each tile's nodes that appear in a candidate pair, with their block assignments."""
    for pairs in generate_candidate_pairs(similarity, rows, bounds):
        candidates = rows.drop_columns("signature").take(np.unique(pairs))
        yield dict(zip(candidates.column_names, candidates.columns, strict=True))


def spanning(
    similarity: SimilarityConfig, rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[BatchColumns]:
    """Reduce each node's links in a tile to a linked document count and one spanning edge."""
    for chunk, left, right, _ in _verified(similarity, rows, bounds):
        nodes = chunk["node"].to_numpy()
        copies = chunk["copies"].to_numpy()
        src = np.append(left, right)
        dst = np.append(right, left)
        linked_rows = np.unique(src)
        yield {
            "node": nodes[linked_rows],
            "linked_documents": np.bincount(src, copies[dst])[linked_rows].astype(
                np.int64
            ),
            "least_reached": _min_reachable_nodes(nodes, src, dst)[linked_rows],
        }


def links(
    similarity: SimilarityConfig, rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[BatchColumns]:
    """Yield batches with one row per link, i.e. per pair that meets the similarity threshold."""
    for chunk, left, right, jaccard in _verified(similarity, rows, bounds):
        nodes = chunk["node"].to_numpy()
        yield {"node": nodes[left], "partner": nodes[right], "similarity": jaccard}


def generate_candidate_pairs(
    similarity: SimilarityConfig, rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the row index pairs left after pruning, sorted by first row, a few tiles at a time."""
    side, band, sizes = (
        rows[name].to_numpy() for name in ("side", "band", "n_shingles")
    )
    signatures = rows["signature"].flatten().to_numpy().reshape(len(rows), -1)
    tile_ids = bounds_to_segment_ids(bounds)
    tile_ends = bounds[1:][tile_ids]
    # Each row is paired with the trailing rows of its tile: the other block, or all later rows.
    second_block_sizes = np.bincount(tile_ids[side > 0], minlength=len(bounds))[
        tile_ids
    ]
    n_pairs = np.select(
        [side < 0, side == 0],
        [second_block_sizes, tile_ends - np.arange(len(rows)) - 1],
    )
    hot_masks = np.zeros(len(rows), np.int64)

    # Deduplicate pairs that share several buckets by assigning them to the first.
    for tile_slice in chunk_by_weight(
        np.add.reduceat(n_pairs, bounds[:-1]), _PAIR_BATCH_SIZE
    ):
        row_indices = np.arange(bounds[tile_slice.start], bounds[tile_slice.stop])
        hot_masks[row_indices] = _earlier_hot_bucket_masks(
            signatures[row_indices], band[row_indices]
        )
        # Skip rows in so many earlier hot buckets that they must share one with every other row.
        n_hot_buckets = np.bitwise_count(hot_masks[row_indices])
        row_indices = row_indices[
            n_hot_buckets + n_hot_buckets.min() <= band[row_indices]
        ]
        candidates = []
        for left in (
            row_indices[chunk]
            for chunk in chunk_by_weight(n_pairs[row_indices], _PAIR_BATCH_SIZE)
        ):
            right = concat_ranges(tile_ends[left] - n_pairs[left], n_pairs[left])
            pairs = np.array([np.repeat(left, n_pairs[left]), right])
            pairs = pairs[:, hot_masks[pairs[0]] & hot_masks[pairs[1]] == 0]
            size_ratio = sizes[pairs].min(axis=0) / sizes[pairs].max(axis=0)
            pairs = pairs[:, size_ratio >= similarity.threshold]
            first_band = (signatures[pairs[0]] == signatures[pairs[1]]).argmax(axis=1)
            candidates.append(
                similarity.promising(signatures, pairs[:, first_band == band[pairs[0]]])
            )
        yield np.concatenate(candidates, axis=1)


def _earlier_hot_bucket_masks(signatures: np.ndarray, band: np.ndarray) -> np.ndarray:
    """Return a bitmask per row of the earlier bands in which it falls in the median bucket.

    A bucket shared by a majority of rows is always the median. Rows with a common bit were already
    paired in an earlier band.
    """
    bands = np.arange(min(signatures.shape[1], _MASK_BITS))
    median = np.partition(signatures[:, bands], len(band) // 2, axis=0)[len(band) // 2]
    return ((signatures[:, bands] == median) & (bands < band[:, None])) @ (1 << bands)


def _verified(
    similarity: SimilarityConfig, rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[tuple]:
    """Yield chunks of rows with the left index, right index and exact similarity of each link."""
    tile_bytes = np.add.reduceat(pc.binary_length(rows["text"]).to_numpy(), bounds[:-1])
    for tile_slice in chunk_by_weight(tile_bytes, CHUNK_BYTES):
        chunk_bounds = bounds[tile_slice.start : tile_slice.stop + 1]
        chunk = rows[chunk_bounds[0] : chunk_bounds[-1]]
        pairs = np.concatenate(
            list(
                generate_candidate_pairs(
                    similarity, chunk, chunk_bounds - chunk_bounds[0]
                )
            ),
            axis=1,
        )
        if pairs.size:
            is_paired = np.bincount(pairs.ravel(), minlength=len(chunk)) > 0
            chunk, (left, right) = (
                chunk.filter(is_paired),
                lengths_to_bounds(is_paired)[pairs],
            )
            jaccard = _exact_jaccard(similarity, chunk["text"], left, right)
            is_similar = jaccard >= similarity.threshold
            yield chunk, left[is_similar], right[is_similar], jaccard[is_similar]


def _exact_jaccard(
    similarity: SimilarityConfig, texts: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the Jaccard similarity of each text pair's shingle sets. ``left`` must be sorted."""
    shingle_sets = [
        shingles
        for chunk in chunk_texts(texts)
        for shingles in similarity.shingle_sets(texts[chunk])
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    codes, starts = _diff_from_majority(shingle_sets)
    lengths = np.diff(starts)
    in_left = np.zeros(codes.max(initial=0) + 1, bool)

    pair_bounds = np.searchsorted(left, np.arange(len(shingle_sets) + 1))
    n_shared = np.empty_like(left)
    for row in np.flatnonzero(np.diff(pair_bounds)):
        pair_slice = slice(pair_bounds[row], pair_bounds[row + 1])
        left_codes = codes[starts[row] : starts[row + 1]]
        right_rows = right[pair_slice]
        in_left[left_codes] = True
        matches = np.flatnonzero(
            in_left[codes[concat_ranges(starts[right_rows], lengths[right_rows])]]
        )
        n_shared[pair_slice] = np.diff(
            np.searchsorted(matches, lengths_to_bounds(lengths[right_rows]))
        )
        in_left[left_codes] = False
    total_size = sizes[left] + sizes[right]
    sym_diff_size = lengths[left] + lengths[right] - 2 * n_shared
    return (total_size - sym_diff_size) / (total_size + sym_diff_size)


def _diff_from_majority(
    shingle_sets: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's symmetric difference from the majority shingles, as codes and bounds.

    The codes are dictionary-encoded shingles. The symmetric difference between any two sets is
    preserved, and near-duplicates have small diffs.
    """
    codes = (
        pa.array(np.concatenate(shingle_sets)).dictionary_encode().indices.to_numpy()
    )
    bounds = lengths_to_bounds([len(shingles) for shingles in shingle_sets])
    majority = np.flatnonzero(2 * np.bincount(codes) > len(shingle_sets))
    if not len(majority):
        return codes, bounds
    diffs = [
        np.setxor1d(codes[start:end], majority, assume_unique=True)
        for start, end in pairwise(bounds)
    ]
    return np.concatenate(diffs), lengths_to_bounds([len(diff) for diff in diffs])


def _min_reachable_nodes(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node id in each row's connected component.

    Replacing the links with one edge from each row to that node preserves connectivity.
    """
    unique_nodes, node_indices = np.unique(nodes, return_inverse=True)
    src = node_indices[src]
    dst = node_indices[dst]
    components = np.arange(len(unique_nodes))
    while (components[src] != components[dst]).any():
        np.minimum.at(components, src, components[dst])
        components = components[components]
    return unique_nodes[components[node_indices]]
