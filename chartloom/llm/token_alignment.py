"""Align two tokenizations of the same text for cross-tokenizer distillation.

Each token ends at a byte offset. A hash table mapping B's end offsets to token indices is probed
with A's end offsets; the common offsets, in order, split both id lists into *groups*. Within each
group, *links* connect tokens whose byte ranges overlap. All texts in a chunk are aligned at once,
using offsets that are cumulative across texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from chartloom.functions.amounts import null_to_zero
from chartloom.llm.batches import BatchColumns, with_text_columns
from chartloom.llm.byte_tokenizers import (
    ByteTokenizer,
    SpacePrefixedTexts,
    byte_tokenizer,
)
from chartloom.llm.words import (
    lengths_to_bounds,
    to_list_array,
    bounds_to_segment_ids,
    concat_ranges,
)
from chartloom.operators.numbering import add_sequential_ids
from chartloom.runtime.scratch import materialize

# The columns that ``align_tokens`` can add.
COLUMN_TYPES = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "groups": "array<struct<a_end int, b_end int>>",
    "links": "array<struct<a int, b int>>",
    "id_pairs": "array<struct<a_id int, b_id int, n_links int>>",
    "notation": "string",
    **dict.fromkeys(("n_a", "n_b", "n_groups", "n_links"), "bigint"),
}
# Maximum number of id pairs whose counts are broadcast, most frequent first.
MAX_BROADCAST_PAIRS = 1 << 20

_PAIR_KEY = ["a_id", "b_id"]
# Separator after an id in the notation: within a side, after side A, after side B, at end of text.
_SEPARATORS = (",", "|", ";", "")


def align_tokens(
    documents: DataFrame,
    tokenizer_a_path: str,
    tokenizer_b_path: str,
    columns: Sequence[str] = ("a_ids", "b_ids", "groups", "links"),
) -> DataFrame:
    """Encode space-prefixed ``text`` with two tokenizers and add the requested ``columns``:

    - ``a_ids`` and ``b_ids``: the token ids, excluding special tokens;
    - ``groups``: each group's exclusive end index in both token lists;
    - ``links``: the index pairs of tokens whose byte ranges overlap, in order;
    - ``id_pairs``: the distinct pairs of linked ids, with their link counts;
    - ``notation``: the groups formatted as ``a1,a2|b1;a3|b2,b3``;
    - ``n_a``, ``n_b``, ``n_groups`` and ``n_links``.

    Each tokenizer file is a byte-level BPE in JSON or a SentencePiece model, and is only needed on
    the driver. A text has no tokens if it is null or empty, or if either tokenizer fails to
    round-trip it byte for byte. All rows are kept, including duplicates, and empty input gives
    empty output. Existing columns with the same names are replaced. Each text is aligned in a
    single task, using about 80 bytes of memory per input byte.
    """
    definitions = [
        Path(path).read_bytes() for path in (tokenizer_a_path, tokenizer_b_path)
    ]
    broadcast_definitions = documents.sparkSession.sparkContext.broadcast(definitions)

    def align(texts: pa.Array) -> BatchColumns:
        alignment = Alignment.of(
            texts, *map(byte_tokenizer, broadcast_definitions.value)
        )
        return {name: getattr(alignment, name)() for name in columns}

    schema = ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)
    return with_text_columns(documents, align, schema)


def count_token_pairs(aligned_df: DataFrame) -> DataFrame:
    """Return the ``count`` of rows linking each ``a_id`` and ``b_id``, with an ``is_best`` flag.

    ``is_best`` marks the most frequent pairs for each A id, including ties. These form the mapping
    from one vocabulary to the other. The row count per A id is bounded by B's vocabulary size.
    """
    counts_df = aligned_df.select(inline("id_pairs")).groupBy(*_PAIR_KEY).count()
    max_count = F.max("count").over(Window.partitionBy("a_id"))
    return counts_df.withColumn("is_best", col("count") == max_count)


def with_link_counts(
    aligned_df: DataFrame, max_broadcast: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace ``id_pairs`` with two sums over each row's links: ``n_best`` and ``count_sum``.

    These sum ``is_best`` and ``count`` from ``count_token_pairs``, computed over all rows including
    duplicates. Rows without links get zeros. The ``max_broadcast`` most frequent pairs use a
    broadcast join. Only links of rarer pairs are shuffled, so the shuffle join has no hot keys.
    """
    row_struct = struct("*").alias("own")
    indexed_df = aligned_df.select(
        row_struct, monotonically_increasing_id().alias("row")
    )
    base_struct = col("own").withField("n_best", lit(0)).dropFields("id_pairs")
    materialized_df = materialize(
        indexed_df.select("row", base_struct.alias("own"), "own.id_pairs")
    )
    counts_df = add_sequential_ids(
        count_token_pairs(materialized_df), [desc("count"), *_PAIR_KEY], "rank"
    )
    is_common = col("rank") <= max_broadcast
    n_links = col("n_links")

    pairs_df = materialized_df.select("row", inline("id_pairs"))
    common_df = broadcast(counts_df.filter(is_common).drop("rank"))
    rare_df = counts_df.filter(~is_common)
    joined_df = pairs_df.join(common_df, _PAIR_KEY)
    if not rare_df.isEmpty():
        rare_joined_df = pairs_df.join(common_df, _PAIR_KEY, "left_anti").join(
            rare_df.drop("rank"), _PAIR_KEY
        )
        joined_df = joined_df.unionByName(rare_joined_df)
    sums_df = joined_df.groupBy("row").agg(
        F.sum(when(col("is_best"), n_links)).alias("n_best"),
        F.sum(n_links * col("count")).alias("count_sum"),
    )
    result_struct = col("own")
    for name in ("n_best", "count_sum"):
        result_struct = result_struct.withField(name, null_to_zero(name))
    return (
        materialized_df.join(sums_df, "row", "left")
        .select(result_struct.alias("own"))
        .select("own.*")
    )


class _TokenBatch(NamedTuple):
    """Concatenated token ids for a batch of texts, with each token's end byte offset."""

    ids: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray


class Alignment:
    """Alignment of two encodings of the same texts, with one method per ``COLUMN_TYPES`` column."""

    def __init__(self, a: _TokenBatch, b: _TokenBatch, n_ids: int):
        self._a, self._b, self._n_ids = a, b, n_ids
        # For each A token, the index of the B token with the same end offset, or -1.
        self._partner = pc.index_in(a.ends, pa.array(b.ends)).fill_null(-1).to_numpy()
        matched_indices = np.flatnonzero(self._partner >= 0)
        self._a_cuts = np.append(0, matched_indices + 1)
        self._b_cuts = np.append(0, self._partner[matched_indices] + 1)
        self._group_bounds = np.searchsorted(self._a_cuts, a.bounds)

    @classmethod
    def of(cls, texts: pa.Array, *tokenizers: ByteTokenizer) -> Alignment:
        prefixed_texts = SpacePrefixedTexts(texts)
        encodings = [
            (tokenizer, *tokenizer.encode(prefixed_texts)) for tokenizer in tokenizers
        ]
        has_tokens = pc.binary_length(texts).to_numpy() > 0
        for tokenizer, ids, bounds in encodings:
            has_tokens &= tokenizer.spells(ids, bounds, prefixed_texts)
        token_batches = []
        for tokenizer, ids, bounds in encodings:
            valid_ids = ids[np.repeat(has_tokens, np.diff(bounds))].view(np.int32)
            ends = np.cumsum(tokenizer.token_bytes[valid_ids], dtype=np.int32)
            token_batches.append(
                _TokenBatch(
                    valid_ids, lengths_to_bounds(np.diff(bounds) * has_tokens), ends
                )
            )
        return cls(
            *token_batches, max(len(tokenizer.token_bytes) for tokenizer in tokenizers)
        )

    def n_a(self) -> np.ndarray:
        return np.diff(self._a.bounds)

    def n_b(self) -> np.ndarray:
        return np.diff(self._b.bounds)

    def n_groups(self) -> np.ndarray:
        return np.diff(self._group_bounds)

    def n_links(self) -> np.ndarray:
        return np.diff(self._links[2])

    def a_ids(self) -> pa.Array:
        return to_list_array(self._a.ids, self._a.bounds)

    def b_ids(self) -> pa.Array:
        return to_list_array(self._b.ids, self._b.bounds)

    def groups(self) -> pa.Array:
        ends = self._a_cuts[1:], self._b_cuts[1:]
        return self._within_texts(("a_end", "b_end"), *ends, self._group_bounds)

    def links(self) -> pa.Array:
        return self._within_texts(("a", "b"), *self._links)

    def id_pairs(self) -> pa.Array:
        a, b, bounds = self._links
        keys = (
            bounds_to_segment_ids(bounds) * self._n_ids + self._a.ids[a]
        ) * self._n_ids + self._b.ids[b]
        unique_keys, counts = np.unique(keys, return_counts=True)
        text_indices, pair_keys = np.divmod(unique_keys, self._n_ids**2)
        columns = (
            column.astype(np.int32)
            for column in (*np.divmod(pair_keys, self._n_ids), counts)
        )
        rows = pa.record_batch(list(columns), [*_PAIR_KEY, "n_links"]).to_struct_array()
        return to_list_array(
            rows, np.searchsorted(text_indices, np.arange(len(bounds)))
        )

    def notation(self) -> pa.Array:
        a = self._a
        b = self._b
        a_bounds = self._a_cuts
        b_bounds = self._b_cuts
        ids = np.empty(len(a.ids) + len(b.ids), np.int32)
        ids[concat_ranges(a_bounds[:-1] + b_bounds[:-1], np.diff(a_bounds))] = a.ids
        ids[concat_ranges(a_bounds[1:] + b_bounds[:-1], np.diff(b_bounds))] = b.ids
        text_bounds = a.bounds + b.bounds
        separators = np.zeros(len(ids), np.int32)
        ends_by_separator = (
            a_bounds[1:] + b_bounds[:-1],
            a_bounds[1:] + b_bounds[1:],
            text_bounds[text_bounds > 0],
        )
        for separator, ends in enumerate(ends_by_separator, start=1):
            separators[ends - 1] = separator
        id_strings = _build_id_strings(self._n_ids).take(separators * self._n_ids + ids)
        return pc.binary_join(to_list_array(id_strings, text_bounds), "")

    @cached_property
    def _links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The A and B token indices of each link, and the bounds of each text's links.

        Each A token links to a range of B tokens. The range starts at the B token in which the
        previous A token ends, or at the group's first B token if the A token starts a group. It
        ends at the B token in which the A token itself ends.
        """
        last_b = self._partner.astype(np.int64)
        is_unmatched = last_b < 0
        last_b[is_unmatched] = np.searchsorted(self._b.ends, self._a.ends[is_unmatched])
        first_b = np.roll(last_b, 1)
        first_b[self._a_cuts[:-1]] = self._b_cuts[:-1]
        link_bounds = lengths_to_bounds(last_b + 1 - first_b)
        return (
            bounds_to_segment_ids(link_bounds),
            concat_ranges(first_b, np.diff(link_bounds)),
            link_bounds[self._a.bounds],
        )

    def _within_texts(
        self,
        field_names: Sequence[str],
        a: np.ndarray,
        b: np.ndarray,
        bounds: np.ndarray,
    ) -> pa.Array:
        """Return one list of index pairs per text, relative to that text's first tokens."""
        text_indices = bounds_to_segment_ids(bounds)
        relative_indices = [
            a - self._a.bounds[text_indices],
            b - self._b.bounds[text_indices],
        ]
        return to_list_array(
            pa.record_batch(relative_indices, list(field_names)).to_struct_array(),
            bounds,
        )


@lru_cache(maxsize=1)
def _build_id_strings(n_ids: int) -> pa.Array:
    return pa.array(
        [
            f"{token_id}{separator}"
            for separator in _SEPARATORS
            for token_id in range(n_ids)
        ]
    )
