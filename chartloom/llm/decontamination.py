"""Detect benchmark contamination in documents using a prefix-filtered set join.

Each window of a benchmark item is a set of shingles. A document can contain the window only if it
contains all of them, so the shingle that is rarest in the corpus is the only prefix to join on. A
match determines the window's candidate position in the document. Candidates that pass the length
and position filters are then verified by comparing the words exactly.

Items often share windows, such as a common instruction. Each distinct window is joined once and
represents its *item set*, and each document's distinct item sets are expanded to item ids once.

The corpus is scanned twice, to count shingles and to find the prefixes, and is never shuffled.
Tasks prefilter shingles with a size-bounded bitmap. A more saturated bitmap only lets more false
positives into the joins, so the benchmark can be any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from chartloom.functions.amounts import null_to_zero
from chartloom.llm.batches import BatchColumns, summarize_texts, with_text_columns
from chartloom.llm.bitmaps import build_bitmap_cells
from chartloom.llm.words import (
    TokenizedTexts,
    lengths_to_bounds,
    to_list_array,
    concat_ranges,
    window_hashes,
)
from chartloom.operators.hot_keys import salted_lookup_join
from chartloom.operators.joins import lookup_join
from chartloom.runtime.scratch import materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 4
# A document is contaminated if at least 1 / WORDS_PER_HIT of its words are hits.
WORDS_PER_HIT = 20

_BITMAP_BITS_PER_SHINGLE = 2048
_MAX_BITMAP_BITS = 1 << 28

_WINDOWS_SCHEMA = "windows array<struct<words array<string>, shingles array<bigint>>>"
_PROBES_SCHEMA = """n_words bigint,
    probes array<struct<shingle bigint, position int, lead int, context array<string>>>"""


def compute_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Measure each document's (``doc_id``, ``text``) benchmark (``item_id``, ``text``) overlap.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window_words`` consecutive words of an item, or all words of a shorter item. A document
    word is a hit if it falls within any occurrence of a window.

    Returns one row per input document row: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``,
    ``item_ids`` (sorted string ids of the items with a matching window) and ``contaminated``.

    Null texts have no words. Rows with the same id, including null, are scored separately by text
    and distinguished by ``text_hash`` (the text's ``xxhash64``). Items with a null id produce hits
    but are not listed, and duplicate items count once. Other columns are ignored. An empty corpus
    yields no rows, and an empty benchmark yields no hits. Texts of any length are searched in full,
    in linear time.
    """
    shingle_words = min(shingle_words, window_words)
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    item_windows = materialize(
        with_text_columns(
            items,
            partial(_extract_windows, window_words, shingle_words),
            _WINDOWS_SCHEMA,
        )
        .select("item_id", inline_outer("windows"))
        .filter(col("words").isNotNull())
        .distinct()
    )
    item_set_hash = array(
        *(bit_xor(xxhash64(lit(seed), "item_id")) for seed in range(2))
    )
    windows = materialize(
        item_windows.groupBy("words", "shingles").agg(item_set_hash.alias("item_set"))
    )
    shingles = windows.select(
        "item_set",
        "words",
        least(size("words"), lit(shingle_words)).alias("width"),
        posexplode("shingles").alias("offset", "shingle"),
    )
    prefixes = materialize(
        _select_prefix_shingles(
            shingles,
            _count_corpus_shingles(documents, _broadcast_shingle_filter(shingles)),
        )
    )

    document_key = struct("doc_id", xxhash64("text").alias("text_hash")).alias(
        "document"
    )
    find_prefixes = partial(
        _extract_probes, _broadcast_shingle_filter(prefixes), window_words
    )
    probed = materialize(
        with_text_columns(
            documents.select(document_key, "text"), find_prefixes, _PROBES_SCHEMA
        ).drop("text")
    )
    hits = materialize(
        _occurrences(probed, prefixes)
        .groupBy("document")
        .agg(
            _span_union_length(collect_set(struct("start", "end"))).alias("n_hit"),
            collect_set("item_set").alias("item_sets"),
        )
    )
    n_hit = null_to_zero("n_hit").cast("bigint")
    return lookup_join(
        probed.drop("probes"),
        _with_item_ids(hits, prefixes, item_windows),
        ["document"],
    ).select(
        "document.*",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & (n_hit * words_per_hit >= col("n_words"))).alias("contaminated"),
    )


def _with_item_ids(
    hits: DataFrame, windows: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Replace each document's ``item_sets`` with the sorted ``item_ids`` they contain."""
    item_set_members = materialize(
        windows.groupBy("item_set")
        .agg(F.min("words").alias("words"))
        .join(item_windows, "words")
        .groupBy("item_set")
        .agg(collect_set("item_id").alias("item_ids"))
    )
    exploded_hits = hits.select(
        "document", "n_hit", explode("item_sets").alias("item_set")
    )
    merged_ids = sort_array(array_distinct(flatten(collect_list("item_ids"))))
    hits_with_ids = salted_lookup_join(
        exploded_hits, item_set_members, ["item_set"], "inner", keys_like=exploded_hits
    )
    return hits_with_ids.groupBy("document", "n_hit").agg(merged_ids.alias("item_ids"))


def _select_prefix_shingles(shingles: DataFrame, counts: DataFrame) -> DataFrame:
    """Select each window's rarest shingle, dropping windows where it is absent from the corpus."""
    sort_key = struct(
        null_to_zero("occurrences").alias("occurrences"), "shingle", "offset", "width"
    )
    return (
        lookup_join(shingles, counts, ["shingle"])
        .groupBy("item_set", "words")
        .agg(F.min(sort_key).alias("prefix"))
        .select("item_set", "words", "prefix.*")
        .filter(col("occurrences") > 0)
    )


def _occurrences(probed: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return ``document``, ``item_set``, ``start`` and ``end`` for every window occurrence."""
    probes = probed.select("document", "n_words", inline("probes"))
    length = size("words")
    start = col("position") - col("offset")
    in_bounds = (length <= col("n_words")) & start.between(0, col("n_words") - length)
    candidate_words = F.slice(
        "context", greatest(col("lead") - col("offset"), lit(0)) + 1, length
    )
    return (
        salted_lookup_join(probes, prefixes, ["shingle"], "inner", keys_like=probes)
        .filter(in_bounds & (candidate_words == col("words")))
        .select(
            "document", "item_set", start.alias("start"), (start + length).alias("end")
        )
    )


def _span_union_length(spans: Column) -> Column:
    """Count the positions covered by the union of (start, end) spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        added_length = max_end - greatest(acc["reach"], span["start"])
        return struct(
            max_end.alias("reach"), (acc["places"] + added_length).alias("places")
        )

    initial = struct(lit(0).alias("reach"), lit(0).alias("places"))
    return aggregate(sort_array(spans), initial, merge_span)["places"]


@dataclass(frozen=True)
class _ShingleFilter:
    """A bitmap filter for shingles with no false negatives and few false positives."""

    widths: list[int]
    bitmap: np.ndarray

    def find(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and positions of shingles that pass the filter, sorted by position."""
        matched_hashes = [np.empty(0, np.int64)]
        positions = [np.empty(0, np.int64)]
        for width in self.widths:
            hashes, starts = words.shingles(width)
            bits = hashes.view(np.int64) & (64 * len(self.bitmap) - 1)
            match_indices = np.flatnonzero((self.bitmap[bits >> 6] >> (bits & 63)) & 1)
            matched_hashes.append(hashes.view(np.int64)[match_indices])
            positions.append(starts[match_indices])
        order = np.argsort(np.concatenate(positions))
        return np.concatenate(matched_hashes)[order], np.concatenate(positions)[order]


def _broadcast_shingle_filter(shingles: DataFrame) -> Broadcast[_ShingleFilter]:
    count, widths = shingles.agg(F.count("*"), collect_set("width")).first()
    num_bits = min(
        1 << (max(count, 1) * _BITMAP_BITS_PER_SHINGLE).bit_length(), _MAX_BITMAP_BITS
    )
    cells = build_bitmap_cells(shingles, col("shingle"), num_bits).toArrow()
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[cells["_cell"].to_numpy()] = cells["_bits"].to_numpy()
    return shingles.sparkSession.sparkContext.broadcast(
        _ShingleFilter(sorted(widths), bitmap)
    )


def _count_corpus_shingles(
    documents: DataFrame, wanted: Broadcast[_ShingleFilter]
) -> DataFrame:
    def count_shingles(chunks: Iterator[pa.Array]) -> Iterator[BatchColumns]:
        for texts in chunks:
            shingles, counts = np.unique(
                wanted.value.find(_words(texts))[0], return_counts=True
            )
            yield {"shingle": shingles, "occurrences": counts}

    partial_counts = summarize_texts(
        documents, count_shingles, "shingle bigint, occurrences bigint"
    )
    return partial_counts.groupBy("shingle").agg(
        F.sum("occurrences").alias("occurrences")
    )


def _words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(pc.ascii_lower(texts))


def _extract_windows(
    window_words: int, shingle_words: int, texts: pa.Array
) -> BatchColumns:
    words = _words(texts)
    windows_per_item = np.where(
        words.counts > 0, np.maximum(words.counts - window_words + 1, 1), 0
    )
    starts = concat_ranges(words.bounds[:-1], windows_per_item)
    lengths = np.repeat(np.minimum(words.counts, window_words), windows_per_item)

    widths = np.minimum(words.counts, shingle_words)[words.owners]
    hashes = np.zeros(len(widths), np.uint64)
    for width in np.unique(widths).tolist():
        np.copyto(hashes, window_hashes(words.hashes, width), where=widths == width)
    shingles_per_window = lengths - widths[starts] + 1
    shingles = to_list_array(
        hashes.view(np.int64)[concat_ranges(starts, shingles_per_window)],
        lengths_to_bounds(shingles_per_window),
    )

    windows = pa.record_batch(
        {"words": words.spelled_out(starts, lengths), "shingles": shingles}
    )
    return {
        "windows": to_list_array(
            windows.to_struct_array(), lengths_to_bounds(windows_per_item)
        )
    }


def _extract_probes(
    wanted: Broadcast[_ShingleFilter], window_words: int, texts: pa.Array
) -> BatchColumns:
    """Return each candidate prefix match with all the context words a window could cover.

    ``lead`` is the number of context words that precede the match.
    """
    words = _words(texts)
    shingles, batch_positions = wanted.value.find(words)
    text_indices = np.searchsorted(words.bounds, batch_positions, side="right") - 1
    positions = batch_positions - words.bounds[text_indices]
    left_lengths = np.minimum(positions, window_words - 1)
    right_lengths = np.minimum(words.counts[text_indices] - positions, window_words)
    context = words.spelled_out(
        batch_positions - left_lengths, left_lengths + right_lengths
    )
    probes = pa.record_batch(
        {
            "shingle": shingles,
            "position": positions,
            "lead": left_lengths,
            "context": context,
        }
    )
    return {
        "n_words": words.counts,
        "probes": to_list_array(
            probes.to_struct_array(), np.searchsorted(batch_positions, words.bounds)
        ),
    }
