"""Pack pieces of tokenized documents into fixed-length training sequences.

Only the length histogram is collected to the driver. The resulting plan defines runs of slots for
each length; pieces are numbered in length order and mapped to their slots arithmetically. Pieces
that the plan leaves unassigned are concatenated and split at sequence boundaries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    expr,
    least,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from chartloom.llm.bitmaps import prefiltered_lookup
from chartloom.llm.packing_plan import PackingPlan, plan_packing
from chartloom.llm.tokens import tokenize_into_pieces
from chartloom.operators.hot_keys import salted_lookup_join
from chartloom.operators.numbering import add_sequential_ids
from chartloom.runtime.scratch import materialize

WINDOW_SIZE = 2048
NUM_SIZE_CLASSES = 256
MAX_PACKING_DEPTH = 3
MIN_FILL_RATIO = 0.99

_ID_BYTES = 4
# Positions are offsets into the concatenation of all sequences. A run starts at ``position`` and
# advances by ``step`` after every ``per_step`` pieces.
_RUN_COLUMNS = ("size", "first", "last", "position", "step", "per_step")


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    window: int = WINDOW_SIZE,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize documents and pack their pieces, adding an ``ids_crc32`` checksum to each piece.

    Token IDs cost more to shuffle than the texts, so pieces are packed without them and the texts
    are re-tokenized afterwards: all texts if ``with_ids``, otherwise only those with a split piece.
    """
    checksum = crc32("ids")
    pieces = tokenize_into_pieces(documents, tokenizer_path, window, eos_id)
    packed = pack_pieces(pieces.withColumn("ids_crc32", checksum).drop("ids"), window)
    doc_key = struct("doc_id", "text_hash")
    piece_offset = col("start") % window
    join_keys = {"document": doc_key, "piece": col("start") - piece_offset}
    keyed = materialize(packed).withColumns(join_keys)
    is_unsplit = col("length") == least(col("doc_tokens") - col("piece"), lit(window))

    texts = documents.select(col("doc_id").cast("bigint"), "text", xxhash64("text"))
    texts = texts.toDF("doc_id", "text", "text_hash").withColumn("document", doc_key)
    to_retokenize = keyed if with_ids else keyed.filter(~is_unsplit)
    if not with_ids:
        split_docs = materialize(to_retokenize.select("document").distinct())
        texts = prefiltered_lookup(
            texts, split_docs, ["document"], "left_semi", keys_like=keyed
        )
    doc_counts = keyed.filter("start = 0").groupBy("document").count()
    if has_duplicates := not doc_counts.filter("count > 1").isEmpty():
        texts = texts.dropDuplicates(["document"])
    retokenized = (
        tokenize_into_pieces(texts, tokenizer_path, window, eos_id)
        .withColumns(join_keys)
        .select(*join_keys, "ids")
    )
    # Build the hash table on the narrow side to avoid sorting rows that carry token IDs.
    build_side = to_retokenize.hint("shuffle_hash")
    joined = (
        salted_lookup_join(
            build_side,
            retokenized,
            list(join_keys),
            "inner",
            keys_like=to_retokenize if has_duplicates else None,
        )
        .withColumn("ids", _slice_ids(col("ids"), piece_offset, col("length")))
        .withColumn("ids_crc32", checksum)
    )
    if with_ids:
        return joined.select(*packed.columns, "ids")
    return (
        keyed.filter(is_unsplit)
        .select(*packed.columns)
        .union(joined.select(*packed.columns))
    )


def pack_pieces(
    pieces: DataFrame,
    window: int = WINDOW_SIZE,
    size_classes: int = NUM_SIZE_CLASSES,
    depth: int = MAX_PACKING_DEPTH,
    min_fill: float = MIN_FILL_RATIO,
) -> DataFrame:
    """Assign each piece (``doc_id``, ``start``, ``length``) a ``sequence_id`` and an ``offset``.

    Sequences are numbered from 0, hold at most ``window`` tokens, and have no gaps between pieces.
    Lengths are bucketed into about ``size_classes`` sizes, and least squares selects combinations
    of up to ``depth`` sizes. Every sequence but the last is filled to at least ``min_fill``. Where
    whole pieces cannot achieve that, the piece crossing a sequence boundary is split into two rows,
    each with its own ``start``, ``length`` and, if present, ``ids``.

    Other columns pass through, but existing ``sequence_id`` and ``offset`` columns are overwritten.
    Duplicate rows are packed separately, pieces with a null or zero length are dropped, and empty
    input gives empty output.

    Raises:
        ValueError: If a piece is longer than the window.
    """
    grain = max(
        step
        for step in range(1, max(window // size_classes, 1) + 1)
        if window % step == 0
    )
    sized = materialize(
        pieces.filter("length > 0").selectExpr("struct(*) piece", "length size")
    )

    histogram = np.zeros(window + 1, np.int64)
    for length, count in (
        sized.groupBy(least("size", lit(window + 1))).count().collect()
    ):
        if length > window:
            raise ValueError(
                f"{count} pieces are longer than the window of {window} ids"
            )
        histogram[length] = count
    plan = plan_packing(histogram, depth, grain, min_fill)
    runs = pieces.sparkSession.createDataFrame(_build_placement_runs(plan, histogram))

    position = expr("position + (number - first) div per_step * step")
    size = col("size")
    free_space = window - col("position") % window
    split_offsets = when(size > free_space, array(lit(0), free_space)).otherwise(
        array(lit(0))
    )
    piece_offset = col("skipped")
    # Safe to broadcast: the number of runs is bounded by the window, regardless of the piece count.
    packed = (
        add_sequential_ids(sized, ["size", "piece.doc_id", "piece.start"], "number")
        .join(broadcast(runs), "size")
        .filter(col("number").between(col("first"), col("last")))
        .select("piece", "number", "size", position.alias("position"))
        .withColumn("skipped", explode(split_offsets))
        .withColumn(
            "size",
            when(piece_offset == 0, least(size, free_space)).otherwise(
                size - piece_offset
            ),
        )
        .withColumn("sequence_id", expr(f"(position + skipped) div {window}"))
    )
    fields = {
        "start": col("piece.start") + piece_offset,
        "length": size,
        "sequence_id": col("sequence_id"),
        "offset": F.sum(size).over(Window.partitionBy("sequence_id").orderBy("number"))
        - size,
    }
    if "ids" in pieces.columns:
        fields["ids"] = _slice_ids(col("piece.ids"), piece_offset, size)
    piece = col("piece")
    for name, value in fields.items():
        piece = piece.withField(name, value)
    return packed.select(piece.alias("piece")).select("piece.*")


def sequences(
    packed: DataFrame, window: int = WINDOW_SIZE, padding_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``ids`` and piece ``offsets``.

    ``ids`` are little-endian unsigned 32-bit integers, as in the pieces. A sequence is padded to
    ``window`` tokens unless its length is a power of two, which can be batched without padding.
    """
    parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    grouped = packed.groupBy("sequence_id").agg(parts, F.sum("length").alias("length"))
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    padded = rpad(
        ids, _ID_BYTES * window, lit(padding_id.to_bytes(_ID_BYTES, "little"))
    )
    return grouped.select(
        "sequence_id",
        when(bit_count("length") == 1, ids).otherwise(padded).alias("ids"),
        col("parts.offset").alias("offsets"),
    )


def _slice_ids(ids: Column, offset: Column, length: Column) -> Column:
    return substring(
        ids, (offset * _ID_BYTES + 1).cast("int"), (length * _ID_BYTES).cast("int")
    )


def _build_placement_runs(plan: PackingPlan, histogram: np.ndarray) -> pa.Table:
    """Map piece number ranges to positions, per length in each combination, then for leftovers."""
    window = len(histogram) - 1
    remaining = histogram.tolist()
    allocations, position = [], 0
    for sizes, repeats in plan:
        for size, count in sizes.items():
            allocations.append((size, count * repeats, position, window, count))
            remaining[size] -= count * repeats
        position += repeats * window
    for size in np.flatnonzero(remaining).tolist():
        allocations.append((size, remaining[size], position, size, 1))
        position += remaining[size] * size
    runs, n_assigned = [], 0
    for size, n_pieces, *placement in sorted(allocations):
        runs.append((size, n_assigned + 1, n_assigned + n_pieces, *placement))
        n_assigned += n_pieces
    return pa.table(
        list(np.array(runs, np.int64).reshape(-1, len(_RUN_COLUMNS)).T), _RUN_COLUMNS
    )
