"""Test tokenizer parity, packing plans against length histograms, and an end-to-end round trip."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chartloom.llm.jobs import build_packing_manifest
from chartloom.llm.packing import pack_pieces, sequences
from chartloom.llm.packing_plan import (
    enumerate_full_combinations,
    nonnegative_least_squares,
    plan_packing,
)
from chartloom.llm.tokens import CachingEncoder, tokenize_into_pieces
from tests.llm.support import create_documents_df, prose

PIECE_SCHEMA = "doc_id int, start int, length int"


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_caching_encoder_matches_full_text_tokenization(monkeypatch, name, by_word):
    monkeypatch.setattr("chartloom.llm.tokens._MAX_REMEMBERED_BYTES", 20_000)
    encoder = CachingEncoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rng = Random(5)
    parts = [
        *"aJsSéÉßİΣ눈😀19.,'!<   \n\t\r\x0b\x1c\x00\x85\xa0\u0301\u030c\u2028",
        "'ll",
        "the",
    ]
    parts += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    assert encoder.by_word == by_word
    for _ in range(5):
        texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1_000)]
        token_ids, bounds = encoder.encode(pa.array(texts))
        for text, actual in zip(texts, np.split(token_ids, bounds[1:-1]), strict=True):
            assert (
                actual.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
            ), text


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 3) | st.integers(0, 10**11), min_size=1, max_size=24))
def test_plan_assigns_each_piece_once_and_nnls_solution_is_optimal(counts):
    histogram = np.array([0, *counts])
    assigned_counts = Counter()
    for sizes, repeats in plan_packing(histogram, depth=3):
        assert repeats > 0 and sum(sizes.elements()) <= len(counts)
        assigned_counts.update({size: count * repeats for size, count in sizes.items()})
    assert assigned_counts == Counter(dict(enumerate(counts, start=1)))

    combinations = enumerate_full_combinations(histogram, 3)
    repeats = nonnegative_least_squares(combinations, histogram.astype(float))
    matrix = (combinations[:, :, None] == np.arange(1, len(histogram))).sum(axis=1)
    neg_gradient = matrix @ (histogram[1:] - repeats @ matrix) / max(histogram.max(), 1)
    assert (
        (repeats >= 0).all()
        and (neg_gradient < 1e-6).all()
        and (neg_gradient[repeats > 0] > -1e-6).all()
    )


@pytest.mark.parametrize("median", [4, 30, 90])
def test_typical_lengths_pack_efficiently_without_splitting(median):
    sizes = (
        np.random.default_rng(6).lognormal(np.log(median), 1, 50_000).astype(int) % 256
        + 1
    )
    plan = plan_packing(np.bincount(sizes, minlength=257), depth=3)
    assert sizes.sum() / (256 * sum(repeats for _, repeats in plan)) > 0.99


@pytest.mark.parametrize(
    ("shortest", "longest"), [(9, 9), (2, 30), (700, 1_600), (1_025, 1_400)]
)
def test_packing_efficiency_is_high_across_length_ranges(spark, shortest, longest):
    length_expr = f"{shortest} + pmod(hash(id), {longest - shortest + 1}) AS length"
    pieces_df = spark.range(700_000 // longest).selectExpr(
        "id AS doc_id", "0 AS start", length_expr
    )
    packed_table = pack_pieces(pieces_df).toArrow()
    seq_lengths = np.bincount(packed_table["sequence_id"], packed_table["length"])
    assert (
        seq_lengths.max() <= 2048
        and seq_lengths[:-1].min() >= 0.99 * 2048
        and seq_lengths.mean() > 0.98 * 2048
    )
    piece_lengths = pieces_df.toArrow()["length"].to_numpy()
    assert np.array_equal(
        np.bincount(packed_table["doc_id"], packed_table["length"]), piece_lengths
    )
    assert len(packed_table) < len(piece_lengths) + len(seq_lengths)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=6), st.sampled_from([1, 3]))
def test_small_plans_are_within_one_sequence_of_optimal(lengths, granularity):
    assignments = product(*(range(index + 1) for index in range(len(lengths))))
    optimal_count = min(
        len(set(bins)) for bins in assignments if np.bincount(bins, lengths).max() <= 12
    )
    plan = plan_packing(np.bincount(lengths, minlength=13), depth=3, grain=granularity)
    planned_bins = [
        list(sizes.elements()) for sizes, repeats in plan for _ in range(repeats)
    ]
    assert (
        sorted(sum(planned_bins, [])) == sorted(lengths)
        and max(map(sum, planned_bins)) <= 12
    )
    assert optimal_count <= len(planned_bins) <= optimal_count + 1


@pytest.mark.parametrize("with_ids", [False, True])
def test_split_piece_checksums_match_their_token_ids(spark, as_if_large, with_ids):
    texts = [None, *(prose(n, 480 + 10 * n) for n in range(8)), prose(9, 1_400)]
    documents_df = create_documents_df(spark, texts)
    manifest = build_packing_manifest(
        documents_df.union(documents_df), with_ids=with_ids
    ).collect()
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    coverage = Counter()
    token_ids = [
        np.array([*tokenizer.encode(text or "").ids, 1], "<u4") for text in texts
    ]
    for piece in manifest:
        expected = token_ids[piece.doc_id][
            piece.start : piece.start + piece.length
        ].tobytes()
        assert piece.ids_crc32 == zlib.crc32(expected) and (
            not with_ids or piece.ids == expected
        )
        coverage.update((piece.doc_id, piece.start + n) for n in range(piece.length))
    assert coverage == {
        (doc_id, pos): 2
        for doc_id, ids in enumerate(token_ids)
        for pos in range(len(ids))
    }
    assert any(piece.start % 2048 for piece in manifest)


def test_documents_round_trip_through_packed_sequences(spark, as_if_large):
    texts = [
        None,
        "",
        "a " * 63,
        "a " * 64,
        *(prose(n, n * n % 170) for n in range(60)),
    ]
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, texts), get_tokenizer_path(), window=64, end_id=1
    )
    packed_df = pack_pieces(pieces_df, window=64, size_classes=16)
    tokens_by_sequence = {
        row[0]: np.frombuffer(row.ids, "<u4")
        for row in sequences(packed_df, 64).collect()
    }

    tokens_by_doc = defaultdict(list)
    positions_by_sequence = defaultdict(list)
    for piece in packed_df.orderBy("start").collect():
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        span = range(piece.offset, piece.offset + piece.length)
        tokens_by_doc[piece.doc_id] += tokens_by_sequence[piece.sequence_id][
            span
        ].tolist()
        positions_by_sequence[piece.sequence_id] += span
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    assert tokens_by_doc == {
        n: [*tokenizer.encode(text or "").ids, 1] for n, text in enumerate(texts)
    }
    assert sorted(positions_by_sequence) == list(range(len(positions_by_sequence)))
    for sequence_id, positions in positions_by_sequence.items():
        assert sorted(positions) == list(range(len(positions)))
        assert len(tokens_by_sequence[sequence_id]) == (
            len(positions) if len(positions).bit_count() == 1 else 64
        )


def test_packing_keeps_duplicate_pieces_and_drops_empty_pieces(spark):
    rows = [(None, 0, 3, "clash")] * 3 + [(1, 0, 0, "clash"), (2, 0, None, "clash")]
    packed_df = pack_pieces(
        spark.createDataFrame(rows, f"{PIECE_SCHEMA}, offset string"), window=10
    )
    assert sorted(packed_df.select("sequence_id", "offset").collect()) == [
        (0, 0),
        (0, 3),
        (0, 6),
    ]


def test_rejects_piece_longer_than_context_window(spark):
    with pytest.raises(ValueError, match="longer"):
        pack_pieces(spark.createDataFrame([(1, 0, 2049)], PIECE_SCHEMA))
