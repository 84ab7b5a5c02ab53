"""Vectorized tokenization and shingling of text batches, using flat arrays.

A *bounds* array holds the offsets that split a flat array into segments: segment ``i`` is
``values[bounds[i] : bounds[i + 1]]``. Per-token values are computed once per distinct token.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
NOT_ALPHABETIC = bytes(byte for byte in range(128) if not chr(byte).isalpha())

# The multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def split_segments(bounds: np.ndarray, max_length: int) -> np.ndarray:
    """Return bounds that split the segments into non-empty chunks of at most ``max_length``."""
    chunk_counts = -(-np.diff(bounds) // max_length)
    return np.append(
        np.repeat(bounds[:-1], chunk_counts)
        + concat_ranges(0, chunk_counts) * max_length,
        bounds[-1],
    )


def time_major_indices(bounds: np.ndarray) -> list[np.ndarray]:
    """Return, for each step ``t``, the indices of every segment's ``t``-th value.

    Segments are sorted longest first, so those still active are a prefix of the previous step's.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts = bounds[order]
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [starts[:count] + step for step, count in enumerate(active_counts)]


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_string_array(data: bytes, bounds: np.ndarray) -> pa.StringArray:
    offsets = pa.py_buffer(bounds.astype(np.int32))
    return pa.StringArray.from_buffers(len(bounds) - 1, offsets, pa.py_buffer(data))


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the bounds of each text."""
    concatenated = pc.binary_join(
        to_list_array(texts.cast(pa.string()), np.array([0, len(texts)])), ""
    )
    return concatenated[0].as_buffer().to_pybytes(), lengths_to_bounds(
        pc.binary_length(texts).to_numpy()
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the bounds of each text."""
    code_points = np.frombuffer(
        to_utf8_buffer(texts)[0].decode().encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_bounds(pc.utf8_length(texts).to_numpy())


def byte_isin(data: bytes, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``members``."""
    return np.frombuffer(
        data.translate(bytes(byte in members for byte in range(256))), bool
    )


def split_bytes(
    data: bytes, separators: bytes, bounds: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split ``data`` at ASCII ``separators`` and ``bounds``; return tokens and start offsets."""
    in_token = ~byte_isin(data, separators)
    continues_token = np.zeros(len(data) + 1, bool)
    continues_token[1:-1] = in_token[1:] & in_token[:-1]
    continues_token[bounds] = False
    starts = np.flatnonzero(in_token & ~continues_token[:-1])
    ends = np.flatnonzero(in_token & ~continues_token[1:])
    return (
        to_string_array(
            data.translate(None, separators), lengths_to_bounds(ends + 1 - starts)
        ),
        starts,
    )


def split(texts: pa.Array, separators: bytes) -> tuple[pa.Array, np.ndarray]:
    """Tokenize all texts; return a flat token array and the bounds of each text's tokens."""
    data, bounds = to_utf8_buffer(texts)
    tokens, starts = split_bytes(data, separators, bounds)
    return tokens, np.searchsorted(starts, bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _HASH_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _HASH_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` values, truncated at the end."""
    hashes = np.full(len(values), width, np.uint64)
    for step in range(min(width, len(values))):
        hashes *= _HASH_MULTIPLIERS[0]
        hashes[: len(values) - step] += values[step:]
    return mix64(hashes)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens: ``codes`` index into ``distinct``; ``bounds`` delimit texts."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = NOT_ALPHANUMERIC
    ) -> TokenizedTexts:
        tokens, bounds = split(texts, separators)
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize into lowercase runs of Unicode letters, digits and combining marks."""
        tokens = cls.of(pc.utf8_lower(texts))
        has_non_alnum = pc.invert(pc.utf8_is_alnum(tokens.distinct))
        if not has_non_alnum.true_count:
            return tokens
        cleaned = pc.replace_substring_regex(
            tokens.distinct.filter(has_non_alnum), r"[^\pL\pN\pM]", " "
        )
        subtokens = cls.of(
            pc.replace_with_mask(tokens.distinct, has_non_alnum, cleaned)
        )
        sizes = subtokens.counts[tokens.codes]
        codes = subtokens.codes[concat_ranges(subtokens.bounds[tokens.codes], sizes)]
        return cls(subtokens.distinct, codes, lengths_to_bounds(sizes)[tokens.bounds])

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each token."""
        return bounds_to_segment_ids(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each token, stable across processes."""
        token_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, token_bytes), np.uint64, len(token_bytes)
        )[self.codes]

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, values, len(self.counts))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and start index of every ``width``-token shingle of each text."""
        starts = concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))
        return window_hashes(self.hashes, width)[starts], starts

    def spelled_out(self, starts: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Decode each (start, length) span into a list of token strings."""
        return to_list_array(
            self.distinct.take(self.codes[concat_ranges(starts, lengths)]),
            lengths_to_bounds(lengths),
        )
