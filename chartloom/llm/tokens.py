"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from chartloom.llm.batches import BatchColumns, map_batches, sanitize_text, chunk_texts
from chartloom.llm.words import (
    byte_isin,
    lengths_to_bounds,
    split_segments,
    concat_ranges,
    split_bytes,
    to_utf8_buffer,
)

_PIECES_SCHEMA = """doc_id bigint, text_hash bigint, start bigint, length bigint, doc_tokens bigint,
    ids binary"""
_ID_TYPE = np.dtype("<u4")

# The word cache is scanned once per chunk, so large chunks are more efficient.
_BATCH_BYTES = 3 << 20
_MAX_REMEMBERED_BYTES = 8 << 20

_WHITESPACE = b" \t\n\r"
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
LATIN_WORD = re.compile(f"[{_LATIN_LETTERS}]+")
_PROBE_TEXTS = [
    " Two  words,\tthen.\n\nIt's 3.14...\r\nÉté, e.g. naïve. 한국어 (x, y) camelCase a.b,c ",
    _LATIN_LETTERS,
    "",
]


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, window: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into pieces of up to ``window`` ids.

    Returns ``doc_id``, ``text_hash`` (the text's ``xxhash64``), ``start`` (the piece's token offset
    in the document), ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit
    integers). A null or empty text produces only ``end_id``, and even a very long text is encoded
    in a single task. All rows are encoded, including those with null or duplicate ids, and empty
    input gives empty output. Other columns are ignored. ``tokenizer_path`` only needs to be
    readable on the driver.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_definition = documents.sparkSession.sparkContext.broadcast(definition)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        encoder = _get_encoder(broadcast_definition.value)
        for batch in batches:
            for chunk in chunk_texts(batch["text"], _BATCH_BYTES):
                ids, bounds = encoder.encode(batch["text"][chunk])
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                piece_bounds = split_segments(bounds, window)
                doc_indices = (
                    np.searchsorted(bounds, piece_bounds[:-1], side="right") - 1
                )
                buffers = map(
                    pa.py_buffer,
                    ((piece_bounds * _ID_TYPE.itemsize).astype(np.int32), ids),
                )
                yield {
                    "doc_id": batch["doc_id"][chunk].take(doc_indices),
                    "text_hash": batch["text_hash"][chunk].take(doc_indices),
                    "start": piece_bounds[:-1] - bounds[doc_indices],
                    "length": np.diff(piece_bounds),
                    "doc_tokens": np.diff(bounds)[doc_indices],
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(doc_indices), [None, *buffers]
                    ),
                }

    texts_df = documents.select(
        col("doc_id").cast("bigint"), xxhash64("text"), sanitize_text("text")
    )
    return map_batches(
        texts_df.toDF("doc_id", "text_hash", "text"), encode_and_split, _PIECES_SCHEMA
    )


class WordCache:
    """A size-bounded cache of token ids by word, to avoid re-encoding repeated words."""

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]]):
        self._encode = encode
        self._words = pa.array([], pa.string())
        self._ids, self._bounds = flatten_encodings([])

    def ids(self, words: pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``words`` and the bounds of each word."""
        cache_indices = self._remember(words.dictionary)[words.indices.to_numpy()]
        lengths = self._bounds[cache_indices + 1] - self._bounds[cache_indices]
        return self._ids[
            concat_ranges(self._bounds[cache_indices], lengths)
        ], lengths_to_bounds(lengths)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        while self._words.nbytes > _MAX_REMEMBERED_BYTES:
            # Evict the newer half, since the words seen first tend to be the common ones.
            self._words = self._words[: len(self._words) // 2]
            self._bounds = self._bounds[: len(self._words) + 1]
            self._ids = self._ids[: self._bounds[-1]]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        ids, bounds = flatten_encodings(
            self._encode(new_words.to_numpy(zero_copy_only=False).tolist())
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = np.append(self._ids, ids)
        self._bounds = np.append(self._bounds, bounds[1:] + self._bounds[-1])
        return cache_indices


class CachingEncoder:
    """A tokenizer wrapper that caches encodings by word when doing so gives the same ids.

    Caching is safe for tokenizers that drop whitespace, never merge a letter with a following
    period or comma, and preprocess Latin letters independently. Probe texts detect these
    tokenizers; all others fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._prepared_letters = {
            ord(letter): self._prepared(letter) for letter in _LATIN_LETTERS
        }
        self._memory = WordCache(self._ids_of_words)
        probes = pa.array(_PROBE_TEXTS)
        self.by_word = all(
            map(
                np.array_equal, self._encode_by_word(probes), self._encode_whole(probes)
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the bounds of each text."""
        return (
            self._encode_by_word(texts) if self.by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return flatten_encodings(map(self._ids_of, texts.to_pylist()))

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = to_utf8_buffer(texts)
        after_letter = byte_isin(data, string.ascii_letters.encode())[:-1]
        punctuation_offsets = (
            np.flatnonzero(after_letter & byte_isin(data, b".,")[1:]) + 1
        )
        words, starts = split_bytes(
            data, _WHITESPACE, np.append(bounds, punctuation_offsets)
        )
        ids, word_bounds = self._memory.ids(words.dictionary_encode())
        return ids, word_bounds[np.searchsorted(starts, bounds)]

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of_words(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield each word's ids. Plain Latin words go directly to the model, which is twice as fast."""
        tokenize = self._tokenizer.model.tokenize
        for word in words:
            if LATIN_WORD.fullmatch(word):
                yield [
                    token.id
                    for token in tokenize(word.translate(self._prepared_letters))
                ]
            else:
                yield self._ids_of(word)

    def _prepared(self, text: str) -> str:
        """Normalize and pre-tokenize ``text`` into the form the tokenizer's model receives."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is not None:
            text = "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
        return text


def flatten_encodings(encodings: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, bounds = array("I"), [0]
    for encoding in encodings:
        ids.fromlist(encoding)
        bounds.append(len(ids))
    return np.array(ids, _ID_TYPE), np.array(bounds)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingEncoder:
    """Return this worker process's encoder, so that its word cache is reused across tasks."""
    return CachingEncoder(definition)
