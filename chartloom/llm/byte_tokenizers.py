"""A common interface for tokenizers whose tokens reproduce their input byte for byte.

Both implementations prefix each text with a space. If a tokenizer never merges across word
boundaries, texts are split there and each distinct part is encoded once per worker process.
"""

from __future__ import annotations

import re
import string
from abc import ABC, abstractmethod
from collections.abc import Iterable
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chartloom.llm.tokens import LATIN_WORD, WordCache, flatten_encodings
from chartloom.llm.words import (
    byte_isin,
    to_list_array,
    to_string_array,
    to_utf8_buffer,
)

_GRAPHIC_ASCII_BYTES = bytes(range(0x21, 0x7F))
# UTF-8 lead bytes that never start a whitespace character.
_NON_SPACE_LEAD_BYTES = _GRAPHIC_ASCII_BYTES + bytes(
    [*range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_PUNCTUATION_BYTES = b".,"
_CROSS_BOUNDARY_PATTERN = re.compile(
    rb"[^ ] \Z|[A-Za-z][%s]|([^ ] |\n)[%s]"
    % (_PUNCTUATION_BYTES, re.escape(_NON_SPACE_LEAD_BYTES))
)
_PROBE_TEXTS = [
    " Two  words,\tthen.\nIt's 3.14...\n\nÉté, e.g. naïve\n 한국어 (x, y) a.b,c ",
    "  I'll",
]

# A byte-level vocabulary maps these bytes to code points from U+0100 up, and the rest to Latin-1.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CHAR = [
    chr(0x100 + _UNPRINTABLE_BYTES.index(b) if b in _UNPRINTABLE_BYTES else b)
    for b in range(256)
]


class SpacePrefixedTexts:
    """Texts prefixed with a space, available whole or split at word boundaries."""

    def __init__(self, texts: pa.Array):
        self.whole = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")

    @cached_property
    def parts(self) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The dictionary-encoded parts of all texts, and each text's offsets into them.

        Texts are split before a single space that precedes a word, between a letter and a period or
        comma, and after a single line feed that precedes a word.
        """
        data, offsets = to_utf8_buffer(self.whole)
        is_space = byte_isin(data, b" ")
        is_non_space_lead = byte_isin(data, _NON_SPACE_LEAD_BYTES)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            byte_isin(data, string.ascii_letters.encode())[:-1]
            & byte_isin(data, _PUNCTUATION_BYTES)[1:]
        )
        is_boundary[1:-2] |= ~is_space[:-2] & is_space[1:-1] & is_non_space_lead[2:]
        is_boundary[2:-1] |= (
            byte_isin(data, _GRAPHIC_ASCII_BYTES)[:-2]
            & byte_isin(data, b"\n")[1:-1]
            & is_non_space_lead[2:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_string_array(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, offsets
        )


class ByteTokenizer(ABC):
    """Base tokenizer that adds no special tokens and treats any in the input as plain text."""

    def __init__(self, vocab_bytes: list[bytes]):
        self._spellings = pa.array(vocab_bytes, pa.binary())
        self.token_bytes = pc.binary_length(self._spellings).to_numpy()
        self._memory = WordCache(self._ids_of_parts)
        probes = SpacePrefixedTexts(pa.array(_PROBE_TEXTS))
        self.by_part = not any(
            map(_CROSS_BOUNDARY_PATTERN.search, vocab_bytes)
        ) and all(
            map(
                np.array_equal, self._encode_by_part(probes), self._encode_whole(probes)
            )
        )

    def encode(self, texts: SpacePrefixedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offsets into them."""
        return (
            self._encode_by_part(texts) if self.by_part else self._encode_whole(texts)
        )

    def spells(
        self, ids: np.ndarray, offsets: np.ndarray, texts: SpacePrefixedTexts
    ) -> np.ndarray:
        """Return whether each text's tokens decode back to exactly its original bytes."""
        decoded = pc.binary_join(to_list_array(self._spellings.take(ids), offsets), b"")
        return pc.equal(decoded, texts.whole.cast(pa.binary())).to_numpy(
            zero_copy_only=False
        )

    def _encode_whole(self, texts: SpacePrefixedTexts) -> tuple[np.ndarray, np.ndarray]:
        return flatten_encodings(map(self._ids_of_text, texts.whole.to_pylist()))

    def _encode_by_part(
        self, texts: SpacePrefixedTexts
    ) -> tuple[np.ndarray, np.ndarray]:
        parts, text_offsets = texts.parts
        ids, part_offsets = self._memory.ids(parts)
        return ids, part_offsets[text_offsets]

    @abstractmethod
    def _ids_of_text(self, prefixed_text: str) -> list[int]:
        """Return the token ids of a whole text that already has its leading space."""

    @abstractmethod
    def _ids_of_parts(self, parts: list[str]) -> Iterable[list[int]]:
        """Return the token ids that each part would have within a full text."""


class ByteLevelTokenizer(ByteTokenizer):
    """A byte-level BPE loaded from JSON, whose vocabulary maps bytes to printable characters."""

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(_BYTE_TO_CHAR)
        }
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        decoded = ((token or "").translate(char_to_byte) for token in tokens)
        super().__init__([token.encode("latin-1", "replace") for token in decoded])

    def _ids_of_text(self, prefixed_text: str) -> list[int]:
        return self._tokenizer.encode(prefixed_text, add_special_tokens=False).ids

    def _ids_of_parts(self, parts: list[str]) -> Iterable[list[int]]:
        """Encode each part, passing plain Latin words directly to the model to halve the time."""
        tokenize = self._tokenizer.model.tokenize
        for part in parts:
            if LATIN_WORD.fullmatch(part.removeprefix(" ")):
                byte_level_text = (
                    part.encode().decode("latin-1").translate(_BYTE_TO_CHAR)
                )
                yield [token.id for token in tokenize(byte_level_text)]
            else:
                yield self._ids_of_text(part)


class SentencePieceTokenizer(ByteTokenizer):
    """A SentencePiece model with byte fallback, which adds the leading space itself."""

    def __init__(self, definition: bytes):
        self._model = SentencePieceProcessor(model_proto=definition)
        super().__init__(
            [
                self._spelling(token_id)
                for token_id in range(self._model.get_piece_size())
            ]
        )

    def _spelling(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace("▁", " ").encode()

    def _ids_of_text(self, prefixed_text: str) -> list[int]:
        return self._model.encode(prefixed_text[1:])

    def _ids_of_parts(self, parts: list[str]) -> Iterable[list[int]]:
        # A leading line feed absorbs the space the model adds and never merges with what follows.
        prefix_length = len(self._model.encode("\n"))
        encoded = self._model.encode([f"\n{part}" for part in parts], num_threads=1)
        return (ids[prefix_length:] for ids in encoded)


@lru_cache(maxsize=2)
def byte_tokenizer(definition: bytes) -> ByteTokenizer:
    """Load a tokenizer from its file contents, caching it per worker process for later tasks."""
    is_json = definition.lstrip(b" \t\r").startswith(b"{")
    return (
        ByteLevelTokenizer(definition)
        if is_json
        else SentencePieceTokenizer(definition)
    )
