"""Restore text obfuscated by leetspeak (1d10t), spacing (i d i o t) or character repetition.

Obfuscation is modelled as a noisy channel. Each observed character has a few weighted candidates,
which form a lattice; the Viterbi algorithm finds the most likely path under the channel model and a
character language model. Only distinct, ambiguous tokens are decoded.

A spaced-out passage is one token, regardless of length. Each gap in it is either kept as a word
boundary or deleted: keeping is cheap for gaps wider than the others, and deleting for the rest.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.llm.batches import BatchColumns, summarize_texts
from chartloom.llm.words import (
    NOT_ALPHABETIC,
    WHITESPACE,
    TokenizedTexts,
    lengths_to_bounds,
    to_code_points,
    time_major_indices,
    to_list_array,
    bounds_to_segment_ids,
    concat_ranges,
    split_bytes,
    to_string_array,
    to_utf8_buffer,
)

# The letters that a digit or symbol stands for in leetspeak.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "li",
    "+": "t",
    "(": "c",
    "<": "c",
}
# Channel model edit costs, as negative log probabilities.
LEET_COST = -math.log(0.3)
FILLER_COST = -math.log(0.2)
DOUBLING_COST = -math.log(0.002)
STRETCHING_COST = -math.log(0.5)
# A symbol or space between letters is usually filler, so keeping it is expensive.
INNER_BREAK_COST = -math.log(0.005)
OUTER_SYMBOL_COST = -math.log(0.02)
# Penalty for keeping a narrow gap or deleting a wide one when gap widths differ.
MISREAD_GAP_COST = -math.log(0.0005)
# Evenly spaced letters are assumed to be one word up to this length; longer runs have no such bias.
MAX_SPACED_WORD_LENGTH = 14

# The language model is a dense table over four symbols of five bits: 0 for a word boundary, 1 to
# 26 for a to z, and five classes for all other letters.
NGRAM_ORDER = 4
_BITS_PER_SYMBOL = 5
_NUM_SYMBOLS = 1 << _BITS_PER_SYMBOL
_NUM_STATES = _NUM_SYMBOLS ** (NGRAM_ORDER - 1)

# Lattices up to this many characters are decoded in a vectorized batch, longer ones individually.
_LOCKSTEP_CHARS = 64
_DELETED_CODE_POINT = 0x110000
_NARROW_GAP, _WIDE_GAP = " ", "\t"
_EDGE_PUNCTUATION = ".,;:?!\"'()"


@dataclass(frozen=True)
class CharNgramModel:
    """Character 4-gram model: ``costs[n]`` is -ln P(last symbol | first three) for n-gram ``n``."""

    costs: np.ndarray

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, occurrences: np.ndarray) -> CharNgramModel:
        """Build a model from n-gram counts using interpolated Witten-Bell smoothing."""
        counts = np.bincount(ngrams, occurrences, _NUM_SYMBOLS**NGRAM_ORDER).reshape(
            (_NUM_SYMBOLS,) * NGRAM_ORDER
        )
        probs = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
        for n_dropped in reversed(range(NGRAM_ORDER)):
            marginals = counts.sum(axis=tuple(range(n_dropped)))
            n_types = np.maximum(np.count_nonzero(marginals, axis=-1, keepdims=True), 1)
            probs = (marginals + n_types * probs) / (
                marginals.sum(axis=-1, keepdims=True) + n_types
            )
        costs = -np.log(probs).astype(np.float32).ravel()
        # Consecutive boundaries add no word, so they cost nothing.
        costs[0] = 0
        return cls(costs)

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely original texts, lowercased and with one space between tokens."""
        tokens, bounds = _tokenize(pc.utf8_lower(texts))
        encoded = tokens.dictionary_encode()
        is_ambiguous = _is_ambiguous(encoded.dictionary)
        decoded = self._decode(encoded.dictionary.filter(is_ambiguous))
        restored = pc.replace_with_mask(encoded.dictionary, is_ambiguous, decoded)
        restored = pc.replace_substring(restored, _WIDE_GAP, " ")
        return pc.binary_join(
            to_list_array(restored.take(encoded.indices), bounds), " "
        )

    def _decode(self, tokens: pa.Array) -> pa.Array:
        code_points, bounds = to_code_points(tokens)
        candidates, costs = build_lattice(code_points, bounds)
        best_arcs = self.viterbi(candidates, costs, bounds)
        decoded = candidates[np.arange(len(code_points)), best_arcs]
        byte_lengths = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], decoded, side="right"
        ) * (decoded != _DELETED_CODE_POINT)
        data = (
            decoded[decoded != _DELETED_CODE_POINT]
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
            .encode()
        )
        return to_string_array(data, lengths_to_bounds(byte_lengths)[bounds])

    def viterbi(
        self, candidates: np.ndarray, costs: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return the arc index at each character on the minimum-cost path through its lattice."""
        lengths = np.diff(bounds)
        best_arcs = np.empty(len(costs), np.intp)
        is_short = lengths <= _LOCKSTEP_CHARS
        short_idx = concat_ranges(bounds[:-1][is_short], lengths[is_short])
        best_arcs[short_idx] = self._together(
            candidates[short_idx],
            costs[short_idx],
            lengths_to_bounds(lengths[is_short]),
        )
        for lattice_id in np.flatnonzero(~is_short):
            span = slice(bounds[lattice_id], bounds[lattice_id + 1])
            best_arcs[span] = self._alone(candidates[span], costs[span])
        return best_arcs

    def _alone(self, candidates: np.ndarray, costs: np.ndarray) -> list[int]:
        """Decode one lattice, tracking each state's minimum cost and a linked list of backpointers."""
        lm_costs = memoryview(self.costs).cast("B").cast("f")
        symbols = np.where(
            candidates == _DELETED_CODE_POINT, -1, _to_symbol_ids(candidates)
        )
        paths: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        for arc_symbols, arc_costs in zip(symbols, costs, strict=True):
            next_paths: dict[int, tuple[float, tuple | None]] = {}
            for arc, (symbol, arc_cost) in enumerate(
                zip(arc_symbols.tolist(), arc_costs.tolist())
            ):
                for state, (cost, backpointer) in (
                    paths.items() if arc_cost < math.inf else ()
                ):
                    if symbol >= 0:
                        ngram = state << _BITS_PER_SYMBOL | symbol
                        state, cost = (
                            ngram % _NUM_STATES if symbol else 0
                        ), cost + lm_costs[ngram]
                    if (
                        state not in next_paths
                        or cost + arc_cost < next_paths[state][0]
                    ):
                        next_paths[state] = cost + arc_cost, (arc, backpointer)
            paths = next_paths
        best_state = min(
            paths,
            key=lambda state: paths[state][0] + lm_costs[state << _BITS_PER_SYMBOL],
        )
        arcs, backpointer = [], paths[best_state][1]
        while backpointer:
            arc, backpointer = backpointer
            arcs.append(arc)
        return arcs[::-1]

    def _together(
        self, candidates: np.ndarray, costs: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Decode a batch of lattices in lockstep. A hypothesis is (lattice id, model state, cost)."""
        symbols = _to_symbol_ids(candidates)
        steps = time_major_indices(bounds)
        lattice_id = np.arange(len(steps[0]) if steps else 0)
        state, cost, backpointers = (
            np.zeros_like(lattice_id),
            np.zeros(len(lattice_id), np.float32),
            [],
        )
        for step, positions in enumerate(steps):
            parent, arc = np.nonzero(costs.take(positions[lattice_id], axis=0) < np.inf)
            lattice_id, state, position = (
                lattice_id[parent],
                state[parent],
                positions[lattice_id[parent]],
            )
            next_state, lm_cost = self._advance(state, symbols[position, arc])
            is_emitted = candidates[position, arc] != _DELETED_CODE_POINT
            state = np.where(is_emitted, next_state, state)
            cost = cost[parent] + costs[position, arc] + lm_cost * is_emitted

            n_active = len(steps[step + 1]) if step + 1 < len(steps) else 0
            finished = slice(np.searchsorted(lattice_id, n_active), None)
            state[finished], lm_cost = self._advance(state[finished], 0)
            cost[finished] += lm_cost

            best = _argmin_by_key(lattice_id * _NUM_STATES + state, cost)
            backpointers.append(
                (parent[best], arc[best], np.searchsorted(lattice_id[best], n_active))
            )
            lattice_id, state, cost = (
                values[best[: backpointers[-1][2]]]
                for values in (lattice_id, state, cost)
            )

        best_arcs = np.empty(len(costs), np.intp)
        hypotheses = np.empty(0, np.intp)
        for positions, (parent, arc, first_finished) in zip(
            steps[::-1], backpointers[::-1], strict=True
        ):
            hypotheses = np.append(hypotheses, np.arange(first_finished, len(arc)))
            best_arcs[positions] = arc[hypotheses]
            hypotheses = parent[hypotheses]
        return best_arcs

    def _advance(
        self, state: np.ndarray, symbol: np.ndarray | int
    ) -> tuple[np.ndarray, ...]:
        """Return the next state and the symbol's cost. A word boundary resets the state."""
        ngram = state << _BITS_PER_SYMBOL | symbol
        return ngram % _NUM_STATES * (symbol > 0), self.costs[ngram]


def fit_char_ngram_model(documents: DataFrame) -> CharNgramModel:
    """Fit a character 4-gram model on the words in the ``text`` column, ignoring nulls.

    Words are weighted by document frequency. Empty input produces a uniform model.
    """
    ngram_counts = (
        summarize_texts(documents, _count_ngrams, "gram bigint, occurrences bigint")
        .groupBy("gram")
        .agg(F.sum("occurrences").alias("occurrences"))
        .toArrow()
    )
    return CharNgramModel.from_counts(
        *(column.to_numpy() for column in ngram_counts.columns)
    )


def build_lattice(
    code_points: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return four candidates per token character and their costs (infinite if disallowed).

    The candidates are the character itself, up to two leetspeak substitutions, and deletion.
    """
    is_narrow = code_points == ord(_NARROW_GAP)
    is_wide = code_points == ord(_WIDE_GAP)
    n_narrow, n_wide = (
        np.diff(lengths_to_bounds(gaps)[bounds]) for gaps in (is_narrow, is_wide)
    )
    is_uneven = np.repeat(n_wide > 0, np.diff(bounds))
    is_passage = np.repeat(n_narrow >= MAX_SPACED_WORD_LENGTH, np.diff(bounds))
    # From here on, treat each segment between wide gaps as a separate token.
    bounds = np.sort(np.append(bounds, np.flatnonzero(is_wide)))
    token_ids = bounds_to_segment_ids(bounds)
    positions = np.arange(len(code_points))
    is_letter = _to_symbol_ids(code_points) > 0
    letter_cumsum = lengths_to_bounds(is_letter)
    after_letter = letter_cumsum[positions] > letter_cumsum[bounds[token_ids]]
    before_letter = letter_cumsum[positions + 1] < letter_cumsum[bounds[token_ids + 1]]
    is_repeat = _repeated_char_mask(code_points, bounds)
    is_extra_repeat = is_repeat & np.roll(is_repeat, 1)
    is_stretched = is_extra_repeat | (is_repeat & np.roll(is_repeat, -1))
    # If one letter in a token is stretched, its doubled letters are likely to be stretched too.
    in_stretched_token = (
        np.diff(lengths_to_bounds(is_stretched & is_letter)[bounds])[token_ids] > 0
    )

    substitutions = _LEET_TABLE.take(np.minimum(code_points, 127), axis=0)
    is_inner = ~is_letter & ((after_letter & before_letter) | is_narrow)
    is_unusual_symbol = (
        ~is_letter
        & ~is_stretched
        & ~np.isin(code_points, [*map(ord, _EDGE_PUNCTUATION)])
    )
    is_filler = is_inner & (is_repeat | (substitutions[:, 0] == 0))
    costs = np.empty((len(code_points), 4), np.float32)
    costs[:, 0] = np.select(
        [is_extra_repeat & is_letter, is_inner, is_unusual_symbol],
        [DOUBLING_COST, INNER_BREAK_COST, OUTER_SYMBOL_COST],
    )
    costs[:, 1:3] = np.where(substitutions > 0, LEET_COST, np.inf)
    costs[:, 3] = np.select(
        [is_repeat & is_letter & in_stretched_token, is_repeat & is_letter, is_filler],
        [STRETCHING_COST, DOUBLING_COST, FILLER_COST],
        np.inf,
    )
    costs[is_narrow & is_passage] = 0, np.inf, np.inf, 0
    costs[is_narrow & is_uneven] = MISREAD_GAP_COST, np.inf, np.inf, 0
    costs[is_wide] = 0, np.inf, np.inf, MISREAD_GAP_COST
    return (
        np.column_stack(
            [
                code_points,
                substitutions,
                np.full(len(code_points), _DELETED_CODE_POINT, np.uint32),
            ]
        ),
        costs,
    )


def _build_leet_table() -> np.ndarray:
    table = np.zeros((128, 2), np.uint32)
    for symbol, letters in LEET_SUBSTITUTIONS.items():
        table[ord(symbol), : len(letters)] = [*map(ord, letters)]
    return table


_LEET_TABLE = _build_leet_table()
_ASCII_SYMBOLS = np.array(
    [string.ascii_lowercase.find(chr(code_point)) + 1 for code_point in range(128)]
)


def _to_symbol_ids(code_points: np.ndarray) -> np.ndarray:
    """Map lowercase code points to the language model's symbol ids."""
    symbols = _ASCII_SYMBOLS.take(np.minimum(code_points, 127))
    is_non_ascii = (code_points > 127) & (code_points != _DELETED_CODE_POINT)
    distinct, inverse = np.unique(code_points[is_non_ascii], return_inverse=True)
    classes = [
        (27 + code_point % 5) * chr(code_point).isalpha()
        for code_point in distinct.tolist()
    ]
    symbols[is_non_ascii] = np.array(classes, np.int64)[inverse]
    return symbols


def _repeated_char_mask(code_points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Flag characters that equal the previous character in the same token."""
    is_repeat = code_points == np.roll(code_points, 1)
    is_repeat[bounds[:-1]] = False
    return is_repeat


def _is_ambiguous(tokens: pa.Array) -> np.ndarray:
    """Flag tokens with a letter and a repeat or non-letter, ignoring a final punctuation mark."""
    code_points, bounds = to_code_points(tokens)
    is_letter = _to_symbol_ids(code_points) > 0
    is_suspect = ~is_letter | _repeated_char_mask(code_points, bounds)
    last_idx = bounds[1:] - 1
    is_suspect[last_idx] &= ~np.isin(
        code_points[last_idx], [*map(ord, _EDGE_PUNCTUATION)]
    )
    n_letters, n_suspect = (
        np.diff(lengths_to_bounds(mask)[bounds]) for mask in (is_letter, is_suspect)
    )
    return (n_letters > 0) & (n_suspect > 0)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on whitespace, merging runs of three or more single characters into one token.

    A gap in a merged token is wide if it exceeds the token's narrowest; a line break adds width.
    """
    data, text_offsets = to_utf8_buffer(texts)
    words, word_offsets = split_bytes(data, WHITESPACE, text_offsets)
    bounds = np.searchsorted(word_offsets, text_offsets)
    is_single_char = (
        pc.utf8_length(pc.ascii_trim(words, _EDGE_PUNCTUATION)).to_numpy() <= 1
    )
    joins_previous = np.zeros(len(words) + 1, bool)
    joins_previous[1:-1] = is_single_char[1:] & is_single_char[:-1]
    joins_previous[bounds] = False
    joins_previous &= np.roll(joins_previous, 1) | np.roll(joins_previous, -1)
    token_starts = np.flatnonzero(~joins_previous)
    joined_idx = np.flatnonzero(joins_previous)

    gap_starts = (
        word_offsets[joined_idx - 1]
        + pc.binary_length(words.take(joined_idx - 1)).to_numpy()
    )
    gap_widths = (
        word_offsets[joined_idx]
        - gap_starts
        + (np.frombuffer(data, np.uint8)[gap_starts] == ord("\n"))
    )
    token_ids = np.searchsorted(token_starts, joined_idx)
    min_widths = np.full(len(token_starts), len(data))
    np.minimum.at(min_widths, token_ids, gap_widths)
    gap_types = np.zeros(len(words), np.int8)
    gap_types[joined_idx] = 1 + (gap_widths > min_widths[token_ids])
    gaps = pa.array(["", _NARROW_GAP, _WIDE_GAP]).take(gap_types)
    prefixed_words = pc.binary_join_element_wise(gaps, words, "")
    return pc.binary_join(
        to_list_array(prefixed_words, token_starts), ""
    ), np.searchsorted(token_starts, bounds)


def _argmin_by_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the first minimum cost for each distinct key, in key order."""
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    min_costs = np.minimum.reduceat(costs[order], group_starts)
    min_idx = np.flatnonzero(
        costs[order] == np.repeat(min_costs, np.diff(group_starts, append=len(keys)))
    )
    return order[min_idx[np.searchsorted(min_idx, group_starts)]]


def _count_ngrams(portions: Iterator[pa.Array]) -> Iterator[BatchColumns]:
    counts = np.zeros(_NUM_SYMBOLS**NGRAM_ORDER, np.int64)
    for texts in portions:
        words = TokenizedTexts.of(pc.utf8_lower(texts), NOT_ALPHABETIC)
        word_doc_pairs = np.sort(words.codes.astype(np.int64) << 32 | words.owners)
        doc_freqs = np.bincount(
            word_doc_pairs[np.diff(word_doc_pairs, prepend=-1) != 0] >> 32
        )
        padded = pc.binary_join_element_wise(
            " " * (NGRAM_ORDER - 1), words.distinct, " ", ""
        )
        code_points, bounds = to_code_points(padded)
        symbols, word_ids = _to_symbol_ids(code_points), bounds_to_segment_ids(bounds)
        ends = np.flatnonzero(
            np.arange(len(code_points)) - bounds[word_ids] >= NGRAM_ORDER - 1
        )
        ngrams = sum(
            symbols[ends - lag] << _BITS_PER_SYMBOL * lag for lag in range(NGRAM_ORDER)
        )
        np.add.at(counts, ngrams, doc_freqs[word_ids[ends]])
    yield {"gram": np.flatnonzero(counts), "occurrences": counts[counts > 0]}
