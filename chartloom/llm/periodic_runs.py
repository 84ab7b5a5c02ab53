"""Detect and collapse periodic repetition, as seen in generated text and broken scraper output.

After each word, a suffix automaton reports the distance to each suffix's previous occurrence. If
that distance is at most the suffix length, the two occurrences are adjacent or overlap and form a
square (tandem repeat) with that period. The square is extended into a maximal run for as long as
subsequent words report it.

Within a run, every sufficiently short shingle occurs at least twice in the text. A vectorized
prefilter finds the spans of such shingles, and the automaton scans only those, without missing any
run. No shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chartloom.llm.batches import BatchColumns, with_text_columns
from chartloom.llm.suffix_automaton import SuffixAutomaton
from chartloom.llm.words import (
    WHITESPACE,
    TokenizedTexts,
    to_list_array,
    mix64,
    concat_ranges,
    window_hashes,
)

MIN_WORDS = 24
MIN_REPEATS = 3

_RESULT_SCHEMA = """n_words bigint, runs array<struct<start bigint, length bigint, period bigint>>,
    collapsed string"""


def find_runs(
    documents: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Add ``n_words``, ``runs`` (sorted by start and period) and ``collapsed`` for each ``text``.

    Words are split on ASCII whitespace and indexed from 0. A run is a span of at least
    ``min_words`` words that repeats its smallest period at least ``min_repeats`` times and cannot
    be extended in either direction. Runs may overlap or nest. ``collapsed`` drops the words after
    the first period of each run and joins the rest with single spaces.

    Null and empty texts have no words. All rows are preserved, including duplicates, and empty
    input gives empty output. Existing columns with the output names are overwritten. Each text is
    processed in a single task, at about 700 bytes and 10 microseconds per word of a repeated span.
    """
    if min_repeats < 2:
        raise ValueError("A run holds its period at least twice")
    return with_text_columns(
        documents, RunFinder(min_words, min_repeats).columns, _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class RunFinder:
    min_words: int
    min_repeats: int

    def runs(self, words: Iterable[Hashable]) -> list[tuple[int, int, int]]:
        """Return (start, length, period) for every run, sorted by start and period.

        The distance to the most recent occurrence is the smallest period, since a smaller period
        would imply a later occurrence. The match there is maximal, so it gives the run's true start.
        """
        automaton, run_ends = SuffixAutomaton(), {}
        for end, word in enumerate(words, start=1):
            for period, match_length in automaton.append(word):
                if period <= match_length and period + match_length >= self._shortest(
                    period
                ):
                    run_ends[end - period - match_length, period] = end
        return [
            (start, end - start, period)
            for (start, period), end in sorted(run_ends.items())
        ]

    def columns(self, texts: pa.Array) -> BatchColumns:
        words = TokenizedTexts.of(texts, WHITESPACE)
        found_runs = []
        keep_mask = np.ones(len(words.codes), bool)
        for start, end in self._repeated_stretches(words):
            for offset, length, period in self.runs(words.codes[start:end].tolist()):
                found_runs.append((start + offset, length, period))
                keep_mask[start + offset + period : start + offset + length] = False
        positions, lengths, periods = np.array(found_runs, np.int64).reshape(-1, 3).T
        starts = positions - words.bounds[words.owners[positions]]
        runs = pa.record_batch({"start": starts, "length": lengths, "period": periods})
        keep_indices = np.flatnonzero(keep_mask)
        collapsed_words = to_list_array(
            words.distinct.take(words.codes[keep_indices]),
            np.searchsorted(keep_indices, words.bounds),
        )
        return {
            "n_words": words.counts,
            "runs": to_list_array(
                runs.to_struct_array(), np.searchsorted(positions, words.bounds)
            ),
            "collapsed": pc.binary_join(collapsed_words, " "),
        }

    def _shortest(self, period: int) -> int:
        return max(self.min_words, self.min_repeats * period)

    def _repeated_stretches(self, words: TokenizedTexts) -> Iterator[tuple[int, int]]:
        """Return the (start, end) spans in which every shingle recurs within the same text.

        If a run is n words longer than two periods, each of its (n + 1)-word shingles recurs one
        period earlier or later. Hash collisions can only lengthen a span.
        """
        periods = range(1, self.min_words + 2)
        width = 1 + min(self._shortest(period) - 2 * period for period in periods)
        positions = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - width + 1, 0)
        )
        text_word_hashes = mix64((words.owners << 32 | words.codes).astype(np.uint64))
        shingles = pa.array(
            window_hashes(text_word_hashes, width)[positions]
        ).dictionary_encode()
        shingle_ids = shingles.indices.to_numpy()
        positions = positions[np.bincount(shingle_ids)[shingle_ids] > 1]

        # Adding the text index leaves a gap between adjacent texts, so no span crosses a boundary.
        breaks = np.flatnonzero(
            np.diff(positions + words.owners[positions], prepend=-2, append=-2) != 1
        )
        starts = positions[breaks[:-1]]
        ends = positions[breaks[1:] - 1] + width
        is_long_enough = ends - starts >= self.min_words
        return zip(
            starts[is_long_enough].tolist(), ends[is_long_enough].tolist(), strict=True
        )
