"""Shingle sets, MinHash signatures and Bayesian pruning of candidate pairs."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from chartloom.llm.batches import chunk_by_weight
from chartloom.llm.words import TokenizedTexts, lengths_to_bounds, mix64

# A band is four 16-bit MinHash values, stored and joined on as a single 64-bit integer.
VALUES_PER_BAND = 4
# Sized so that a batch of shingles stays in the CPU cache while all permutations are applied.
_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH search parameters for near-duplicate detection.

    Attributes:
        threshold: Minimum Jaccard similarity for two shingle sets to match.
        shingle_words: Words per shingle. Words are lowercased alphanumeric runs in any script.
        bands: Number of LSH bands. Pairs that agree in any band are candidates. A pair exactly at
            the threshold is missed with probability (1 - threshold ** 4) ** bands, 5e-8 by default.
        tolerance: A candidate is pruned once its probability of meeting the threshold is below this.
        values_per_step: Number of MinHash values compared between checks of that probability.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    tolerance: float = 1e-7
    values_per_step: int = 32

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text.

        A text shorter than one shingle yields a single hash of all its words. A text with no words
        yields a single hash of its raw characters.
        """
        words = TokenizedTexts.alphanumeric(texts)
        hashes, positions = words.shingles(self.shingle_words)
        sets = []
        for i, (start, end) in enumerate(
            pairwise(np.searchsorted(positions, words.bounds))
        ):
            if start < end:
                text_hashes = np.sort(hashes[start:end])
                sets.append(
                    text_hashes[np.append(True, text_hashes[1:] != text_hashes[:-1])]
                )
            else:
                hash_bytes = words.hashes[
                    words.bounds[i] : words.bounds[i + 1]
                ].tobytes()
                sets.append(
                    np.array(
                        [xxh3_64_intdigest(hash_bytes or texts[i].as_py())], np.uint64
                    )
                )
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute the MinHash signature of each set as a row of ``bands`` 64-bit integers."""
        n_hashes = self.bands * VALUES_PER_BAND
        multipliers = (
            mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        sizes = np.array([len(shingles) for shingles in sets])
        min_hashes = np.empty((len(sets), n_hashes), np.uint64)
        for batch in chunk_by_weight(sizes, _SHINGLE_BATCH_SIZE):
            shingles = np.concatenate(sets[batch]).astype(np.uint32) | 1
            starts = lengths_to_bounds(sizes[batch])[:-1]
            for i, multiplier in enumerate(multipliers):
                min_hashes[batch, i] = np.minimum.reduceat(
                    shingles * multiplier, starts
                )
        return mix64(min_hashes).astype(np.uint16).view(np.int64)

    def promising(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the ``pairs`` (a 2 x N array of signature indices) that pass Bayesian pruning."""
        min_hashes = signatures.view(np.uint16)
        matches = np.zeros(pairs.shape[1], np.int64)
        for hash_slice, min_matches in self._steps:
            step_hashes = min_hashes[:, hash_slice]
            matches += np.count_nonzero(
                step_hashes[pairs[0]] == step_hashes[pairs[1]], axis=1
            )
            pairs = pairs[:, matches >= min_matches]
            matches = matches[matches >= min_matches]
        return pairs

    def posteriors(self, n_compared: int) -> list[float]:
        """Return P(similarity >= threshold) given 0, 1, ... matches among ``n_compared`` values.

        Under a uniform prior the similarity follows Beta(matches + 1, mismatches + 1), whose tail
        is a binomial sum.
        """
        trials, p = n_compared + 1, self.threshold
        terms = (
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials)
        )
        return list(accumulate(terms))

    @cached_property
    def _steps(self) -> list[tuple[slice, int]]:
        """The signature slice and minimum cumulative match count for each pruning step."""
        n_hashes = self.bands * VALUES_PER_BAND
        steps = []
        for start, end in pairwise(
            [*range(0, n_hashes, self.values_per_step), n_hashes]
        ):
            min_matches = sum(
                posterior < self.tolerance for posterior in self.posteriors(end)
            )
            steps.append((slice(start, end), min(min_matches, end)))
        return steps
