"""Character-level Markov models of random strings and ordinary identifiers, in built-in Spark SQL.

Spark counts character transitions in labelled samples. The log probability ratios of the two models
form a small lookup table, which a column expression uses to score tokens.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    col,
    explode_outer,
    get,
    lit,
    position,
    split,
    transform,
    zeroifnull,
)

from chartloom.llm.expressions import bind_once, double_array_literal

ALPHABET = string.ascii_letters + string.digits + "+/_=-"
# State 0 represents both the start of a token and any character outside the alphabet.
_NUM_STATES = len(ALPHABET) + 1
_BACKOFF_WEIGHT = 0.1


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log ratios: ln P_random(next | previous) - ln P_identifier(next | previous)."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Score ``token``: positive if it is more likely random, 0 if empty, null if null."""
        table = double_array_literal(self.log_ratios)
        return aggregate(
            _transition_indices(token), lit(0.0), lambda acc, index: acc + table[index]
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both models to all (``sample``, ``is_random``) rows.

    Rows with a null in either column are ignored, and duplicates are counted each time. With no
    samples, both models are uniform and every token scores 0.
    """
    transitions = _transition_indices(col("sample"))
    bigrams = samples.select("is_random", explode_outer(transitions).alias("pair"))
    counts = {label: np.zeros((_NUM_STATES, _NUM_STATES)) for label in (True, False)}
    for is_random, index, count in (
        bigrams.dropna().groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random].flat[index] = count
    ratios = _smoothed_probabilities(counts[True]) / _smoothed_probabilities(
        counts[False]
    )
    return RandomnessModel(tuple(np.log(ratios).ravel().tolist()))


def _smoothed_probabilities(counts: np.ndarray) -> np.ndarray:
    """Interpolate bigram and unigram probabilities to dampen rare bigrams in foreign words."""
    unigram_probs = (counts.sum(axis=0) + 1) / (counts.sum() + _NUM_STATES)
    bigram_probs = (counts + unigram_probs) / (counts.sum(axis=1, keepdims=True) + 1)
    return (1 - _BACKOFF_WEIGHT) * bigram_probs + _BACKOFF_WEIGHT * unigram_probs


def _transition_indices(token: Column) -> Column:
    """Return the flat index of the (previous state, state) transition for each character."""

    def encode_transitions(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: zeroifnull(get(states, i - 1)) * _NUM_STATES + state,
        )

    characters = array_remove(split(token, ""), "")
    return bind_once(
        transform(characters, lambda char: position(char, lit(ALPHABET))),
        encode_transitions,
    )
