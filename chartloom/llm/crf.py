"""A linear-chain conditional random field (CRF), vectorized across many sequences."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from chartloom.llm.words import (
    lengths_to_bounds,
    split_segments,
    time_major_indices,
    concat_ranges,
)

_LEARNING_RATE = 0.1


class SparseFeatures(NamedTuple):
    """A sparse binary matrix with ``size`` rows, in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    size: int


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF parameterized by ``weights[label, feature]`` and ``transitions[label, next label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def potentials(self, features: SparseFeatures) -> np.ndarray:
        """Return per-label emission potentials for each feature row, scaled to a maximum of 1."""
        rows, columns, n_rows = features
        scores = np.array(
            [np.bincount(rows, weights[columns], n_rows) for weights in self.weights]
        )
        return np.exp((scores - scores.max(axis=0)).clip(-60)).T.astype(
            np.float32, order="C"
        )

    def forward_backward(
        self, potentials: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the label posteriors at each position and the expected transition counts.

        ``potentials`` has one row per position, and ``bounds`` holds the sequence offsets.
        """
        exp_transitions = np.exp(self.transitions).astype(potentials.dtype)
        ones = np.ones((len(exp_transitions), 1), np.float32)
        steps, forward = time_major_indices(bounds), []
        for positions in steps:
            emissions = potentials.take(positions, axis=0)
            alpha = (
                emissions * (forward[-1][0][: len(positions)] @ exp_transitions)
                if forward
                else emissions
            )
            scale = 1 / (alpha @ ones)
            forward.append((alpha * scale, emissions * scale))

        posteriors = np.empty_like(potentials)
        expected_counts = np.zeros(exp_transitions.shape)
        next_message = np.empty((0, len(exp_transitions)), np.float32)
        for positions, (alpha, emissions) in zip(
            reversed(steps), reversed(forward), strict=True
        ):
            beta = np.ones_like(alpha)
            beta[: len(next_message)] = next_message @ exp_transitions.T
            expected_counts += alpha[: len(next_message)].T @ next_message
            posteriors[positions] = alpha * beta
            next_message = emissions * beta
        return posteriors, expected_counts * exp_transitions

    def posteriors(
        self, potentials: np.ndarray, bounds: np.ndarray, segment_length: int
    ) -> np.ndarray:
        """Return exact label posteriors at each position, in steps bounded by ``segment_length``.

        Sequences of any length are split into segments that are processed in parallel. A scan over
        their transfer matrices gives each segment the messages from the rest of its sequence.
        """
        segment_bounds = split_segments(bounds, segment_length)
        exp_transitions = np.exp(self.transitions)
        segment_counts = -(-np.diff(bounds) // segment_length)
        linked_segments = np.flatnonzero(np.repeat(segment_counts > 1, segment_counts))
        starts = segment_bounds[linked_segments]
        lengths = np.diff(segment_bounds)[linked_segments]
        transfers = self._transfers(
            potentials[concat_ranges(starts, lengths)], lengths_to_bounds(lengths)
        )

        # Forward messages into each segment's first position, and backward messages into its last.
        forward_messages, backward_messages = np.ones(
            (2, len(linked_segments), len(exp_transitions))
        )
        scan_steps = time_major_indices(
            lengths_to_bounds(segment_counts[segment_counts > 1])
        )[1:]
        for segments in scan_steps:
            left = np.einsum(
                "si,sij->sj", forward_messages[segments - 1], transfers[segments - 1]
            )
            forward_messages[segments] = _normalize_rows(left @ exp_transitions)
        for segments in reversed(scan_steps):
            right = np.einsum(
                "sij,sj->si", transfers[segments], backward_messages[segments]
            )
            backward_messages[segments - 1] = _normalize_rows(right @ exp_transitions.T)

        adjusted_potentials = potentials.copy()
        adjusted_potentials[starts] *= forward_messages
        adjusted_potentials[starts + lengths - 1] *= backward_messages
        return self.forward_backward(adjusted_potentials, segment_bounds)[0]

    def _transfers(self, potentials: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each segment's total path weight by first and last label, up to a scale factor."""
        exp_transitions = np.exp(self.transitions)
        n_labels = len(self.transitions)
        # time_major_indices orders by descending length, so active segments always come first here.
        order = np.argsort(-np.diff(bounds), kind="stable")
        transfers = np.eye(n_labels) * potentials[bounds[order], None, :]
        for positions in time_major_indices(bounds)[1:]:
            updated = (
                np.tensordot(transfers[: len(positions)], exp_transitions, 1)
                * potentials[positions, None, :]
            )
            transfers[: len(positions)] = updated / updated.sum(
                axis=(1, 2), keepdims=True
            )
        return transfers[np.argsort(order)]


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)


def fit_crf(
    features: SparseFeatures,
    rows: np.ndarray,
    labels: np.ndarray,
    bounds: np.ndarray,
    shape: tuple[int, int],
    iterations: int = 60,
    l2_penalty: float = 3.0,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the L2-regularized conditional likelihood of ``labels`` with Adam.

    Position ``n`` uses feature row ``rows[n]``. ``shape`` is (label count, feature count).
    """
    n_labels = shape[0]
    active_features, columns = np.unique(features.columns, return_inverse=True)
    features = features._replace(columns=columns)
    model = LinearChainCRF(
        np.zeros((n_labels, len(active_features))), np.zeros((n_labels, n_labels))
    )

    one_hot = np.eye(n_labels, dtype=np.float32)[labels]
    non_start_positions = np.setdiff1d(np.arange(len(labels)), bounds)
    observed_transitions = (
        one_hot[non_start_positions - 1].T @ one_hot[non_start_positions]
    )

    optimizers = _Adam(model.weights), _Adam(model.transitions)
    for _ in range(iterations):
        potentials = model.potentials(features).take(rows, axis=0)
        posteriors, expected_transitions = model.forward_backward(potentials, bounds)
        row_errors = (
            np.bincount(rows, errors, features.size)
            for errors in (one_hot - posteriors).T
        )
        gradient = [
            np.bincount(columns, errors[features.rows], len(active_features))
            for errors in row_errors
        ]
        optimizers[0].ascend(np.array(gradient) - l2_penalty * model.weights)
        optimizers[1].ascend(
            observed_transitions - expected_transitions - l2_penalty * model.transitions
        )

    weights = np.zeros(shape, np.float32)
    weights[:, active_features] = model.weights
    return LinearChainCRF(weights, model.transitions)


class _Adam:
    """Adam optimizer for gradient ascent that updates ``parameters`` in place."""

    def __init__(self, parameters: np.ndarray):
        self._parameters = parameters
        self._mean = self._square = 0.0
        self._steps = 0

    def ascend(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean = 0.8 * self._mean + 0.2 * gradient
        self._square = 0.9 * self._square + 0.1 * gradient**2
        rms = np.sqrt(self._square / (1 - 0.9**self._steps)) + 1e-6
        self._parameters += _LEARNING_RATE * self._mean / (1 - 0.8**self._steps) / rms
