"""Choose length combinations to pack, and their repeat counts, from a length histogram.

Implements non-negative least squares histogram packing (Krell et al., "Efficient Sequence Packing
without Cross-contamination", 2021). Cost depends on sequence capacity, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

# Each entry is (piece count by length for one sequence, number of sequences with that combination).
PackingPlan = list[tuple[Counter[int], int]]


def plan_packing(
    histogram: np.ndarray, depth: int, grain: int = 1, min_fill: float = 0
) -> PackingPlan:
    """Build a packing plan with at most ``histogram[length]`` slots for each length.

    The histogram's last index is the sequence capacity. Lengths are rounded up to *sizes* in units
    of ``grain``, and least squares finds repeat counts for the combinations of up to ``depth``
    sizes that fill a sequence. Pieces remaining after rounding those counts are packed greedily.
    Every sequence meets ``min_fill`` by actual length; pieces that cannot be packed into such a
    sequence are left unassigned.
    """
    size_counts = np.append(0, histogram[1:].reshape(-1, grain).sum(axis=1))
    combinations = enumerate_full_combinations(size_counts, depth)
    repeats = nonnegative_least_squares(combinations, size_counts.astype(float))
    remaining = histogram.copy()
    plan = []
    min_tokens = min_fill * (len(histogram) - 1)
    for i in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        n_sequences = round(repeats[i])
        while n_sequences and (
            lengths := _select_longest_pieces(remaining, combinations[i], grain)
        ):
            if sum(lengths.elements()) < min_tokens:
                break
            plan.append((lengths, _take(remaining, lengths, n_sequences)))
            n_sequences -= plan[-1][1]
    while remaining.any():
        lengths = _best_fit_with_largest(remaining)
        if sum(lengths.elements()) < min_tokens:
            remaining[max(lengths)] = 0
        else:
            plan.append((lengths, _take(remaining, lengths, remaining.max())))
    return plan


def enumerate_full_combinations(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Return a zero-padded row for each way to fill a sequence with up to ``depth`` present sizes."""
    is_present = (histogram > 0).tolist()

    def fill(free_space: int, max_size: int, slots: int) -> Iterator[tuple[int, ...]]:
        if free_space == 0:
            yield (0,) * slots
        elif slots:
            for size in range(min(free_space, max_size), (free_space - 1) // slots, -1):
                if is_present[size]:
                    yield from (
                        (size, *rest)
                        for rest in fill(free_space - size, size, slots - 1)
                    )

    capacity = len(histogram) - 1
    return np.array(list(fill(capacity, capacity, depth)), np.intp).reshape(-1, depth)


def nonnegative_least_squares(
    combinations: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Solve for the non-negative repeat counts of ``combinations`` that best fit the histogram.

    The Lawson-Hanson active-set method selects no more combinations than there are sizes, so
    rounding the repeat counts introduces little error.
    """
    selected = np.empty(0, np.intp)
    weights = np.empty(0)
    basis = np.empty((0, len(histogram)))
    for _ in range(10 * len(histogram) if len(combinations) else 0):
        gains = (histogram - weights @ basis)[combinations.T].sum(axis=0)
        best = gains.argmax()
        if gains[best] <= 1e-7 * histogram.max():
            break
        sizes = combinations[best]
        basis = np.vstack(
            [basis, np.bincount(sizes[sizes > 0], minlength=len(histogram))]
        )
        selected = np.append(selected, best)
        weights = np.append(weights, 0.0)
        while (
            (unconstrained := np.linalg.solve(basis @ basis.T, basis @ histogram)) < 0
        ).any():
            negative = np.flatnonzero(unconstrained < 0)
            steps = weights[negative] / (weights[negative] - unconstrained[negative])
            weights += steps.min() * (unconstrained - weights)
            keep = np.arange(len(selected)) != negative[steps.argmin()]
            selected = selected[keep]
            weights = weights[keep].clip(0)
            basis = basis[keep]
        weights = unconstrained
    return np.bincount(selected, weights, len(combinations))


def _select_longest_pieces(
    remaining: np.ndarray, sizes: np.ndarray, grain: int
) -> Counter[int]:
    """Select the longest remaining piece of each size, or nothing if any size is exhausted."""
    lengths: Counter[int] = Counter()
    for size in filter(None, sizes.tolist()):
        bucket_lengths = range(size * grain, (size - 1) * grain, -1)
        if not (
            length := next((n for n in bucket_lengths if remaining[n] > lengths[n]), 0)
        ):
            return Counter()
        lengths[length] += 1
    return lengths


def _take(remaining: np.ndarray, sizes: Counter[int], max_sequences: int) -> int:
    """Deduct pieces for up to ``max_sequences`` from ``remaining``; return the sequence count."""
    n_sequences = int(
        min(max_sequences, *(remaining[size] // count for size, count in sizes.items()))
    )
    for size, count in sizes.items():
        remaining[size] -= n_sequences * count
    return n_sequences


def _best_fit_with_largest(remaining: np.ndarray) -> Counter[int]:
    """Select the largest remaining piece and the other pieces that best fill its sequence."""
    largest = int(np.flatnonzero(remaining)[-1])
    free_space = len(remaining) - 1 - largest
    fitting_sizes = np.flatnonzero(remaining[: free_space + 1])[::-1].tolist()
    # Subset-sum bitsets: bit n of sums[k] is set if a subset of the first k candidates sums to n.
    candidates, sums = [], [1]
    for size in (
        n
        for n in fitting_sizes
        for _ in range(min(remaining[n] - (n == largest), free_space // n))
    ):
        candidates.append(size)
        sums.append((sums[-1] | sums[-1] << size) & ((2 << free_space) - 1))
        if sums[-1] >> free_space:
            break
    sizes = Counter([largest])
    target_sum = sums[-1].bit_length() - 1
    for size, previous_sums in zip(
        reversed(candidates), reversed(sums[:-1]), strict=True
    ):
        if not previous_sums >> target_sum & 1:
            sizes[size] += 1
            target_sum -= size
    return sizes
