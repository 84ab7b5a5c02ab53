"""An interpretable classifier made of a short list of weighted rules (RuleFit).

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of
conditions. Lasso logistic regression then selects a sparse subset (Friedman and Popescu,
"Predictive Learning via Rule Ensembles", 2008). Scoring is a single column expression.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from chartloom.llm.expressions import sigmoid
from chartloom.llm.lasso import fit_lasso_logistic, probability

Statistics = Mapping[str, np.ndarray]

_LEARNING_RATE = 0.2
_SUBSAMPLE_RATIO = 0.6
_MIN_LEAF_ROWS = 2


@dataclass(frozen=True, order=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, value: np.ndarray | Column) -> np.ndarray | Column:
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: Mapping[Rule, float]

    def score(self) -> Column:
        """Return the probability of label 1, computed from columns named after the statistics."""
        margin = lit(self.intercept)
        for rule, weight in self.weights.items():
            matches = reduce(
                and_, (condition.holds(col(condition.statistic)) for condition in rule)
            )
            margin += when(matches, weight).otherwise(0.0)
        return sigmoid(margin)

    def __str__(self) -> str:
        rules = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.2f}", *rules])


def fit_rule_ensemble(
    statistics: Statistics,
    labels: np.ndarray,
    n_trees: int = 30,
    max_depth: int = 3,
    penalty: float = 1.0,
) -> RuleEnsemble:
    """Fit rules of up to ``max_depth`` conditions to 0/1 labels.

    A higher L1 ``penalty`` selects fewer rules.
    """
    # Deduplicate rules that match the same rows, keeping the shortest.
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in sorted(
        _generate_candidate_rules(statistics, labels, n_trees, max_depth), key=len
    ):
        rules_by_mask.setdefault(
            np.packbits(_evaluate_rule(rule, statistics)).tobytes(), rule
        )
    rules = list(rules_by_mask.values())
    features = [
        np.flatnonzero(_evaluate_rule(rule, statistics)).astype(np.int32)
        for rule in rules
    ]
    intercept, weights = fit_lasso_logistic(features, labels, penalty)
    selected_indices = np.argsort(-np.abs(weights), kind="stable")[
        : np.count_nonzero(weights)
    ]
    return RuleEnsemble(
        intercept, {rules[i]: float(weights[i]) for i in selected_indices}
    )


def _evaluate_rule(rule: Rule, statistics: Statistics) -> np.ndarray:
    return reduce(
        and_, (condition.holds(statistics[condition.statistic]) for condition in rule)
    )


def _generate_candidate_rules(
    statistics: Statistics, labels: np.ndarray, n_trees: int, max_depth: int
) -> list[Rule]:
    """Fit boosted trees with row and feature subsampling, and return the paths to their nodes."""
    rng = np.random.default_rng(0)
    margins, paths = np.zeros(len(labels)), []
    for _ in range(n_trees):
        probabilities = probability(margins)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        rows = np.flatnonzero(rng.random(len(labels)) < _SUBSAMPLE_RATIO)
        sampled_names = [name for name in statistics if rng.random() < _SUBSAMPLE_RATIO]
        sampled_statistics = {name: statistics[name] for name in sampled_names}
        for path, is_leaf in _grow_tree(
            sampled_statistics, residuals, rows, (), max_depth
        ):
            paths.append(path)
            if is_leaf:
                leaf_mask = _evaluate_rule(path, statistics)
                leaf_value = residuals[leaf_mask].sum() / (
                    hessians[leaf_mask].sum() + 1
                )
                margins[leaf_mask] += _LEARNING_RATE * leaf_value
    return paths


def _grow_tree(
    statistics: Statistics,
    residuals: np.ndarray,
    rows: np.ndarray,
    path: Rule,
    max_depth: int,
) -> Iterator[tuple[Rule, bool]]:
    """Yield ``(path, is_leaf)`` for this node and its descendants, excluding the root."""
    split = _best_split(statistics, residuals, rows) if max_depth else None
    if path:
        yield path, split is None
    for condition in split or ():
        child_rows = rows[condition.holds(statistics[condition.statistic][rows])]
        yield from _grow_tree(
            statistics, residuals, child_rows, (*path, condition), max_depth - 1
        )


def _best_split(
    statistics: Statistics, residuals: np.ndarray, rows: np.ndarray
) -> tuple[Condition, Condition] | None:
    """Return both conditions of the split that most reduces squared error, or None if none does."""
    if len(rows) < 2 * _MIN_LEAF_ROWS:
        return None
    centred = residuals[rows] - residuals[rows].mean()
    left_sizes = np.arange(_MIN_LEAF_ROWS, len(rows) - _MIN_LEAF_ROWS + 1)
    best_gain, best_split = 1e-9, None
    for name, column in statistics.items():
        order = np.argsort(column[rows], kind="stable")
        values = column[rows][order]
        left_sums = np.cumsum(centred[order])[left_sizes - 1]
        is_valid_split = values[left_sizes] > values[left_sizes - 1]
        gains = (
            left_sums**2
            * (1 / left_sizes + 1 / (len(rows) - left_sizes))
            * is_valid_split
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            split_index = left_sizes[gains.argmax()]
            threshold = float(values[split_index - 1] + values[split_index]) / 2
            best_split = Condition(name, False, threshold), Condition(
                name, True, threshold
            )
    return best_split
