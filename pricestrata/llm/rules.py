"""Sparse rule ensembles (Friedman and Popescu, 2008) that compile to Spark expressions.

Shallow boosted trees generate the candidate rules: the path to each node is one conjunction. The
trees are then discarded, and a lasso logistic regression selects and weights a subset of the rules.
"""

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_BINS = 128
_SHRINKAGE = 0.3
_NEWTON_STEPS, _SWEEPS, _TOLERANCE = 50, 100, 1e-6


class Condition(NamedTuple):
    """A threshold predicate on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate the condition on a struct column or a mapping of NumPy arrays."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def evaluate_rule(rule: Rule, statistics):
    """Return whether all conditions hold, as a column or an array depending on ``statistics``."""
    return reduce(operator.and_, (condition.holds(statistics) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds are the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Return the probability of label 1 as built-in expressions over a struct of statistics."""
        terms = [lit(self.intercept)]
        terms += [
            when(evaluate_rule(r, statistics), w).otherwise(0.0)
            for r, w in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum(terms)))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


@dataclass(frozen=True)
class RuleFitConfig:
    """Hyperparameters for the rule-generating trees and the lasso penalty on the mean log loss."""

    trees: int = 40
    depth: int = 3
    min_leaf_rows: int = 2
    penalty: float = 5e-4
    seed: int = 0


def fit_rules(
    statistics: dict[str, np.ndarray],
    labels: np.ndarray,
    settings: RuleFitConfig = RuleFitConfig(),
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels, or their add-one smoothed rate if a class is missing."""
    num_positives = int(labels.sum())
    prior_logit = float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    if num_positives in (0, len(labels)):
        return RuleEnsemble(prior_logit, {})
    rules_by_coverage: dict[bytes, Rule] = {}
    for rule in sorted(
        _generate_candidate_rules(statistics, labels, prior_logit, settings), key=len
    ):
        rules_by_coverage.setdefault(
            np.packbits(evaluate_rule(rule, statistics)).tobytes(), rule
        )
    rules = list(rules_by_coverage.values())
    design = np.column_stack(
        [np.ones(len(labels), bool), *(evaluate_rule(r, statistics) for r in rules)]
    )
    intercept, *weights = fit_lasso_logistic(design, labels, settings.penalty).tolist()
    return RuleEnsemble(
        intercept, {r: w for r, w in zip(rules, weights, strict=True) if w}
    )


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights for boolean features, minimising mean log loss plus ``penalty`` times L1 norm.

    The first column is the intercept and is not penalised. Each Newton step solves its quadratic
    approximation by coordinate descent. Identical rows of the design matrix are aggregated.
    """
    _, first_indices, group_ids = np.unique(
        np.packbits(design, axis=1), axis=0, return_index=True, return_inverse=True
    )
    unique_rows = design[first_indices].astype(np.float64)
    row_share = np.bincount(group_ids) / len(labels)
    positive_share = np.bincount(group_ids, labels) / len(labels)
    penalties = np.r_[0.0, np.full(design.shape[1] - 1, penalty)]

    def objective(weights: np.ndarray) -> float:
        logits = unique_rows @ weights
        return (
            row_share @ np.logaddexp(0, logits)
            - positive_share @ logits
            + penalties @ np.abs(weights)
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(unique_rows @ weights)
        previous_loss = objective(weights)
        gradient = (row_share * probs - positive_share) @ unique_rows
        active = np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties))
        scaled = (
            unique_rows[:, active]
            * np.sqrt(row_share * probs * (1 - probs) + 1e-12)[:, None]
        )
        step = np.zeros_like(weights)
        step[active] = _coordinate_descent(
            scaled.T @ scaled, gradient[active], weights[active], penalties[active]
        )
        while objective(weights + step) > previous_loss + 1e-15:
            step /= 2
        weights += step
        if previous_loss - objective(weights) < _TOLERANCE**2:
            break
    return weights


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Return the step from ``initial_weights`` that minimises an L1-penalised quadratic."""
    weights = initial_weights.copy()
    current_gradient = gradient.copy()
    for _ in range(_SWEEPS):
        previous_weights = weights.copy()
        for j in np.flatnonzero(
            (weights != 0) | (np.abs(current_gradient) > penalties)
        ):
            rho = weights[j] * hessian[j, j] - current_gradient[j]
            soft_thresholded = max(rho - penalties[j], 0.0) + min(
                rho + penalties[j], 0.0
            )
            new_weight = soft_thresholded / hessian[j, j]
            current_gradient += (new_weight - weights[j]) * hessian[j]
            weights[j] = new_weight
        if np.abs(weights - previous_weights).max(initial=0) < _TOLERANCE:
            break
    return weights - initial_weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum columns pairwise to keep the expression tree shallow."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _generate_candidate_rules(
    statistics: dict[str, np.ndarray],
    labels: np.ndarray,
    prior_logit: float,
    settings: RuleFitConfig,
) -> Iterator[Rule]:
    """Fit boosted trees, each on half the rows and features, and yield the path to every node."""
    rng = np.random.default_rng(settings.seed)
    bins = {name: _bin_values(values) for name, values in statistics.items()}
    logits = np.full(len(labels), prior_logit)
    for _ in range(settings.trees):
        probs = _sigmoid(logits)
        residuals, hessians = labels - probs, probs * (1 - probs)
        sampled_features = rng.permutation(list(bins))[: (len(bins) + 1) // 2].tolist()
        stack = [((), np.flatnonzero(rng.random(len(labels)) < 0.5))]
        while stack:
            path, rows = stack.pop()
            splits = (
                _find_best_split(
                    name,
                    statistics[name][rows],
                    bins[name][rows],
                    residuals[rows],
                    settings,
                )
                for name in (sampled_features if len(path) < settings.depth else ())
            )
            if best_split := max(filter(None, splits), default=None):
                for condition in (best_split[1], best_split[1]._replace(above=False)):
                    yield (child_path := _extend_rule(path, condition))
                    stack.append((child_path, rows[condition.holds(statistics)[rows]]))
            elif path:
                newton_step = residuals[rows].sum() / (hessians[rows].sum() + 1)
                logits[evaluate_rule(path, statistics)] += _SHRINKAGE * newton_step


def _bin_values(values: np.ndarray) -> np.ndarray:
    """Bin values on quantile and equal-width edges, so that gaps in the data also get an edge."""
    fractions = np.linspace(0, 1, _BINS // 2)
    uniform_edges = values.min() + fractions * np.ptp(values)
    return np.searchsorted(
        np.union1d(np.quantile(values, fractions), uniform_edges), values
    )


def _find_best_split(
    feature: str,
    values: np.ndarray,
    bins: np.ndarray,
    residuals: np.ndarray,
    settings: RuleFitConfig,
) -> tuple[float, Condition] | None:
    """Find the split that most reduces squared error, midway between the adjacent values."""
    left_counts = np.cumsum(np.bincount(bins, minlength=1))
    left_sums = np.cumsum(np.bincount(bins, residuals, minlength=1))
    right_counts = len(bins) - left_counts
    right_sums = left_sums[-1] - left_sums
    splits = np.flatnonzero(
        np.minimum(left_counts, right_counts) >= max(settings.min_leaf_rows, 1)
    )
    if not len(splits):
        return None
    gains = (
        left_sums[splits] ** 2 / left_counts[splits]
        + right_sums[splits] ** 2 / right_counts[splits]
    )
    gain = gains.max() - left_sums[-1] ** 2 / len(bins)
    is_left = bins <= splits[gains.argmax()]
    threshold = float(values[is_left].max() + values[~is_left].min()) / 2
    return (gain, Condition(feature, True, threshold)) if gain > _TOLERANCE else None


def _extend_rule(path: Rule, condition: Condition) -> Rule:
    """Add ``condition`` to ``path``, dropping any existing condition that it makes redundant."""
    return tuple(
        sorted(
            [
                *(existing for existing in path if existing[:2] != condition[:2]),
                condition,
            ]
        )
    )
