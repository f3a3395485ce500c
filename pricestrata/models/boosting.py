"""Gradient-boosted regression trees (Friedman, 2001), grown leaf-wise from histograms.

MLlib's booster has no leaf limit, leaf regularisation or early-stopping patience. Here each tree
is fitted to the residuals of all previous trees, using one of two equivalent execution strategies:

* Rows are partitioned across tasks and aggregated per cell; all folds and trials share each pass.
* If every split is small, each fold and trial is instead trained to completion in its own task.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pricestrata.defaults import N_FOLDS
from pricestrata.models.binned import (
    BINS,
    HistogramResult,
    BinnedRows,
    InMemorySplit,
    HistogramRequest,
    Split,
    SplitSummary,
)
from pricestrata.models.growth import BoostParams, TreeGrower
from pricestrata.models.trees import Ensemble, Tree
from pricestrata.operators.folds import ExpandingFolds
from pricestrata.schemas import FEATURES

# Number of trees in a model fitted without validation rows.
FIXED_ROUNDS = 20

# Pending trees are reapplied for every new tree. Above this many, cached predictions are updated.
MAX_PENDING_TREES = 6

# A split with at most this many feature values (a few megabytes of bins) is trained in one task.
MAX_HELD_VALUES = 2_500_000


@dataclass(frozen=True)
class StoppingCriteria:
    """Stop after ``round_limit`` trees, or ``patience`` trees without a lower validation error."""

    round_limit: int = 1000
    patience: int | None = 50

    def __post_init__(self) -> None:
        if self.round_limit < 1 or (self.patience is not None and self.patience < 1):
            raise ValueError(f"out of range: {self}")

    def best_round(self, valid_rmses: Sequence[float | None]) -> int:
        """Return the first round with the lowest error, or the last one without early stopping."""
        if self.patience is None or None in valid_rmses:
            return len(valid_rmses)
        return valid_rmses.index(min(valid_rmses)) + 1

    def is_spent(self, valid_rmses: Sequence[float | None]) -> bool:
        """Return whether to stop, given the validation error after each tree so far."""
        if not valid_rmses:
            return False
        rounds_since_best = len(valid_rmses) - self.best_round(valid_rmses)
        return (
            len(valid_rmses) >= self.round_limit or rounds_since_best == self.patience
        )


class RmseScores(NamedTuple):
    """A model's training RMSE, and its validation RMSE if it has validation rows."""

    train_rmse: float
    valid_rmse: float | None


@dataclass(frozen=True)
class BoostedFit:
    """A model truncated to its best round, with its learning curve.

    ``curve[n]`` holds the scores after n trees; ``curve[0]`` is the mean-label baseline.
    """

    model: Ensemble
    curve: list[RmseScores]
    best_round: int
    n_train: int
    n_valid: int

    @property
    def errors(self) -> RmseScores:
        """The RMSE scores at the best round."""
        return self.curve[self.best_round]


class _BoosterState:
    """The training state of one model."""

    def __init__(
        self,
        params: BoostParams,
        budget: StoppingCriteria,
        summary: SplitSummary,
        seed: int,
    ):
        self._params = params
        self._budget = budget
        self._summary = summary
        self._seed = seed
        self._trees: list[Tree] = []
        self._curve: list[RmseScores] = []
        self.pending: list[Tree] = []
        self.is_done = False
        self._add(Tree.constant(summary.mean_label, summary.n_train))

    def request(self, split: int, pred_index: int) -> HistogramRequest:
        """Build the request that tasks need to aggregate this model's residuals."""
        reuses_bag = (
            not self.sapling.bag or len(self._trees) % self._params.bagging_freq > 0
        )
        return HistogramRequest(
            split, pred_index, tuple(self.pending), self.sapling, reuses_bag
        )

    def absorb(self, result: HistogramResult) -> None:
        """Record the finished trees' scores and, unless stopping, grow the current tree a step."""
        n_train = self._summary.n_train
        n_valid = self._summary.n_valid
        if len(self._curve) < len(self._trees):
            valid_rmse = math.sqrt(result.valid_error / n_valid) if n_valid else None
            self._curve.append(
                RmseScores(math.sqrt(result.train_error / n_train), valid_rmse)
            )
            self.is_done = self._budget.is_spent(self._valid_rmses())
        if not self.is_done:
            self.sapling = self.sapling.grown(result.histogram)
            if not self.sapling.frontier:
                self._add(self.sapling.tree())

    def absorb_half(self, result: HistogramResult) -> None:
        """Like :meth:`absorb`, for a result covering only the smaller leaf of each sibling pair."""
        histogram = self.sapling.completed(result.histogram, self._histograms)
        self.absorb(result._replace(histogram=histogram))

    def finish_alone(
        self, rows: InMemorySplit, keep_trees: bool
    ) -> tuple[list[tuple], list[tuple]]:
        """Train to completion inside a task and return the trees and learning curve as tuples."""
        while not self.is_done:
            pending_trees, self.pending = self.pending, []
            self.absorb(rows.answer(pending_trees, self.sapling))
        return [astuple(tree) for tree in self._trees if keep_trees], list(
            map(tuple, self._curve)
        )

    def adopt(self, trees: list[tuple], curve: list[tuple]) -> None:
        """Load the trees and learning curve returned by :meth:`finish_alone`."""
        self._trees = [Tree(*arrays) for arrays in trees]
        self._curve = [RmseScores(*scores) for scores in curve]

    def result(self, features: Sequence[str], keep_trees: bool) -> BoostedFit:
        """Return the fitted model, with thresholds converted from bins to feature values."""
        best_round = self._budget.best_round(self._valid_rmses())
        trees = [
            self._unbinned(tree) for tree in self._trees[: best_round + 1] if keep_trees
        ]
        row_counts = self._summary.n_train, self._summary.n_valid
        return BoostedFit(
            Ensemble(trees, features), self._curve, best_round, *row_counts
        )

    def _add(self, tree: Tree) -> None:
        edges = self._summary.edges
        tree_index = len(self._trees)
        bin_count = max(map(len, edges)) + 1
        self.sapling = TreeGrower.plant(
            self._params, len(edges), bin_count, tree_index, self._seed
        )
        self._histograms = {}
        self._trees.append(tree)
        self.pending.append(tree)

    def _valid_rmses(self) -> list[float | None]:
        return [scores.valid_rmse for scores in self._curve[1:]]

    def _unbinned(self, tree: Tree) -> Tree:
        threshold = tree.threshold.copy()
        for node in (~tree.is_leaf).nonzero()[0]:
            threshold[node] = self._summary.edges[tree.feature[node]][
                int(threshold[node])
            ]
        return replace(tree, threshold=threshold)


def fit_boosted_models(
    rows: BinnedRows,
    settings: Sequence[BoostParams],
    budget: StoppingCriteria = StoppingCriteria(),
    seed: int = 0,
    keep_trees: bool = True,
    splits: Sequence[int] | None = None,
) -> list[list[BoostedFit]]:
    """Fit each of ``settings`` to each split of ``rows``, returning ``fits[setting][split]``.

    If ``keep_trees`` is false, the fits have scores but no trees, which is all that a
    hyperparameter search needs. ``splits`` selects splits by index and defaults to all except the
    refit split.
    """
    summaries = {split: rows.summaries[split] for split in splits or rows.splits}
    models = [
        (split, _BoosterState(params, budget, summary, seed))
        for params in settings
        for split, summary in summaries.items()
    ]
    max_split_rows = max(
        summary.n_train + summary.n_valid for summary in summaries.values()
    )
    if max_split_rows * len(rows.features) <= MAX_HELD_VALUES:
        jobs = [
            (split, partial(booster.finish_alone, keep_trees=keep_trees))
            for split, booster in models
        ]
        for (_, booster), result in zip(models, rows.in_tasks(jobs), strict=True):
            booster.adopt(*result)
    else:
        _train_in_shared_passes(rows, models)
    fits = iter([booster.result(rows.features, keep_trees) for _, booster in models])
    return [[next(fits) for _ in summaries] for _ in settings]


def _train_in_shared_passes(
    rows: BinnedRows, models: Sequence[tuple[int, _BoosterState]]
) -> None:
    pred_indices = [0] * len(models)

    def build_requests() -> dict[int, HistogramRequest]:
        return {
            model: booster.request(split, pred_indices[model])
            for model, (split, booster) in enumerate(models)
            if not booster.is_done
        }

    rows.rewind()
    while active_requests := build_requests():
        if any(
            len(request.pending) > MAX_PENDING_TREES
            for request in active_requests.values()
        ):
            rows.advance(list(active_requests.values()))
            models_per_split = Counter()
            for model in active_requests:
                split, booster = models[model]
                pred_indices[model], booster.pending = models_per_split[split], []
                models_per_split[split] += 1
        growing = {model: models[model][1] for model in active_requests}
        with rows.summed(build_requests()) as cells:
            while growing:
                growers = {
                    model: booster.sapling.halved()
                    for model, booster in growing.items()
                }
                for model, result in cells.tally(growers).items():
                    growing[model].absorb_half(result)
                growing = {
                    model: booster
                    for model, booster in growing.items()
                    if booster.sapling.cuts
                }


def fit_splits(
    rows: DataFrame,
    splits: Sequence[Split],
    params: BoostParams = BoostParams(),
    budget: StoppingCriteria = StoppingCriteria(),
    seed: int = 0,
    features: Sequence[str] = FEATURES,
    bins: int = BINS,
) -> list[BoostedFit]:
    """Fit one model per split with ``params``, stopping early on the split's validation rows."""
    max_kept_rows = (
        math.inf if params.bagging_fraction < 1 else MAX_HELD_VALUES // len(features)
    )
    with BinnedRows(
        rows, splits, features, bins, max_kept_rows=max_kept_rows
    ) as binned:
        return fit_boosted_models(binned, [params], budget, seed)[0]


def fit_all_rows(
    rows: DataFrame | BinnedRows,
    params: BoostParams = BoostParams(),
    rounds: int = FIXED_ROUNDS,
    seed: int = 0,
    features: Sequence[str] = FEATURES,
    bins: int = BINS,
) -> BoostedFit:
    """Fit ``rounds`` trees to all ``rows``, ignoring ``features`` and ``bins`` if already binned."""
    budget = StoppingCriteria(rounds, None)
    if not isinstance(rows, BinnedRows):
        return fit_splits(
            rows, [Split(lit(True))], params, budget, seed, features, bins
        )[0]
    if rows.refit_split is None:
        raise ValueError("these rows were not binned for a refit")
    return fit_boosted_models(rows, [params], budget, seed, splits=[rows.refit_split])[
        0
    ][0]


def expanding_splits(size: int, folds: int = N_FOLDS) -> list[Split]:
    """Return expanding-window cross-validation splits over ``size`` numbered rows."""
    block = ExpandingFolds(size, folds).block()
    return [Split(train=block < fold, valid=block == fold) for fold in range(folds)]
