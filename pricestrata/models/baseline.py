"""Elastic-net baseline experiments. Each fits all its models in one pass over the training rows."""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import accumulate
from statistics import fmean

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    col,
    count,
    when,
)

from pricestrata.defaults import HIT_THRESHOLD, N_FOLDS
from pricestrata.functions.returns import hit_flag
from pricestrata.models.elastic_net import (
    LinearFit,
    ElasticNetPenalty,
    fit_constant,
    fit_elastic_net,
)
from pricestrata.models.linear import COEFFICIENT_COLUMNS
from pricestrata.operators.folds import ExpandingFolds, date_folds
from pricestrata.operators.moments import (
    Moments,
    collect_moments,
    moment_table,
    merge_moments,
    total_moments,
)
from pricestrata.operators.training import NumberedRows
from pricestrata.schemas import FEATURES, KEY_COLUMNS, LABEL_COLUMN, weight_column
from pricestrata.sources.scratch import create_local_df

# Grid search candidates. Ties are broken in favour of the earlier candidate.
PENALTY_GRID = tuple(
    ElasticNetPenalty(alpha, l1_ratio)
    for l1_ratio in (0.1, 0.5, 0.9)
    for alpha in (1.0, 0.1, 0.01)
)

# The regularisation path: four steps per decade, from 1 down to 0.0001.
PENALTY_PATH = tuple(ElasticNetPenalty(10 ** (-step / 4), 0.5) for step in range(17))

COEFFICIENT_SCHEMA = ", ".join(f"{name} double" for name in COEFFICIENT_COLUMNS)


@dataclass(frozen=True)
class Candidate:
    """One penalty, fitted to the training rows of each fold and scored on its test rows.

    ``fits`` and ``test_mses`` are keyed by fold index and omit folds without training rows.
    """

    penalty: ElasticNetPenalty
    fits: dict[int, LinearFit]
    test_mses: dict[int, float]

    @property
    def cv_mse(self) -> float:
        """The unweighted mean of the test MSE across folds."""
        return fmean(self.test_mses.values())


@dataclass(frozen=True)
class GridSearchResult:
    """The result of cross-validating a grid of penalties."""

    candidates: list[Candidate]
    test_blocks: list[Moments]
    all_rows: Moments

    @property
    def winner(self) -> Candidate:
        """The first candidate with the lowest cross-validated error."""
        return min(self.candidates, key=lambda candidate: candidate.cv_mse)

    def refit(self) -> LinearFit:
        """Refit on all rows using the best penalty."""
        return fit_elastic_net(self.all_rows, self.winner.penalty)

    def scores(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate and fold; folds without training rows have null errors."""
        rows = []
        for index, candidate in enumerate(self.candidates):
            for fold, block in enumerate(self.test_blocks):
                fit = candidate.fits.get(fold)
                n_train, objective = (
                    (fit.moments.size, fit.objective) if fit else (0, None)
                )
                rows.append(
                    (
                        index,
                        fold,
                        *astuple(candidate.penalty),
                        n_train,
                        block.size,
                        objective,
                    )
                    + (candidate.test_mses.get(fold), candidate.cv_mse)
                )
        schema = (
            "candidate int, fold int, alpha double, l1_ratio double, n_train long, n_test long, "
            "train_objective double, test_mse double, cv_mse double"
        )
        return create_local_df(spark, rows, schema)


def grid_search(
    training: NumberedRows,
    grid: Sequence[ElasticNetPenalty] = PENALTY_GRID,
    n_folds: int = N_FOLDS,
) -> GridSearchResult:
    """Cross-validate ``grid`` on expanding-window folds, each trained on the preceding blocks."""
    rows = training.rows.withColumn(
        "block", ExpandingFolds(training.size, n_folds).block()
    )
    blocks = list(
        collect_moments(rows, ["block"], (*training.features, LABEL_COLUMN)).values()
    )
    *train_moments, overall_moments = accumulate(blocks, Moments.merge)
    return _cross_validate(grid, train_moments, blocks[1:], overall_moments)


def purged_grid_search(
    rows: DataFrame,
    grid: Sequence[ElasticNetPenalty] = PENALTY_GRID,
    n_folds: int = N_FOLDS,
) -> GridSearchResult:
    """Cross-validate ``grid`` on purged folds, each trained on labels known before its test period.

    Leading folds with no known labels are not fitted. ``rows`` is scanned twice.
    """
    periods = date_folds(rows, n_folds)
    test_fold = array_position(array(*[period.tests() for period in periods]), True)
    first_train_fold = array_position(
        array(*[period.trains() for period in periods]), True
    )
    fold_columns = {"tested_in": test_fold, "trains_from": first_train_fold}
    group_moments = collect_moments(rows.withColumns(fold_columns), list(fold_columns))

    train_moments, test_moments = [], []
    for fold in range(1, n_folds + 1):
        train_moments.append(
            merge_moments(
                m
                for (_, first_fold), m in group_moments.items()
                if 0 < first_fold <= fold
            )
        )
        test_moments.append(
            merge_moments(
                m for (group_fold, _), m in group_moments.items() if group_fold == fold
            )
        )
    if not any(train_moments):
        raise ValueError(
            "the history is too short for any label to be known before a test period"
        )
    return _cross_validate(
        grid, train_moments, test_moments, merge_moments(group_moments.values())
    )


def _cross_validate(
    grid: Sequence[ElasticNetPenalty],
    train_moments: list[Moments | None],
    test_moments: list[Moments],
    overall_moments: Moments,
) -> GridSearchResult:
    candidates = []
    for penalty in grid:
        fits = {
            fold: fit_elastic_net(train, penalty)
            for fold, train in enumerate(train_moments)
            if train
        }
        test_mses = {fold: fit.mse(test_moments[fold]) for fold, fit in fits.items()}
        candidates.append(Candidate(penalty, fits, test_mses))
    return GridSearchResult(candidates, test_moments, overall_moments)


def regularisation_path(
    rows: DataFrame, path: Sequence[ElasticNetPenalty] = PENALTY_PATH
) -> DataFrame:
    """Fit a model at each penalty in ``path``, showing when each feature enters the active set."""
    moments = total_moments(rows)
    fits = [fit_elastic_net(moments, penalty) for penalty in path] if moments else []
    steps = [
        (step, fit.penalty.alpha, *fit.coefficients)
        + (int((fit.weights != 0).sum()), fit.objective, fit.train_mse)
        for step, fit in enumerate(fits)
    ]
    schema = (
        f"step int, alpha double, {COEFFICIENT_SCHEMA}, "
        "active_count int, objective double, train_mse double"
    )
    return create_local_df(rows.sparkSession, steps, schema)


def fit_per_sector(
    rows: DataFrame,
    securities: DataFrame,
    penalty: ElasticNetPenalty = ElasticNetPenalty(),
) -> DataFrame:
    """Fit one model per sector. Tasks solve from aggregated moments rather than raw rows."""
    metric_columns = ("objective", "train_mse", "label_variance")
    output_columns = (
        "sector",
        "n_rows",
        *COEFFICIENT_COLUMNS,
        *metric_columns,
        "converged",
    )

    def fit_sector(sector: str, n_rows: int, means: list, covariances: list) -> dict:
        fit = fit_elastic_net(Moments.unpack(n_rows, means, covariances), penalty)
        results = fit.objective, fit.train_mse, covariances[-1][-1], fit.converged
        return dict(zip(output_columns, (sector, n_rows, *fit.coefficients, *results)))

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [fit_sector(**group) for group in batch.to_pylist()]
            )

    schema = (
        f"sector string, n_rows long, {COEFFICIENT_SCHEMA}, "
        "objective double, train_mse double, label_variance double, converged boolean"
    )
    with_sector = rows.join(securities.select("ticker", "sector").dropna(), "ticker")
    return moment_table(with_sector, ["sector"]).mapInArrow(fit_partition, schema)


class WalkForwardBacktest:
    """A backtest that refits each year on the labels known before that year began."""

    def __init__(
        self, rows: DataFrame, penalty: ElasticNetPenalty = ElasticNetPenalty()
    ):
        self._rows = rows.withColumns(
            {"year": F.year("date"), "known_in": F.year("label_end")}
        )
        group_moments = collect_moments(self._rows, ["year", "known_in"])
        self._tests: dict[int, Moments] = {}
        self._fits: dict[int, LinearFit] = {}
        for year in sorted({row_year for row_year, _ in group_moments}):
            self._tests[year] = merge_moments(
                m for (row_year, _), m in group_moments.items() if row_year == year
            )
            train_moments = merge_moments(
                m for (_, label_year), m in group_moments.items() if label_year < year
            )
            if train_moments:
                self._fits[year] = fit_elastic_net(train_moments, penalty)

    def predictions(self) -> DataFrame:
        """Return each row's label and out-of-sample prediction (null in years without a model)."""
        models = create_local_df(
            self._rows.sparkSession,
            [(year, *fit.coefficients) for year, fit in self._fits.items()],
            f"year int, {COEFFICIENT_SCHEMA}",
        )
        terms = (col(name) * col(weight_column(name)) for name in FEATURES)
        prediction = sum(terms, col("intercept")).alias("prediction")
        # There is at most one model per year, so the table is small enough to broadcast.
        with_model = self._rows.join(broadcast(models), "year", "left")
        return with_model.select(*KEY_COLUMNS, "year", LABEL_COLUMN, prediction)

    def report(
        self, predictions: DataFrame, threshold: float = HIT_THRESHOLD
    ) -> DataFrame:
        """Return yearly errors and signal metrics for ``predictions`` at or above ``threshold``."""
        errors = create_local_df(
            predictions.sparkSession,
            map(self._errors, self._tests),
            "year int, n_train long, n_test long, "
            "train_objective double, test_mse double, baseline_mse double",
        )
        signal_return = when(col("prediction") >= threshold, col(LABEL_COLUMN))
        signal_metrics = (
            predictions.filter(col("prediction").isNotNull())
            .groupBy("year")
            .agg(
                count(signal_return).alias("signal_count"),
                avg(signal_return).alias("signal_excess"),
                avg(hit_flag(signal_return, threshold, missing_as_null=True)).alias(
                    "signal_hit_rate"
                ),
            )
        )
        return errors.join(signal_metrics, "year", "left")

    def _errors(self, year: int) -> tuple:
        test_moments = self._tests[year]
        fit = self._fits.get(year)
        if fit is None:
            return year, 0, test_moments.size, None, None, None
        baseline_mse = fit_constant(fit.moments).mse(test_moments)
        return (
            year,
            fit.moments.size,
            test_moments.size,
            fit.objective,
            fit.mse(test_moments),
            baseline_mse,
        )
