"""Linear models: loading, scoring and per-fold evaluation."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
    zip_with,
)

from pricestrata.defaults import N_FOLDS
from pricestrata.functions.numeric import clamp, finite_or_null
from pricestrata.operators.folds import assign_folds
from pricestrata.operators.metrics import error_metrics
from pricestrata.operators.moments import moment_table
from pricestrata.operators.ranking import OrderedGroups
from pricestrata.operators.training import NumberedRows
from pricestrata.schemas import FEATURES, require_columns, weight_column

COEFFICIENT_COLUMNS = ("intercept", *map(weight_column, FEATURES))

# The active model is the saved model that sorts last by these columns.
_RECENCY_ORDER = ("saved_at", "model_id")


@dataclass(frozen=True)
class LinearModel:
    """Coefficients on unscaled features. Invalid ones are None and make predictions null."""

    intercept: float | None
    weights: Mapping[str, float | None]
    model_id: int | None = None

    @classmethod
    def from_row(cls, row: Row) -> LinearModel:
        """Load a model from a saved ``row``, matching weights to features by name.

        Defaults to the gold table's features if the row does not list its own ``features``.
        """
        features = row.asDict().get("features") or FEATURES
        weights = {name: _finite_or_none(row[weight_column(name)]) for name in features}
        return cls(_finite_or_none(row["intercept"]), weights, row["model_id"])

    @property
    def features(self) -> tuple[str, ...]:
        """The feature columns that the model requires."""
        return tuple(self.weights)

    def prediction(self) -> Column:
        """Build the prediction column; null if any feature is null, even one with zero weight."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept).cast("double"))

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add the ``model_id`` and ``prediction`` columns."""
        require_columns(features_df, self.weights, "the table to score")
        model_id = lit(self.model_id).cast("long")
        return features_df.withColumns(
            {"model_id": model_id, "prediction": self.prediction()}
        )


def model_in_use(models: DataFrame) -> LinearModel:
    """Return the most recently saved model."""
    latest_row = models.orderBy(*map(desc, _RECENCY_ORDER)).first()
    if latest_row is None:
        raise LookupError("no linear model has been saved")
    return LinearModel.from_row(latest_row)


def fold_metrics(
    models: DataFrame, training: NumberedRows, folds: int = N_FOLDS
) -> DataFrame:
    """Compute error metrics for every saved model on each fold's test set.

    A model's error is a linear combination of the features and the label, so its mean and
    variance follow from the test set's moments. The data is scanned once for all models.
    """
    test_df = assign_folds(training, folds).filter(col("test_fold").isNotNull())
    fold_moments = moment_table(
        test_df.withColumnRenamed("test_fold", "fold"), ["fold"]
    )
    intercept, *weights = (finite_or_null(col(name)) for name in COEFFICIENT_COLUMNS)
    error_coefs = array(*weights, lit(-1.0))
    bias = intercept + _dot(error_coefs, col("means"))
    variance = _dot(
        error_coefs, transform("covariances", lambda row: _dot(error_coefs, row))
    )
    label_variance = element_at(element_at("covariances", -1), -1)
    return (
        models.withColumn("fold", explode(lit(list(range(folds)))))
        .join(fold_moments, "fold")
        .withColumn("error", clamp(variance, 0.0, None) + bias**2)
        .select(
            "model_id",
            "fold",
            col("n_rows").alias("n_test"),
            *error_metrics(col("error"), label_variance),
        )
    )


def mean_fold_scores(metrics: DataFrame) -> DataFrame:
    """Compute each model's worst fold RMSE and unweighted mean fold RMSE (not a pooled RMSE)."""
    # Sum in sorted order so that identical models get exactly equal floating-point scores.
    rmses = sort_array(collect_list("rmse"))
    total = aggregate(rmses, lit(0.0), lambda acc, rmse: acc + rmse)
    return metrics.groupBy("model_id").agg(
        try_divide(total, count("rmse")).alias("mean_rmse"),
        F.max("rmse").alias("worst_rmse"),
    )


def build_leaderboard(models: DataFrame, scores: DataFrame) -> DataFrame:
    """Rank models by their :func:`mean_fold_scores`, and flag the best and the active model."""
    sort_keys = [isnull("mean_rmse"), "mean_rmse", "model_id"]
    latest_model_id = models.agg(F.max(struct(*_RECENCY_ORDER))["model_id"]).scalar()
    rank = col("model_rank")
    return (
        OrderedGroups(scores, sort_keys)
        .position("model_rank")
        .frame.withColumn("model_rank", rank.cast("int"))
        .withColumns(
            {"is_best": rank == 1, "in_use": col("model_id") == latest_model_id}
        )
    )


def _finite_or_none(coefficient: float | None) -> float | None:
    return (
        coefficient if coefficient is not None and math.isfinite(coefficient) else None
    )


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)
