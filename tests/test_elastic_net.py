"""Test the elastic net solver against brute force, and linear queries against row-level NumPy."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import date_add

from pricestrata.models.baseline import PENALTY_GRID, purged_grid_search
from pricestrata.models.comparison import MODELS, compare_models
from pricestrata.models.elastic_net import ElasticNetPenalty, fit_elastic_net
from pricestrata.operators.folds import date_folds
from pricestrata.operators.moments import Moments, total_moments
from pricestrata.plans import registry, tables
from pricestrata.queries import linear, model_steps
from pricestrata.schemas import FEATURES, LABEL_COLUMN, weight_column
from tests.building import make_training_df


def compute_moments(columns: np.ndarray) -> Moments:
    return Moments(columns.shape[1], columns.mean(axis=1), np.cov(columns, ddof=0))


def to_column_matrix(pdf: pd.DataFrame) -> np.ndarray:
    return pdf[[*FEATURES, LABEL_COLUMN]].to_numpy(float).T


def mse(columns, intercept, weights) -> float:
    return np.mean((intercept + weights @ columns[:-1] - columns[-1]) ** 2)


def objective(columns, intercept, weights, penalty=ElasticNetPenalty()) -> float:
    penalty_term = (
        penalty.l1 * np.abs(weights).sum() + penalty.l2 * weights @ weights / 2
    )
    return mse(columns, intercept, weights) / 2 + penalty_term


def brute_force(columns, penalty=ElasticNetPenalty()) -> tuple[float, np.ndarray]:
    """Return the intercept and weights of the best stationary point over all sign patterns."""
    num_features = len(columns) - 1
    covariance = np.cov(columns, ddof=0)
    hessian = covariance[:-1, :-1] + penalty.l2 * np.eye(num_features)
    cov_xy = covariance[:-1, -1]
    signs = np.array(list(product([-1, 0, 1], repeat=num_features)))
    active = signs != 0
    systems = np.where(
        active[:, :, None] & active[:, None, :], hessian, np.eye(num_features)
    )
    points = np.linalg.solve(
        systems, (active * (cov_xy - penalty.l1 * signs))[..., None]
    )[..., 0]
    losses = (
        (points @ hessian / 2 - cov_xy) * points + penalty.l1 * np.abs(points)
    ).sum(axis=1)
    weights = points[losses.argmin()]
    return columns[-1].mean() - weights @ columns[:-1].mean(axis=1), weights


def coefficients(row) -> tuple[float, np.ndarray]:
    return row.intercept, np.array([row[weight_column(name)] for name in FEATURES])


def assert_optimal(row, columns, penalty=ElasticNetPenalty()):
    optimum = objective(columns, *brute_force(columns, penalty), penalty)
    assert row.objective == pytest.approx(optimum, rel=1e-8)
    assert row.objective == pytest.approx(
        objective(columns, *coefficients(row), penalty), rel=1e-8
    )


def test_single_feature_fit_matches_closed_form():
    fit = fit_elastic_net(
        compute_moments(np.array([[-1.0, -1, 1, 1], [1, 1, 5, 5]])),
        ElasticNetPenalty(1, 0.5),
    )
    assert fit.coefficients == pytest.approx([3, 1])


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@example(seed=406, size=5, alpha=1e-4, l1_ratio=0.9)
@given(
    seed=st.integers(0, 2**32),
    size=st.sampled_from([1, 2, 5, 200]),
    alpha=st.sampled_from([1e-4, 0.01, 1.0]),
    l1_ratio=st.sampled_from([0.0, 0.1, 0.9]),
)
def test_solver_reaches_optimum_on_collinear_and_unscaled_features(
    seed, size, alpha, l1_ratio
):
    rng = np.random.default_rng(seed)
    prices = rng.lognormal(4, 1, size) * rng.normal(1, 0.001, (4, size))
    features = np.vstack(
        [prices, prices[0], rng.lognormal(14, 1, size), rng.normal(size=size)]
    )
    columns = np.vstack(
        [features, prices[0] - prices[1] + features[6] + rng.normal(size=size)]
    )
    penalty = ElasticNetPenalty(alpha, l1_ratio)
    fit = fit_elastic_net(compute_moments(columns), penalty)
    optimum = objective(columns, *brute_force(columns, penalty), penalty)
    actual = objective(columns, fit.intercept, fit.weights, penalty)
    assert fit.converged
    assert actual == pytest.approx(optimum, rel=1e-9, abs=1e-12)
    # The reported objective comes from the covariances, so their rounding limits its precision.
    abs_weights = np.abs(np.append(fit.weights, 1))
    rounding_error = (
        np.finfo(float).eps * abs_weights @ np.abs(fit.moments.covariance) @ abs_weights
    )
    assert fit.objective == pytest.approx(actual, abs=4 * rounding_error)


def test_lasso_handles_duplicate_and_constant_features():
    feature = np.arange(10.0)
    fit = fit_elastic_net(
        compute_moments(np.array([feature, feature, np.ones(10), 2 * feature])),
        ElasticNetPenalty(0.1, 1),
    )
    assert fit.converged
    assert (fit.weights[:2].sum(), fit.weights[2]) == (
        pytest.approx(2 - 0.1 / feature.var()),
        0,
    )


def test_fit_matches_mllib_on_well_conditioned_features(spark):
    values = np.random.default_rng(0).normal(size=(8, 400))
    labels = np.arange(8) @ values / 10
    training_df = make_training_df(spark, values[:7], labels)
    penalty = ElasticNetPenalty(0.3, 0.5)
    # MLlib divides the L2 term of its penalty by the label's standard deviation.
    reg_param = penalty.l1 + penalty.l2 * labels.std()
    estimator = LinearRegression(
        labelCol=LABEL_COLUMN,
        regParam=reg_param,
        elasticNetParam=penalty.l1 / reg_param,
        standardization=False,
        tol=1e-12,
    )
    model = estimator.fit(
        VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
            training_df
        )
    )
    fit = fit_elastic_net(total_moments(training_df), penalty)
    assert fit.coefficients == pytest.approx(
        [model.intercept, *model.coefficients], abs=1e-6
    )


def test_non_convergence_is_logged_and_saved(warehouse, caplog):
    features = np.random.default_rng(0).normal(size=(7, 50))
    fit = fit_elastic_net(
        compute_moments(np.vstack([features, features.sum(axis=0)])), max_steps=1
    )
    with warehouse.commit() as commit:
        registry.save_linear(commit, fit)
    assert "has not converged" in caplog.text
    assert warehouse.read(tables.LINEAR_MODELS).first().converged is False


def test_registry_schema_evolves_for_new_feature_weight(warehouse):
    values = np.random.default_rng(0).normal(size=(8, 50))
    fit = fit_elastic_net(compute_moments(values))
    with warehouse.commit() as commit:
        registry.save_linear(commit, fit)
        commit.replace(
            tables.LINEAR_MODELS, commit.read(tables.LINEAR_MODELS).drop("w_volume")
        )
        registry.save_linear(commit, fit)
    old_model, new_model = (
        registry.load_linear(warehouse.snapshot(), model_id) for model_id in (1, 2)
    )
    assert old_model.weights["volume"] is None
    assert new_model.weights == fit.model().weights


def test_reloaded_model_predictions_match_fitted_model(spark, folder):
    scored_pdf = model_steps.model_roundtrip(spark, folder).toPandas()
    assert scored_pdf.fitted.notna().any()
    assert scored_pdf.fitted.equals(scored_pdf.loaded)


@pytest.fixture(scope="module")
def grid(training_rows):
    """Compute the reference cross-validation grid by fitting each fold directly on its rows."""
    fold_ids = training_rows.test_fold.fillna(-1)
    scores = []
    for (candidate, penalty), fold in product(enumerate(PENALTY_GRID), range(5)):
        train = to_column_matrix(training_rows[fold_ids < fold])
        test = to_column_matrix(training_rows[fold_ids == fold])
        solution = brute_force(train, penalty)
        sizes = train.shape[1], test.shape[1]
        errors = objective(train, *solution, penalty), mse(test, *solution)
        scores.append(
            (candidate, fold, penalty.alpha, penalty.l1_ratio, *sizes, *errors)
        )
    cv_mses = np.array(scores)[:, -1].reshape(-1, 5).mean(axis=1)
    return np.column_stack([scores, cv_mses.repeat(5)])


def test_no_model_is_fitted_when_all_labels_overlap_test_period(spark):
    training_df = make_training_df(spark, np.ones((7, 12)), np.ones(12))
    training_df = training_df.withColumn("label_end", date_add("date", 365))
    results = compare_models(training_df, date_folds(training_df)[-1]).collect()
    assert results == [(name, 0, 2, None, None, None, False) for name in MODELS]
    with pytest.raises(ValueError, match="too short"):
        purged_grid_search(training_df)
