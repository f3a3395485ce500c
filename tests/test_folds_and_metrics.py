import numpy as np
import pytest
from pyspark.sql.functions import col

from pricestrata.models.linear import mean_fold_scores
from pricestrata.operators import folds
from pricestrata.operators.metrics import regression_metrics
from pricestrata.operators.moments import (
    collect_moments,
    correlation_table,
    merge_moments,
)
from pricestrata.operators.training import number_rows, join_features_labels
from pricestrata.schemas import LABEL_COLUMN, MissingColumnsError
from pricestrata.sources.scratch import create_local_df
from tests.building import make_bar, collect_column, make_date, frame, make_training_df


def test_test_folds_are_equal_sized_with_remainder_in_initial_training_block(spark):
    bars = [make_bar(ticker, day) for ticker in "baAB" for day in range(5, 0, -1)]
    numbered = number_rows(frame(spark, bars).repartition(3))
    assigned = folds.assign_folds(numbered).orderBy("ordinal").toArrow().to_pydict()
    assert assigned["ordinal"] == list(range(20))
    assert assigned["ticker"] == sorted("baAB" * 5)
    assert assigned["date"] == [make_date(day) for day in range(1, 6)] * 4
    assert assigned["test_fold"] == [None] * 5 + sorted([0, 1, 2, 3, 4] * 3)
    assert assigned["train_folds"] == [5] * 5 + sorted(
        [0, 1, 2, 3, 4] * 3, reverse=True
    )
    assert collect_column(folds.get_last_fold(numbered.rows), "ordinal") == [17, 18, 19]


@pytest.mark.parametrize("size", [0, 5])
def test_five_folds_require_at_least_six_rows(spark, size):
    numbered = number_rows(frame(spark, [make_bar(on=day) for day in range(size)]))
    with pytest.raises(ValueError, match=f"5 expanding folds of {size}"):
        folds.assign_folds(numbered)
    with pytest.raises(ValueError, match=f"5 expanding folds of {size}"):
        folds.get_last_fold(numbered.rows)


def test_last_fold_can_start_at_ticker_boundary_and_span_tickers(spark):
    bars = [make_bar("A", day) for day in range(10)] + [make_bar("B"), make_bar("C")]
    assert collect_column(
        folds.get_last_fold(frame(spark, bars)), "ticker", "ticker"
    ) == ["B", "C"]


def test_labels_overlapping_test_period_are_purged(spark):
    df = create_local_df(
        spark,
        [(make_date(day), make_date(day + 3)) for day in range(1, 13)],
        "date date, label_end date",
    )
    fold_plan = folds.purged_fold_plan(df).orderBy("fold").collect()
    assert fold_plan[0] == (0, make_date(3), make_date(4), 2, 0, 2)
    assert fold_plan[4] == (4, make_date(11), make_date(12), 2, 7, 3)


def test_join_rejects_features_missing_date_column(spark):
    training_df = make_training_df(spark, np.ones((7, 3)), np.ones(3))
    with pytest.raises(
        MissingColumnsError, match="feature table lacks required columns: date"
    ):
        join_features_labels(training_df.drop("date"), training_df)


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 1), (2, 2), (3, 3), (4, 6), (5, None)], (4, 1, 1, 0.2)),
        ([(2, 2), (2, 2)], (2, 0, 0, 1)),
        ([(2, 4), (2, 0)], (2, 4, 2, 0)),
    ],
)
def test_regression_metrics(spark, pairs, expected):
    scored_df = create_local_df(
        spark, pairs, f"{LABEL_COLUMN} double, prediction double"
    )
    assert tuple(regression_metrics(scored_df).first()) == pytest.approx(expected)


def test_fold_errors_are_averaged_not_pooled(spark):
    metrics_df = create_local_df(
        spark, [(1, 1.0), (1, 3.0)], "model_id long, rmse double"
    )
    assert mean_fold_scores(metrics_df).collect() == [(1, 2.0, 3.0)]


def test_merged_group_moments_match_global_moments_with_large_offset(spark):
    values = np.random.default_rng(0).normal(1e7, 1, (8, 500))
    training_df = make_training_df(spark, values[:7], values[7]).withColumn(
        "part", col("ordinal") % 3
    )
    moments = merge_moments(collect_moments(training_df, ["part"]).values())
    assert moments.size == 500
    np.testing.assert_allclose(moments.mean, values.mean(axis=1), rtol=1e-14)
    np.testing.assert_allclose(moments.covariance, np.cov(values, ddof=0), atol=1e-7)


def test_correlation_is_null_for_constant_column_or_empty_input(spark):
    df = spark.range(0, 1_000, numPartitions=21).selectExpr(
        "0.11D AS flat", "id AS rising"
    )
    pairs = correlation_table(df, df.columns).collect()
    assert [pair.correlation for pair in pairs] == [None, None, None, 1.0]
    assert {
        pair[2:] for pair in correlation_table(df.limit(0), df.columns).collect()
    } == {(0, None, None, None)}
