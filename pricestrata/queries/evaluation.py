"""Queries for the training set, its folds, and the performance of saved models and momentum."""

from pyspark.sql import DataFrame, SparkSession

from pricestrata.models import linear
from pricestrata.operators import folds, metrics
from pricestrata.operators.moments import correlation_table
from pricestrata.queries.market import MarketContext
from pricestrata.schemas import KEY_COLUMNS, LABEL_COLUMN
from pricestrata.sources.scratch import stage


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with all features and a label, numbered in ticker and date order."""
    return MarketContext(spark, data_dir).training.rows


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's test fold and the number of folds that train on it."""
    folds_df = folds.assign_folds(MarketContext(spark, data_dir).training)
    return folds_df.select(*KEY_COLUMNS, "ordinal", "test_fold", "train_folds")


def purged_date_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five time-based folds, purging training rows whose labels overlap the test period."""
    complete_df = MarketContext(spark, data_dir).complete_rows
    return folds.purged_fold_plan(stage(complete_df.select("date", "label_end")))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute covariances and correlations of the features and label to detect collinearity."""
    return correlation_table(MarketContext(spark, data_dir).complete_rows)


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, RMSE and R squared for each saved linear model on each test block."""
    market = MarketContext(spark, data_dir)
    return linear.fold_metrics(market.read("linear_models"), market.training)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved linear models by mean fold error."""
    scores_df = stage(linear.mean_fold_scores(fold_metrics(spark, data_dir)))
    return linear.build_leaderboard(
        MarketContext(spark, data_dir).read("linear_models"), scores_df
    )


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forward excess return and hit rate by year and daily momentum quintile."""
    complete_df = MarketContext(spark, data_dir).complete_rows
    return metrics.momentum_quintiles(
        stage(complete_df.select(*KEY_COLUMNS, "momentum_12m", LABEL_COLUMN))
    )


def information_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rank correlation between predictions and forward excess returns."""
    market = MarketContext(spark, data_dir)
    scored_df = market.model.score(market.complete_rows)
    return metrics.information_coefficient(
        stage(scored_df.select(*KEY_COLUMNS, "prediction", LABEL_COLUMN))
    )
