"""Queries for training, scoring and explaining the linear baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pricestrata.models import baseline
from pricestrata.models.elastic_net import fit_elastic_net
from pricestrata.models.explain import linear_shap
from pricestrata.models.linear import COEFFICIENT_COLUMNS
from pricestrata.operators.folds import get_last_fold
from pricestrata.operators.gold import gold_features, gold_labels
from pricestrata.operators.moments import total_moments
from pricestrata.operators.technical import with_technical_features
from pricestrata.plans import registry, tables, training
from pricestrata.queries.market import MarketContext
from pricestrata.schemas import KEY_COLUMNS
from pricestrata.sources.scratch import create_local_df, spread, stage


def elastic_net_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload one elastic net. The result is empty if there are no training rows."""
    market = MarketContext(spark, data_dir)
    moments = total_moments(market.complete_rows)
    if moments is None:
        return create_local_df(spark, [], registry.linear_fit_schema()).drop(
            "converged"
        )
    with market.warehouse.commit() as commit:
        registry.save_linear(commit, fit_elastic_net(moments))
    model_df = registry.read_model_rows(
        market.warehouse.snapshot(), tables.LINEAR_MODELS
    )
    return model_df.drop("model_id", "saved_at", "features", "converged")


def elastic_net_cv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validation error of each baseline grid search candidate on each fold."""
    return baseline.grid_search(MarketContext(spark, data_dir).training).scores(spark)


def purged_cv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the baseline grid on purged time-based folds to prevent test-period leakage."""
    return baseline.purged_grid_search(
        MarketContext(spark, data_dir).dated_rows
    ).scores(spark)


def elastic_net_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regularisation path, showing when each feature enters and how the fit improves."""
    return baseline.regularisation_path(MarketContext(spark, data_dir).complete_rows)


def train_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the baseline with cross-validation and return the saved model and its metrics.

    The refit includes the last fold, so both last-fold metrics are in-sample and optimistic;
    ``cv_mse`` is out-of-sample.
    """
    market = MarketContext(spark, data_dir)
    run = training.train_baseline(market.warehouse, market.training)
    last_block = run.search.test_blocks[-1]
    return registry.read_model_rows(
        market.warehouse.snapshot(), tables.LINEAR_MODELS
    ).select(
        "alpha",
        "l1_ratio",
        lit(run.search.winner.cv_mse).alias("cv_mse"),
        "n_rows",
        *COEFFICIENT_COLUMNS,
        "objective",
        lit(run.refit.mse(last_block)).alias("last_fold_mse"),
        lit(run.refit.r2(last_block)).alias("last_fold_r2"),
    )


def sector_elastic_nets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one baseline model per sector and return the saved models."""
    market = MarketContext(spark, data_dir)
    models_df = baseline.fit_per_sector(market.complete_rows, market.read("securities"))
    return market.publish(tables.SECTOR_MODELS, models_df).drop("converged")


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline by year, training only on labels available before each year."""
    market = MarketContext(spark, data_dir)
    backtest = baseline.WalkForwardBacktest(market.dated_rows)
    return backtest.report(
        market.publish(tables.BACKTEST_PREDICTIONS, backtest.predictions())
    )


def score_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full feature history with the serving model and publish the predictions."""
    market = MarketContext(spark, data_dir)
    return market.publish(
        tables.PREDICTIONS, market.scored.select(*KEY_COLUMNS, "model_id", "prediction")
    )


def linear_shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature SHAP values for the serving model's predictions on the last fold."""
    market = MarketContext(spark, data_dir)
    return linear_shap(market.model, get_last_fold(market.features))


def explain_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the serving model's features by mean absolute SHAP value and write a CSV report."""
    market = MarketContext(spark, data_dir)
    importance_df = training.explain_model(
        market.model, market.features, market.report_path("importance")
    )
    return importance_df.select("feature", "mean_abs_shap", "importance_rank")


def retrain_and_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run weekend retraining and return the saved baseline's parameters and feature importance."""
    market = MarketContext(spark, data_dir)
    report_path = market.report_path("importance")
    model_id, importance_df = training.run_weekend_retraining(
        market.warehouse, "weekend", report_path, market.training, market.features
    )
    model_row = registry.read_model_rows(
        market.warehouse.snapshot(), tables.LINEAR_MODELS, model_id
    ).first()
    model_columns = [
        lit(model_row[name]).alias(name) for name in ("alpha", "l1_ratio", "intercept")
    ]
    return importance_df.select(
        "feature", *model_columns, *importance_df.drop("feature").columns
    )


def train_on_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the baseline on the gold and technical features and return one row per feature."""
    market = MarketContext(spark, data_dir)
    partitioned_df = spread(market.silver, ["ticker"], market.silver.count())
    features_df = stage(
        with_technical_features(gold_features(partitioned_df)).dropna(
            subset=KEY_COLUMNS
        )
    )
    run, importance_df = training.train_on_features(
        market.warehouse,
        features_df,
        gold_labels(partitioned_df),
        market.report_path("importance"),
    )
    model_row = (
        registry.read_model_rows(market.warehouse.snapshot(), tables.LINEAR_MODELS)
        .first()
        .asDict()
    )
    model_row["cv_mse"] = run.search.winner.cv_mse
    column_names = "alpha", "l1_ratio", "cv_mse", "n_rows", "objective", "intercept"
    model_columns = [lit(model_row[name]).alias(name) for name in column_names]
    report_df = importance_df.select(
        "feature", *model_columns, *importance_df.drop("feature").columns
    )
    return report_df.withColumn("n_rows", col("n_rows").cast("long"))
