"""Individual modelling steps, from gold tables to model explanations, exposed for inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    explode,
    greatest,
    lit,
    sequence,
    when,
    year,
)

from pricestrata.defaults import N_FOLDS
from pricestrata.models import baseline, boosting, explain, linear, search
from pricestrata.models.boosting import StoppingCriteria
from pricestrata.models.elastic_net import fit_elastic_net
from pricestrata.models.search import SearchPlan
from pricestrata.operators import folds, metrics
from pricestrata.operators.gold import gold_labels
from pricestrata.operators.moments import total_moments
from pricestrata.operators.training import (
    TRAINING_COLUMNS,
    number_rows,
    join_features_labels,
)
from pricestrata.plans import registry
from pricestrata.plans.training import train_boosted
from pricestrata.queries import boosted
from pricestrata.queries.market import MarketContext
from pricestrata.schemas import FEATURES, KEY_COLUMNS, LABEL_COLUMN
from pricestrata.sources.scratch import stage


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the feature columns, excluding ticker and date."""
    return MarketContext(spark, data_dir).features.select(*FEATURES)


def align_features_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join features to labels, keeping rows with missing values."""
    market = MarketContext(spark, data_dir)
    joined_df = join_features_labels(market.features, gold_labels(market.silver))
    return joined_df.select(*TRAINING_COLUMNS)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows that are missing a feature or the label."""
    return MarketContext(spark, data_dir).complete_rows.select(*TRAINING_COLUMNS)


def row_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each feature row a row number, ordered by ticker and date."""
    return number_rows(
        MarketContext(spark, data_dir).features.select(*KEY_COLUMNS)
    ).rows


def time_series_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per fold and training row used in that fold, with role 'train' or 'test'."""
    training_df, row_count = MarketContext(spark, data_dir).training
    block = folds.ExpandingFolds(row_count).block()
    fold_ids = sequence(greatest(block, lit(0)), lit(N_FOLDS - 1))
    role = when(col("fold") == block, "test").otherwise("train")
    return training_df.withColumn("fold", explode(fold_ids)).select(
        "fold", role.alias("role"), "ordinal"
    )


def last_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last fold's feature rows, which are used for model explanations."""
    return folds.get_last_fold(MarketContext(spark, data_dir).features)


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and the active model's prediction for each training row."""
    market = MarketContext(spark, data_dir)
    return market.model.score(market.complete_rows).select(
        *KEY_COLUMNS, LABEL_COLUMN, "prediction"
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active model's MSE, RMSE and R squared over all training rows."""
    return metrics.regression_metrics(predict(spark, data_dir))


def cv_mean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's mean and worst RMSE across folds."""
    market = MarketContext(spark, data_dir)
    fold_metrics_df = linear.fold_metrics(market.read("linear_models"), market.training)
    return linear.mean_fold_scores(fold_metrics_df)


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model with the lowest mean RMSE across folds."""
    scores_df = cv_mean_score(spark, data_dir)
    return scores_df.orderBy(asc_nulls_last("mean_rmse"), "model_id").limit(1)


def elastic_net_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-validated MSE of each candidate elastic net penalty."""
    scores_df = baseline.grid_search(MarketContext(spark, data_dir).training).scores(
        spark
    )
    return scores_df.select("candidate", "alpha", "l1_ratio", "cv_mse").distinct()


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a model, then score every feature row with both copies."""
    market = MarketContext(spark, data_dir)
    moments = total_moments(market.complete_rows)
    if moments is None:
        raise ValueError("there are no training rows to fit a model to")
    fit = fit_elastic_net(moments)
    with market.warehouse.commit() as commit:
        registry.save_linear(commit, fit)
    fitted_model = fit.model()
    loaded_model = registry.load_linear(market.warehouse.snapshot())
    return market.features.select(
        *KEY_COLUMNS,
        fitted_model.prediction().alias("fitted"),
        loaded_model.prediction().alias("loaded")
    )


def linear_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active model's SHAP values over the full history, not just the last fold."""
    market = MarketContext(spark, data_dir)
    return explain.linear_shap(market.model, market.features)


def rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their importance to the active model over the full history."""
    market = MarketContext(spark, data_dir)
    return explain.linear_importance(market.model, market.features)


def mean_abs_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute SHAP value per feature and year to track importance over time."""
    by_feature_year = linear_shap(spark, data_dir).groupBy(
        "feature", year("date").alias("year")
    )
    return by_feature_year.agg(avg(F.abs("shap")).alias("mean_abs_shap"))


def gbt_fit(
    spark: SparkSession, data_dir: str, rounds: int = StoppingCriteria.round_limit
) -> DataFrame:
    """Fit boosted trees on all training rows with default hyperparameters and return the nodes."""
    training_df = stage(drop_incomplete(spark, data_dir))
    return boosting.fit_all_rows(training_df, rounds=rounds).model.to_frame(spark)


def gbt_early_stop(
    spark: SparkSession, data_dir: str, budget: StoppingCriteria = StoppingCriteria()
) -> DataFrame:
    """Return the best boosting round and its validation RMSE from early stopping on the last fold."""
    learning_curve_df = boosted.boosted_early_stopping(spark, data_dir, budget)
    return learning_curve_df.filter("is_best").select("boost_round", "valid_rmse")


def gbt_cv(
    spark: SparkSession, data_dir: str, budget: StoppingCriteria = StoppingCriteria()
) -> DataFrame:
    """Compute cross-validated RMSE for the default hyperparameters and the mean-label baseline."""
    scores_df = boosted.boosted_cv_scores(spark, data_dir, budget)
    return scores_df.agg(
        *[avg(name).alias(name) for name in ("test_rmse", "baseline_rmse")]
    )


def gbt_search(
    spark: SparkSession, data_dir: str, plan: SearchPlan = SearchPlan()
) -> DataFrame:
    """Run a hyperparameter search and return its trials, without refitting."""
    trials = search.search(MarketContext(spark, data_dir).training, plan)
    return search.trial_table(spark, trials)


def gbt_refit(
    spark: SparkSession, data_dir: str, plan: SearchPlan = SearchPlan()
) -> DataFrame:
    """Search hyperparameters, refit the best on all training rows and return the tree nodes."""
    market = MarketContext(spark, data_dir)
    training_run = train_boosted(market.warehouse, plan, market.training)
    return training_run.refit.model.to_frame(spark)
