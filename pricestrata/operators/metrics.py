"""Metrics for evaluating predictions and signals against realised returns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, var_pop, when, year

from pricestrata.functions.numeric import ceil_div, correlation, stable_dispersion
from pricestrata.functions.returns import hit_flag
from pricestrata.operators.ranking import OrderedGroups, with_midranks
from pricestrata.schemas import LABEL_COLUMN


def error_metrics(mse: Column, label_variance: Column) -> list[Column]:
    """Return ``mse``, ``rmse`` and ``r2``. For a constant label, r2 is 1 if mse is 0, otherwise 0."""
    r2 = when(label_variance > 0, 1 - mse / label_variance).otherwise(
        (mse == 0).cast("double")
    )
    return [mse.alias("mse"), sqrt(mse).alias("rmse"), r2.alias("r2")]


def regression_metrics(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    label: str = LABEL_COLUMN,
    prediction: str = "prediction",
) -> DataFrame:
    """Compute ``n_rows`` and :func:`error_metrics` over rows with a non-null label and prediction."""
    error = col(label) - col(prediction)
    variance = stable_dispersion(var_pop, col(label))
    return (
        scored_df.filter(error.isNotNull())
        .groupBy(*by)
        .agg(count("*").alias("n_rows"), *error_metrics(avg(error * error), variance))
    )


def momentum_quintiles(df: DataFrame) -> DataFrame:
    """Compute the mean excess return and hit rate by year and daily momentum quintile."""
    ranking = OrderedGroups(df, ["momentum_12m", "ticker"], ["date"]).position(
        "place", "field"
    )
    quintile = ceil_div(5 * col("place"), col("field")).cast("int")
    return ranking.frame.groupBy(
        year("date").alias("year"), quintile.alias("quintile")
    ).agg(
        count("*").alias("n_rows"),
        avg("momentum_12m").alias("mean_momentum"),
        avg(LABEL_COLUMN).alias("mean_excess"),
        avg(hit_flag(col(LABEL_COLUMN))).alias("hit_rate"),
    )


def information_coefficient(scored_df: DataFrame) -> DataFrame:
    """Compute the daily Spearman correlation between ``prediction`` and the realised excess return."""
    ranks = col("prediction_rank"), col(f"{LABEL_COLUMN}_rank")
    variances = [stable_dispersion(var_pop, rank) for rank in ranks]
    spearman = correlation(covar_pop(*ranks), *variances)
    return (
        with_midranks(scored_df, ["prediction", LABEL_COLUMN], ["date"])
        .groupBy("date")
        .agg(count("*").alias("n_tickers"), spearman.alias("rank_correlation"))
    )
