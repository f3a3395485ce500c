"""Twelve-month price targets with prediction intervals based on historical residuals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, lead, lit, when, year

from pricestrata.defaults import TRADING_DAYS_PER_YEAR
from pricestrata.functions.numeric import clamp
from pricestrata.functions.returns import series_window
from pricestrata.operators.quantiles import exact_percentiles
from pricestrata.operators.series import get_latest_rows
from pricestrata.schemas import KEY_COLUMNS
from pricestrata.sources.scratch import apply_join_hint

# Residual percentile used for each target.
TARGET_PERCENTS = {"target_low": 10, "target_mid": 50, "target_high": 90}


def price_targets(scored_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Compute targets from each ticker's latest ``prediction`` and that bar's unclipped close.

    Residuals are measured against the full ``stock_fwd_ret``, so they add back the market
    return that an excess-return prediction excludes.
    """
    residuals_df = scored_df.select(
        (col("stock_fwd_ret") - col("prediction")).alias("error")
    )
    percentiles_df = exact_percentiles(
        residuals_df, "error", list(TARGET_PERCENTS.values())
    )
    residual_by_pct = dict(percentiles_df.select("pct", "value").collect())

    target_cols = [
        _target_price(residual_by_pct.get(pct)).alias(name)
        for name, pct in TARGET_PERCENTS.items()
    ]
    latest_df = get_latest_rows(
        scored_df.select(*KEY_COLUMNS, "prediction").filter(
            col("prediction").isNotNull()
        )
    )
    return (
        apply_join_hint(latest_df)
        .join(bronze_df, list(KEY_COLUMNS))
        .select(*KEY_COLUMNS, "close", "prediction", *target_cols)
    )


def with_later_price(
    bronze_df: DataFrame, horizon: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Add ``later_price``, the close ``horizon`` bars ahead, adjusted for dividends and splits."""
    adj_close = col("adj_close")
    future_adj_close = lead(adj_close, horizon).over(series_window())
    later_price = when(
        (adj_close > 0) & (future_adj_close > 0),
        col("close") * future_adj_close / adj_close,
    )
    return bronze_df.withColumn("later_price", later_price)


def target_coverage(scored_df: DataFrame) -> DataFrame:
    """Compute, per year, how often ``later_price`` fell inside the prediction interval.

    Each year's interval uses only residuals realized in earlier years. ``scored_df`` must contain
    each bar's unclipped close, prediction, forward return and that return's ``end_date``. It is
    read several times, so pass a staged DataFrame.
    """
    targets_df = scored_df.dropna(subset=["prediction", "later_price"]).withColumn(
        "year", year("date")
    )
    years = [row.year for row in targets_df.select("year").distinct().collect()]
    residuals_df = scored_df.select(
        (col("stock_fwd_ret") - col("prediction")).alias("error"),
        "end_date",
        explode(lit(years).cast("array<int>")).alias("year"),
    ).filter(year("end_date") < col("year"))
    interval_pcts = TARGET_PERCENTS["target_low"], TARGET_PERCENTS["target_high"]
    agg_exprs = {
        "history_count": F.max("value_count"),
        "residual_low": F.min("value"),
        "residual_high": F.max("value"),
    }
    intervals = exact_percentiles(
        residuals_df, "error", interval_pcts, ["year"]
    ).groupBy("year")
    # Safe to broadcast: there is only one row per year.
    intervals = broadcast(
        intervals.agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )

    later_price = col("later_price")
    low = _target_price(col("residual_low"))
    high = _target_price(col("residual_high"))
    conditions = {
        "below": later_price < low,
        "inside": later_price.between(low, high),
        "above": later_price > high,
    }
    return (
        targets_df.join(intervals, "year", "left")
        .groupBy("year")
        .agg(
            count("*").alias("target_count"),
            *[F.max(name).alias(name) for name in agg_exprs],
            *[
                F.sum(condition.cast("long")).alias(f"{label}_count")
                for label, condition in conditions.items()
            ],
        )
        .fillna({"history_count": 0})
        .withColumn("coverage", col("inside_count") / col("target_count"))
    )


def _target_price(residual: Column | float | None) -> Column:
    return clamp(col("close") * (1 + col("prediction") + residual), 0.0, None)
