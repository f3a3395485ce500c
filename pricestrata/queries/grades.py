"""Queries for daily grades and price targets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricestrata.defaults import BENCHMARK
from pricestrata.operators import grades
from pricestrata.operators.gold import stock_returns
from pricestrata.operators.targets import (
    price_targets,
    target_coverage,
    with_later_price,
)
from pricestrata.operators.winsorize import clip, sigma_bounds
from pricestrata.plans import tables
from pricestrata.queries.market import MarketContext
from pricestrata.schemas import KEY_COLUMNS, LABEL_COLUMN
from pricestrata.sources.scratch import stage


def point_in_time_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company and macro data that was public at the start of each stock's trading day."""
    market = MarketContext(spark, data_dir)
    return _with_signals(
        market,
        market.clean_bars.filter(col("ticker") != BENCHMARK).select(*KEY_COLUMNS),
    )


def security_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each covered security's daily grade from 0 to 5 and its four component scores."""
    market = MarketContext(spark, data_dir)
    signals_df = _with_signals(
        market, market.features.select(*KEY_COLUMNS, "momentum_12m")
    )
    return market.publish(tables.GRADES, grades.grade_securities(signals_df))


def grade_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per year, whether higher grades were followed by higher excess returns."""
    market = MarketContext(spark, data_dir)
    signals_df = _with_signals(
        market, market.panel.select(*KEY_COLUMNS, "momentum_12m", LABEL_COLUMN)
    )
    return grades.grade_outcomes(
        grades.grade_securities(signals_df, keep=["date", LABEL_COLUMN])
    )


def price_target_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's twelve-month price target and prediction interval from past errors."""
    market = MarketContext(spark, data_dir)
    scored_df = market.scored.select(
        *KEY_COLUMNS, "prediction", "stock_fwd_ret"
    ).dropna(subset="prediction")
    return price_targets(stage(scored_df), market.bronze)


def price_target_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly coverage of twelve-month price intervals built from prior errors only."""
    market = MarketContext(spark, data_dir)
    # Keep the unclipped prices as extra columns so clipped and unclipped returns share one shuffle.
    bars = with_later_price(market.bronze).withColumn("traded_close", col("close"))
    scored_df = market.model.score(
        stock_returns(clip(bars, sigma_bounds(market.bronze)))
    )
    outcome_columns = "prediction", "stock_fwd_ret", "end_date", "later_price"
    outcomes_df = scored_df.select(
        "date", col("traded_close").alias("close"), *outcome_columns
    )
    return target_coverage(stage(outcomes_df.dropna(subset=["prediction", "end_date"])))


def _with_signals(market: MarketContext, bars: DataFrame) -> DataFrame:
    signal_sources = map(market.read, ("securities", "filings", "macro_releases"))
    return grades.attach_signals(bars, *signal_sources)
