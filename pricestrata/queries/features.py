"""Queries for point-in-time prices, and for features and labels not in the gold tables."""

from pyspark.sql import DataFrame, SparkSession

from pricestrata.operators import currency, gold, series, technical
from pricestrata.queries.market import MarketContext
from pricestrata.schemas import BAR_VALUE_COLUMNS, KEY_COLUMNS


def validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver bars with a validity interval from each bar's date to the ticker's next bar."""
    intervals_df = series.add_validity_interval(
        MarketContext(spark, data_dir).silver, close_intervals=True
    )
    return intervals_df.select("ticker", "valid_from", "valid_to", *BAR_VALUE_COLUMNS)


def month_end_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest bar as of every calendar month end."""
    return series.month_end_snapshot(
        MarketContext(spark, data_dir).silver.dropna(subset="ticker")
    )


def forward_fill_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill adjusted closes and record the source date of each value."""
    filled_df = series.forward_fill(
        MarketContext(spark, data_dir).silver.dropna(subset="ticker")
    )
    return filled_df.select(*KEY_COLUMNS, "adj_close", "filled_price", "source_date")


def benchmark_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the benchmark's twelve-month forward returns and their end dates."""
    returns_df = gold.benchmark_returns(MarketContext(spark, data_dir).silver)
    return returns_df.withColumnRenamed("spy_end_date", "end_date")


def multi_horizon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute momentum and benchmark-relative labels for one, three, six and twelve months."""
    return gold.multi_horizon_labels(MarketContext(spark, data_dir).silver)


def sector_excess_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's twelve-month excess return over its sector fund."""
    market = MarketContext(spark, data_dir)
    excess_returns_df = gold.with_sector_excess(
        gold.stock_returns(market.silver),
        market.read("securities"),
        market.read("sector_prices"),
    )
    return excess_returns_df.select(
        *KEY_COLUMNS,
        "sector",
        "stock_fwd_ret",
        "sector_fwd_ret",
        "sector_excess",
        "hit"
    )


def base_currency_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert closing prices to the benchmark's currency using the FX rate as of each date."""
    market = MarketContext(spark, data_dir)
    securities_df = market.read("securities")
    fx_rates_df = market.read("fx_rates")
    return currency.convert_to_base_currency(
        market.clean_bars, securities_df, fx_rates_df
    )


def technical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns and trailing one-year volatility, average price and drawdown."""
    return technical.technical_features(MarketContext(spark, data_dir).silver)
