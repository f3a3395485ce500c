"""Data quality queries for the raw and bronze prices."""

from pyspark.sql import DataFrame, SparkSession

from pricestrata.operators import audits, quality
from pricestrata.operators.cleaning import clean_bars
from pricestrata.operators.corporate_actions import infer_corporate_actions
from pricestrata.queries.market import MarketContext
from pricestrata.sources.scratch import stage


def raw_quality_gate(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check the raw table for enough rows, no null tickers and exactly the expected columns."""
    raw_df = MarketContext(spark, data_dir).read_as_stored("raw_prices")
    return quality.run_checks(raw_df, quality.raw_price_checks(), strict)


def bronze_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows dropped between raw and bronze, by ticker and reason."""
    return audits.drop_report(MarketContext(spark, data_dir).read("raw_prices"))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose valid duplicates have conflicting values."""
    return audits.duplicate_conflicts(MarketContext(spark, data_dir).read("raw_prices"))


def bar_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anomalous bars that pass the bronze filter and would distort features or labels."""
    return audits.bar_anomalies(MarketContext(spark, data_dir).clean_bars)


def implied_corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer splits and dividends from adjusted closes, distinguishing them from price errors."""
    return infer_corporate_actions(MarketContext(spark, data_dir).clean_bars)


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each ticker's trading days, which lengthen horizons measured in bars."""
    market = MarketContext(spark, data_dir)
    return audits.calendar_gaps(market.clean_bars, market.read("securities"))


def download_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars that the vendor has added, removed or changed since the history was stored."""
    market = MarketContext(spark, data_dir)
    return audits.reconcile(
        market.clean_bars, stage(clean_bars(market.downloaded_bars))
    )


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify securities as ready for training, missing, stale, short on history or unlisted."""
    market = MarketContext(spark, data_dir)
    return audits.universe_coverage(market.clean_bars, market.read("securities"))


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of raw tickers and bars, per year and overall."""
    return audits.approx_profile(MarketContext(spark, data_dir).read("raw_prices"))
