"""Streaming jobs that each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from pricestrata.plans import tables
from pricestrata.queries.market import MarketContext
from pricestrata.streaming import feed, history
from pricestrata.streaming.downloads import stream_downloads


def stream_vendor_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest bars from vendor downloads as they arrive, processing each file exactly once."""
    market = MarketContext(spark, data_dir)
    downloads_df = market.stream("vendor_files")
    securities_df = market.read("securities")
    stream_downloads(downloads_df, market.warehouse, securities_df).awaitTermination()
    return market.warehouse.read(tables.LANDED_BARS)


def stream_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each streamed bar, handling duplicates and out-of-order data."""
    market = MarketContext(spark, data_dir)
    feed.stream_latest_bars(
        market.stream("nightly_bars"), market.warehouse
    ).awaitTermination()
    return market.warehouse.read(tables.LATEST_BARS)


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly feed quality metrics: messages, duplicates, invalid bars and late bars."""
    market = MarketContext(spark, data_dir)
    feed.stream_feed_quality(
        market.stream("nightly_bars"), market.warehouse
    ).awaitTermination()
    return market.warehouse.read(tables.FEED_QUALITY)


def stream_sigma_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the pooled winsorisation bounds as bars and corrections arrive."""
    market = MarketContext(spark, data_dir)
    _run_feed_stream(market, history.BoundsUpdater())
    return market.warehouse.read(tables.LIVE_BOUNDS)


def stream_momentum_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute momentum and a prediction per streamed bar, revised for late bars and corrections."""
    market = MarketContext(spark, data_dir)
    _run_feed_stream(market, history.ScoreUpdater(market.model))
    return market.warehouse.read(tables.LIVE_SCORES)


def stream_matured_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12-month labels that matured as stock and benchmark bars arrived."""
    market = MarketContext(spark, data_dir)
    _run_feed_stream(market, history.LabelUpdater())
    return history.read_matured_labels(market.warehouse.snapshot())


def _run_feed_stream(market: MarketContext, updater: history.TableUpdater) -> None:
    market.store_bronze()
    query = history.stream_feed_to_bronze(
        market.stream("nightly_bars"), market.warehouse, [updater]
    )
    query.awaitTermination()
