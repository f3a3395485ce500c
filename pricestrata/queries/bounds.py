"""Queries for winsorisation bounds and alternatives to silver's pooled three-sigma rule."""

import logging

from pyspark.sql import DataFrame, SparkSession

from pricestrata.operators import winsorize
from pricestrata.operators.trimming import converged_bounds
from pricestrata.queries.market import MarketContext
from pricestrata.schemas import BAR_VALUE_COLUMNS, KEY_COLUMNS

log = logging.getLogger(__name__)


def sigma_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price column's three-sigma bounds and the number of clipped values."""
    return winsorize.bounds_report(MarketContext(spark, data_dir).bronze)


def converged_sigma_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-sigma bounds, iteratively trimming outliers so they cannot inflate them."""
    return converged_bounds(MarketContext(spark, data_dir).bronze)


def winsorize_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip prices to per-ticker bounds so that high-priced stocks are not treated as outliers."""
    bronze_df = MarketContext(spark, data_dir).clean_bars
    return winsorize.winsorize_per_series(bronze_df).select(
        *KEY_COLUMNS, *BAR_VALUE_COLUMNS
    )


def winsorize_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip prices to bounds computed from earlier dates only, to avoid look-ahead bias."""
    bronze_df = MarketContext(spark, data_dir).bronze
    return winsorize.winsorize_point_in_time(bronze_df).select(
        *KEY_COLUMNS, *BAR_VALUE_COLUMNS
    )


def approx_percentile_winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip prices to the approximate 1st and 99th percentiles, which are robust to outliers."""
    bronze_df = MarketContext(spark, data_dir).bronze
    bounds = winsorize.percentile_bounds(bronze_df)
    log.info("clipping to %s", bounds)
    return winsorize.clip(bronze_df, bounds).select(*KEY_COLUMNS, *BAR_VALUE_COLUMNS)
