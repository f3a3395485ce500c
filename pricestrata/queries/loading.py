"""Queries that ingest vendor downloads into the raw layer and audit them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from pricestrata.defaults import BACKFILL_END, BACKFILL_START
from pricestrata.operators.cleaning import nullify_non_finite
from pricestrata.plans import ingest, tables
from pricestrata.queries.market import MarketContext
from pricestrata.sources import vendor


def ingest_raw_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the raw table from the vendor's CSV downloads for the listed tickers."""
    market = MarketContext(spark, data_dir)
    ingest.backfill_raw(
        market.warehouse, market.read("vendor_files"), market.read("securities")
    )
    return market.warehouse.read(tables.RAW)


def vendor_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion status of each file and its lines, to detect vendor format changes."""
    market = MarketContext(spark, data_dir)
    files_df = vendor.inspect_files(
        market.read("vendor_files"), market.read("securities")
    )
    return vendor.audit_files(files_df, BACKFILL_START, BACKFILL_END)


def vendor_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine CSV lines that fail casting, for any ticker or date, with location and reason."""
    market = MarketContext(spark, data_dir)
    lines_df = vendor.parse_lines(vendor.inspect_files(market.read("vendor_files")))
    return market.publish(tables.BAD_LINES, vendor.bad_lines(lines_df))


def append_raw_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the downloads to the raw table and return per-ticker row counts before and after."""
    market = MarketContext(spark, data_dir)
    base_version = _ingest_and_get_raw_version(market)
    ingest.append_raw(market.warehouse, market.downloaded_bars, batch_id="downloads")
    return (
        _read_raw_with_fresh_flag(market, base_version)
        .groupBy("ticker")
        .agg(
            count_if(~col("is_fresh")).alias("rows_before"),
            count_if("is_fresh").alias("rows_appended"),
            count("*").alias("rows_after"),
            F.max("date").alias("last_date"),
        )
    )


def replace_downloaded_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the re-downloaded date ranges and return the updated raw table."""
    market = MarketContext(spark, data_dir)
    base_version = _ingest_and_get_raw_version(market)
    ingest.replace_ranges(market.warehouse, market.downloaded_bars)
    return nullify_non_finite(_read_raw_with_fresh_flag(market, base_version))


def _ingest_and_get_raw_version(market: MarketContext) -> int:
    market.warehouse.replace(tables.RAW, market.read("raw_prices"))
    return market.warehouse.snapshot().version(tables.RAW)


def _read_raw_with_fresh_flag(market: MarketContext, base_version: int) -> DataFrame:
    raw_df = market.warehouse.snapshot().read(tables.RAW, version_column="version")
    return raw_df.withColumn("is_fresh", col("version") > base_version).drop("version")
