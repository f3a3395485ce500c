"""Individual pipeline steps, from vendor downloads to gold tables, exposed for inspection."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, isnull, lit

from pricestrata.defaults import BENCHMARK, MIN_RAW_ROWS
from pricestrata.operators import cleaning, gold, quality, series
from pricestrata.operators.audits import series_spans
from pricestrata.plans import tables
from pricestrata.plans.ingest import append_raw
from pricestrata.queries.market import MarketContext
from pricestrata.schemas import BARS_SCHEMA, KEY_COLUMNS, LABEL_COLUMN
from pricestrata.sources import csv_files, vendor


def ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that a backfill would load, without writing to any table."""
    return MarketContext(spark, data_dir).downloaded_bars


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid vendor lines with the raw table's column names and the source file's ticker."""
    parsed_df = vendor.parse_lines(
        vendor.inspect_files(MarketContext(spark, data_dir).read("vendor_files"))
    )
    return parsed_df.filter(isnull("reason")).select(*BARS_SCHEMA.names)


def create_layer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty raw table with its declared schema and run the initial load."""
    market = MarketContext(spark, data_dir)
    with market.warehouse.commit() as commit:
        commit.create(tables.RAW, BARS_SCHEMA)
        commit.append(tables.RAW, market.read_as_stored("raw_prices"))
    return market.warehouse.read(tables.RAW)


def append_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the historical and feed bars to the raw table by column name, keeping duplicates."""
    market = MarketContext(spark, data_dir)
    for source in ("raw_prices", "nightly_bars"):
        append_raw(market.warehouse, market.read(source), batch_id=source)
    return cleaning.nullify_non_finite(market.warehouse.read(tables.RAW))


def overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw table, then overwrite it with the downloaded bars."""
    market = MarketContext(spark, data_dir)
    market.warehouse.replace(tables.RAW, market.read("raw_prices"))
    return market.publish(tables.RAW, market.downloaded_bars)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table's key columns and volume; all other columns are pruned from the scan."""
    return (
        MarketContext(spark, data_dir).read("raw_prices").select(*KEY_COLUMNS, "volume")
    )


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the date range of each ticker's raw bars to CSV and read the report back."""
    market = MarketContext(spark, data_dir)
    spans_df = series_spans(market.read("raw_prices"))
    path = market.report_path("spans")
    csv_files.export_csv(spans_df, path, order=["ticker"])
    return csv_files.read_export(spark, path, spans_df.schema)


def expect_min_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each bar source meets the minimum row count."""
    return _check_sources(
        MarketContext(spark, data_dir), quality.expect_min_rows(MIN_RAW_ROWS)
    )


def expect_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each bar source has no null tickers."""
    return _check_sources(
        MarketContext(spark, data_dir), quality.expect_not_null("ticker")
    )


def expect_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each bar source has exactly the raw table's columns, in order."""
    return _check_sources(
        MarketContext(spark, data_dir), quality.expect_columns(BARS_SCHEMA.names)
    )


def expect_has_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each bar source has a date column."""
    return _check_sources(
        MarketContext(spark, data_dir), quality.expect_has_column("date")
    )


def cast_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw bars to the declared schema and replace non-finite prices with null."""
    raw_df = MarketContext(spark, data_dir).read_as_stored("raw_prices")
    return cleaning.nullify_non_finite(cleaning.cast_schema(raw_df))


def filter_valid_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to raw bars with positive volume and OHLC prices, keeping duplicates."""
    return cleaning.valid_bars(MarketContext(spark, data_dir).read("raw_prices"))


def dedup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the valid bars."""
    return cleaning.dedup_bars(filter_valid_bars(spark, data_dir))


def union_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the historical, downloaded and feed bars by column name."""
    source_dfs = map(
        cleaning.cast_schema, _get_bar_sources(MarketContext(spark, data_dir)).values()
    )
    return cleaning.nullify_non_finite(reduce(DataFrame.unionByName, source_dfs))


def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort bronze bars by ticker and date, nulls last."""
    return MarketContext(spark, data_dir).clean_bars.orderBy(
        *map(asc_nulls_last, KEY_COLUMNS)
    )


def stamp_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an open-ended validity interval to each bronze bar, starting on its date."""
    return series.add_validity_interval(MarketContext(spark, data_dir).clean_bars)


def winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze bars with prices clipped to the pooled winsorisation bounds."""
    return MarketContext(spark, data_dir).silver


def split_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each silver bar as benchmark or stock, dropping rows with a null ticker."""
    silver_df = MarketContext(spark, data_dir).silver.dropna(subset="ticker")
    return silver_df.select(
        *KEY_COLUMNS, "adj_close", (col("ticker") == BENCHMARK).alias("is_benchmark")
    )


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forward-filled prices used to compute stock returns."""
    return gold.stock_series(MarketContext(spark, data_dir).silver).select(
        *KEY_COLUMNS, "filled_price"
    )


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's trailing return over one year of bars, per date."""
    return MarketContext(spark, data_dir).features.select(*KEY_COLUMNS, "momentum_12m")


def forward_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's forward return over one year of bars, with the horizon's end date."""
    returns_df = gold.stock_returns(MarketContext(spark, data_dir).silver)
    return returns_df.select(*KEY_COLUMNS, "end_date", "stock_fwd_ret")


def benchmark_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the benchmark's forward return per date."""
    return gold.benchmark_returns(MarketContext(spark, data_dir).silver).select(
        "date", "spy_fwd_ret"
    )


def join_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stock and benchmark forward returns on an exact date match."""
    return MarketContext(spark, data_dir).panel.select(
        *KEY_COLUMNS, "stock_fwd_ret", "spy_fwd_ret"
    )


def excess_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's forward return minus the benchmark's."""
    return MarketContext(spark, data_dir).panel.select(*KEY_COLUMNS, LABEL_COLUMN)


def hit_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag excess returns of at least 2%; a null return counts as a miss."""
    return MarketContext(spark, data_dir).panel.select(*KEY_COLUMNS, "hit_2pct")


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per layer and ticker."""
    market = MarketContext(spark, data_dir)
    layer_dfs = {
        "raw": market.read("raw_prices"),
        "bronze": market.bronze,
        "silver": market.silver,
        "gold": market.features,
    }
    count_dfs = [
        df.groupBy(lit(layer).alias("layer"), "ticker").agg(
            count("*").alias("row_count")
        )
        for layer, df in layer_dfs.items()
    ]
    return reduce(DataFrame.unionByName, count_dfs)


def _get_bar_sources(market: MarketContext) -> dict[str, DataFrame]:
    return {
        "history": market.read_as_stored("raw_prices"),
        "downloads": market.downloaded_bars,
        "feed": market.read_as_stored("nightly_bars"),
    }


def _check_sources(market: MarketContext, check: quality.QualityCheck) -> DataFrame:
    """Run ``check`` on each bar source and return the result with the source's row count."""
    result_dfs = [
        bars_df.agg(
            lit(source).alias("source"),
            count("*").alias("row_count"),
            check.outcome(bars_df).alias("outcome"),
        )
        for source, bars_df in _get_bar_sources(market).items()
    ]
    return reduce(DataFrame.unionByName, result_dfs).select(
        "source", "row_count", "outcome.*"
    )
