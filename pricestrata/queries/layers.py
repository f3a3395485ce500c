"""Queries for the bronze, silver and gold layers and the ticker outperformance summary."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from pricestrata.functions.numeric import finite_or_null
from pricestrata.operators.gold import (
    FEATURE_COLUMNS,
    build_gold_panel,
    summarise_outperformance,
)
from pricestrata.operators.quality import QualityError
from pricestrata.plans import layers, republish, tables
from pricestrata.queries.market import MarketContext
from pricestrata.schemas import KEY_COLUMNS, LABEL_COLUMN
from pricestrata.sources.csv_files import export_csv, range_partition, read_export
from pricestrata.sources.scratch import create_local_df

log = logging.getLogger(__name__)


def ticker_outperformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how often and by how much each ticker beat the benchmark over the next year."""
    return summarise_outperformance(MarketContext(spark, data_dir).panel)


def bronze_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze table: typed, validated bars deduplicated by ticker and date."""
    market = MarketContext(spark, data_dir)
    layers.build_bronze(market.warehouse, market.read_as_stored("raw_prices"))
    return market.warehouse.read(tables.BRONZE)


def silver_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table: bronze with winsorised prices and validity intervals."""
    market = MarketContext(spark, data_dir)
    layers.build_silver(market.warehouse, market.bronze)
    return market.warehouse.read(tables.SILVER)


def gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold feature table: each stock's prices, volume and twelve-month momentum."""
    market = MarketContext(spark, data_dir)
    layers.build_gold(market.warehouse, market.silver)
    return market.warehouse.read(tables.GOLD_FEATURES)


def gold_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold label table: twelve-month forward returns relative to the benchmark."""
    market = MarketContext(spark, data_dir)
    layers.build_gold(market.warehouse, market.silver)
    return market.warehouse.read(tables.GOLD_LABELS)


def full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and summarise all layers from the downloads, or only raw if it fails validation."""
    market = MarketContext(spark, data_dir)
    downloads_df = market.read("vendor_files")
    securities_df = market.read("securities")
    try:
        layers.rebuild_layers(
            market.warehouse, "full-rebuild", downloads_df, securities_df
        )
    except QualityError as error:
        log.error("stopped before bronze: %s", error)
    return layers.summarise_layers(market.warehouse.snapshot())


def reload_and_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the row count and mean of each stored output before and after a full reload."""
    market = MarketContext(spark, data_dir)
    warehouse = market.warehouse
    report_path = market.report_path("importance")

    def collect_output_stats() -> dict[str, tuple]:
        layer_outputs = {
            name: (warehouse.read(table), column)
            for name, (table, column) in layers.LAYERS.items()
        }
        report_df = read_export(
            spark, report_path, "feature string, mean_abs_shap double"
        )
        return {
            name: df.agg(count("*"), avg(finite_or_null(col(column)))).first()
            for name, (df, column) in (
                layer_outputs | {"report": (report_df, "mean_abs_shap")}
            ).items()
        }

    warehouse.replace(tables.RAW, market.read("raw_prices"))
    republish.publish_from_raw(warehouse, market.model, report_path)
    stats_before = collect_output_stats()
    republish.reload_and_republish(
        warehouse, market.downloaded_bars, market.model, report_path
    )
    comparison_rows = [
        (name, stats_before[name][0], row_count, stats_before[name][1], mean)
        for name, (row_count, mean) in collect_output_stats().items()
    ]
    schema = (
        "output_name string, rows_before long, rows_after long, "
        "mean_before double, mean_after double"
    )
    return create_local_df(spark, comparison_rows, schema)


def export_sorted_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the gold panel to CSV files sorted by ticker and date, then read it back."""
    market = MarketContext(spark, data_dir)
    # Range-partition by ticker so the window functions and the sorted export share one shuffle.
    partitioned_df = range_partition(market.silver, ["ticker"])
    panel_df = build_gold_panel(partitioned_df).select(
        *FEATURE_COLUMNS, LABEL_COLUMN, "hit_2pct"
    )
    export_csv(
        panel_df, market.report_path("panel"), order=KEY_COLUMNS, is_in_ranges=True
    )
    return read_export(spark, market.report_path("panel"), panel_df.schema)
