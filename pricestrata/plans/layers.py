"""Full builds of the bronze, silver and gold layers.

Each job reads the stored upstream layer unless an input DataFrame is provided.
"""

import logging
from collections.abc import Callable
from dataclasses import asdict
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, lit

from pricestrata.defaults import BACKFILL_END, BACKFILL_START, CLIP_SIGMAS
from pricestrata.operators.cleaning import cast_schema, clean_bars
from pricestrata.operators.gold import GoldRules, gold_features, gold_labels
from pricestrata.operators.quality import raw_price_checks, run_checks
from pricestrata.operators.series import add_validity_interval
from pricestrata.operators.winsorize import Bounds, clip, sigma_bounds
from pricestrata.plans import tables
from pricestrata.plans.ingest import backfill_raw
from pricestrata.schemas import BARS_SCHEMA, KEY_COLUMNS, LABEL_COLUMN
from pricestrata.sources.scratch import apply_join_hint
from pricestrata.sources.warehouse import Snapshot, Table, Warehouse

log = logging.getLogger(__name__)

# Metadata keys for the silver and gold build configs, which incremental refreshes reuse.
SILVER_RECIPE_KEY = "silver/recipe"
GOLD_RECIPE_KEY = "gold/recipe"

# Layer name -> (table, column used for summary statistics).
LAYERS = {
    "raw": (tables.RAW, "adj_close"),
    "bronze": (tables.BRONZE, "adj_close"),
    "silver": (tables.SILVER, "adj_close"),
    "gold_features": (tables.GOLD_FEATURES, "momentum_12m"),
    "gold_labels": (tables.GOLD_LABELS, LABEL_COLUMN),
}


class BronzeReport(NamedTuple):
    """Row counts before and after cleaning."""

    raw_rows: int
    bronze_rows: int


class SilverReport(NamedTuple):
    """The price clipping bounds and the number of rows written."""

    bounds: dict[str, Bounds]
    rows: int


def read_raw_bars(snapshot: Snapshot) -> DataFrame:
    """Return the union of batch-loaded and streamed raw bars."""
    if not snapshot.exists(tables.LANDED_BARS):
        return snapshot.read(tables.RAW)
    streamed_df = snapshot.read(tables.LANDED_BARS).select(*BARS_SCHEMA.names)
    if not snapshot.exists(tables.RAW):
        return streamed_df
    return snapshot.read(tables.RAW).unionByName(streamed_df, allowMissingColumns=True)


def read_backfilled_bars(snapshot: Snapshot) -> DataFrame:
    """Return bronze as built from the raw layer, without any upserts from the feed."""
    bronze_df = snapshot.read(tables.BRONZE)
    if not snapshot.exists(tables.DISPLACED_BARS):
        return bronze_df
    feed_keys_df = apply_join_hint(
        snapshot.read(tables.APPLIED_DELIVERIES).select(*KEY_COLUMNS)
    )
    unchanged_df = bronze_df.join(feed_keys_df, list(KEY_COLUMNS), "left_anti")
    return snapshot.read(tables.DISPLACED_BARS).unionByName(unchanged_df)


def build_bronze(warehouse: Warehouse, raw_df: DataFrame | None = None) -> BronzeReport:
    """Overwrite bronze: cast types, drop invalid bars and deduplicate by ticker and date.

    Nightly feed bars are not in the raw layer, so previously merged deliveries are reapplied.
    """
    with warehouse.commit() as txn:
        raw_df = read_raw_bars(txn) if raw_df is None else raw_df
        cleaned_df = clean_bars(cast_schema(raw_df))
        report = BronzeReport(raw_df.count(), txn.replace(tables.BRONZE, cleaned_df))
        if txn.exists(tables.APPLIED_DELIVERIES):
            applied_df = txn.read(tables.APPLIED_DELIVERIES)
            feed_keys_df = apply_join_hint(applied_df.select(*KEY_COLUMNS))
            displaced_df = txn.read(tables.BRONZE).join(
                feed_keys_df, list(KEY_COLUMNS), "left_semi"
            )
            txn.replace(tables.DISPLACED_BARS, displaced_df)
            txn.upsert(tables.BRONZE, applied_df)
    log.info("%s: %s", tables.BRONZE, report)
    return report


def build_silver(
    warehouse: Warehouse,
    bronze_df: DataFrame | None = None,
    sigmas: float = CLIP_SIGMAS,
) -> SilverReport:
    """Overwrite silver: winsorize prices and add each bar's validity interval."""
    with warehouse.commit() as txn:
        source_version = txn.version(tables.BRONZE) if bronze_df is None else 0
        bronze_df = txn.read(tables.BRONZE) if bronze_df is None else bronze_df
        bounds = sigma_bounds(bronze_df, sigmas=sigmas)
        row_count = txn.replace(
            tables.SILVER, add_validity_interval(clip(bronze_df, bounds))
        )
        build_config = {
            "source_version": source_version,
            "sigmas": sigmas,
            "bounds": bounds,
        }
        txn.set_note(SILVER_RECIPE_KEY, build_config)
    log.info("%s: %d rows, clipped to %s", tables.SILVER, row_count, bounds)
    return SilverReport(bounds, row_count)


def build_gold(
    warehouse: Warehouse,
    silver_df: DataFrame | None = None,
    rules: GoldRules = GoldRules(),
) -> int:
    """Atomically overwrite the feature and label tables and return the row count per table."""
    with warehouse.commit() as txn:
        source_version = txn.version(tables.SILVER) if silver_df is None else 0
        silver_df = txn.read(tables.SILVER) if silver_df is None else silver_df
        # Labels need only three columns; reshuffling those is cheaper than caching the panel.
        row_count = txn.replace(tables.GOLD_FEATURES, gold_features(silver_df, rules))
        txn.replace(tables.GOLD_LABELS, gold_labels(silver_df, rules))
        txn.set_note(
            GOLD_RECIPE_KEY, {"source_version": source_version, "rules": asdict(rules)}
        )
    log.info(
        "%s and %s: %d rows each", tables.GOLD_FEATURES, tables.GOLD_LABELS, row_count
    )
    return row_count


def rebuild_layers(
    warehouse: Warehouse,
    run_id: str,
    downloads_df: DataFrame,
    tickers_df: DataFrame | None = None,
    start: date = BACKFILL_START,
    end: date | None = BACKFILL_END,
    rules: GoldRules = GoldRules(),
) -> None:
    """Rebuild every layer from ``downloads_df``, aborting if raw fails its data quality checks.

    Rerunning with the same ``run_id`` skips the layers that the run has already committed.
    """

    def validate_and_build_bronze() -> None:
        run_checks(read_raw_bars(warehouse.snapshot()), raw_price_checks(), strict=True)
        build_bronze(warehouse)

    steps: dict[Table, Callable[[], object]] = {
        tables.RAW: lambda: backfill_raw(
            warehouse, downloads_df, tickers_df, start, end
        ),
        tables.BRONZE: validate_and_build_bronze,
        tables.SILVER: lambda: build_silver(warehouse),
        tables.GOLD_FEATURES: lambda: build_gold(warehouse, rules=rules),
    }
    run_key = f"rebuild/{run_id}"
    with warehouse.commit() as txn:
        start_versions = txn.note(run_key) or {
            str(table): txn.version(table) for table in steps
        }
        txn.set_note(run_key, start_versions)
    for table, build in steps.items():
        if warehouse.snapshot().was_replaced(table, since=start_versions[str(table)]):
            log.info("%s is already rebuilt in run %s", table, run_id)
        else:
            build()


def summarise_layers(snapshot: Snapshot) -> DataFrame:
    """Return row and ticker counts, date range and summary column stats for each stored layer."""
    summaries = [
        snapshot.read(table).agg(
            lit(layer).alias("layer"),
            count("*").alias("row_count"),
            count_distinct("ticker").alias("ticker_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count(column).alias("value_count"),
            avg(column).alias("value_mean"),
        )
        for layer, (table, column) in LAYERS.items()
        if snapshot.exists(table)
    ]
    if not summaries:
        raise LookupError("no layer has been built yet")
    return reduce(DataFrame.unionByName, summaries)
