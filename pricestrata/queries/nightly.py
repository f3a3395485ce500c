"""Queries that merge the nightly feed into a backfilled warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from pricestrata.operators.deliveries import revision_history
from pricestrata.operators.replay import replay_scores
from pricestrata.plans import layers, nightly, tables
from pricestrata.plans.refresh import refresh_layers
from pricestrata.queries.market import MarketContext
from pricestrata.schemas import BAR_VALUE_COLUMNS, KEY_COLUMNS, LABEL_COLUMN


def nightly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into bronze and return every bar, tagged as kept, updated or inserted."""
    market = MarketContext(spark, data_dir)
    market.store_bronze()
    backfill_version = market.warehouse.snapshot().version(tables.BRONZE)
    nightly.merge_feed(market.warehouse, market.read_as_stored("nightly_bars"))
    snapshot = market.warehouse.snapshot()
    updated_df = snapshot.read(tables.DISPLACED_BARS).select(
        *KEY_COLUMNS, lit("updated").alias("origin")
    )
    origins_df = (
        snapshot.read(tables.APPLIED_DELIVERIES)
        .select(*KEY_COLUMNS, "delivery_id")
        .join(updated_df, list(KEY_COLUMNS), "left")
        .fillna({"origin": "inserted"})
    )
    # Only upserted bars have a matching delivery, so unchanged bars skip the join.
    unchanged_df = snapshot.read(tables.BRONZE, version_column="version").filter(
        col("version") <= backfill_version
    )
    upserted_df = snapshot.changes(tables.BRONZE, since=backfill_version).join(
        origins_df, list(KEY_COLUMNS), "left"
    )
    merged_df = unchanged_df.select(*KEY_COLUMNS, *BAR_VALUE_COLUMNS).unionByName(
        upserted_df, allowMissingColumns=True
    )
    return merged_df.fillna({"origin": "kept"})


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every version of each delivered bar with the interval in which it was current."""
    market = MarketContext(spark, data_dir)
    return market.publish(
        tables.BAR_HISTORY, revision_history(market.read("nightly_bars"))
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the gold tables incrementally and flag the bars and labels added by the feed."""
    market = MarketContext(spark, data_dir)
    warehouse = market.warehouse
    warehouse.replace(tables.BRONZE, market.clean_bars)
    layers.build_silver(warehouse)
    layers.build_gold(warehouse)
    pre_refresh_df = warehouse.read(tables.GOLD_LABELS).select(
        *KEY_COLUMNS, isnull(LABEL_COLUMN).alias("was_open")
    )

    nightly.merge_feed(warehouse, market.read_as_stored("nightly_bars"))
    refresh_layers(warehouse)
    status = (
        when(isnull("was_open"), "new_bar")
        .when(col("was_open") & isnotnull(LABEL_COLUMN), "newly_labelled")
        .otherwise("existing")
    )
    return (
        warehouse.read(tables.GOLD_FEATURES)
        .join(warehouse.read(tables.GOLD_LABELS), list(KEY_COLUMNS))
        .join(pre_refresh_df, list(KEY_COLUMNS), "left")
        .select(
            *KEY_COLUMNS,
            "adj_close",
            "momentum_12m",
            LABEL_COLUMN,
            "hit_2pct",
            status.alias("status")
        )
    )


def nightly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank the latest bar of each ticker in the nightly feed."""
    market = MarketContext(spark, data_dir)
    market.store_bronze()
    nightly.score_feed(
        market.warehouse, market.read_as_stored("nightly_bars"), market.model
    )
    return market.warehouse.read(tables.SCORES)


def nightly_grade_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full nightly job and return the scorecard: grade, target, top driver and alerts."""
    market = MarketContext(spark, data_dir)
    market.store_bronze()
    nightly.grade_run(market.warehouse, market, market.model)
    return nightly.build_scorecard(market.warehouse.snapshot())


def replay_nightly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each night's scores as of its deadline and after late bars and corrections."""
    market = MarketContext(spark, data_dir)
    return replay_scores(market.bronze, market.read("nightly_bars"), market.model)
