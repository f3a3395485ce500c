"""Nightly pipeline: merge the feed, refresh the layers, and publish scores, grades and alerts.

Every step is safe to retry, so an interrupted run can simply be restarted.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    current_timestamp,
    lit,
    sort_array,
    struct,
    when,
    year,
)

from pricestrata.functions.clock import grade_deadline
from pricestrata.models.explain import linear_shap
from pricestrata.models.linear import LinearModel
from pricestrata.operators import deliveries, monitoring, portfolio
from pricestrata.operators.cleaning import cast_schema
from pricestrata.operators.gold import with_sector_excess
from pricestrata.operators.ranking import OrderedGroups
from pricestrata.operators.series import get_latest_rows
from pricestrata.operators.targets import TARGET_PERCENTS, price_targets
from pricestrata.plans import tables
from pricestrata.plans.grading import refresh_grades
from pricestrata.plans.refresh import refresh_layers
from pricestrata.schemas import (
    BARS_SCHEMA,
    DELIVERIES_SCHEMA,
    FEATURES,
    KEY_COLUMNS,
    require_columns,
)
from pricestrata.sources.inputs import InputReader
from pricestrata.sources.scratch import apply_join_hint, scratch_scope, stage
from pricestrata.sources.warehouse import (
    Transaction,
    Snapshot,
    Warehouse,
    collect_distinct_dates,
    prefilter_by_key_ranges,
)

log = logging.getLogger(__name__)

FEED_TABLES = (
    tables.BRONZE,
    tables.APPLIED_DELIVERIES,
    tables.REJECTED_DELIVERIES,
    tables.DISPLACED_BARS,
)


def apply_deliveries(txn: Transaction, feed: DataFrame) -> None:
    """Upsert the latest usable delivery of each bar into bronze and quarantine unusable ones.

    Reads are pruned to the dates in the batch, and stale or replayed deliveries are ignored.
    A backfilled bar is archived the first time a delivery overwrites it.
    """
    txn.create(tables.BRONZE, BARS_SCHEMA)
    txn.create(tables.APPLIED_DELIVERIES, DELIVERIES_SCHEMA)
    txn.upsert(tables.REJECTED_DELIVERIES, deliveries.filter_unusable_deliveries(feed))

    previous_version = txn.version(tables.APPLIED_DELIVERIES)
    candidates_df = deliveries.get_latest_deliveries(
        deliveries.filter_usable_deliveries(feed)
    )
    batch_dates = collect_distinct_dates(feed)
    existing_df = txn.read_on(tables.APPLIED_DELIVERIES, batch_dates)
    applied_count = txn.upsert(
        tables.APPLIED_DELIVERIES,
        deliveries.filter_newer_deliveries(candidates_df, existing_df),
    )
    applied_df = txn.changes(tables.APPLIED_DELIVERIES, since=previous_version)
    new_keys_df = apply_join_hint(
        applied_df.select(*KEY_COLUMNS).join(
            existing_df, list(KEY_COLUMNS), "left_anti"
        ),
        applied_count,
    )
    bronze_df = prefilter_by_key_ranges(
        txn.read_on(tables.BRONZE, batch_dates), applied_df, applied_count
    )
    displaced_df = bronze_df.join(new_keys_df, list(KEY_COLUMNS), "left_semi")
    txn.append(tables.DISPLACED_BARS, displaced_df)
    merged_count = txn.upsert(tables.BRONZE, applied_df)
    log.info("%s: merged %d bars", tables.BRONZE, merged_count)


@scratch_scope()
def merge_feed(warehouse: Warehouse, feed: DataFrame) -> None:
    """Validate the columns of ``feed``, then merge it into bronze in one transaction."""
    require_columns(feed, DELIVERIES_SCHEMA.names, "the feed")
    with warehouse.commit() as txn:
        apply_deliveries(txn, cast_schema(feed, DELIVERIES_SCHEMA))
    warehouse.tidy(*FEED_TABLES)


@scratch_scope()
def score_feed(warehouse: Warehouse, feed: DataFrame, model: LinearModel) -> int:
    """Merge ``feed``, then score and rank the latest bar of each ticker with a usable delivery."""
    merge_feed(warehouse, feed)
    refresh_layers(warehouse)

    latest_keys_df = stage(
        get_latest_rows(deliveries.filter_usable_deliveries(feed).select(*KEY_COLUMNS))
    )
    # A ticker's latest bar is no older than its latest delivery, so earlier dates can be pruned.
    ticker_count, min_date = latest_keys_df.agg(count("*"), F.min("date")).first()
    recent_df = warehouse.snapshot().read_from(
        tables.GOLD_FEATURES, min_date or date.max
    )
    features_df = recent_df.join(
        apply_join_hint(latest_keys_df, ticker_count), "ticker", "left_semi"
    )
    latest_df = model.score(get_latest_rows(features_df))
    scores_df = stage(
        latest_df.select(*KEY_COLUMNS, "model_id", "momentum_12m", "prediction")
    )
    prediction = col("prediction")
    ranked = OrderedGroups(
        scores_df, [prediction.isNull(), -prediction, "ticker"]
    ).position("place")
    rank = when(prediction.isNotNull(), col("place")).alias("score_rank")
    with warehouse.commit() as txn:
        row_count = txn.upsert(
            tables.SCORES, ranked.frame.select(*scores_df.columns, rank)
        )
    warehouse.tidy(tables.SCORES)
    log.info(
        "%s: scored %d tickers with model %s", tables.SCORES, row_count, model.model_id
    )
    return row_count


def build_kpi_table(
    scored_df: DataFrame,
    features_df: DataFrame,
    bronze_df: DataFrame,
    inputs: InputReader,
) -> DataFrame:
    """Compare yearly KPIs with their targets, given bars with a prediction and forward return."""
    picks_df = stage(portfolio.select_monthly_picks(scored_df))
    sector_excess_df = with_sector_excess(
        picks_df, inputs.read("securities"), inputs.read("sector_prices")
    )
    return monitoring.kpi_alerts(
        portfolio.alpha_hit_rate(sector_excess_df),
        portfolio.information_ratio(portfolio.backtest(picks_df, bronze_df)),
        portfolio.annual_turnover(picks_df),
        monitoring.max_drift_by_year(monitoring.feature_drift(features_df)),
        monitoring.yearly_on_time_share(
            deliveries.deadline_report(inputs.read("nightly_bars"))
        ),
    )


@scratch_scope()
def grade_run(warehouse: Warehouse, inputs: InputReader, model: LinearModel) -> None:
    """Run the nightly job and atomically publish grades, price targets, explanations and alerts.

    Targets and alerts pool errors across all years, so both still scan the full history.
    """
    merge_feed(warehouse, inputs.read_as_stored("nightly_bars"))
    refresh_layers(warehouse)

    with warehouse.commit() as txn:
        features_df = txn.read(tables.GOLD_FEATURES)
        bronze_df = txn.read(tables.BRONZE)
        returns_df = txn.read(tables.GOLD_LABELS).select(*KEY_COLUMNS, "stock_fwd_ret")
        scored_df = stage(
            model.score(features_df)
            .select(*KEY_COLUMNS, "prediction")
            .join(returns_df, list(KEY_COLUMNS))
        )
        latest_df = stage(get_latest_rows(features_df.dropna(subset=FEATURES)))

        refresh_grades(
            txn, *map(inputs.read, ("securities", "filings", "macro_releases"))
        )
        txn.replace(tables.PRICE_TARGETS, price_targets(scored_df, bronze_df))
        txn.replace(tables.EXPLANATIONS, linear_shap(model, latest_df))
        txn.replace(
            tables.KPIS, build_kpi_table(scored_df, features_df, bronze_df, inputs)
        )
        txn.append(tables.GRADE_RUNS, _build_run_record(txn.read(tables.GRADES), model))
    warehouse.tidy(tables.GRADES, tables.GRADE_RUNS)
    log.info("published grades, price targets, explanations and alerts")


def _build_run_record(grades_df: DataFrame, model: LinearModel) -> DataFrame:
    """Return one row with the latest graded date and whether its grades met the deadline."""
    deadline = grade_deadline(F.max("date"))
    now = current_timestamp()
    return grades_df.agg(
        F.max("date").alias("date"),
        lit(model.model_id).cast("long").alias("model_id"),
        deadline.alias("deadline"),
        now.alias("ready_at"),
        (now < deadline).alias("is_on_time"),
    )


def build_scorecard(snapshot: Snapshot) -> DataFrame:
    """Return each ticker's latest grade with its deadline, targets, top SHAP feature and alerts."""
    top_contribution = F.max(struct(F.abs("shap").alias("size"), "feature", "shap"))
    top_features_df = (
        snapshot.read(tables.EXPLANATIONS)
        .groupBy(*KEY_COLUMNS)
        .agg(
            top_contribution["feature"].alias("top_feature"),
            top_contribution["shap"].alias("top_shap"),
        )
    )
    alerts_df = (
        snapshot.read(tables.KPIS)
        .filter(col("status") == "alert")
        .groupBy("year")
        .agg(array_join(sort_array(collect_list("kpi")), ",").alias("alerts"))
    )
    return (
        get_latest_rows(snapshot.read(tables.GRADES))
        .join(snapshot.read(tables.PRICE_TARGETS), list(KEY_COLUMNS), "left")
        .join(top_features_df, list(KEY_COLUMNS), "left")
        .join(alerts_df, year("date") == col("year"), "left")
        .select(
            *KEY_COLUMNS,
            "grade",
            "close",
            "prediction",
            *TARGET_PERCENTS,
            "top_feature",
            "top_shap",
            "alerts",
            grade_deadline(col("date")).alias("deadline"),
        )
    )
