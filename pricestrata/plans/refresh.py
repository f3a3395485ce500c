"""Incremental refresh of silver and gold after bars are merged into bronze.

The result matches a full rebuild, but only potentially affected rows are written. Each layer
records the source version it last processed, so a refresh is idempotent and resumable.
"""

import logging

from pyspark.sql.functions import col

from pricestrata.operators import gold
from pricestrata.operators.revisions import is_on_or_after_change, recompute_labels
from pricestrata.operators.series import add_validity_interval
from pricestrata.operators.winsorize import Bounds, clip, is_clipped, sigma_bounds
from pricestrata.plans import tables
from pricestrata.plans.layers import (
    GOLD_RECIPE_KEY,
    SILVER_RECIPE_KEY,
    build_gold,
    build_silver,
)
from pricestrata.plans.tails import recompute_affected_returns
from pricestrata.sources.scratch import scratch_scope
from pricestrata.sources.warehouse import Warehouse, get_ticker_date_ranges

log = logging.getLogger(__name__)


def refresh_layers(warehouse: Warehouse) -> None:
    """Refresh silver, then gold, rebuilding a layer if it is missing or its source was replaced."""
    refresh_silver(warehouse)
    refresh_gold(warehouse)


def refresh_silver(warehouse: Warehouse) -> int:
    """Upsert new and corrected bars, plus any bars clipped by the old or new bounds."""
    with warehouse.commit() as txn:
        build_config = txn.note(SILVER_RECIPE_KEY)
        if build_config is None:
            return build_silver(warehouse).rows
        processed_version = build_config["source_version"]
        current_version = txn.version(tables.BRONZE)
        if txn.was_replaced(tables.BRONZE, processed_version):
            return build_silver(warehouse, sigmas=build_config["sigmas"]).rows
        if processed_version == current_version:
            return 0

        bronze_df = txn.read(tables.BRONZE, version_column="version")
        old_bounds = {
            name: Bounds(*pair) for name, pair in build_config["bounds"].items()
        }
        bounds = sigma_bounds(bronze_df, sigmas=build_config["sigmas"])
        is_stale = (
            (col("version") > processed_version)
            | is_clipped(old_bounds)
            | is_clipped(bounds)
        )
        stale_df = bronze_df.filter(is_stale).drop("version")
        row_count = txn.upsert(
            tables.SILVER, add_validity_interval(clip(stale_df, bounds))
        )
        txn.set_note(
            SILVER_RECIPE_KEY,
            build_config | {"source_version": current_version, "bounds": bounds},
        )
    warehouse.tidy(tables.SILVER)
    log.info("%s: rewrote %d rows, clipped to %s", tables.SILVER, row_count, bounds)
    return row_count


@scratch_scope()
def refresh_gold(warehouse: Warehouse) -> int:
    """Upsert the features and labels affected by silver changes and return the label row count."""
    with warehouse.commit() as txn:
        build_config = txn.note(GOLD_RECIPE_KEY)
        if build_config is None:
            return build_gold(warehouse)
        rules = gold.GoldRules(**build_config["rules"])
        processed_version = build_config["source_version"]
        current_version = txn.version(tables.SILVER)
        if txn.was_replaced(tables.SILVER, processed_version):
            return build_gold(warehouse, rules=rules)
        if processed_version == current_version:
            return 0

        changed_df = txn.changes(tables.SILVER, processed_version)
        returns_df, benchmark_df, min_date = recompute_affected_returns(
            txn, tables.SILVER, changed_df, rules
        )
        # A ticker's revised bars form two contiguous ranges: bars from its first change onward, and
        # earlier bars whose return ends on or after it. Bars with an unresolved return lie between.
        features_df = returns_df.filter(is_on_or_after_change("date"))
        pre_change_df = returns_df.filter(~is_on_or_after_change("date"))
        txn.upsert(
            tables.GOLD_FEATURES, features_df, get_ticker_date_ranges(features_df)
        )
        stored_labels_df = txn.read_from(tables.GOLD_LABELS, min_date)
        labels_df = recompute_labels(stored_labels_df, returns_df, benchmark_df, rules)
        ranges_df = get_ticker_date_ranges(features_df).union(
            get_ticker_date_ranges(pre_change_df)
        )
        row_count = txn.upsert(tables.GOLD_LABELS, labels_df, ranges_df)
        txn.set_note(
            GOLD_RECIPE_KEY, build_config | {"source_version": current_version}
        )
    warehouse.tidy(tables.GOLD_FEATURES, tables.GOLD_LABELS)
    log.info("%s: rewrote %d rows", tables.GOLD_LABELS, row_count)
    return row_count
