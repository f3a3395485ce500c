"""Rebuild every layer and the feature importance report after raw prices are re-downloaded."""

import logging

from pyspark.sql import DataFrame

from pricestrata.defaults import CLIP_SIGMAS
from pricestrata.models.linear import LinearModel
from pricestrata.operators.gold import GoldRules
from pricestrata.plans import ingest, layers, tables
from pricestrata.plans.training import explain_model
from pricestrata.sources.scratch import scratch_scope
from pricestrata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_REPLACED_TABLES = (
    *tables.RAW_LAYER,
    tables.BRONZE,
    tables.DISPLACED_BARS,
    tables.SILVER,
    tables.GOLD_FEATURES,
    tables.GOLD_LABELS,
)


@scratch_scope()
def publish_from_raw(
    warehouse: Warehouse, model: LinearModel, report_path: str
) -> None:
    """Rebuild bronze, silver, gold and the report using the most recent build configs."""
    snapshot = warehouse.snapshot()
    sigmas = snapshot.note(layers.SILVER_RECIPE_KEY, {}).get("sigmas", CLIP_SIGMAS)
    rules = GoldRules(**snapshot.note(layers.GOLD_RECIPE_KEY, {}).get("rules", {}))
    layers.build_bronze(warehouse)
    layers.build_silver(warehouse, sigmas=sigmas)
    layers.build_gold(warehouse, rules=rules)
    explain_model(model, warehouse.read(tables.GOLD_FEATURES), report_path)


def reload_and_republish(
    warehouse: Warehouse, batch_df: DataFrame, model: LinearModel, report_path: str
) -> list[str]:
    """Reload the ranges in ``batch_df``, rebuild downstream outputs and vacuum superseded data.

    Only data written by this run is deleted. Returns the superseded directories of earlier runs.
    """
    ingest.replace_ranges(warehouse, batch_df)
    with warehouse.commit() as txn:
        for table in filter(txn.exists, tables.RAW_LAYER):
            txn.compact(table)
    publish_from_raw(warehouse, model, report_path)
    warehouse.free_replaced(*_REPLACED_TABLES)
    orphaned_dirs = warehouse.unlisted_folders(*_REPLACED_TABLES)
    log.info(
        "republished; %d replaced folders of earlier runs can be removed",
        len(orphaned_dirs),
    )
    return orphaned_dirs
