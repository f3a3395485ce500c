"""Stream the live feed into the stored history.

Each micro-batch is merged into bronze. In the same transaction, derived tables are updated
incrementally from the changed bars, so they are always consistent with bronze and with each other.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from pricestrata.defaults import CLIP_SIGMAS
from pricestrata.models.linear import LinearModel
from pricestrata.operators import gold, winsorize
from pricestrata.operators.revisions import is_on_or_after_change, recompute_labels
from pricestrata.operators.series import get_latest_rows
from pricestrata.plans import tables
from pricestrata.plans.layers import read_backfilled_bars
from pricestrata.plans.nightly import FEED_TABLES, apply_deliveries
from pricestrata.plans.tails import recompute_affected_returns
from pricestrata.schemas import BARS_SCHEMA, KEY_COLUMNS, LABEL_COLUMN, PRICE_COLUMNS
from pricestrata.sources.scratch import create_local_df, scratch_scope, stage
from pricestrata.sources.warehouse import (
    Transaction,
    Snapshot,
    Table,
    Warehouse,
    collect_distinct_dates,
)
from pricestrata.streaming.batches import start_stream

FROZEN_BOUNDS_KEY = "live/frozen_bounds"

MATURING_LABEL_COLUMNS = (
    *KEY_COLUMNS,
    "end_date",
    "stock_fwd_ret",
    "spy_fwd_ret",
    LABEL_COLUMN,
    "hit_2pct",
)


class TableUpdater(Protocol):
    """Keeps a derived ``table`` in sync with bronze."""

    table: Table

    def start(self, commit: Transaction) -> None:
        """Fully refresh ``table`` from bronze, on the first run and after bronze is rebuilt."""

    def update(self, commit: Transaction, changed_df: DataFrame) -> None:
        """Incrementally update ``table`` after the bars in ``changed_df`` are merged into bronze."""


def stream_feed_to_bronze(
    feed_df: DataFrame,
    warehouse: Warehouse,
    updaters: Sequence[TableUpdater],
    interval: str | None = None,
) -> StreamingQuery:
    """Merge ``feed_df`` into bronze as it arrives, and keep the derived tables in sync.

    The ``updaters`` first catch up on changes other jobs made to bronze while the stream was stopped.
    """
    with scratch_scope(), warehouse.commit() as commit:
        commit.create(tables.BRONZE, BARS_SCHEMA)
        _sync_derived_tables(commit, updaters)

    def process_batch(commit: Transaction, batch: DataFrame) -> None:
        apply_deliveries(commit, batch)
        _sync_derived_tables(commit, updaters)

    output_tables = [*FEED_TABLES, *(updater.table for updater in updaters)]
    return start_stream(
        feed_df, warehouse, "history", process_batch, output_tables, interval
    )


@dataclass(frozen=True)
class BoundsUpdater:
    """Publishes the pooled winsorization bounds after each batch.

    Statistics are stored per date and recomputed for the dates a batch affects. Old values are
    never subtracted, so correcting an extreme outlier leaves no residual floating-point error.
    """

    sigmas: float = CLIP_SIGMAS
    table: Table = tables.DAILY_SPREADS

    def start(self, commit: Transaction) -> None:
        """Compute statistics for every date in bronze."""
        commit.replace(
            self.table, winsorize.compute_daily_stats(commit.read(tables.BRONZE))
        )
        self._publish(commit)

    def update(self, commit: Transaction, changed_df: DataFrame) -> None:
        """Recompute statistics for the dates in ``changed_df``."""
        affected_df = commit.read_on(tables.BRONZE, collect_distinct_dates(changed_df))
        commit.upsert(self.table, winsorize.compute_daily_stats(affected_df))
        self._publish(commit)

    def _publish(self, commit: Transaction) -> None:
        running_bounds_df = winsorize.running_bounds(
            commit.read(self.table), self.sigmas
        )
        column_names_df = create_local_df(
            commit.spark, [(name,) for name in PRICE_COLUMNS], "column_name string"
        )
        bounds_df = column_names_df.join(
            get_latest_rows(running_bounds_df, ["column_name"]), "column_name", "left"
        )
        commit.replace(
            tables.LIVE_BOUNDS, bounds_df.drop("date").fillna(0, ["value_count"])
        )


@dataclass(frozen=True)
class ScoreUpdater:
    """Maintains momentum and a prediction for every delivered bar."""

    model: LinearModel
    rules: gold.GoldRules = gold.GoldRules()
    table: Table = tables.LIVE_SCORES

    def start(self, commit: Transaction) -> None:
        """Score the bars that have been delivered so far, if any."""
        # Freeze the bounds now: once the feed is merged, isolating the backfill requires a join
        # with all of bronze.
        _get_frozen_bounds(commit)
        returns_df = gold.stock_returns(commit.read(tables.BRONZE), self.rules)
        commit.replace(self.table, self._scores(returns_df).limit(0))
        if commit.exists(tables.APPLIED_DELIVERIES):
            self.update(commit, commit.read(tables.APPLIED_DELIVERIES))

    def update(self, commit: Transaction, changed_df: DataFrame) -> None:
        """Score the changed bars and rescore the later bars whose window offsets they shift."""
        revision = recompute_affected_returns(
            commit, tables.BRONZE, changed_df, self.rules, _get_frozen_bounds(commit)
        )
        revised_df = revision.returns.filter(is_on_or_after_change("date"))
        delivered_df = commit.read_on(
            tables.APPLIED_DELIVERIES, collect_distinct_dates(revised_df)
        )
        commit.upsert(
            self.table,
            self._scores(revised_df.join(delivered_df, list(KEY_COLUMNS), "left_semi")),
        )

    def _scores(self, returns_df: DataFrame) -> DataFrame:
        return self.model.score(returns_df).select(
            *KEY_COLUMNS, "adj_close", "momentum_12m", "prediction"
        )


@dataclass(frozen=True)
class LabelUpdater:
    """Fills in the labels that could not be computed from the stored history.

    A row is inserted once the stock's forward return is available, and its label stays null until
    the benchmark's is too. The result is therefore independent of which one arrives first.
    """

    rules: gold.GoldRules = gold.GoldRules()
    table: Table = tables.MATURING_LABELS

    def start(self, commit: Transaction) -> None:
        """Record the labels settled by the backfill, then fill in others from earlier deliveries."""
        backfill_df = winsorize.clip(
            read_backfilled_bars(commit), _get_frozen_bounds(commit)
        )
        panel_df = gold.build_gold_panel(backfill_df, self.rules).select(
            *MATURING_LABEL_COLUMNS
        )
        # Nearly all labels are settled, and those rows only need their keys.
        pending_struct = when(
            isnull(LABEL_COLUMN), struct(*panel_df.drop(*KEY_COLUMNS).columns)
        ).alias("waiting")
        ended_df = stage(
            panel_df.filter(col("end_date").isNotNull()).select(
                *KEY_COLUMNS, pending_struct
            )
        )
        commit.replace(
            tables.SETTLED_LABELS,
            ended_df.filter(isnull("waiting")).select(*KEY_COLUMNS),
        )
        commit.replace(
            self.table,
            ended_df.filter(isnotnull("waiting")).select(*KEY_COLUMNS, "waiting.*"),
        )
        if commit.exists(tables.APPLIED_DELIVERIES):
            self.update(commit, commit.read(tables.APPLIED_DELIVERIES))

    def update(self, commit: Transaction, changed_df: DataFrame) -> None:
        """Recompute the labels affected by changed stock or benchmark bars."""
        revision = recompute_affected_returns(
            commit, tables.BRONZE, changed_df, self.rules, _get_frozen_bounds(commit)
        )
        ended_df = revision.returns.filter(is_on_or_after_change("end_date"))
        # Force a sort-merge join: these keys compress so well that Spark might broadcast them
        # regardless of row count.
        settled_df = commit.read_on(
            tables.SETTLED_LABELS, collect_distinct_dates(ended_df)
        ).hint("merge")
        returns_df = ended_df.join(settled_df, list(KEY_COLUMNS), "left_anti")
        stored_df = commit.read_from(self.table, revision.first)
        commit.upsert(
            self.table,
            recompute_labels(stored_df, returns_df, revision.benchmark, self.rules),
        )


def read_matured_labels(snapshot: Snapshot) -> DataFrame:
    """Read the labels that have been filled in from the feed."""
    return snapshot.read(tables.MATURING_LABELS).filter(col(LABEL_COLUMN).isNotNull())


def _sync_derived_tables(commit: Transaction, updaters: Sequence[TableUpdater]) -> None:
    bronze_version = commit.version(tables.BRONZE)
    for updater in updaters:
        progress_key = f"{updater.table}/source_version"
        synced_version = commit.note(progress_key, 0)
        if commit.was_replaced(tables.BRONZE, synced_version):
            updater.start(commit)
        elif synced_version < bronze_version:
            updater.update(commit, commit.changes(tables.BRONZE, synced_version))
        commit.set_note(progress_key, bronze_version)


def _get_frozen_bounds(commit: Transaction) -> dict[str, winsorize.Bounds]:
    """Return the winsorization bounds computed from the backfill only.

    Updating the bounds on each batch would change every clipped bar in the history, so they stay
    frozen until bronze is rebuilt.
    """
    state = commit.note(FROZEN_BOUNDS_KEY, {"version": 0})
    if commit.was_replaced(tables.BRONZE, state["version"]):
        bounds = winsorize.sigma_bounds(read_backfilled_bars(commit))
        state = {"version": commit.version(tables.BRONZE), "bounds": bounds}
        commit.set_note(FROZEN_BOUNDS_KEY, state)
    return state["bounds"]
