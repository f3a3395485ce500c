"""Test that batches with too many keys to broadcast leave the stored history in place."""

import pytest

from pricestrata.operators import gold, winsorize
from pricestrata.plans import layers, nightly, tables
from pricestrata.plans.refresh import refresh_layers
from pricestrata.queries.market import MarketContext
from pricestrata.sources import scratch
from pricestrata.sources.warehouse import (
    Warehouse,
    get_ticker_date_ranges,
    prefilter_by_key_ranges,
)
from pricestrata.streaming.history import FROZEN_BOUNDS_KEY, LabelUpdater, ScoreUpdater
from tests.building import make_bar, make_delivery, make_feed_df, frame

RULES = gold.GoldRules(lookback=3, horizon=3)
HISTORY_BARS = [
    make_bar(ticker, day, 10.0 + day)
    for ticker in ("A", "B", "SPY")
    for day in range(1, 61)
]


@pytest.fixture(autouse=True)
def few_broadcast_rows(monkeypatch):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 8)


def test_large_refresh_matches_rebuild_without_rewriting_existing_files(
    spark, warehouse
):
    warehouse.replace(
        tables.BRONZE, frame(spark, HISTORY_BARS[:44] + HISTORY_BARS[45:]).coalesce(1)
    )
    layers.build_silver(warehouse)
    layers.build_gold(warehouse, rules=RULES)
    transforms = {
        tables.GOLD_FEATURES: gold.gold_features,
        tables.GOLD_LABELS: gold.gold_labels,
    }
    original_files = {
        table: set(warehouse.read(table).inputFiles()) for table in transforms
    }
    late_arrival = make_delivery(1, 0, on=45)
    correction = make_delivery(2, 0, ticker="SPY", on=20)
    nightly.merge_feed(
        warehouse,
        make_feed_df(
            spark, late_arrival, correction, make_delivery(3, 0, ticker="B", on=61)
        ),
    )
    refresh_layers(warehouse)
    for table, transform in transforms.items():
        stored_df = warehouse.read(table)
        rebuilt_df = transform(warehouse.read(tables.SILVER), RULES)
        assert sorted(stored_df.collect()) == sorted(rebuilt_df.collect())
        assert original_files[table] < set(stored_df.inputFiles())


def test_compaction_drops_accumulated_rows_superseded_by_range_upserts(
    spark, warehouse
):
    bars_df = frame(spark, HISTORY_BARS).coalesce(1)
    warehouse.replace(tables.BRONZE, bars_df)
    original_files = set(warehouse.read(tables.BRONZE).inputFiles())
    with warehouse.commit() as commit:
        commit.upsert(tables.BRONZE, bars_df, get_ticker_date_ranges(bars_df))
    warehouse.tidy(tables.BRONZE)
    stored_df = warehouse.read(tables.BRONZE)
    assert stored_df.count() == len(HISTORY_BARS) and original_files.isdisjoint(
        stored_df.inputFiles()
    )


def test_prefilter_keeps_only_batch_key_ranges_and_matches_null_keys(spark):
    null_key_bars = [make_bar(None, 5), make_bar("B", date=None)]
    batch_df = frame(spark, HISTORY_BARS[50:60] + null_key_bars)
    filtered_df = prefilter_by_key_ranges(
        frame(spark, HISTORY_BARS + null_key_bars), batch_df, batch_df.count()
    )
    assert sorted(filtered_df.collect(), key=str) == sorted(batch_df.collect(), key=str)


def test_settled_labels_do_not_write_one_file_per_shuffle_partition(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "false"
    )
    warehouse = Warehouse(session, str(tmp_path))
    stock_bars = [make_bar(ticker, day) for ticker in "ABCDEF" for day in range(1, 7)]
    warehouse.replace(tables.BRONZE, frame(session, stock_bars + HISTORY_BARS[120:125]))
    with warehouse.commit() as commit:
        LabelUpdater(RULES).start(commit)
    settled_df = warehouse.read(tables.SETTLED_LABELS)
    assert (settled_df.count(), warehouse.read(tables.MATURING_LABELS).count()) == (
        12,
        6,
    )
    assert len(settled_df.inputFiles()) == 1


def test_score_updater_freezes_winsorization_bounds_before_first_batch(
    spark, warehouse, data_dir
):
    warehouse.replace(tables.BRONZE, frame(spark, HISTORY_BARS).coalesce(1))
    with warehouse.commit() as commit:
        ScoreUpdater(MarketContext(spark, data_dir).model, RULES).start(commit)
    bounds = winsorize.sigma_bounds(warehouse.read(tables.BRONZE))
    assert warehouse.snapshot().note(FROZEN_BOUNDS_KEY)["bounds"]["close"] == list(
        bounds["close"]
    )
