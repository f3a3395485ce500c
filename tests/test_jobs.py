"""Test batch job outputs, atomicity on failure and idempotency on rerun."""

from pathlib import Path

import pytest

from pricestrata.models.linear import model_in_use
from pricestrata.operators.gold import GoldRules
from pricestrata.operators.grades import attach_signals, grade_securities
from pricestrata.operators.quality import QualityError
from pricestrata.plans import (
    ingest,
    layers,
    nightly,
    refresh,
    registry,
    tables,
    training,
)
from pricestrata.plans.republish import reload_and_republish
from pricestrata.queries import layers as layer_queries
from pricestrata.schemas import MissingColumnsError
from pricestrata.sources.csv_files import get_latest_export_path
from pricestrata.sources.inputs import InputReader
from pricestrata.sources.warehouse import Warehouse
from tests.awkward import write_tables
from tests.building import (
    make_bar,
    collect_column,
    make_date,
    make_delivery,
    make_feed_df,
    frame,
    stop_at,
)
from tests.comparing import assert_same_rows, run_sql

RULES = GoldRules(benchmark="MKT", lookback=3, horizon=3)
DERIVED = tables.SILVER, tables.GOLD_FEATURES, tables.GOLD_LABELS


@pytest.fixture
def inputs(spark, awkward_dir):
    return InputReader(spark, awkward_dir)


def build_layers(warehouse, bars_df, rules=RULES):
    layers.build_bronze(warehouse, bars_df)
    layers.build_silver(warehouse)
    layers.build_gold(warehouse, rules=rules)


def get_table_versions(warehouse):
    snapshot = warehouse.snapshot()
    return {table: snapshot.version(table) for table in snapshot.tables()}


def history(spark):
    """Build bars for three tickers over days 1-20, with day 8 missing."""
    days = [day for day in range(1, 21) if day != 8]
    return frame(
        spark,
        [
            make_bar(ticker, day, 10.0 + day * i % 7)
            for i, ticker in enumerate(["A", "B", "MKT"], 1)
            for day in days
        ],
    )


def test_backfill_reports_loaded_and_rejected_counts(warehouse, inputs, awkward_dir):
    report = ingest.backfill_raw(
        warehouse, inputs.read("vendor_files"), inputs.read("securities")
    )
    audit_pdf = run_sql(awkward_dir, "vendor_file_audit").to_pandas()
    loaded_counts = (
        audit_pdf[audit_pdf.loaded_rows > 0].groupby("ticker").loaded_rows.sum()
    )
    assert report == (
        loaded_counts.sum(),
        len(loaded_counts),
        audit_pdf.bad_lines.sum(),
        (audit_pdf.status != "loaded").sum(),
    )
    assert dict(warehouse.read(tables.LOAD_COUNTS).collect()) == loaded_counts.to_dict()


def test_append_raw_is_idempotent_and_requires_all_columns(spark, warehouse):
    batch_df = frame(spark, [make_bar(), make_bar()])
    with stop_at(tables.RAW):
        ingest.append_raw(warehouse, batch_df, "monday")
    appended_counts = [
        ingest.append_raw(warehouse, batch_df, batch_id)
        for batch_id in ("monday", "monday", "tuesday")
    ]
    assert appended_counts == [2, 0, 2]
    with pytest.raises(MissingColumnsError):
        ingest.append_raw(warehouse, batch_df.drop("close"), "wednesday")
    assert warehouse.read(tables.RAW).count() == 4


def test_replace_ranges_deletes_in_range_dates_missing_from_batch(spark, warehouse):
    unaffected_bars = [make_bar("B", 3), make_bar(None, 3)]
    warehouse.replace(
        tables.RAW,
        frame(spark, [make_bar(on=day) for day in (1, 2, 3, 3, 5)] + unaffected_bars),
    )
    batch = [
        make_bar(on=2, price=2.0),
        make_bar(on=2, price=2.0),
        make_bar(on=4, price=4.0),
    ]
    with stop_at(tables.RAW):
        ingest.replace_ranges(warehouse, frame(spark, batch))
    assert warehouse.read(tables.RAW).count() == 7
    for _ in range(2):
        ingest.replace_ranges(warehouse, frame(spark, batch))
        assert_same_rows(
            warehouse.read(tables.RAW),
            frame(spark, [make_bar(on=1), make_bar(on=5), *batch, *unaffected_bars]),
        )


def test_failed_raw_quality_checks_block_downstream_layers(
    spark, warehouse, inputs, tmp_path
):
    with pytest.raises(QualityError, match="min_rows"):
        layers.rebuild_layers(
            warehouse,
            "run",
            inputs.read("vendor_files"),
            start=make_date(1),
            end=make_date(2),
        )
    assert not warehouse.snapshot().exists(tables.BRONZE)
    empty_input_dir = write_tables(tmp_path, {"vendor_files": [], "securities": []})
    assert layer_queries.full_rebuild(spark, empty_input_dir).collect() == [
        ("raw", 0, 0, None, None, 0, None)
    ]


def test_stale_or_replayed_delivery_does_not_overwrite_newer_one(spark, warehouse):
    latest_feed_df = make_feed_df(
        spark,
        make_delivery(7, 5, price=7.0),
        make_delivery(6, 5, price=6.0),
        make_delivery(9, 9, volume=0),
    )
    nightly.merge_feed(warehouse, latest_feed_df)
    merged_version = warehouse.snapshot().version(tables.BRONZE)
    nightly.merge_feed(
        warehouse,
        make_feed_df(spark, make_delivery(8, 4, price=8.0)).union(latest_feed_df),
    )
    assert warehouse.snapshot().version(tables.BRONZE) == merged_version
    assert collect_column(warehouse.read(tables.BRONZE), "close") == [7.0]
    assert collect_column(warehouse.read(tables.REJECTED_DELIVERIES), "reason") == [
        "invalid"
    ]
    with pytest.raises(
        MissingColumnsError, match="feed lacks required columns: received_at"
    ):
        nightly.merge_feed(warehouse, latest_feed_df.drop("received_at"))


def test_bronze_rebuild_preserves_merged_feed(spark, warehouse):
    nightly.merge_feed(
        warehouse, make_feed_df(spark, make_delivery(1, 0, on=2, price=2.0))
    )
    assert layers.build_bronze(
        warehouse, frame(spark, [make_bar(on=1), make_bar(on=2), make_bar(on=2)])
    ) == (3, 2)
    assert collect_column(warehouse.read(tables.BRONZE), "close") == [10.0, 2.0]


def test_nightly_refresh_rewrites_one_bar_and_two_labels_per_stock(spark, warehouse):
    build_layers(warehouse, history(spark))
    deliveries = [
        make_delivery(i, 0, ticker=ticker, on=21)
        for i, ticker in enumerate(["A", "B", "MKT"])
    ]
    nightly.merge_feed(warehouse, make_feed_df(spark, *deliveries))
    assert (refresh.refresh_silver(warehouse), refresh.refresh_gold(warehouse)) == (
        3,
        4,
    )
    assert (refresh.refresh_silver(warehouse), refresh.refresh_gold(warehouse)) == (
        0,
        0,
    )


def test_successive_incremental_refreshes_match_full_rebuild(
    spark, warehouse, tmp_path
):
    build_layers(warehouse, history(spark))
    scenarios = {
        "a late benchmark bar shifts all stocks' labels": {"ticker": "MKT", "on": 8},
        "a late wild bar shifts offsets and is clipped": {
            "ticker": "A",
            "on": 8,
            "price": 500.0,
        },
        "a wilder bar elsewhere unclips it": {"ticker": "NEW", "on": 21, "price": 9e4},
    }
    for i, overrides in enumerate(scenarios.values()):
        nightly.merge_feed(
            warehouse, make_feed_df(spark, make_delivery(i, i, **overrides))
        )
        refresh.refresh_layers(warehouse)
        rebuilt_warehouse = Warehouse(spark, str(tmp_path / f"rebuilt-{i}"))
        build_layers(rebuilt_warehouse, warehouse.read(tables.BRONZE))
        for table in DERIVED:
            assert_same_rows(warehouse.read(table), rebuilt_warehouse.read(table))


def test_refresh_lookback_spans_trading_suspension_and_null_prices(
    spark, warehouse, tmp_path
):
    days = [1, 2, 3, 4, *range(700, 705)]
    bars = [make_bar("MKT", day, 10.0 + day % 3) for day in days]
    bars += [make_bar("SUSPENDED", day, 10.0 + day) for day in days[:4]]
    bars += [
        make_bar("UNPRICED", day, adj_close=11.0 if day < 5 else None) for day in days
    ]
    build_layers(warehouse, frame(spark, bars))
    tickers = ["MKT", "SUSPENDED", "UNPRICED"]
    deliveries = [
        make_delivery(i, 0, ticker=ticker, on=705) for i, ticker in enumerate(tickers)
    ]
    nightly.merge_feed(warehouse, make_feed_df(spark, *deliveries))
    refresh.refresh_layers(warehouse)
    rebuilt_warehouse = Warehouse(spark, str(tmp_path / "rebuilt"))
    build_layers(rebuilt_warehouse, warehouse.read(tables.BRONZE))
    for table in DERIVED:
        assert_same_rows(warehouse.read(table), rebuilt_warehouse.read(table))


def test_repeated_reload_does_not_increase_storage(spark, warehouse, inputs, tmp_path):
    warehouse.replace(tables.RAW, history(spark))
    batch_df = frame(spark, [make_bar(on=3), make_bar(on=9)])
    model = model_in_use(inputs.read("linear_models"))
    storage_stats = []
    for _ in range(2):
        assert (
            reload_and_republish(warehouse, batch_df, model, str(tmp_path / "report"))
            == []
        )
        storage_stats.append(
            (len(list(tmp_path.rglob("_SUCCESS"))), warehouse.read(tables.RAW).count())
        )
    assert storage_stats == [(6, 53)] * 2


def test_features_and_labels_are_published_atomically(spark, warehouse):
    build_layers(warehouse, history(spark))
    nightly.merge_feed(warehouse, make_feed_df(spark, make_delivery(1, 0, on=21)))
    with stop_at(tables.GOLD_LABELS):
        refresh.refresh_layers(warehouse)
    assert [warehouse.read(table).count() for table in DERIVED] == [58, 38, 38]
    refresh.refresh_layers(warehouse)
    assert [warehouse.read(table).count() for table in DERIVED] == [58, 39, 39]


def test_weekend_retraining_is_idempotent_and_retains_older_models(
    spark, warehouse, inputs, tmp_path
):
    build_layers(warehouse, inputs.read("raw_prices"), GoldRules())
    runs = [
        training.run_weekend_retraining(warehouse, run_id, str(tmp_path / "report"))
        for run_id in ("w1", "w1", "w2")
    ]
    assert [model_id for model_id, _ in runs] == [1, 1, 2]
    assert registry.load_linear(warehouse.snapshot(), 1).model_id == 1
    assert registry.load_linear(warehouse.snapshot()).model_id == 2

    export_dir = get_latest_export_path(spark, str(tmp_path / "report"))
    [report_path] = Path(export_dir.removeprefix("file:")).glob("*.csv")
    header, *lines = report_path.read_text().splitlines()
    assert header == "feature,mean_abs_shap"
    assert [line.split(",")[0] for line in lines] == collect_column(
        runs[-1][1], "feature", "importance_rank"
    )
