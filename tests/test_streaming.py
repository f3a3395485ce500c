"""Test that each stream matches its reference SQL despite out-of-order batches and restarts."""

import os
import time

import pytest
from pyspark.sql import DataFrameReader

from pricestrata.cli import main
from pricestrata.models.linear import model_in_use
from pricestrata.operators.gold import GoldRules
from pricestrata.plans import ingest, layers, tables
from pricestrata.sources.inputs import InputReader
from pricestrata.streaming import feed, history
from pricestrata.streaming.downloads import stream_downloads
from tests.awkward import generate_edge_case_tables, write_rows
from tests.building import (
    make_bar,
    collect_column,
    make_date,
    make_delivery,
    frame,
    stop_at,
    get_partition_years,
)
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture
def inputs(spark, awkward_dir):
    return InputReader(spark, awkward_dir)


@pytest.fixture
def run_roughly(spark, tmp_path, monkeypatch):
    """Stream a table as three files, failing once before a batch is committed and once after."""

    def run(table, start_query, output_table):
        rows = generate_edge_case_tables()[table]

        def write_part(part):
            path = tmp_path / f"{table}.parquet" / f"{part}.parquet"
            write_rows(path, table, rows[part::3])
            # Set each file's modification time to a month before that of the previous file.
            os.utime(path, (time.time() - part * 30 * 86_400,) * 2)

        def process_available_files():
            start_query(
                InputReader(spark, str(tmp_path)).stream(table, files_per_batch=1)
            ).awaitTermination()

        write_part(0)
        with monkeypatch.context() as patch, pytest.raises(Exception, match="NoneType"):
            patch.setattr("pricestrata.sources.warehouse.Warehouse.tidy", None)
            process_available_files()
        write_part(1)
        with stop_at(output_table):
            process_available_files()
        write_part(2)
        process_available_files()

    return run


def make_all_updaters(input_reader):
    model = model_in_use(input_reader.read("linear_models"))
    return history.BoundsUpdater(), history.ScoreUpdater(model), history.LabelUpdater()


def assert_derived_tables_up_to_date(snapshot, folder):
    assert_same_rows(
        snapshot.read(tables.LIVE_BOUNDS), run_sql(folder, "stream_sigma_bounds")
    )
    assert_same_rows(
        snapshot.read(tables.LIVE_SCORES), run_sql(folder, "stream_momentum_scores")
    )
    assert_same_rows(
        history.read_matured_labels(snapshot), run_sql(folder, "stream_matured_labels")
    )


def test_downloads_are_ingested_into_raw_layer_exactly_once(
    warehouse, inputs, run_roughly
):
    tickers = inputs.read("securities")
    run_roughly(
        "vendor_files",
        lambda files: stream_downloads(files, warehouse, tickers),
        tables.BAD_LINES,
    )
    expected = run_sql(inputs.folder, "stream_vendor_ingest")
    assert_same_rows(warehouse.read(tables.LANDED_BARS), expected)
    assert layers.read_raw_bars(warehouse.snapshot()).count() == expected.num_rows
    audit = run_sql(inputs.folder, "vendor_file_audit").to_pandas()
    assert warehouse.read(tables.BAD_LINES).count() == audit.bad_lines.sum()
    assert (
        warehouse.read(tables.UNUSABLE_FILES).count()
        == (audit.status != "loaded").sum()
    )


def test_latest_bars_match_reference_sql(warehouse, awkward_dir, run_roughly):
    run_roughly(
        "nightly_bars",
        lambda bars: feed.stream_latest_bars(bars, warehouse),
        tables.LATEST_BARS,
    )
    assert_same_rows(
        warehouse.read(tables.LATEST_BARS), run_sql(awkward_dir, "stream_latest_bars")
    )
    hourly_quality = run_sql(awkward_dir, "stream_feed_quality").to_pandas()
    rejected_count = (
        hourly_quality.unkeyed_count.sum() + hourly_quality.invalid_count.sum()
    )
    assert warehouse.read(tables.UNUSABLE_DELIVERIES).count() == rejected_count


def test_feed_quality_matches_reference_sql(warehouse, awkward_dir, run_roughly):
    run_roughly(
        "nightly_bars",
        lambda bars: feed.stream_feed_quality(bars, warehouse),
        tables.FEED_QUALITY,
    )
    assert_same_rows(
        warehouse.read(tables.FEED_QUALITY), run_sql(awkward_dir, "stream_feed_quality")
    )


def test_single_day_batch_reads_only_required_year_partitions(
    spark, warehouse, inputs, tmp_path, monkeypatch
):
    bars = [
        make_bar(ticker, day, 10.0 + day % 7)
        for ticker in ("A", "SPY")
        for day in range(1, 2_100)
    ]
    layers.build_bronze(warehouse, frame(spark, [*bars, make_bar("YOUNG", 2_099)]))
    (tmp_path / "nightly_bars.parquet").mkdir()
    source = InputReader(spark, str(tmp_path)).stream("nightly_bars")

    def ingest_day(day):
        deliveries = [
            make_delivery(day + i, 0, ticker=t, on=day)
            for i, t in enumerate(["A", "SPY", "YOUNG"])
        ]
        write_rows(
            tmp_path / "nightly_bars.parquet" / f"{day}.parquet",
            "nightly_bars",
            deliveries,
        )
        history.stream_feed_to_bronze(
            source, warehouse, make_all_updaters(inputs)
        ).awaitTermination()

    ingest_day(2_100)
    read_paths = []
    read_parquet = DataFrameReader.parquet
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda reader, *paths: read_paths.extend(paths) or read_parquet(reader, *paths),
    )
    ingest_day(2_110)
    assert get_partition_years(read_paths) == {2024, 2025}
    matured_labels = history.read_matured_labels(warehouse.snapshot())
    assert collect_column(matured_labels, "date") == [
        make_date(day - GoldRules().horizon) for day in (2_100, 2_101)
    ]


def test_streamed_bars_support_quality_checks_reload_and_backfill(
    spark, warehouse, tmp_path, capsys
):
    lines = [f"2020-01-0{day},1,1,1,1,1,999" for day in (1, 2, 3)]
    body = "\n".join(["Date,Open,High,Low,Close,Adj Close,Volume", *lines])
    download = {"file_id": 1, "ticker": "A", "body": body}
    write_rows(tmp_path / "vendor_files.parquet", "vendor_files", [download])
    input_reader = InputReader(spark, str(tmp_path))
    stream_downloads(input_reader.stream("vendor_files"), warehouse).awaitTermination()
    assert main(["check", "--warehouse", warehouse.root.path]) == 0
    assert "min_rows|3|" in capsys.readouterr().out.replace(" ", "")

    ingest.replace_ranges(warehouse, frame(spark, [make_bar(on=2)]))
    layers.build_bronze(warehouse)
    assert collect_column(warehouse.read(tables.BRONZE), "close") == [1, 10, 1]
    ingest.backfill_raw(warehouse, input_reader.read("vendor_files"), end=make_date(3))
    assert collect_column(layers.read_raw_bars(warehouse.snapshot()), "date") == [
        make_date(1),
        make_date(2),
        make_date(3),
    ]
