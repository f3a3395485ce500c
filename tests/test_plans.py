"""Test that physical plans have the shuffles, broadcasts and pushdowns needed to scale."""

import math
import re

import pytest

from pricestrata.operators import audits, gold, ranking, technical
from pricestrata.queries.market import MarketContext
from pricestrata.queries.nightly import nightly_upsert
from pricestrata.sources import csv_files, scratch, vendor


@pytest.fixture(scope="module")
def market(spark, data_dir):
    """Return a MarketContext whose session has automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return MarketContext(session, data_dir)


def plan(df) -> str:
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


def get_shuffle_exchanges(df) -> list[str]:
    return re.findall(r"- Exchange (\w+(?:\([^\d]+)?)", plan(df))


def test_cleaning_pushes_down_filters_and_partially_deduplicates_before_single_shuffle(
    market,
):
    plan_text = plan(market.clean_bars)
    assert get_shuffle_exchanges(market.clean_bars) == [
        "hashpartitioning(ticker, date, "
    ]
    assert plan_text.index("Exchange") < plan_text.index("partial_min")
    assert (
        "GreaterThan(volume,0)" in plan_text and "GreaterThan(close,0.0)" in plan_text
    )


@pytest.mark.parametrize("derive", [gold.gold_features, technical.technical_features])
def test_per_ticker_windows_share_one_shuffle(market, derive):
    assert get_shuffle_exchanges(derive(market.silver)) == ["hashpartitioning(ticker, "]


@pytest.mark.parametrize("derive", [gold.gold_labels, gold.multi_horizon_labels])
def test_labels_prune_to_three_columns_and_broadcast_benchmark(market, derive):
    labels_df = derive(market.silver)
    assert get_shuffle_exchanges(labels_df) == ["hashpartitioning(ticker, "] * 2
    assert "BroadcastHashJoin" in plan(labels_df) and "EqualTo(ticker,SPY)" in plan(
        labels_df
    )
    assert set(re.findall(r"ReadSchema: (\S+)", plan(labels_df))) == {
        "struct<date:date,adj_close:double,ticker:string>"
    }


def test_parsing_splits_each_vendor_file_once_without_shuffle_or_python_udf(market):
    lines_df = vendor.parse_lines(vendor.inspect_files(market.read("vendor_files")))
    plan_text = plan(vendor.bad_lines(lines_df))
    assert plan_text.count("split(replace(body") == plan_text.count("split(line") == 1
    assert "Exchange" not in plan_text and "Python" not in plan_text


def test_ticker_list_is_broadcast_to_avoid_shuffling_vendor_files(market):
    files_df = vendor.inspect_files(
        market.read("vendor_files"), market.read("securities")
    )
    files_plan, _ = plan(vendor.parse_lines(files_df)).split("BroadcastExchange")
    assert "body" in files_plan and "Exchange" not in files_plan


def test_venue_calendar_join_does_not_shuffle_bars(market):
    gaps_df = audits.calendar_gaps(market.bronze, market.read("securities"))
    assert set(get_shuffle_exchanges(gaps_df)) == {"hashpartitioning(ticker, "}


def test_technical_feature_partitions_scale_with_row_count(market, monkeypatch):
    monkeypatch.setattr(scratch, "SORTED_TASK_ROWS", 10)
    plan_text = plan(technical.technical_features(market.silver))
    assert (
        f"hashpartitioning(ticker, {math.ceil(market.silver.count() / 10)})"
        in plan_text
    )
    assert plan_text.count("Sort [") == 3


def test_daily_rank_partitions_scale_with_row_count(market, monkeypatch):
    monkeypatch.setattr(scratch, "SORTED_TASK_ROWS", 10)
    ranked_df = ranking.with_midranks(market.silver, ["close", "volume"], ["date"])
    assert get_shuffle_exchanges(ranked_df) == ["hashpartitioning(date, "]
    assert f"hashpartitioning(date, {math.ceil(market.silver.count() / 10)})" in plan(
        ranked_df
    )


def test_panel_range_partitioned_by_ticker_is_not_reshuffled(market):
    panel_df = gold.build_gold_panel(
        csv_files.range_partition(market.silver, ["ticker"])
    )
    stocks_plan, _ = plan(panel_df).split("BroadcastExchange")
    assert re.findall(r"- Exchange (\w+)", stocks_plan) == ["rangepartitioning"]


def test_upsert_does_not_join_unchanged_bars_to_deliveries(market):
    merged_df = nightly_upsert(market.spark, market.folder)
    plan_root = merged_df._jdf.queryExecution().optimizedPlan()
    assert plan_root.nodeName() == "Union"
    assert "LeftOuter" not in plan_root.children().head().toString()
