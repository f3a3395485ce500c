from datetime import date

import numpy as np
import pandas as pd
import pytest

from pricestrata.operators import gold
from pricestrata.operators.series import (
    forward_fill,
    month_end_snapshot,
    add_validity_interval,
)
from pricestrata.operators.technical import technical_features
from pricestrata.operators.training import complete_rows
from pricestrata.schemas import LABEL_COLUMN
from tests.building import make_bar, collect_column, make_date, frame

RULES = gold.GoldRules(benchmark="MKT", lookback=2, horizon=2)


def make_price_series(ticker, prices):
    return [
        make_bar(ticker, day, adj_close=price)
        for day, price in enumerate(prices, start=1)
    ]


@pytest.fixture
def silver(spark):
    benchmark_bars = make_price_series("MKT", [100.0, 100.0, None, 125.0, 150.0, 100.0])
    del benchmark_bars[2]
    stock_bars = make_price_series("A", [8.0, 10.0, None, 20.0, 5.0, 20.0])
    return frame(
        spark, stock_bars + benchmark_bars + make_price_series(None, [1.0] * 6)
    )


def test_stock_and_benchmark_returns_use_their_own_trading_calendars(silver):
    panel = gold.build_gold_panel(silver, RULES).orderBy("date").toArrow().to_pydict()
    assert panel["ticker"] == ["A"] * 6
    assert panel["adj_close"] == [8, 10, None, 20, 5, 20]
    assert panel["momentum_12m"] == [None, None, 0.25, 1, -0.5, 0]
    assert panel["stock_fwd_ret"] == [0.25, 1, -0.5, 0, None, None]
    assert panel["spy_fwd_ret"] == pytest.approx([0.25, 0.5, None, -0.2, None, None])
    assert panel[LABEL_COLUMN] == pytest.approx([0, 0.5, None, 0.2, None, None])
    assert panel["hit_2pct"] == [0, 1, 0, 1, 0, 0]
    assert panel["label_end"] == [
        make_date(4),
        make_date(5),
        None,
        make_date(6),
        None,
        None,
    ]


def test_training_rows_require_all_features_and_label(silver):
    assert collect_column(
        complete_rows(gold.build_gold_panel(silver, RULES)), "date"
    ) == [make_date(4)]


def test_hit_threshold_is_inclusive(silver):
    rules = gold.GoldRules("MKT", horizon=2, threshold=0.5)
    assert collect_column(gold.gold_labels(silver, rules), "hit_2pct") == [
        0,
        1,
        0,
        0,
        0,
        0,
    ]


def test_forward_return_equals_momentum_at_horizon_end(silver):
    labels_df = gold.multi_horizon_labels(silver, [1, 3], RULES)
    for horizon in (1, 3):
        horizon_df = labels_df.where(f"horizon = {horizon}")
        assert (
            collect_column(horizon_df, "stock_fwd_ret")[:-horizon]
            == collect_column(horizon_df, "momentum")[horizon:]
        )


def test_return_is_null_for_zero_base_price_but_computed_for_negative(spark):
    features_df = gold.gold_features(
        frame(spark, make_price_series("A", [0.0, -2.0, 5.0, 4.0])), RULES
    )
    assert collect_column(features_df, "momentum_12m") == [None, None, None, -3.0]


def test_forward_fill_does_not_backfill_or_cross_tickers(spark):
    bars_df = frame(
        spark, make_price_series("A", [3.0]) + make_price_series("B", [None, 0.0, None])
    )
    filled_df = forward_fill(bars_df).where("ticker = 'B'")
    assert collect_column(filled_df, "filled_price") == [None, 0.0, 0.0]
    assert collect_column(filled_df, "source_date") == [
        None,
        make_date(2),
        make_date(2),
    ]


def test_validity_interval_spans_months_without_bars(spark):
    bars_df = frame(spark, [make_bar(on=5), make_bar(on=31), make_bar(on=95)])
    intervals_df = add_validity_interval(bars_df, close_intervals=True)
    assert collect_column(intervals_df, "valid_to") == [
        make_date(31),
        make_date(95),
        None,
    ]
    snapshot_df = month_end_snapshot(bars_df).select(
        "month_end", "bar_date", "age_days"
    )
    assert sorted(snapshot_df.collect()) == [
        (date(2020, 1, 31), make_date(31), 0),
        (date(2020, 2, 29), make_date(31), 29),
        (date(2020, 3, 31), make_date(31), 60),
        (date(2020, 4, 30), make_date(95), 26),
    ]


def test_rolling_statistics_stay_precise_after_outlier_leaves_window(spark):
    prices = pd.Series(np.random.default_rng(0).uniform(9, 11, 23))
    prices[3] = 1e14
    silver_df = frame(spark, make_price_series("A", prices))
    result = technical_features(silver_df, bars=5).orderBy("date").toPandas()
    volatility = (
        prices.pct_change().rolling(5).apply(lambda window: window.std()) * 252**0.5
    )
    np.testing.assert_allclose(result.volatility_12m, volatility, rtol=1e-12)
    np.testing.assert_allclose(
        result.average_12m, prices.rolling(5).apply(np.mean), rtol=1e-12
    )
    np.testing.assert_allclose(
        result.drawdown_12m, prices / prices.rolling(5).max() - 1
    )
