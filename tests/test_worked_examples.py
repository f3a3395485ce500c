"""Test reports and backtests on small datasets with hand-calculated expected results."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col
from pricestrata.models.linear import LinearModel
from pricestrata.operators import (
    audits,
    grades,
    metrics,
    monitoring,
    portfolio,
    targets,
)
from pricestrata.operators.corporate_actions import infer_corporate_actions
from pricestrata.operators.gold import GoldRules, with_sector_excess
from pricestrata.operators.replay import replay_scores
from pricestrata.schemas import LABEL_COLUMN, TRADING_COSTS_SCHEMA
from pricestrata.sources.scratch import create_local_df
from tests.building import make_bar, make_date, make_delivery, make_feed_df, frame

JANUARY, FEBRUARY, MARCH = (date(2020, month, 1) for month in (1, 2, 3))


def assert_rows(df, *expected):
    actual = df.orderBy(*df.columns).collect()
    assert [tuple(row) for row in actual] == [pytest.approx(row) for row in expected]


@pytest.fixture
def picks(spark):
    rows = [(JANUARY, "A"), (JANUARY, "B"), (FEBRUARY, "A")]
    return create_local_df(spark, rows, "month date, ticker string")


@pytest.fixture
def month_ends(spark):
    prices = {
        "A": (10.0, 12.0, 6.0),
        "B": (10.0, 10.0, 10.0),
        "SPY": (100.0, 105.0, 105.0),
    }
    return frame(
        spark,
        [
            make_bar(t, day, p)
            for t in prices
            for day, p in zip((31, 60, 91), prices[t])
        ],
    )


def test_selects_top_quintile_by_latest_prediction_of_month(spark):
    rows = [(ticker, make_date(9), 1.0) for ticker in "FEDCB"] + [
        ("A", make_date(1), 9.0),
        ("A", make_date(2), 0.0),
    ]
    scored = create_local_df(spark, rows, "ticker string, date date, prediction double")
    monthly_picks = portfolio.select_monthly_picks(scored).select(
        "ticker", "pick_rank", "weight"
    )
    assert_rows(monthly_picks, ("B", 1, 0.5), ("C", 2, 0.5))


def test_backtest_returns_and_annual_metrics(picks, month_ends):
    monthly_returns = portfolio.backtest(picks, month_ends)
    assert_rows(
        monthly_returns,
        (FEBRUARY, 2, 0.1, 0.05, 0.05, 1.1),
        (MARCH, 1, -0.5, 0, -0.5, 0.55),
    )
    tracking_error = 0.55 / math.sqrt(2) * math.sqrt(12)
    ratio = portfolio.information_ratio(monthly_returns)
    assert_rows(ratio, (2020, 2, -2.7, tracking_error, -2.7 / tracking_error))
    assert_rows(portfolio.annual_turnover(picks), (2020, 1, 0, 1, 0.5))


def test_net_backtest_applies_trading_costs_by_venue_and_month(
    spark, picks, month_ends
):
    venues = create_local_df(
        spark, [("A", "N"), ("B", "S")], "ticker string, venue string"
    )
    cost_rows = [
        (1, "N", JANUARY, 100, 0),
        (2, "N", MARCH, -1, 0),
        (3, "S", MARCH, 0, 40),
    ]
    costs = create_local_df(spark, cost_rows, TRADING_COSTS_SCHEMA)
    assert_rows(
        portfolio.net_backtest(picks, month_ends, month_ends, venues, costs),
        (FEBRUARY, 2, 0.1, 1.0, 0.005, 1, 0.095, 0.05, 0.045, 1.095),
        (MARCH, 1, -0.5, 1.0, 0.007, 0, -0.507, 0, -0.507, 1.095 * 0.493),
    )


def test_alpha_is_measured_against_matching_sector_fund(spark):
    rows = [
        ("A", make_date(1), 0.3),
        ("B", make_date(1), 0.1),
        ("UNLISTED", make_date(1), 0.9),
    ]
    returns = create_local_df(
        spark, rows, "ticker string, date date, stock_fwd_ret double"
    )
    sectors = create_local_df(
        spark, [("A", "ore"), ("B", "ore")], "ticker string, sector string"
    )
    funds = frame(
        spark, [make_bar("ore", 1), make_bar("ore", 2, 12.0)]
    ).withColumnRenamed("ticker", "sector")
    benchmarked = with_sector_excess(returns, sectors, funds, GoldRules(horizon=1))
    excess_returns = benchmarked.select("ticker", "sector_excess", "hit")
    assert_rows(excess_returns, ("A", 0.1, 1), ("B", -0.1, 0), ("UNLISTED", None, None))
    holdings = benchmarked.withColumn("month", col("date"))
    assert_rows(portfolio.alpha_hit_rate(holdings), (2020, 3, 2, 0.0, 0.5))


def test_grades_use_weighted_percentiles_and_report_outcomes(spark):
    rows = [
        ("A", make_date(1), 2.0, 0.1, 1.0, None, 0.5),
        ("B", make_date(1), 1.0, 0.2, 1.0, None, 0.0),
    ]
    numeric_fields = ", ".join(
        f"{name} double" for name in (*(p.signal for p in grades.PILLARS), LABEL_COLUMN)
    )
    signals = create_local_df(
        spark, rows, f"ticker string, date date, {numeric_fields}"
    )
    graded = grades.grade_securities(signals, keep=["ticker", "date", LABEL_COLUMN])
    assert_rows(
        graded.drop("date", LABEL_COLUMN),
        ("A", 0.75, 0.25, 0.5, 0.5, 2.9375),
        ("B", 0.25, 0.75, 0.5, 0.5, 2.0625),
    )
    assert_rows(grades.grade_outcomes(graded), (2020, 2, 2, 0.25, 0.5))


def test_target_bands_use_residuals_and_coverage_uses_only_prior_residuals(spark):
    history_rows = [
        ("A", make_date(day), 10.0, 0.0, day / 10 - 0.5, make_date(300), 10.0)
        for day in range(1, 11)
    ]
    later_rows = [
        ("A", make_date(day), 10, 0.1, None, make_date(700), p)
        for day, p in enumerate([6.9, 7.1, 16], 400)
    ]
    schema = (
        "ticker string, date date, close double, prediction double, stock_fwd_ret double, "
        "end_date date, later_price double"
    )
    scored = create_local_df(spark, history_rows + later_rows, schema)
    target_bands = targets.price_targets(scored, frame(spark, [make_bar(on=402)]))
    assert_rows(target_bands, ("A", make_date(402), 10, 0.1, 7, 11, 15))
    assert_rows(
        targets.target_coverage(scored),
        (2020, 10, 0, *[None] * 6),
        (2021, 3, 10, -0.4, 0.4, 1, 1, 1, 1 / 3),
    )


def test_psi_is_zero_for_unchanged_distribution_and_large_for_shifted_distribution(
    spark,
):
    rows = [
        (make_date(day), float(value)) for day in (1, 400) for value in range(10)
    ] + [(make_date(800), 0.0)]
    drift = monitoring.feature_drift(
        create_local_df(spark, rows, "date date, x double"), ["x"]
    )
    psi = 0.9 * math.log(10) + 9 * (0.0001 - 0.1) * math.log(0.001)
    assert_rows(drift, ("x", 2021, 10, 10, 0, False), ("x", 2022, 10, 1, psi, True))


def test_kpi_at_threshold_is_ok_unless_threshold_is_strict(spark):
    rows = [(2020, 0.02, 0.25, None, 2.6)]
    schema = "year int, alpha double, max_psi double, hit_rate double, turnover double"
    alerts = monitoring.kpi_alerts(create_local_df(spark, rows, schema)).select(
        "kpi", "status"
    )
    expected = {
        "alpha": "ok",
        "hit_rate": "unknown",
        "max_psi": "alert",
        "turnover": "alert",
    }
    assert_rows(alerts, *expected.items())


def test_momentum_quintiles_round_up(spark):
    rows = [
        ("A", make_date(1), 0.3, 0.1),
        ("B", make_date(1), 0.1, 0.0),
        ("A", make_date(2), 0.5, 0.0),
    ]
    schema = f"ticker string, date date, momentum_12m double, {LABEL_COLUMN} double"
    quintiles = metrics.momentum_quintiles(create_local_df(spark, rows, schema))
    assert_rows(quintiles, (2020, 3, 1, 0.1, 0, 0), (2020, 5, 2, 0.4, 0.05, 0.5))


def test_reports_dropped_bars_and_conflicting_duplicates(spark):
    raw = frame(
        spark,
        [
            make_bar(),
            make_bar(),
            make_bar(price=11.0, volume=7),
            make_bar(volume=0),
            make_bar(on=2, low=0.0),
        ],
    )
    assert_rows(audits.drop_report(raw), ("A", 5, 1, 1, 2, 1))
    assert_rows(
        audits.duplicate_conflicts(raw), ("A", make_date(1), 3, 2, 10, 11, 7, 100)
    )


def test_detects_bar_anomalies(spark):
    bars = [
        make_bar(on=1),
        make_bar(on=2, price=20.0, adj_close=None),
        make_bar(on=3, price=41.0, high=40.0),
    ]
    assert_rows(
        audits.bar_anomalies(frame(spark, bars)).select("date", "anomaly"),
        (make_date(2), "adj_close_missing"),
        *[
            (make_date(3), name)
            for name in ("high_below_low", "outside_range", "price_jump")
        ],
    )


def test_gaps_and_coverage_use_venue_trading_calendar(spark):
    days_by_ticker = {"A": (1, 2, 6, 7, 20), "B": (1, 7), "UNLISTED": (3,)}
    bronze = frame(
        spark,
        [
            make_bar(ticker, day)
            for ticker in days_by_ticker
            for day in days_by_ticker[ticker]
        ],
    )
    securities = create_local_df(
        spark, [(ticker, "N") for ticker in "ABC"], "ticker string, venue string"
    )
    assert_rows(
        audits.calendar_gaps(bronze, securities),
        ("B", "N", make_date(2), make_date(6), 2),
    )
    coverage = audits.universe_coverage(bronze, securities).select("ticker", "status")
    expected = {"A": "short", "B": "stale", "C": "no_bars", "UNLISTED": "unlisted"}
    assert_rows(coverage, *expected.items())


def test_reconcile_compares_only_within_download_date_range(spark):
    stored_bars = frame(spark, [make_bar(on=day) for day in (1, 2, 3, 4)])
    downloaded_bars = frame(
        spark, [make_bar(on=2), make_bar(on=4, price=4.0), make_bar(on=5)]
    )
    differences = audits.reconcile(stored_bars, downloaded_bars).select(
        "date", "difference"
    )
    assert_rows(
        differences,
        (make_date(3), "only_stored"),
        (make_date(4), "changed"),
        (make_date(5), "only_fresh"),
    )


def test_isolated_bad_price_is_not_classified_as_split_or_reverse_split(spark):
    factors = [0.4, 0.4, 0.04, 0.4, 0.8, None, 0.96, 0.9, 0.9005]
    bars = [
        make_bar(on=day, adj_close=factor and 10 * factor)
        for day, factor in enumerate(factors, 1)
    ]
    assert_rows(
        infer_corporate_actions(frame(spark, bars)).drop("ticker", "factor"),
        (make_date(3), "wrong_price", make_date(2), 0.1),
        (make_date(5), "split", make_date(4), 2),
        (make_date(7), "dividend", make_date(5), 1.2),
        (make_date(8), "unexplained", make_date(7), 0.9375),
    )


def test_nightly_score_ignores_deliveries_at_or_after_deadline(spark):
    backfill = frame(
        spark, [make_bar(on=-1, price=5.0), make_bar(on=0), make_bar("WIDE", 0, 90.0)]
    )
    deadline = 13 * 60
    deliveries = make_feed_df(
        spark,
        make_delivery(1, deadline - 1, on=1, price=20.0),
        make_delivery(2, deadline, on=0, price=40.0),
        make_delivery(3, deadline, ticker="LATE", on=1),
    )
    model = LinearModel(0.0, {"momentum_12m": 1.0})
    rules = GoldRules(lookback=1)
    replayed_scores = replay_scores(backfill, deliveries, model, make_date(1), rules)
    assert_rows(replayed_scores, ("A", make_date(1), 1, 1.0, 1.0, 1, -0.5))
