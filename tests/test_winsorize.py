import numpy as np
import pytest

from pricestrata.operators import winsorize
from pricestrata.operators.trimming import converged_bounds
from pricestrata.queries import bounds
from pricestrata.schemas import PRICE_COLUMNS
from tests.building import make_bar, collect_column, frame


def make_price_series_df(spark, prices, ticker="A"):
    return frame(
        spark,
        [make_bar(ticker, day, price) for day, price in enumerate(prices, start=1)],
    )


def get_clipped_closes(bars):
    return collect_column(winsorize.clip(bars, winsorize.sigma_bounds(bars)), "close")


def test_clips_outliers_to_bounds_and_preserves_nulls(spark):
    bars = make_price_series_df(spark, [10.0] * 15 + [170.0, None])
    assert winsorize.sigma_bounds(bars)["close"] == pytest.approx((-100, 140))
    assert get_clipped_closes(bars) == [10.0] * 15 + [pytest.approx(140), None]


@pytest.mark.parametrize("prices", [[], [7.0], [None, 7.0], [0.1] * 7])
def test_short_or_constant_series_are_unchanged(spark, prices):
    bars = make_price_series_df(spark, prices)
    assert get_clipped_closes(bars) == prices
    assert collect_column(winsorize.winsorize_per_series(bars), "close") == prices
    assert collect_column(winsorize.winsorize_point_in_time(bars), "close") == prices
    report = winsorize.bounds_report(bars).collect()
    assert [(row.clipped_low, row.clipped_high) for row in report] == [(0, 0)] * len(
        PRICE_COLUMNS
    )


def test_series_are_winsorized_independently(spark):
    bars = make_price_series_df(spark, [10.0] * 30).unionByName(
        make_price_series_df(spark, [900.0, 901.0], "B")
    )
    result = winsorize.winsorize_per_series(bars)
    assert collect_column(result.filter("ticker = 'B'"), "close") == [900.0, 901.0]


def test_point_in_time_bounds_use_prior_unclipped_values(spark):
    result = winsorize.winsorize_point_in_time(
        make_price_series_df(spark, [1.0, 3.0, 500.0, 400.0])
    )
    assert collect_column(result, "close") == pytest.approx([1, 3, 2 + 3 * 2**0.5, 400])


@pytest.mark.parametrize(
    "values",
    [
        np.random.default_rng(1).lognormal(3, 1.5, 20_000),
        np.random.default_rng(2).standard_cauchy(20_000),
        1_000 + np.random.default_rng(3).standard_t(2, 20_000) / 1e6,
        np.array([0.1] * 40 + [9.0]),
    ],
    ids=["skewed", "wild on both sides", "all in one cell", "constant once trimmed"],
)
def test_trimming_matches_iterative_numpy_reference(spark, values):
    inliers, num_passes = values, 1
    while (
        inlier_mask := np.abs(inliers - inliers.mean()) <= 3 * inliers.std(ddof=1)
    ).sum() < len(inliers):
        inliers = inliers[inlier_mask]
        num_passes = num_passes + 1
    [result] = converged_bounds(
        make_price_series_df(spark, values), ["close"]
    ).collect()
    assert result[1:4] == (num_passes, len(inliers), len(values) - len(inliers))
    assert (result.mean, result.std) == pytest.approx(
        (inliers.mean(), inliers.std(ddof=1))
    )


def test_trimming_returns_null_bounds_for_fewer_than_two_values(spark):
    results = converged_bounds(
        frame(spark, [make_bar(open=None)]), ["open", "close"]
    ).collect()
    assert results == [
        ("open", 1, 0, 0, None, None, None, None),
        ("close", 1, 1, 0, 10, None, None, None),
    ]
