import numpy as np
import pandas as pd
import pytest

from pricestrata.operators import quality
from pricestrata.queries import audits
from tests.building import make_bar, frame
from tests.comparing import run_sql


def get_check_results(df, checks=None):
    results = quality.run_checks(df, checks or quality.raw_price_checks()).collect()
    return {row.check_name: (row.observed, row.passed) for row in results}


def test_checks_pass_with_minimum_row_count_and_empty_string_ticker(spark):
    assert get_check_results(frame(spark, [make_bar("")] * 500)) == {
        "min_rows": (500, True),
        "ticker_not_null": (0, True),
        "exact_columns": (0, True),
    }


def test_all_failures_are_reported_and_listed_in_strict_mode_error(spark):
    raw_df = frame(spark, [make_bar()] * 498 + [make_bar(None)])
    reordered_df = raw_df.select("open", "date", *raw_df.columns[2:])
    assert get_check_results(reordered_df) == {
        "min_rows": (499, False),
        "ticker_not_null": (1, False),
        "exact_columns": (2, False),
    }
    with pytest.raises(
        quality.QualityError, match="min_rows.*ticker_not_null.*exact_columns"
    ):
        quality.run_checks(reordered_df, quality.raw_price_checks(), strict=True)


def test_missing_column_fails_checks_without_raising(spark):
    checks = [
        *quality.raw_price_checks(1),
        *map(quality.expect_has_column, ("date", "ticker")),
    ]
    assert get_check_results(frame(spark, [make_bar()] * 2).drop("ticker"), checks) == {
        "min_rows": (2, True),
        "ticker_not_null": (2, False),
        "exact_columns": (1, False),
        "has_date": (1, True),
        "has_ticker": (0, False),
    }


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    raw_pdf = run_sql(folder, "scan_table").to_pandas()
    rows_by_period = {
        "all": raw_pdf,
        **dict(list(raw_pdf.groupby(raw_pdf.date.map(lambda day: str(day.year))))),
    }
    profile = audits.approx_raw_profile(spark, folder).collect()
    assert sorted(row.period for row in profile) == sorted(rows_by_period)
    for period, row_count, ticker_count, bar_count in profile:
        distinct_keys = (
            rows_by_period[period][["ticker", "date"]].dropna().drop_duplicates()
        )
        assert row_count == len(rows_by_period[period])
        assert (ticker_count, bar_count) == pytest.approx(
            (distinct_keys.ticker.nunique(), len(distinct_keys)), rel=0.05
        )
