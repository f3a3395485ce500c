"""Test that selecting a panel's last fold does not shuffle tickers fully contained in it."""

from pricestrata.operators import folds
from pricestrata.sources.scratch import stage
from tests.building import make_bar, frame
from tests.comparing import assert_same_rows
from tests.test_plans import plan


def test_last_fold_shuffles_only_boundary_ticker(spark, monkeypatch):
    bars = [make_bar(ticker, day) for ticker in "ABCDEFGHI" for day in range(1, 5)]
    monkeypatch.setattr(folds, "stage", lambda df: df)
    fold_df = folds.get_last_fold(stage(frame(spark, bars)))
    shuffled_plan, unshuffled_plan, _ = plan(fold_df).split("FileScan")
    assert (
        "(ticker = H)" in shuffled_plan
        and "(ticker > H)" in unshuffled_plan
        and "Exchange" not in unshuffled_plan
    )
    assert_same_rows(fold_df, frame(spark, bars[-6:]))
