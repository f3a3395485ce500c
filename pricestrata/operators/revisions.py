"""Incremental recomputation of the features and labels affected by new or corrected bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from pricestrata.operators.gold import (
    GoldRules,
    join_benchmark,
    add_labels,
    stock_returns,
)
from pricestrata.schemas import KEY_COLUMNS


def is_on_or_after_change(date_col: str) -> Column:
    """Check whether ``date_col`` of :func:`recompute_returns` is on or after ``first_changed``."""
    return col(date_col) >= col("first_changed")


def recompute_returns(recent_bars_df: DataFrame, rules: GoldRules) -> DataFrame:
    """Recompute momentum and forward returns for the bars that a change may have affected.

    A late-arriving bar shifts every later offset in its series. The affected rows are therefore
    a ticker's bars from ``first_changed`` onward, plus earlier bars whose forward return ends on
    or after that date.
    """
    return stock_returns(recent_bars_df, rules).filter(
        is_on_or_after_change("date") | is_on_or_after_change("end_date")
    )


def recompute_labels(
    existing_df: DataFrame,
    returns_df: DataFrame,
    benchmark_df: DataFrame,
    rules: GoldRules,
) -> DataFrame:
    """Return the labels to upsert into ``existing_df``, given revised stock and benchmark returns.

    The result includes the revised rows and all existing rows whose benchmark return changed.
    The latter still have valid stock returns, so they are relabelled without their price history.
    """
    benchmark_returns_df = benchmark_df.select("date", "spy_fwd_ret")
    stale_df = (
        join_benchmark(
            existing_df.withColumnRenamed("spy_fwd_ret", "stored_spy_fwd_ret"),
            benchmark_returns_df,
        )
        .filter(~col("spy_fwd_ret").eqNullSafe(col("stored_spy_fwd_ret")))
        .join(returns_df, list(KEY_COLUMNS), "left_anti")
    )
    relabelled_df, revised_df = (
        add_labels(df, rules).select(*existing_df.columns)
        for df in (stale_df, join_benchmark(returns_df, benchmark_returns_df))
    )
    return revised_df.unionByName(relabelled_df)
