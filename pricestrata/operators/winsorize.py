"""Winsorization of price outliers using bounds estimated from the data."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    first,
    inline,
    lit,
    nullifzero,
    percentile_approx,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from pricestrata.defaults import CLIP_SIGMAS
from pricestrata.functions.numeric import any_of, clamp, stable_dispersion, stable_mean
from pricestrata.schemas import PRICE_COLUMNS

# The relative rank error of an approximate percentile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000


class Bounds(NamedTuple):
    """The range that a column is clipped to. Bounds of None disable clipping."""

    lower: float | None
    upper: float | None


class ColumnStats(NamedTuple):
    """A column's non-null count, mean and sample standard deviation."""

    value_count: int
    mean: float | None
    std: float | None

    def bounds(self, sigmas: float = CLIP_SIGMAS) -> Bounds:
        """Return the mean +/- ``sigmas`` standard deviations; unbounded if ``std`` is undefined."""
        if self.std is None or not math.isfinite(self.std):
            return Bounds(None, None)
        return Bounds(self.mean - sigmas * self.std, self.mean + sigmas * self.std)


def compute_column_stats(
    bars_df: DataFrame, columns: Sequence[str] = PRICE_COLUMNS
) -> dict[str, ColumnStats]:
    """Compute summary statistics for each of ``columns`` in a single scan."""
    row = bars_df.agg(
        *[_stats_struct(col(name)).alias(name) for name in columns]
    ).first()
    return {name: ColumnStats(*row[name]) for name in columns}


def sigma_bounds(
    bars_df: DataFrame,
    columns: Sequence[str] = PRICE_COLUMNS,
    sigmas: float = CLIP_SIGMAS,
) -> dict[str, Bounds]:
    """Return bounds ``sigmas`` standard deviations from the mean, pooling all tickers and dates."""
    return {
        name: stats.bounds(sigmas)
        for name, stats in compute_column_stats(bars_df, columns).items()
    }


def percentile_bounds(
    bars_df: DataFrame,
    columns: Sequence[str] = PRICE_COLUMNS,
    tail_fraction: float = 0.01,
) -> dict[str, Bounds]:
    """Return approximate bounds that exclude ``tail_fraction`` of the values on each side."""
    agg_exprs = [
        percentile_approx(name, [tail_fraction, 1 - tail_fraction], SKETCH_ACCURACY)
        for name in columns
    ]
    row = bars_df.agg(*agg_exprs).first()
    return {
        name: Bounds(*(limits or (None, None))) for name, limits in zip(columns, row)
    }


def clip(bars_df: DataFrame, bounds: Mapping[str, Bounds]) -> DataFrame:
    """Clip each column to its ``bounds``."""
    return bars_df.withColumns(
        {name: clamp(col(name), *limits) for name, limits in bounds.items()}
    )


def is_clipped(bounds: Mapping[str, Bounds]) -> Column:
    """Check whether :func:`clip` would change any value in a row; may be null instead of false."""
    return any_of(~col(name).between(*limits) for name, limits in bounds.items())


def bounds_report(
    bars_df: DataFrame,
    columns: Sequence[str] = PRICE_COLUMNS,
    sigmas: float = CLIP_SIGMAS,
) -> DataFrame:
    """Report each column's statistics, bounds, and counts of values below and above the bounds."""
    report_rows = []
    for name, stats in compute_column_stats(bars_df, columns).items():
        lower, upper = stats.bounds(sigmas)
        metrics = dict(
            mean=stats.mean, std=stats.std, lower_bound=lower, upper_bound=upper
        )
        report_rows.append(
            struct(
                lit(name).alias("column_name"),
                lit(stats.value_count).cast("long").alias("value_count"),
                *[
                    lit(value).cast("double").alias(metric)
                    for metric, value in metrics.items()
                ],
                count_if(col(name) < lower).alias("clipped_low"),
                count_if(col(name) > upper).alias("clipped_high"),
            )
        )
    return bars_df.agg(array(*report_rows).alias("rows")).select(inline("rows"))


def winsorize_per_series(
    bars_df: DataFrame,
    columns: Sequence[str] = PRICE_COLUMNS,
    sigmas: float = CLIP_SIGMAS,
    partition_col: str = "ticker",
) -> DataFrame:
    """Clip each series of cleaned bars to bounds computed from its own full history."""
    window = Window.partitionBy(partition_col)
    stat_cols, clipped_cols = {}, {}
    for name in columns:
        stat_cols[f"{name}_mean"] = avg(name).over(window)
        stat_cols[f"{name}_std"] = stddev_samp(name).over(window)
        # Leave a constant series unchanged, even if its mean has floating-point rounding error.
        mean = col(f"{name}_mean")
        margin = sigmas * nullifzero(f"{name}_std")
        clipped_cols[name] = clamp(col(name), mean - margin, mean + margin)
    return bars_df.withColumns(stat_cols).withColumns(clipped_cols).drop(*stat_cols)


def compute_daily_stats(
    bars_df: DataFrame, columns: Sequence[str] = PRICE_COLUMNS
) -> DataFrame:
    """Return the count, mean and standard deviation, with one row per date and column."""
    wide_df = bars_df.groupBy("date").agg(
        *[_stats_struct(col(name)).alias(name) for name in columns]
    )
    long_df = wide_df.unpivot("date", list(columns), "column_name", "spread")
    return long_df.select("date", "column_name", "spread.*")


def running_bounds(
    daily_stats_df: DataFrame, sigmas: float = CLIP_SIGMAS, lag: int = 0
) -> DataFrame:
    """Pool :func:`compute_daily_stats` up to ``lag`` dates before each date, and add the bounds.

    Values are centred on the first day's mean to avoid catastrophic cancellation in the variance.
    """
    date_window = Window.partitionBy("column_name").orderBy("date")
    expanding_window = date_window.rowsBetween(Window.unboundedPreceding, -lag)
    count = col("value_count")
    centred_mean = col("mean") - col("origin")
    sum_sq = coalesce(col("std") ** 2 * (count - 1), lit(0.0)) + count * centred_mean**2
    sums_df = daily_stats_df.withColumn(
        "origin", first("mean", ignorenulls=True).over(date_window)
    ).select(
        "date",
        "column_name",
        "origin",
        F.sum(count).over(expanding_window).alias("value_count"),
        F.sum(count * centred_mean).over(expanding_window).alias("total"),
        F.sum(sum_sq).over(expanding_window).alias("squares"),
    )
    mean_offset = try_divide("total", count)
    variance = try_divide(col("squares") - mean_offset * col("total"), count - 1)
    mean = col("origin") + mean_offset
    std = sqrt(clamp(variance, 0.0, None))
    return sums_df.select(
        "date",
        "column_name",
        "value_count",
        mean.alias("mean"),
        std.alias("std"),
        (mean - sigmas * std).alias("lower_bound"),
        (mean + sigmas * std).alias("upper_bound"),
    )


def winsorize_point_in_time(
    bars_df: DataFrame,
    columns: Sequence[str] = PRICE_COLUMNS,
    sigmas: float = CLIP_SIGMAS,
) -> DataFrame:
    """Clip each bar to pooled bounds from strictly earlier dates, avoiding look-ahead bias."""
    pivot_exprs = [
        F.max(when(col("column_name") == name, col(bound_col))).alias(
            f"{name}_{bound_col}"
        )
        for name in columns
        for bound_col in ("lower_bound", "upper_bound")
    ]
    prior_bounds_df = running_bounds(
        compute_daily_stats(bars_df, columns), sigmas, lag=1
    )
    # Safe to broadcast: there is only one row per date.
    bounds_df = broadcast(prior_bounds_df.groupBy("date").agg(*pivot_exprs))
    clipped_cols = {
        name: clamp(col(name), col(f"{name}_lower_bound"), col(f"{name}_upper_bound"))
        for name in columns
    }
    return (
        bars_df.join(bounds_df, "date", "left")
        .withColumns(clipped_cols)
        .select(*bars_df.columns)
    )


def _stats_struct(value: Column) -> Column:
    return struct(
        F.count(value).alias("value_count"),
        stable_mean(value).alias("mean"),
        stable_dispersion(stddev_samp, value).alias("std"),
    )
