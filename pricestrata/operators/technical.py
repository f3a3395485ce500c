"""Trailing-year volatility, average price and drawdown."""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    greatest,
    lag,
    row_number,
    sqrt,
    struct,
    var_pop,
    when,
    zeroifnull,
)

from pricestrata.defaults import BENCHMARK, TRADING_DAYS_PER_YEAR
from pricestrata.functions.numeric import floor_div
from pricestrata.functions.returns import momentum, series_window
from pricestrata.operators.series import forward_fill
from pricestrata.schemas import KEY_COLUMNS
from pricestrata.sources.scratch import spread


def technical_features(
    silver: DataFrame, benchmark: str = BENCHMARK, bars: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Apply :func:`with_technical_features` to every ticker except the benchmark.

    This triggers a count of ``silver``, so pass a stored or staged DataFrame.
    """
    stocks_df = spread(silver, ["ticker"], silver.count()).filter(
        col("ticker") != benchmark
    )
    return with_technical_features(
        stocks_df.select(*KEY_COLUMNS, "adj_close"), bars
    ).drop("adj_close")


def with_technical_features(
    stocks_df: DataFrame, bars: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Add rolling features over each stock's last ``bars`` rows; null until the window is full.

    A sliding window would re-aggregate its whole frame for every row. Instead, each series is
    split into blocks of ``bars`` rows. A row's window is then a prefix (head) of its own block
    plus a suffix (tail) of the previous block, and both are running aggregates. Values are never
    subtracted from a running sum, so an outlier cannot degrade the precision of later windows.
    """
    price = col("filled_price")
    block_window = Window.partitionBy("ticker", "block")
    head_window = block_window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    tail_window = block_window.orderBy(desc("date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Equivalent to ordering by date, but written to reuse the sort of ``head_window``.
    ticker_window = Window.partitionBy("ticker").orderBy("block", "date")
    partial_stats_df = (
        forward_fill(stocks_df)
        .withColumn("daily_return", momentum(price, 1))
        .withColumn("block", floor_div(row_number().over(series_window()) - 1, bars))
        .withColumn("tail", _summary(tail_window))
        .withColumns(
            {
                "head": _summary(head_window),
                "tail": lag("tail", bars).over(ticker_window),
            }
        )
    )

    def sum_partials(field: str) -> Column:
        return zeroifnull(col(f"head.{field}")) + zeroifnull(col(f"tail.{field}"))

    head, tail = col("head"), col("tail")
    between_sum_sq = (
        (head["mean"] - tail["mean"]) ** 2 * head["returns"] * tail["returns"] / bars
    )
    std = sqrt((sum_partials("squares") + zeroifnull(between_sum_sq)) / (bars - 1))
    volatility = std * math.sqrt(TRADING_DAYS_PER_YEAR)
    is_full_window = sum_partials("prices") == bars
    peak = greatest(head["peak"], tail["peak"])
    return partial_stats_df.select(
        *stocks_df.columns,
        "daily_return",
        when(sum_partials("returns") == bars, volatility).alias("volatility_12m"),
        when(is_full_window, sum_partials("price_sum") / bars).alias("average_12m"),
        when(is_full_window & (peak > 0), price / peak - 1).alias("drawdown_12m"),
    )


def _summary(window: WindowSpec) -> Column:
    """Return partial aggregates over ``window`` that can be merged with an adjacent window's."""
    return_count = count("daily_return").over(window)
    return struct(
        return_count.alias("returns"),
        avg("daily_return").over(window).alias("mean"),
        (var_pop("daily_return").over(window) * return_count).alias("squares"),
        count("filled_price").over(window).alias("prices"),
        F.sum("filled_price").over(window).alias("price_sum"),
        F.max("filled_price").over(window).alias("peak"),
    )
