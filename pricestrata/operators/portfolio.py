"""Build and backtest a monthly portfolio of the stocks with the highest predictions."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    lead,
    product,
    stddev_samp,
    trunc,
    try_divide,
    unix_date,
    when,
    year,
)

from pricestrata.defaults import BENCHMARK
from pricestrata.functions.numeric import (
    all_of,
    ceil_div,
    finite_or_null,
    stable_dispersion,
)
from pricestrata.functions.returns import simple_return
from pricestrata.operators.asof import asof_lookup
from pricestrata.operators.ranking import OrderedGroups
from pricestrata.operators.series import get_latest_rows
from pricestrata.schemas import KEY_COLUMNS
from pricestrata.sources.scratch import stage

MONTHS_PER_YEAR = 12
BASIS_POINTS = 10_000

# Select the top 1/N of candidates.
PICK_ONE_IN = 5


def select_monthly_picks(
    scored_df: DataFrame, n_quantiles: int = PICK_ONE_IN
) -> DataFrame:
    """Select each month's top quantile of tickers by their last ``prediction``, equally weighted.

    The selected rows retain all other columns of ``scored_df``.
    """
    predictions = scored_df.filter(col("prediction").isNotNull())
    candidates = stage(_get_month_end_rows(predictions))
    ranking = OrderedGroups(candidates, [-col("prediction"), "ticker"], ["month"])
    pick_count = ceil_div(col("candidates"), n_quantiles)
    return (
        ranking.position("pick_rank", "candidates")
        .frame.filter(col("pick_rank") <= pick_count)
        .select(
            "month", *scored_df.columns, "pick_rank", (1 / pick_count).alias("weight")
        )
    )


def monthly_returns(bronze: DataFrame) -> DataFrame:
    """Compute each ticker's ``month_return`` where it has a price in that month and the previous one."""
    prices = _get_month_end_rows(
        bronze.filter(col("adj_close") > 0).select(*KEY_COLUMNS, "adj_close")
    )
    ticker_window = Window.partitionBy("ticker").orderBy("month")
    is_consecutive = lag("month").over(ticker_window) == add_months("month", -1)
    month_return = simple_return(lag("adj_close").over(ticker_window), col("adj_close"))
    returns = prices.select(
        "ticker", "month", when(is_consecutive, month_return).alias("month_return")
    )
    return returns.filter(col("month_return").isNotNull())


def backtest(
    picks: DataFrame, bronze: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Backtest holding each month's ``picks`` for the next month against the benchmark, before costs."""
    return _join_benchmark_returns(
        _join_holding_returns(picks, bronze), bronze, benchmark
    ).withColumns(_performance_columns(col("portfolio_return")))


def net_backtest(
    picks: DataFrame,
    prices: DataFrame,
    bronze: DataFrame,
    securities: DataFrame,
    trading_costs: DataFrame,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Run a :func:`backtest` on currency-converted ``prices``, net of each venue's trading costs.

    Holdings are equally weighted, and each weight change since the last invested month is a trade.
    Trades with no matching cost rate incur no cost and are counted in ``uncosted_trades``.
    """
    holdings = stage(_join_holding_returns(picks, prices))
    monthly_df = stage(_join_benchmark_returns(holdings, bronze, benchmark))
    venues = securities.select("ticker", "venue")
    trades = stage(
        _compute_net_trades(holdings, monthly_df).join(venues, "ticker", "left")
    )
    rate_columns = ["buy_bps", "sell_bps"]
    cost_rates = trading_costs.filter(
        all_of(finite_or_null(col(name)) >= 0 for name in rate_columns)
    )
    cost_rates = cost_rates.withColumn("date", col("valid_from"))
    trades_with_rates = asof_lookup(
        trades, cost_rates, "venue", ["valid_from", "cost_id", *rate_columns]
    )

    trade_size = F.abs("change")
    rate = expr("if(change > 0, buy_bps, sell_bps)")
    costs = trades_with_rates.groupBy(col("date").alias("month")).agg(
        F.sum(trade_size).alias("traded"),
        F.sum(trade_size * rate / BASIS_POINTS).alias("cost"),
        count_if(rate.isNull()).alias("uncosted_trades"),
    )
    gross_return = col("portfolio_return")
    cost_columns = costs.drop("month").columns
    return (
        monthly_df.join(costs, "month", "left")
        .fillna(0, cost_columns)
        .withColumns(
            {"gross_return": gross_return, "net_return": gross_return - col("cost")}
        )
        .select(
            "month",
            "holdings",
            "gross_return",
            *cost_columns,
            "net_return",
            "benchmark_return",
        )
        .withColumns(_performance_columns(col("net_return")))
    )


def information_ratio(monthly_df: DataFrame) -> DataFrame:
    """Compute annualised active return, tracking error and their ratio per year of a :func:`backtest`."""
    annual_active_return = MONTHS_PER_YEAR * avg("active_return")
    monthly_stddev = stable_dispersion(stddev_samp, col("active_return"))
    tracking_error = monthly_stddev * math.sqrt(MONTHS_PER_YEAR)
    return monthly_df.groupBy(year("month").alias("year")).agg(
        count("*").alias("month_count"),
        annual_active_return.alias("annual_active_return"),
        tracking_error.alias("tracking_error"),
        try_divide(annual_active_return, tracking_error).alias("information_ratio"),
    )


def alpha_hit_rate(picks: DataFrame) -> DataFrame:
    """Compute the picks' yearly alpha (mean ``sector_excess``) and hit rate."""
    return picks.groupBy(year("month").alias("year")).agg(
        count("*").alias("pick_count"),
        count("sector_excess").alias("labelled_count"),
        avg("sector_excess").alias("alpha"),
        avg("hit").alias("hit_rate"),
    )


def annual_turnover(picks: DataFrame) -> DataFrame:
    """Compute yearly portfolio entries, exits and turnover.

    Each month's weights sum to 1, so turnover (half the sum of absolute weight changes) equals
    the fraction of the portfolio that is not carried over from the previous month.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("month")
    holdings = picks.select(
        "month", lag("month").over(ticker_window).alias("last_picked")
    )
    # This leaves one row per pair of months, so the unpartitioned windows below stay small.
    month_pairs = holdings.groupBy("month", "last_picked").count()
    prior_window = Window.orderBy(unix_date("month")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    is_retained = col("last_picked") == col("month_before")
    size = col("size")
    previous_size = col("size_before")
    retained_count = col("carried")
    return (
        month_pairs.withColumn("month_before", F.max("month").over(prior_window))
        .groupBy("month")
        .agg(
            F.sum("count").alias("size"),
            F.sum(when(is_retained, col("count")).otherwise(0)).alias("carried"),
        )
        .withColumn("size_before", lag("size").over(Window.orderBy("month")))
        .filter(previous_size.isNotNull())
        .groupBy(year("month").alias("year"))
        .agg(
            count("*").alias("rebalance_count"),
            F.sum(size - retained_count).alias("entries"),
            F.sum(previous_size - retained_count).alias("exits"),
            F.sum(1 - retained_count / greatest(size, previous_size)).alias("turnover"),
        )
    )


def _join_holding_returns(picks: DataFrame, prices: DataFrame) -> DataFrame:
    holdings = picks.select("ticker", add_months("month", 1).alias("month"))
    return holdings.join(monthly_returns(prices), ["ticker", "month"])


def _join_benchmark_returns(
    holdings: DataFrame, bronze: DataFrame, benchmark: str
) -> DataFrame:
    portfolio_df = holdings.groupBy("month").agg(
        count("*").alias("holdings"), avg("month_return").alias("portfolio_return")
    )
    benchmark_df = monthly_returns(bronze.filter(col("ticker") == benchmark)).select(
        "month", col("month_return").alias("benchmark_return")
    )
    return portfolio_df.join(benchmark_df, "month")


def _performance_columns(monthly_return: Column) -> dict[str, Column]:
    # The input has one row per month, so this unpartitioned window stays small.
    running_window = Window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return {
        "active_return": monthly_return - col("benchmark_return"),
        "growth": product(1 + monthly_return).over(running_window),
    }


def _compute_net_trades(holdings: DataFrame, monthly_df: DataFrame) -> DataFrame:
    """Compute net trades, with each holding bought in its month and sold in the next invested month."""
    next_month = lead("month").over(Window.orderBy("month")).alias("next_month")
    # The weights have one row per month, so they are small enough to broadcast.
    weights = broadcast(
        monthly_df.select("month", next_month, expr("1 / holdings AS weight"))
    )
    legs = expr("stack(2, month, weight, next_month, -weight) AS (date, change)")
    gross_trades = holdings.join(weights, "month").select("ticker", legs).dropna()
    return (
        gross_trades.groupBy(*KEY_COLUMNS)
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )


def _get_month_end_rows(df: DataFrame) -> DataFrame:
    return get_latest_rows(
        df.withColumn("month", trunc("date", "month")), ["ticker", "month"]
    )
