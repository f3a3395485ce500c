"""Features and benchmark-relative labels, derived from silver prices."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from pricestrata.defaults import BENCHMARK, HIT_THRESHOLD, TRADING_DAYS_PER_YEAR
from pricestrata.functions.returns import (
    lead_date,
    excess_return,
    forward_return,
    hit_flag,
    momentum,
)
from pricestrata.operators.cleaning import clean_bars
from pricestrata.operators.series import forward_fill
from pricestrata.schemas import FEATURES, KEY_COLUMNS, LABEL_COLUMN

FEATURE_COLUMNS = (*KEY_COLUMNS, *FEATURES)
LABEL_COLUMNS = (
    "date",
    "ticker",
    "stock_fwd_ret",
    "spy_fwd_ret",
    LABEL_COLUMN,
    "hit_2pct",
)

# Number of bars in one, three, six and twelve months.
HORIZONS = (21, 63, 126, 252)


@dataclass(frozen=True)
class GoldRules:
    """Gold layer settings: benchmark ticker, lookback and horizon in bars, and hit threshold.

    Output column names do not change with these settings.
    """

    benchmark: str = BENCHMARK
    lookback: int = TRADING_DAYS_PER_YEAR
    horizon: int = TRADING_DAYS_PER_YEAR
    threshold: float = HIT_THRESHOLD


def stock_returns(silver: DataFrame, rules: GoldRules = GoldRules()) -> DataFrame:
    """Return stock bars with their momentum, forward return and that return's ``end_date``."""
    price = col("filled_price")
    return stock_series(silver, rules.benchmark).withColumns(
        {
            "momentum_12m": momentum(price, rules.lookback),
            "stock_fwd_ret": forward_return(price, rules.horizon),
            "end_date": lead_date(rules.horizon),
        }
    )


def benchmark_returns(silver: DataFrame, rules: GoldRules = GoldRules()) -> DataFrame:
    """Compute the benchmark's forward return for each date, using its own trading calendar."""
    return _benchmark_series(silver, rules.benchmark).select(
        "date",
        lead_date(rules.horizon).alias("spy_end_date"),
        forward_return(col("filled_price"), rules.horizon).alias("spy_fwd_ret"),
    )


def join_benchmark(stocks: DataFrame, benchmark_df: DataFrame) -> DataFrame:
    """Left join the benchmark's columns on the exact date; unmatched rows get nulls.

    ``benchmark_df`` has one row per date, so it is small enough to broadcast.
    """
    return stocks.join(broadcast(benchmark_df), "date", "left")


def add_labels(returns: DataFrame, rules: GoldRules = GoldRules()) -> DataFrame:
    """Derive the excess return and hit flag from ``stock_fwd_ret`` and ``spy_fwd_ret``."""
    excess = excess_return(col("stock_fwd_ret"), col("spy_fwd_ret"))
    return returns.withColumns(
        {LABEL_COLUMN: excess, "hit_2pct": hit_flag(excess, rules.threshold)}
    )


def build_gold_panel(silver: DataFrame, rules: GoldRules = GoldRules()) -> DataFrame:
    """Build features and labels in one DataFrame with a single shuffle.

    ``label_end`` is the date the label becomes known: the later of the two returns' end dates.
    """
    returns = join_benchmark(
        stock_returns(silver, rules), benchmark_returns(silver, rules)
    )
    label_end = when(
        col(LABEL_COLUMN).isNotNull(), greatest("end_date", "spy_end_date")
    )
    return add_labels(returns, rules).withColumn("label_end", label_end)


def gold_features(silver: DataFrame, rules: GoldRules = GoldRules()) -> DataFrame:
    """Return prices, volume and momentum for every ticker except the benchmark."""
    return stock_returns(silver, rules).select(*FEATURE_COLUMNS)


def gold_labels(silver: DataFrame, rules: GoldRules = GoldRules()) -> DataFrame:
    """Return the stock and benchmark forward returns, the excess return and the hit flag."""
    return build_gold_panel(silver, rules).select(*LABEL_COLUMNS)


def multi_horizon_labels(
    silver: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    rules: GoldRules = GoldRules(),
) -> DataFrame:
    """Compute momentum and labels per bar and horizon, exploding rows only after the shuffle."""
    price = col("filled_price")
    benchmark_df = _benchmark_series(silver, rules.benchmark).select(
        "date",
        *[
            forward_return(price, horizon).alias(f"spy_{horizon}")
            for horizon in horizons
        ],
    )
    stocks = stock_series(silver, rules.benchmark).select(
        *KEY_COLUMNS,
        *[
            momentum(price, horizon).alias(f"momentum_{horizon}")
            for horizon in horizons
        ],
        *[
            forward_return(price, horizon).alias(f"stock_{horizon}")
            for horizon in horizons
        ],
    )
    per_horizon = [
        struct(
            lit(horizon).alias("horizon"),
            col(f"momentum_{horizon}").alias("momentum"),
            col(f"stock_{horizon}").alias("stock_fwd_ret"),
            col(f"spy_{horizon}").alias("spy_fwd_ret"),
        )
        for horizon in horizons
    ]
    excess = excess_return(col("stock_fwd_ret"), col("spy_fwd_ret"))
    hit = hit_flag(excess, rules.threshold, missing_as_null=True)
    long_df = join_benchmark(stocks, benchmark_df).select(
        *KEY_COLUMNS, inline(array(*per_horizon))
    )
    return long_df.withColumns({"excess_return": excess, "hit": hit})


def with_sector_excess(
    returns: DataFrame,
    securities: DataFrame,
    sector_prices: DataFrame,
    rules: GoldRules = GoldRules(),
) -> DataFrame:
    """Add each stock's excess forward return and hit flag against its sector fund on the same date."""
    sector_returns = forward_fill(clean_bars(sector_prices, "sector"), "sector").select(
        "sector",
        "date",
        forward_return(col("filled_price"), rules.horizon, "sector").alias(
            "sector_fwd_ret"
        ),
    )
    excess = excess_return(col("stock_fwd_ret"), col("sector_fwd_ret"))
    hit = hit_flag(excess, rules.threshold, missing_as_null=True)
    return (
        returns.join(securities.select("ticker", "sector"), "ticker", "left")
        .join(sector_returns, ["sector", "date"], "left")
        .withColumns({"sector_excess": excess, "hit": hit})
    )


def summarise_outperformance(labels: DataFrame) -> DataFrame:
    """Summarise the hit rate and mean excess return per ticker, excluding unlabelled bars."""
    return (
        labels.filter(col(LABEL_COLUMN).isNotNull())
        .groupBy("ticker")
        .agg(
            count("*").alias("label_count"),
            F.sum("hit_2pct").alias("hit_count"),
            avg("hit_2pct").alias("hit_rate"),
            avg(LABEL_COLUMN).alias("mean_excess"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def stock_series(silver: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Return forward-filled bars, excluding the benchmark and rows with a null ticker."""
    return forward_fill(silver.filter(col("ticker") != benchmark))


def _benchmark_series(silver: DataFrame, benchmark: str) -> DataFrame:
    return forward_fill(silver.filter(col("ticker") == benchmark))
