"""Recompute returns by reading only the tail of each series affected by changed bars."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, greatest

from pricestrata.functions.clock import date_literal
from pricestrata.functions.returns import last_known
from pricestrata.operators import gold
from pricestrata.operators.revisions import recompute_returns
from pricestrata.operators.winsorize import Bounds, clip
from pricestrata.sources.scratch import apply_join_hint, stage
from pricestrata.sources.warehouse import Transaction, Table


class RevisedReturns(NamedTuple):
    """Recomputed stock ``returns``, and ``benchmark`` returns from the ``first`` affected date."""

    returns: DataFrame
    benchmark: DataFrame
    first: date


def recompute_affected_returns(
    txn: Transaction,
    prices_table: Table,
    changed_df: DataFrame,
    rules: gold.GoldRules,
    bounds: dict[str, Bounds] | None = None,
) -> RevisedReturns:
    """Recompute the returns affected by ``changed_df``, clipping prices to ``bounds`` if given."""
    start_dates_df = _get_series_start_dates(txn, prices_table)
    first_changes_df = changed_df.groupBy("ticker").agg(
        F.min("date").alias("first_changed")
    )
    lookback_bars = max(rules.lookback, rules.horizon)
    tails_df = _read_series_tails(
        txn,
        prices_table,
        first_changes_df.join(start_dates_df, "ticker"),
        lookback_bars,
    )
    min_date = tails_df.agg(F.min("date")).first()[0] or date.max

    # Earlier benchmark bars are only needed to forward-fill the price at min_date.
    benchmark_start_df = start_dates_df.filter(col("ticker") == rules.benchmark)
    benchmark_df = _read_series_tails(
        txn,
        prices_table,
        benchmark_start_df.withColumn("first_changed", date_literal(min_date)),
        1,
    )
    return RevisedReturns(
        stage(recompute_returns(clip(tails_df, bounds or {}), rules)),
        gold.benchmark_returns(clip(benchmark_df, bounds or {}), rules),
        min_date,
    )


def _read_series_tails(
    txn: Transaction, prices_table: Table, tickers_df: DataFrame, lookback_bars: int
) -> DataFrame:
    """Read each ticker's rows from at least ``lookback_bars`` priced bars before ``first_changed``.

    A fixed calendar window almost always contains enough bars. The full history is read only for
    tickers with too few, for example after a trading suspension or a run of missing prices.
    """
    window_start = greatest(
        date_sub("first_changed", lookback_bars * 8 // 5 + 30), "first_date"
    )
    tickers_df = stage(tickers_df.withColumn("read_from", window_start))
    recent_df = _read_rows_from(txn, prices_table, tickers_df)
    filled_price = last_known(col("adj_close"))
    pre_change_df = recent_df.filter("date < first_changed").withColumn(
        "price", filled_price
    )
    sufficient_df = (
        pre_change_df.groupBy("ticker")
        .agg(count("price").alias("n"))
        .filter(col("n") >= lookback_bars)
    )
    insufficient_df = stage(
        tickers_df.filter("read_from > first_date").join(
            sufficient_df, "ticker", "left_anti"
        )
    )
    if insufficient_df.isEmpty():
        return recent_df
    full_history_df = _read_rows_from(
        txn, prices_table, insufficient_df.withColumn("read_from", col("first_date"))
    )
    return recent_df.join(insufficient_df, "ticker", "left_anti").unionByName(
        full_history_df
    )


def _read_rows_from(
    txn: Transaction, prices_table: Table, tickers_df: DataFrame
) -> DataFrame:
    ticker_count, min_date = tickers_df.agg(count("*"), F.min("read_from")).first()
    prices_df = txn.read_from(prices_table, min_date or date.max).join(
        apply_join_hint(tickers_df, ticker_count), "ticker"
    )
    return stage(prices_df.filter("date >= read_from").drop("read_from", "first_date"))


def _get_series_start_dates(txn: Transaction, prices_table: Table) -> DataFrame:
    """Return each ticker's ``first_date``, materialized to avoid full scans for new tickers."""
    starts_table = Table(prices_table.namespace, f"{prices_table.name}_starts")
    checkpoint_key = f"{starts_table}/source_version"
    processed_version = txn.note(checkpoint_key, 0)
    if processed_version < txn.version(prices_table):
        dates_df = txn.changes(prices_table, processed_version).select(
            "ticker", col("date").alias("first_date")
        )
        if not txn.was_replaced(prices_table, processed_version):
            dates_df = dates_df.union(txn.read(starts_table))
        txn.replace(
            starts_table,
            dates_df.groupBy("ticker").agg(F.min("first_date").alias("first_date")),
        )
        txn.set_note(checkpoint_key, txn.version(prices_table))
    return txn.read(starts_table)
