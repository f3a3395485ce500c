"""Point-in-time replay of nightly scores, using only data received before each run's cutoff.

Rebuilding every series for each run would multiply the history by the number of runs. Instead,
each version of a bar is stored once with its validity interval. About a year of each ticker's
versions is then collected into one array, which is filtered to the versions valid for each run.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    lead,
    lit,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from pricestrata.defaults import BACKFILL_END
from pricestrata.functions.clock import date_literal, first_due_date
from pricestrata.functions.returns import simple_return
from pricestrata.models.linear import LinearModel
from pricestrata.operators.deliveries import ARRIVAL_ORDER, filter_usable_deliveries
from pricestrata.operators.gold import GoldRules, stock_returns
from pricestrata.operators.ranking import OrderedGroups
from pricestrata.operators.winsorize import clip, sigma_bounds
from pricestrata.schemas import BAR_VALUE_COLUMNS, KEY_COLUMNS
from pricestrata.sources.scratch import stage


def replay_scores(
    backfill_df: DataFrame,
    feed_df: DataFrame,
    model: LinearModel,
    since: date = BACKFILL_END,
    rules: GoldRules = GoldRules(),
) -> DataFrame:
    """Score and rank each bar that arrived before its date's cutoff, and add its final prediction.

    Prices are clipped to bounds computed from ``backfill_df`` only, matching live scoring.
    """
    versions_df = clip(
        _build_bar_versions(backfill_df, feed_df), sigma_bounds(backfill_df)
    )
    is_on_time = expr(
        "delivery_id IS NOT NULL AND known_from <= date AND date < known_to"
    )
    versions_df = versions_df.filter(col("ticker") != rules.benchmark).withColumn(
        "is_scored", is_on_time & (col("date") >= date_literal(since))
    )
    versions_df = stage(_trim_to_lookback(versions_df, rules.lookback))

    nightly_df = model.score(
        _compute_point_in_time_momentum(versions_df, rules.lookback)
    )
    final_df = model.score(
        stock_returns(versions_df.filter(_is_final_version()), rules)
    )
    scores_df = stage(
        nightly_df.select(
            *KEY_COLUMNS, "delivery_id", "momentum_12m", "prediction"
        ).join(
            final_df.select(*KEY_COLUMNS, col("prediction").alias("final_prediction")),
            list(KEY_COLUMNS),
        )
    )
    prediction = col("prediction")
    date_groups = OrderedGroups(
        scores_df, [prediction.isNull(), -prediction, "ticker"], ["date"]
    )
    rank = when(prediction.isNotNull(), col("place")).alias("score_rank")
    return date_groups.position("place").frame.select(
        *scores_df.columns[:-1], rank, "final_prediction"
    )


def _is_final_version() -> Column:
    return col("known_to") == date_literal(date.max)


def _build_bar_versions(backfill_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Return each bar's versions, valid from ``known_from`` until ``known_to`` (exclusive).

    Deliveries are deduplicated to the latest one per bar and nightly run.
    """
    latest_delivery = F.max(struct(*ARRIVAL_ORDER, *BAR_VALUE_COLUMNS)).alias("newest")
    deliveries_df = (
        filter_usable_deliveries(feed_df)
        .groupBy(*KEY_COLUMNS, first_due_date(col("received_at")).alias("known_from"))
        .agg(latest_delivery)
        .select(*KEY_COLUMNS, "known_from", "newest.*")
    )
    initial_df = backfill_df.withColumn("known_from", date_literal(date.min))
    versions_df = initial_df.unionByName(
        deliveries_df.drop("received_at"), allowMissingColumns=True
    )
    version_window = Window.partitionBy("ticker").orderBy("date", "known_from")
    next_row = lead(struct("date", "known_from")).over(version_window)
    superseded_on = when(next_row["date"] == col("date"), next_row["known_from"])
    return versions_df.withColumn(
        "known_to", coalesce(superseded_on, date_literal(date.max))
    )


def _trim_to_lookback(versions_df: DataFrame, lookback: int) -> DataFrame:
    """Drop history that is not needed for scoring.

    Each ticker is kept from its last uncorrected backfill price that is at least ``lookback``
    bars before its first scored date.
    """
    ticker_window = Window.partitionBy("ticker")
    is_backfill = col("delivery_id").isNull()
    first_scored_date = F.min(when(col("is_scored"), col("date"))).over(ticker_window)
    bars_back = count_if(is_backfill & (col("date") < col("first_night")))
    has_stable_price = is_backfill & _is_final_version() & col("adj_close").isNotNull()
    anchor_date = F.max(
        when(has_stable_price & (col("bars_back") >= lookback), col("date"))
    ).over(ticker_window)
    return (
        versions_df.withColumn("first_night", first_scored_date)
        .filter(col("first_night").isNotNull())
        .withColumn("bars_back", bars_back.over(ticker_window.orderBy(desc("date"))))
        .withColumn("anchor", anchor_date)
        .filter("anchor IS NULL OR date >= anchor")
        .select(*versions_df.columns)
    )


def _compute_point_in_time_momentum(versions_df: DataFrame, lookback: int) -> DataFrame:
    """Return the scored versions with momentum computed from the prices known as of each date."""
    scored_bar = when(
        col("is_scored"), struct("date", "delivery_id", *BAR_VALUE_COLUMNS)
    )
    prices = sort_array(
        collect_list(struct("date", "known_from", "known_to", "adj_close"))
    )
    scored_bars_df = (
        versions_df.groupBy("ticker")
        .agg(prices.alias("prices"), collect_list(scored_bar).alias("nights"))
        .select("ticker", "prices", inline("nights"))
    )
    as_of_bars = expr(
        "filter(prices, bar -> bar.date <= date AND bar.known_from <= date AND date < bar.known_to)"
    )

    def get_filled_price(bars_back: int) -> Column:
        history = F.slice("series", 1, greatest(size("series") - bars_back, lit(0)))
        return try_element_at(array_compact(history), lit(-1))

    series_df = scored_bars_df.withColumn("series", as_of_bars["adj_close"])
    return series_df.withColumn(
        "momentum_12m", simple_return(get_filled_price(lookback), get_filled_price(0))
    )
