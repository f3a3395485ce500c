"""Process the evening feed: one bar per message, with duplicates, corrections and out-of-order data."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, struct, when

from pricestrata.defaults import BACKFILL_END
from pricestrata.functions.clock import grade_deadline, utc_hour
from pricestrata.operators.cleaning import is_valid_bar, valid_bars
from pricestrata.operators.ranking import OrderedGroups
from pricestrata.schemas import BAR_VALUE_COLUMNS, KEY_COLUMNS
from pricestrata.sources.scratch import stage

# Sort key that orders the deliveries of a bar from oldest to newest.
ARRIVAL_ORDER = ("received_at", "delivery_id")

DELIVERY_CLASSES = ("unkeyed", "invalid", "late", "on_time")


def rejection_reason() -> Column:
    """Return a delivery's rejection reason, 'unkeyed' or 'invalid', or null if it is usable."""
    return when(isnull("ticker") | isnull("date"), "unkeyed").when(
        ~is_valid_bar().eqNullSafe(True), "invalid"
    )


def filter_usable_deliveries(feed: DataFrame) -> DataFrame:
    """Return the deliveries with a non-null ticker and date and a valid bar."""
    return valid_bars(feed.dropna(subset=list(KEY_COLUMNS)))


def filter_unusable_deliveries(feed: DataFrame) -> DataFrame:
    """Return the rejected deliveries, deduplicated, with a ``reason`` column."""
    return (
        feed.withColumn("reason", rejection_reason())
        .filter(col("reason").isNotNull())
        .distinct()
    )


def get_latest_deliveries(usable_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest delivery of each bar, with ``extra_aggs`` computed over all its deliveries.

    Using ``max`` makes the selection independent of batching and duplicates, and allows partial
    aggregation before the shuffle.
    """
    latest = F.max(struct(*ARRIVAL_ORDER, *BAR_VALUE_COLUMNS)).alias("newest")
    return (
        usable_df.groupBy(*KEY_COLUMNS)
        .agg(latest, *extra_aggs)
        .select("*", "newest.*")
        .drop("newest")
    )


def filter_newer_deliveries(candidates: DataFrame, applied_df: DataFrame) -> DataFrame:
    """Return the ``candidates`` that are newer than their match in ``applied_df``, or have no match."""
    arrival_key = struct(*ARRIVAL_ORDER)
    existing_df = applied_df.select(*KEY_COLUMNS, arrival_key.alias("applied"))
    is_newer = isnull("applied") | (arrival_key > col("applied"))
    return (
        candidates.join(existing_df, list(KEY_COLUMNS), "left")
        .filter(is_newer)
        .drop("applied")
    )


def revision_history(feed: DataFrame) -> DataFrame:
    """Return every version of each delivered bar with its validity interval (SCD Type 2).

    A delivery with the same values as the previous one does not create a version. The number of
    deliveries per bar is unbounded, so lag and lead are computed with :class:`OrderedGroups`.
    """
    values = struct(*BAR_VALUE_COLUMNS)
    deliveries = stage(filter_usable_deliveries(feed).distinct())
    lagged_df = (
        OrderedGroups(deliveries, ARRIVAL_ORDER, KEY_COLUMNS)
        .previous(values, "before")
        .frame
    )
    changed_df = stage(
        lagged_df.filter(~values.eqNullSafe(col("before"))).drop("before")
    )
    versions = (
        OrderedGroups(changed_df, ARRIVAL_ORDER, KEY_COLUMNS)
        .position("version")
        .following(col("received_at"), "known_to")
    )
    return versions.frame.select(
        *KEY_COLUMNS,
        col("version").cast("int"),
        "delivery_id",
        col("received_at").alias("known_from"),
        "known_to",
        *BAR_VALUE_COLUMNS,
    )


def deadline_report(feed: DataFrame, since: date = BACKFILL_END) -> DataFrame:
    """Count the bars first received before the grade deadline, per trading day from ``since`` on."""
    arrivals = (
        filter_usable_deliveries(feed)
        .filter(col("date") >= since)
        .groupBy(*KEY_COLUMNS)
        .agg(F.min("received_at").alias("arrival"))
        .withColumn("deadline", grade_deadline(col("date")))
    )
    on_time_count = count_if(col("arrival") < col("deadline"))
    return arrivals.groupBy("date", "deadline").agg(
        count("*").alias("bar_count"),
        on_time_count.alias("on_time_count"),
        (on_time_count / count("*")).alias("on_time_share"),
        F.max("arrival").alias("last_arrival"),
    )


def classify_deliveries(feed: DataFrame) -> DataFrame:
    """Return one row per delivery with its arrival hour, class and row count (``copies``)."""
    is_late = col("received_at") >= grade_deadline(col("date"))
    kind = coalesce(rejection_reason(), when(is_late, "late").otherwise("on_time"))
    hour = utc_hour(col("received_at"))
    return feed.groupBy(
        "delivery_id", hour.alias("hour_start"), kind.alias("kind")
    ).agg(count("*").alias("copies"))


def hourly_counts(classified_df: DataFrame) -> DataFrame:
    """Return hourly row counts and per-class delivery counts; the latter exclude ``is_repeat`` rows."""
    is_new = ~col("is_repeat")
    return classified_df.groupBy("hour_start").agg(
        F.sum("copies").alias("row_count"),
        count_if(is_new).alias("delivery_count"),
        *[
            count_if(is_new & (col("kind") == kind)).alias(f"{kind}_count")
            for kind in DELIVERY_CLASSES
        ],
    )
