"""Streaming jobs for tables derived only from the live feed.

Corrections and duplicates can arrive arbitrarily late and must still be handled, so no watermark
could safely evict entries from Spark's state store. Deduplication state is stored in tables
instead, which uses no executor memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from pricestrata.functions.clock import utc_hour
from pricestrata.operators import deliveries
from pricestrata.plans import tables
from pricestrata.schemas import BAR_VALUE_COLUMNS, DELIVERIES_SCHEMA, KEY_COLUMNS
from pricestrata.sources.warehouse import (
    Transaction,
    Table,
    Warehouse,
    collect_distinct_dates,
)
from pricestrata.streaming.batches import start_stream

LATEST_BAR_COLUMNS = (
    *KEY_COLUMNS,
    "delivery_id",
    "received_at",
    *BAR_VALUE_COLUMNS,
    "delivery_count",
)


def stream_latest_bars(
    feed_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest usable delivery and the distinct delivery count for each bar."""
    output_tables = (
        tables.LATEST_BARS,
        tables.USABLE_DELIVERIES,
        tables.UNUSABLE_DELIVERIES,
    )
    return start_stream(
        feed_df, warehouse, "latest_bars", _update_latest_bars, output_tables, interval
    )


def stream_feed_quality(
    feed_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts of messages and of distinct deliveries by class."""
    output_tables = tables.FEED_QUALITY, tables.FEED_ARRIVALS
    return start_stream(
        feed_df,
        warehouse,
        "feed_quality",
        _update_feed_quality,
        output_tables,
        interval,
    )


def _update_latest_bars(commit: Transaction, batch: DataFrame) -> None:
    commit.upsert(
        tables.UNUSABLE_DELIVERIES, deliveries.filter_unusable_deliveries(batch)
    )
    commit.create(tables.USABLE_DELIVERIES, DELIVERIES_SCHEMA)
    seen_df = commit.read(tables.USABLE_DELIVERIES).filter(
        col("received_at") >= _get_min_received_at(batch)
    )
    unseen_df = (
        deliveries.filter_usable_deliveries(batch)
        .distinct()
        .join(seen_df, "delivery_id", "left_anti")
    )

    new_df = _append_and_read_back(commit, tables.USABLE_DELIVERIES, unseen_df)
    new_df = new_df.withColumn("delivery_count", lit(1).cast("long")).select(
        *LATEST_BAR_COLUMNS
    )
    delivery_count = F.sum("delivery_count").alias("delivery_count")
    candidates_df = _union_with_stored(commit, tables.LATEST_BARS, new_df)
    commit.upsert(
        tables.LATEST_BARS,
        deliveries.get_latest_deliveries(candidates_df, delivery_count),
    )


def _update_feed_quality(commit: Transaction, batch: DataFrame) -> None:
    classified_df = deliveries.classify_deliveries(batch)
    commit.create(
        tables.FEED_ARRIVALS, classified_df.withColumn("is_repeat", lit(False)).schema
    )
    seen_df = (
        commit.read(tables.FEED_ARRIVALS)
        .filter(
            ~col("is_repeat")
            & (col("hour_start") >= utc_hour(_get_min_received_at(batch)))
        )
        .select("delivery_id", lit(True).alias("is_repeat"))
    )
    arrivals_df = classified_df.join(seen_df, "delivery_id", "left").fillna(
        {"is_repeat": False}
    )

    counts_df = deliveries.hourly_counts(
        _append_and_read_back(commit, tables.FEED_ARRIVALS, arrivals_df)
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in counts_df.columns if name != "hour_start"
    ]
    grouped_by_hour = _union_with_stored(
        commit, tables.FEED_QUALITY, counts_df
    ).groupBy("hour_start")
    commit.upsert(tables.FEED_QUALITY, grouped_by_hour.agg(*sum_exprs))


def _get_min_received_at(batch: DataFrame) -> Column:
    """Return the batch's earliest ``received_at`` as a literal.

    Duplicates keep the original's timestamp, so deduplication can skip older files.
    """
    micros = batch.agg(unix_micros(F.min("received_at"))).first()[0]
    return timestamp_micros(lit(micros).cast("long"))


def _append_and_read_back(
    commit: Transaction, table: Table, df: DataFrame
) -> DataFrame:
    """Append ``df`` to ``table`` and read the written rows back to avoid recomputing them."""
    previous_version = commit.version(table)
    commit.append(table, df)
    return commit.changes(table, since=previous_version)


def _union_with_stored(commit: Transaction, table: Table, df: DataFrame) -> DataFrame:
    """Union ``df`` with the rows of ``table`` that have matching keys."""
    commit.create(table, df.schema)
    keys_df = df.select(*table.key).distinct()
    stored_df = (
        commit.read_on(table, collect_distinct_dates(df))
        if table.by_year
        else commit.read(table)
    )
    return df.unionByName(stored_df.join(keys_df, list(table.key), "left_semi"))
