"""Exact percentiles that avoid sorting or shuffling most of the values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from pricestrata.functions.numeric import ceil_div, log_bucket
from pricestrata.operators.ranking import OrderedGroups
from pricestrata.sources.scratch import stage


def exact_percentiles(
    df: DataFrame, column: str, percents: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute nearest-rank percentiles: the ceil(p * n / 100)-th smallest of each group's n values.

    Returns ``by``, ``pct``, ``value_count``, ``value`` and its cumulative count, ``at_or_below``.
    Nulls are ignored; other values must be finite and group keys non-null.

    The first scan builds a coarse histogram to find the bucket containing each target rank.
    The second scan sorts only the distinct values in those buckets.
    """
    values = df.filter(col(column).isNotNull()).select(
        *by, col(column).alias("value"), log_bucket(col(column)).alias("cell")
    )
    bucket_keys = [*by, "cell"]
    target_buckets = stage(_locate_ranks(values, percents, by))
    counts = stage(
        values.join(target_buckets, bucket_keys, "left_semi")
        .groupBy(*bucket_keys, "value")
        .count()
    )
    running_counts = OrderedGroups(counts, ["value"], bucket_keys).running_total(
        col("count"), "through"
    )
    return (
        running_counts.frame.join(target_buckets, bucket_keys)
        .withColumn("through", col("below_cell") + col("through"))
        .filter(_contains_rank())
        .select(*by, "pct", "value_count", "value", col("through").alias("at_or_below"))
    )


def _locate_ranks(
    values: DataFrame, percents: Sequence[int], by: Sequence[str]
) -> DataFrame:
    """Find the bucket containing each requested percentile and count the values in lower buckets."""
    group_window = Window.partitionBy(*by)
    bucket_offset = (col("through") - col("count")).alias("below_cell")
    return (
        values.groupBy(*by, "cell")
        .count()
        .withColumn("through", F.sum("count").over(group_window.orderBy("cell")))
        .withColumn("value_count", F.sum("count").over(group_window))
        .withColumn("pct", explode(lit(list(percents))))
        .filter(_contains_rank())
        .select(*by, "cell", "pct", "value_count", bucket_offset)
    )


def _contains_rank() -> Column:
    """Return whether the target rank for ``pct`` lies in the interval ``(through - count, through]``."""
    rank = ceil_div(col("pct") * col("value_count"), 100)
    return (rank > col("through") - col("count")) & (rank <= col("through"))
