"""Point-in-time series operations: validity intervals, forward fill and month-end snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    datediff,
    explode,
    expr,
    last_day,
    lit,
    max_by,
    sequence,
    struct,
    trunc,
    when,
)

from pricestrata.functions.returns import lead_date, last_known


def add_validity_interval(
    bars_df: DataFrame, close_intervals: bool = False
) -> DataFrame:
    """Add ``valid_from`` and ``valid_to``.

    With ``close_intervals``, ``valid_to`` is the date of the ticker's next bar (exclusive).
    Otherwise it is null.
    """
    valid_to = lead_date(1) if close_intervals else lit(None).cast("date")
    return bars_df.withColumns({"valid_from": col("date"), "valid_to": valid_to})


def forward_fill(bars_df: DataFrame, partition_col: str = "ticker") -> DataFrame:
    """Add ``filled_price``, the latest non-null ``adj_close``, and its ``source_date``."""
    price = col("adj_close")
    return bars_df.withColumns(
        {
            "filled_price": last_known(price, partition_col),
            "source_date": last_known(
                when(price.isNotNull(), col("date")), partition_col
            ),
        }
    )


def get_latest_rows(df: DataFrame, by: Sequence[str] = ("ticker",)) -> DataFrame:
    """Return the latest row by date in each group, with partial aggregation before the shuffle."""
    value_cols = [col_name for col_name in df.columns if col_name not in by]
    latest_df = df.groupBy(*by).agg(max_by(struct(*value_cols), "date").alias("latest"))
    return latest_df.select(*by, "latest.*")


def month_end_snapshot(bars_df: DataFrame) -> DataFrame:
    """Return the latest bar as of each month end, from a ticker's first month to its last.

    Months without a bar carry forward the most recent earlier bar.
    """
    first_month = col("first_month")
    last_month = col("last_month")
    month_before_next_bar = add_months(trunc(lead_date(1), "month"), -1)
    months = sequence(first_month, last_month, expr("INTERVAL 1 MONTH"))
    month_end = last_day("month")
    return (
        bars_df.withColumn("first_month", trunc("date", "month"))
        .withColumn("last_month", coalesce(month_before_next_bar, first_month))
        .filter(last_month >= first_month)
        .withColumn("month", explode(months))
        .select(
            "ticker",
            month_end.alias("month_end"),
            col("date").alias("bar_date"),
            datediff(month_end, "date").alias("age_days"),
            "close",
            "adj_close",
            "volume",
        )
    )
