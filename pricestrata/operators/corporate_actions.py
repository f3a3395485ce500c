"""Infer splits and dividends from the ratio of adjusted to unadjusted closes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, last, lead, struct, when

from pricestrata.functions.returns import series_window
from pricestrata.schemas import KEY_COLUMNS

# Thresholds on the ratio of two adjustment factors: one to count as a split, one to exceed noise.
SPLIT_FACTOR = 1.2
NOISE_FACTOR = 1.001


def infer_corporate_actions(bronze: DataFrame) -> DataFrame:
    """Detect and classify changes in the adjustment factor, ``adj_close / close``.

    An outlier far above or far below both neighbours is a 'wrong_price', and later bars skip it.
    Any other large change is a 'split', a small rise a 'dividend', a small fall 'unexplained'.
    """
    window, factor = series_window(), col("factor")
    prev_factor = lag(factor).over(window)
    next_factor = lead(factor).over(window)
    differs_from_both = (_max_min_ratio(factor, prev_factor) > SPLIT_FACTOR) & (
        _max_min_ratio(factor, next_factor) > SPLIT_FACTOR
    )
    is_outlier = (
        differs_from_both & ((factor > prev_factor) == (factor > next_factor))
    ).eqNullSafe(True)
    valid_factor = when(~col("is_wrong"), struct("date", "factor"))
    last_valid = last(valid_factor, True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )

    magnitude = _max_min_ratio(factor, col("previous.factor"))
    ratio = factor / col("previous.factor")
    kind = (
        when(col("is_wrong"), "wrong_price")
        .when(magnitude > SPLIT_FACTOR, "split")
        .when((magnitude > NOISE_FACTOR) & (ratio > 1), "dividend")
        .when(magnitude > NOISE_FACTOR, "unexplained")
    )
    return (
        bronze.filter(col("ticker").isNotNull() & (col("adj_close") > 0))
        .select(*KEY_COLUMNS, (col("adj_close") / col("close")).alias("factor"))
        .withColumn("is_wrong", is_outlier)
        .withColumn("previous", last_valid)
        .withColumns(
            {"kind": kind, "previous_date": col("previous.date"), "ratio": ratio}
        )
        .filter(col("kind").isNotNull())
        .select(*KEY_COLUMNS, "kind", "previous_date", "factor", "ratio")
    )


def _max_min_ratio(left: Column, right: Column) -> Column:
    """Divide the larger value by the smaller, rounding off floating-point error for comparisons."""
    return F.round(greatest(left / right, right / left), 9)
