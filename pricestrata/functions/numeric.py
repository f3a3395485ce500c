"""Numeric expressions that treat null, NaN and infinity as missing values."""

import math
from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    floor,
    greatest,
    least,
    lit,
    log1p,
    signum,
    sqrt,
    try_divide,
    when,
)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; true if there are none."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR; false if there are none."""
    return reduce(or_, conditions, lit(False))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def is_positive(value: Column) -> Column:
    """Check whether ``value`` is finite and greater than zero.

    Spark orders NaN above infinity, so the upper bound excludes both. Unlike ``isnan``, these
    simple comparisons support Parquet predicate pushdown.
    """
    return (value > 0) & (value < math.inf)


def clamp(
    value: Column, lower: Column | float | None, upper: Column | float | None
) -> Column:
    """Clip ``value`` to ``[lower, upper]``. Nulls are preserved and null bounds are ignored."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def stable_mean(value: Column) -> Column:
    """Compute the mean, clamped to the min and max to guard against floating-point error.

    The plain mean of a constant column can differ from the constant in the last bit. With a
    standard deviation of zero, every value would then be flagged as an outlier.
    """
    return least(greatest(avg(value), F.min(value)), F.max(value))


def stable_dispersion(agg_fn: Callable[[Column], Column], value: Column) -> Column:
    """Compute a variance or standard deviation that is exactly zero for a constant column.

    Merging partial aggregates across tasks otherwise leaves a tiny floating-point error, and
    dividing by it gives an extreme value where the result should be undefined.
    """
    return agg_fn(value) * (F.min(value) < F.max(value)).cast("int")


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers, rounding down, without casting to double."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Like :func:`floor_div`, rounding up."""
    return floor_div(dividend + divisor - 1, divisor)


def log_bucket(value: Column) -> Column:
    """Return a log-scale histogram bucket index that is non-decreasing in ``value``.

    Buckets are less than 1% wide, and fewer than 200,000 of them cover all finite doubles.
    """
    return floor(signum(value) * log1p(F.abs(value)) * 128).cast("int")


def correlation(covariance: Column, variance_a: Column, variance_b: Column) -> Column:
    """Compute the Pearson correlation from second moments; null if either variance is zero."""
    return clamp(try_divide(covariance, sqrt(variance_a * variance_b)), -1.0, 1.0)
