"""Return calculations on price series. Horizons are measured in bars, not calendar days.

Expressions over the same :func:`series_window` share one shuffle and one sort. A cleaned series
has at most one bar per day, so window partition size is bounded regardless of table size.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import coalesce, lag, last, lead, lit, try_divide

from pricestrata.defaults import HIT_THRESHOLD, TRADING_DAYS_PER_YEAR


def series_window(partition_col: str = "ticker") -> WindowSpec:
    """Return a window partitioned by ``partition_col`` and ordered by date."""
    return Window.partitionBy(partition_col).orderBy("date")


def last_known(value: Column, partition_col: str = "ticker") -> Column:
    """Forward-fill ``value`` with the latest non-null value at or before each bar."""
    running_window = series_window(partition_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return last(value, ignorenulls=True).over(running_window)


def simple_return(start: Column, end: Column) -> Column:
    """Compute ``end / start - 1``; null if either price is missing or ``start`` is zero."""
    return try_divide(end, start) - 1


def momentum(
    price: Column, periods: int = TRADING_DAYS_PER_YEAR, partition_col: str = "ticker"
) -> Column:
    """Compute the trailing return over the previous ``periods`` bars."""
    return simple_return(lag(price, periods).over(series_window(partition_col)), price)


def forward_return(
    price: Column, periods: int = TRADING_DAYS_PER_YEAR, partition_col: str = "ticker"
) -> Column:
    """Compute the forward return over the next ``periods`` bars."""
    return simple_return(price, lead(price, periods).over(series_window(partition_col)))


def lead_date(periods: int, partition_col: str = "ticker") -> Column:
    """Return the date ``periods`` bars ahead; null if the series ends before then."""
    return lead("date", periods).over(series_window(partition_col))


def excess_return(stock_return: Column, benchmark_return: Column) -> Column:
    """Compute the stock return minus the benchmark return over the same horizon."""
    return stock_return - benchmark_return


def hit_flag(
    excess: Column, threshold: float = HIT_THRESHOLD, missing_as_null: bool = False
) -> Column:
    """Return 1 if ``excess`` is at least ``threshold``, else 0.

    A null return maps to 0 by default, which understates the average hit rate. Set
    ``missing_as_null`` to preserve nulls.
    """
    flag = (excess >= threshold).cast("long")
    return flag if missing_as_null else coalesce(flag, lit(0))
