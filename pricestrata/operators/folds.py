"""Expanding-window cross-validation: each fold trains on a prefix and tests on the next block."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    inline,
    lit,
    nullif,
    row_number,
    struct,
    when,
)

from pricestrata.defaults import N_FOLDS
from pricestrata.functions.clock import date_literal
from pricestrata.functions.numeric import floor_div
from pricestrata.functions.returns import series_window
from pricestrata.operators.training import NumberedRows, series_offsets
from pricestrata.sources.scratch import stage


@dataclass(frozen=True)
class ExpandingFolds:
    """A split of ``size`` positions into an initial training block and ``count`` equal test blocks."""

    size: int
    count: int = N_FOLDS

    def __post_init__(self) -> None:
        if not 0 < self.count < self.size:
            raise ValueError(
                f"cannot make {self.count} expanding folds of {self.size} items"
            )

    @property
    def test_size(self) -> int:
        """The number of positions in each test block."""
        return self.size // (self.count + 1)

    def start(self, fold: int) -> int:
        """Return the first test position of ``fold``, which equals its training set size."""
        return self.size - (self.count - fold) * self.test_size

    def block(self) -> Column:
        """Return the test fold index for a row's ``ordinal``, or -1 in the initial training block."""
        offset = col("ordinal") - self.start(0)
        return (
            when(offset >= 0, floor_div(offset, self.test_size))
            .otherwise(-1)
            .cast("int")
        )


class Period(NamedTuple):
    """The inclusive test date range of a time-based fold."""

    start: date
    end: date

    def tests(self) -> Column:
        """Return whether a row falls in the test period."""
        return col("date").between(date_literal(self.start), date_literal(self.end))

    def trains(self) -> Column:
        """Return whether a row's label was known before the period, so training on it avoids leakage."""
        return col("label_end") < date_literal(self.start)

    def purges(self) -> Column:
        """Return whether a row is purged: it predates the period but its label was not yet known."""
        return (col("date") < date_literal(self.start)) & ~self.trains()


def assign_folds(numbered_rows: NumberedRows, count: int = N_FOLDS) -> DataFrame:
    """Add each row's test fold, if any, and the number of folds that train on it."""
    block = ExpandingFolds(numbered_rows.size, count).block()
    return numbered_rows.rows.withColumns(
        {"test_fold": nullif(block, lit(-1)), "train_folds": count - 1 - block}
    )


def get_last_fold(panel: DataFrame, count: int = N_FOLDS) -> DataFrame:
    """Stage and return the last test block, with folds split in ticker and date order.

    The block's first ticker is determined from per-ticker row counts alone. The ticker filter is
    pushed down to the scan, so no derived columns are computed for earlier tickers. Only that
    boundary ticker needs row numbers, as later tickers fall entirely within the block.
    """
    total = col("total")
    starts_by_last_fold = col("earlier") <= total - floor_div(total, count + 1)
    boundary = (
        series_offsets(panel)
        .filter(starts_by_last_fold)
        .orderBy(desc("earlier"))
        .first()
    )
    start = ExpandingFolds(boundary.total if boundary else 0, count).start(count - 1)
    boundary_df = (
        panel.filter(col("ticker") == boundary.ticker)
        .withColumn("place", row_number().over(series_window()))
        .filter(col("place") > start - boundary.earlier)
        .drop("place")
    )
    return stage(
        boundary_df.union(panel.filter(col("ticker") > boundary.ticker).drop("place"))
    )


def date_folds(rows: DataFrame, count: int = N_FOLDS) -> list[Period]:
    """Return the test periods of expanding folds over the distinct dates of ``rows``.

    The dates are safe to collect because the calendar limits their number. Ordinal-based folds
    split by ticker rather than by time, so prefer date-based folds to avoid look-ahead bias.
    """
    dates = sorted(row.date for row in rows.select("date").distinct().collect())
    folds = ExpandingFolds(len(dates), count)
    starts = map(folds.start, range(count))
    return [
        Period(dates[start], dates[start + folds.test_size - 1]) for start in starts
    ]


def purged_fold_plan(rows: DataFrame, count: int = N_FOLDS) -> DataFrame:
    """Count the test, training and purged rows for each fold from :func:`date_folds`."""
    fold_summaries = [
        struct(
            lit(fold).alias("fold"),
            date_literal(period.start).alias("test_start"),
            date_literal(period.end).alias("test_end"),
            count_if(period.tests()).alias("n_test"),
            count_if(period.trains()).alias("n_train"),
            count_if(period.purges()).alias("n_purged"),
        )
        for fold, period in enumerate(date_folds(rows, count))
    ]
    return rows.agg(array(*fold_summaries).alias("plans")).select(inline("plans"))
