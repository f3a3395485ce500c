"""Exact row numbers, ranks and running totals within groups of any size.

A window sends each group to a single task. That works for a ticker's bars, which are bounded by
the calendar, but not for the tickers of a date or month, which grow with the data. These
operators measure the largest group first. If it is too large for one task, they range-partition
the sort order into slices of roughly equal size, run the window within each slice, and adjust
the result with aggregates from the group's other slices. Sampling only determines the slice
boundaries, so the results are exact.

The input is read several times, so pass a stored or staged DataFrame. Ordering is ascending with
nulls first; negate a numeric column to sort it in descending order.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pricestrata.functions.numeric import all_of
from pricestrata.sources.scratch import spread, stage

# Session config key for the maximum number of rows from one group per task.
SLICE_ROWS_SETTING = "spark.pricestrata.ranking.sliceRows"

# If that key is unset, the limit is total rows / default parallelism, clamped to this range.
_MIN_SLICE_ROWS = 50_000
_MAX_SLICE_ROWS = 2_000_000

# Every task holds all the boundaries in memory, so beyond this limit the slices grow instead.
_MAX_BOUNDARIES = 32_768
_SAMPLES_PER_BOUNDARY = 16

_SLICE = "_slice"
_SLICE_TOTALS = ("_rows", "_within", "_before", "_total")


class OrderedGroups:
    """Builder for columns that depend on a row's position within its group.

    ``order`` must have no ties. If an upper bound on the group size is known, passing it as
    ``largest_group`` can avoid the scan that measures it.
    """

    def __init__(
        self,
        df: DataFrame,
        order: Sequence[str | Column],
        by: Sequence[str] = (),
        largest_group: float = math.inf,
    ):
        self._by, self._order = list(by), list(order)
        is_small = largest_group <= _max_rows_per_slice(df.sparkSession, rows=0)
        sample_fraction = None if is_small else _plan_sampling(df, by)[1]
        self._is_sliced = sample_fraction is not None
        if self._is_sliced:
            df = df.transform(_build_range_slicer(df, [*by, *order], sample_fraction))
        self._source = self._frame = df
        self._task = Window.partitionBy(*by, *([_SLICE] if self._is_sliced else []))

    @property
    def frame(self) -> DataFrame:
        """The DataFrame with all columns added so far."""
        return self._frame.drop(_SLICE)

    def position(self, output_col: str, size_col: str | None = None) -> "OrderedGroups":
        """Add the 1-based row number as ``output_col`` and the group size as ``size_col``."""
        return self.running_total(lit(1), output_col, size_col)

    def running_total(
        self, weight: Column, output_col: str, total_col: str | None = None
    ) -> "OrderedGroups":
        """Add the inclusive running sum of ``weight`` and, as ``total_col``, its group total."""
        running_sum = F.sum(weight).over(
            _running_window(self._task.orderBy(*self._order))
        )
        group_total = F.sum(weight).over(_full_window(self._task.orderBy(*self._order)))
        if self._is_sliced:
            self._frame = _join_slice_stats(
                self._frame, _slice_totals(self._source, self._by, weight)
            )
            running_sum = running_sum + col("_before")
            group_total = col("_total")
        columns = {output_col: running_sum} | (
            {total_col: group_total} if total_col else {}
        )
        self._frame = self._frame.withColumns(columns).drop(*_SLICE_TOTALS)
        return self

    def previous(self, value: Column, output_col: str) -> "OrderedGroups":
        """Add the previous row's ``value`` as ``output_col``; null for a group's first row."""
        return self._neighbour(value, output_col, lag, max_by)

    def following(self, value: Column, output_col: str) -> "OrderedGroups":
        """Add the next row's ``value`` as ``output_col``; null for a group's last row."""
        return self._neighbour(value, output_col, lead, min_by)

    def _neighbour(
        self, value: Column, output_col: str, shift_fn: Callable, edge_agg_fn: Callable
    ) -> "OrderedGroups":
        # Wrap the value in a struct to distinguish a null value from a missing neighbour.
        wrapped = struct(value.alias("value"))
        neighbour = shift_fn(wrapped).over(self._task.orderBy(*self._order))
        if self._is_sliced:
            edge = edge_agg_fn(wrapped, struct(*self._order)).alias("_edge")
            adjacent_edge = shift_fn("_edge").over(
                Window.partitionBy(*self._by).orderBy(_SLICE)
            )
            edges_df = (
                self._source.groupBy(*self._by, _SLICE)
                .agg(edge)
                .withColumn("_edge", adjacent_edge)
            )
            self._frame = _join_slice_stats(self._frame, edges_df)
            neighbour = coalesce(neighbour, col("_edge"))
        self._frame = self._frame.withColumn(output_col, neighbour["value"]).drop(
            "_edge"
        )
        return self


def with_midranks(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Rank each of ``columns`` within its group, assigning ties their average rank.

    Adds ``<column>_rank``, which is 1-based, and ``<column>_count``, the number of values ranked.
    Null values are excluded and get a null rank.
    """
    row_count, sample_fraction = _plan_sampling(df, by)
    ranked_df = spread(df, by, row_count) if sample_fraction is None else df
    for col_name in columns:
        if sample_fraction is None:
            window = Window.partitionBy(*by).orderBy(asc_nulls_last(col_name))
            rank = _midrank(col_name, window)
            count = F.count(col_name).over(_full_window(window))
        else:
            ranked_df, rank = _sliced_midrank(
                df, ranked_df, col_name, by, sample_fraction
            )
            count = col("_total")
        rank_cols = {
            f"{col_name}_rank": when(col(col_name).isNotNull(), rank),
            f"{col_name}_count": count,
        }
        ranked_df = ranked_df.withColumns(rank_cols).drop(
            _SLICE, "_salt", *_SLICE_TOTALS
        )
    return ranked_df


def _midrank(col_name: str, window: WindowSpec) -> Column:
    """Return the average of the first and last positions of the rows tied on a value."""
    return (F.rank().over(window) + F.count(col_name).over(window)) / 2


def _sliced_midrank(
    source_df: DataFrame,
    ranked_df: DataFrame,
    col_name: str,
    by: Sequence[str],
    sample_fraction: float,
) -> tuple[DataFrame, Column]:
    """Return the sliced DataFrame and a midrank expression for groups too large for one task.

    A value frequent enough to fill a task becomes a boundary and gets its own slice. All rows of
    that slice share one rank, derived from its size, so they are salted to avoid skew.
    """
    add_slice = _build_range_slicer(source_df, [*by, col_name], sample_fraction)
    non_null_flag = col(col_name).isNotNull().cast("long")
    totals_df = _slice_totals(add_slice(source_df), by, non_null_flag)
    is_boundary_slice = col(_SLICE) % 2 == 1
    salt_buckets = (
        floor(col("_rows") / _max_rows_per_slice(source_df.sparkSession, rows=0)) + 1
    )
    salt = when(is_boundary_slice, pmod(xxhash64(*source_df.columns), salt_buckets))
    sliced_df = _join_slice_stats(add_slice(ranked_df), totals_df).withColumn(
        "_salt", salt
    )
    window = Window.partitionBy(*by, _SLICE, "_salt").orderBy(asc_nulls_last(col_name))
    local_rank = when(is_boundary_slice, (col("_within") + 1) / 2).otherwise(
        _midrank(col_name, window)
    )
    return sliced_df, col("_before") + local_rank


def _max_rows_per_slice(spark: SparkSession, rows: int) -> int:
    """Return the maximum number of rows from one group per task, given ``rows`` in total."""
    rows_per_task = rows // spark.sparkContext.defaultParallelism
    default_limit = min(max(rows_per_task, _MIN_SLICE_ROWS), _MAX_SLICE_ROWS)
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(default_limit)))


def _plan_sampling(df: DataFrame, by: Sequence[str]) -> tuple[int, float | None]:
    """Return the row count and boundary sample fraction (None if every group fits in one task)."""
    row_count, max_group_size = (
        df.groupBy(*by).count().agg(F.sum("count"), F.max("count")).first()
    )
    if not row_count or max_group_size <= (
        slice_rows := _max_rows_per_slice(df.sparkSession, row_count)
    ):
        return row_count or 0, None
    # Slices are hash-partitioned, so several small ones per task reduce skew from collisions.
    boundary_count = min(math.ceil(4 * row_count / slice_rows), _MAX_BOUNDARIES)
    return row_count, min(boundary_count * _SAMPLES_PER_BOUNDARY / row_count, 1.0)


def _build_range_slicer(
    source_df: DataFrame, keys: Sequence[str | Column], sample_fraction: float
) -> Callable[[DataFrame], DataFrame]:
    """Sample range boundaries for ``keys`` and return a transform that adds the slice ID.

    Slice IDs are non-decreasing in key order: odd on a boundary and even between boundaries.
    """
    columns = [col(key) if isinstance(key, str) else key for key in keys]
    key = struct(*[column.alias(f"key_{i}") for i, column in enumerate(columns)])
    boundary_expr = F.filter(
        sort_array(collect_list(key)), lambda _, i: i % _SAMPLES_PER_BOUNDARY == 0
    )
    boundary_table = (
        source_df.sample(sample_fraction, seed=0)
        .agg(boundary_expr.alias("cuts"))
        .toArrow()
    )
    boundaries = source_df.sparkSession.createDataFrame(boundary_table).scalar()
    count = len(boundary_table["cuts"][0])

    def add_slice(df: DataFrame) -> DataFrame:
        # Binary search with one projection per step, which supports codegen, unlike a lambda.
        position, row_key = col(_SLICE), col("_key")
        df = df.withColumns({_SLICE: lit(0), "_key": key})
        for power in reversed(range(count.bit_length())):
            should_advance = get(boundaries, position + (2**power - 1)) <= row_key
            df = df.withColumn(
                _SLICE, position + when(should_advance, 2**power).otherwise(0)
            )
        slice_id = 2 * position - get(boundaries, position - 1).eqNullSafe(
            row_key
        ).cast("int")
        # The explode blocks predicate pushdown, which would inline the steps into a huge expression.
        return df.withColumn(_SLICE, explode(array(slice_id))).drop("_key")

    return add_slice


def _slice_totals(sliced_df: DataFrame, by: Sequence[str], weight: Column) -> DataFrame:
    """Return each slice's row count and the ``weight`` sum within it, before it and per group."""
    window = Window.partitionBy(*by).orderBy(_SLICE)
    totals_df = sliced_df.groupBy(*by, _SLICE).agg(
        F.count("*").alias("_rows"), F.sum(weight).alias("_within")
    )
    return totals_df.withColumns(
        {
            "_before": F.sum("_within").over(_running_window(window)) - col("_within"),
            "_total": F.sum("_within").over(_full_window(window)),
        }
    )


def _join_slice_stats(sliced_df: DataFrame, slice_stats_df: DataFrame) -> DataFrame:
    """Join per-slice statistics to each row, using a null-safe match on group and slice."""
    join_keys = slice_stats_df.columns[: slice_stats_df.columns.index(_SLICE) + 1]
    stats_df = stage(slice_stats_df)
    joined_df = sliced_df.join(
        stats_df, all_of(sliced_df[key].eqNullSafe(stats_df[key]) for key in join_keys)
    )
    return joined_df.drop(*[stats_df[key] for key in join_keys])


def _running_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _full_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
