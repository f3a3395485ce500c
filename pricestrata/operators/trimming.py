"""Iterative sigma clipping: remove outliers and re-estimate the bounds until convergence.

Skewed prices need dozens of passes, and scanning the data for each would be slow. The passes run
on a histogram instead, where each cell stores the range and moments of its values. The result is
exact as long as no bound falls inside a cell. Otherwise, one more scan subdivides the cells
around all such bounds at once, so a few scans are enough for any number of passes.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    posexplode,
    try_divide,
    var_pop,
)

from pricestrata.defaults import CLIP_SIGMAS
from pricestrata.functions.numeric import log_bucket, stable_dispersion, stable_mean
from pricestrata.operators.winsorize import ColumnStats
from pricestrata.schemas import PRICE_COLUMNS
from pricestrata.sources.scratch import create_local_df

# Number of subdivisions per cell, and number of neighbours on each side to subdivide with it.
_SUBDIVISION_COUNT = 64
_NEIGHBOUR_CELLS = 2

_SCHEMA = (
    "column_name string, pass_count int, kept_count long, removed_count long, "
    "mean double, std double, lower_bound double, upper_bound double"
)


class _TrimResult(NamedTuple):
    """Result of the final pass over one column. Exact if ``to_divide`` is empty."""

    passes: int
    kept: ColumnStats
    to_divide: list[int]


def converged_bounds(
    bars_df: DataFrame,
    columns: Sequence[str] = PRICE_COLUMNS,
    sigmas: float = CLIP_SIGMAS,
) -> DataFrame:
    """Return each column's pass count, kept and removed value counts, and final bounds."""
    value = col("value")
    long_df = bars_df.select(
        posexplode(array(*columns)).alias("column", "value")
    ).dropna()
    values_df = long_df.withColumn("coarse", log_bucket(value))
    cells = _compute_cell_stats(values_df)
    while True:
        cells = cells.sort_values(["column", "low"], ignore_index=True)
        histograms = [
            cells[cells["column"] == col_index] for col_index in range(len(columns))
        ]
        results = [_run_trim_passes(histogram, sigmas) for histogram in histograms]
        split_indices = sorted(
            {cell_index for result in results for cell_index in result.to_divide}
        )
        if not split_indices:
            break
        cells = pd.concat(
            [
                cells.drop(split_indices),
                _subdivide_cells(values_df, cells.loc[split_indices]),
            ]
        )

    rows = [
        (
            col_name,
            pass_count,
            stats.value_count,
            histogram.rows.sum() - stats.value_count,
        )
        + (stats.mean, stats.std, *stats.bounds(sigmas))
        for col_name, histogram, (pass_count, stats, _) in zip(
            columns, histograms, results
        )
    ]
    return create_local_df(bars_df.sparkSession, rows, _SCHEMA)


def _compute_cell_stats(values_df: DataFrame, *extra_keys: Column) -> pd.DataFrame:
    """Collect one row of statistics per cell. Bucketing bounds the row count at any data size."""
    value = col("value")
    cells_df = values_df.groupBy("column", "coarse", *extra_keys).agg(
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        count("*").alias("rows"),
        stable_mean(value).alias("centre"),
        stable_dispersion(var_pop, value).alias("variance"),
    )
    return cells_df.drop("start", "part").toArrow().to_pandas()


def _subdivide_cells(values_df: DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
    """Split ``cells`` into equal-width subcells and compute their statistics."""
    ranges = cells[["column", "coarse"]].assign(start=cells.low, stop=cells.high)
    ranges_df = values_df.sparkSession.createDataFrame(
        pa.Table.from_pandas(ranges, preserve_index=False)
    )
    value = col("value")
    start = col("start")
    stop = col("stop")
    in_range_df = values_df.join(ranges_df, ["column", "coarse"]).where(
        value.between(start, stop)
    )
    subcell_index = floor(try_divide(value - start, stop - start) * _SUBDIVISION_COUNT)
    return _compute_cell_stats(in_range_df, start, subcell_index.alias("part"))


def _run_trim_passes(cells: pd.DataFrame, sigmas: float) -> _TrimResult:
    """Run trimming passes over the sorted ``cells`` until convergence.

    Once a bound falls inside a cell, the remaining passes are approximate and only serve to
    predict which other cells need subdividing.
    """
    pass_count, split_indices = 1, []
    all_cells = cells
    while (stats := _merge_cell_stats(cells)).std:
        lower, upper = stats.bounds(sigmas)
        for bound, straddles_bound in (
            (lower, (cells.low < lower) & (cells.high >= lower)),
            (upper, (cells.low <= upper) & (cells.high > upper)),
        ):
            if split_indices or straddles_bound.any():
                position = all_cells.high.searchsorted(bound)
                nearby_cells = all_cells.iloc[
                    max(position - _NEIGHBOUR_CELLS, 0) : position
                    + _NEIGHBOUR_CELLS
                    + 1
                ]
                split_indices.extend(
                    nearby_cells.index[nearby_cells.low < nearby_cells.high]
                )
        in_bounds = cells.centre.between(lower, upper)
        if in_bounds.all():
            break
        cells = cells[in_bounds]
        pass_count = pass_count + 1
    return _TrimResult(pass_count, stats, split_indices)


def _merge_cell_stats(cells: pd.DataFrame) -> ColumnStats:
    counts = cells.rows.to_numpy()
    cell_means = cells.centre.to_numpy()
    total_count = int(counts.sum())
    if not total_count:
        return ColumnStats(0, None, None)
    mean = float(
        np.clip(np.average(cell_means, weights=counts), cell_means[0], cell_means[-1])
    )
    sum_sq = (counts * (cells.variance.to_numpy() + (cell_means - mean) ** 2)).sum()
    return ColumnStats(
        total_count,
        mean,
        float(np.sqrt(sum_sq / (total_count - 1))) if total_count > 1 else None,
    )
