"""Means and covariances: the sufficient statistics for fitting and evaluating a linear model."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    covar_pop,
    posexplode,
    sort_array,
    struct,
)

from pricestrata.functions.numeric import stable_mean
from pricestrata.schemas import FEATURES, LABEL_COLUMN
from pricestrata.sources.scratch import create_local_df

MODEL_COLUMNS = (*FEATURES, LABEL_COLUMN)


@dataclass(frozen=True)
class Moments:
    """The row count, means and population covariance matrix of a set of columns."""

    size: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def unpack(
        cls, size: int, means: list[float], covariances: list[list[float]]
    ) -> Moments:
        """Build an instance from the count, means and covariances in a :func:`moment_table` row."""
        matrix = np.array(covariances)
        return cls(size, np.array(means), (matrix + matrix.T) / 2)

    def merge(self, other: Moments) -> Moments:
        """Return the combined moments of both sets of rows (Chan, Golub and LeVeque, 1979)."""
        size = self.size + other.size
        weight = other.size / size
        delta = other.mean - self.mean
        within_cov = (1 - weight) * self.covariance + weight * other.covariance
        between_cov = weight * (1 - weight) * np.outer(delta, delta)
        return Moments(size, self.mean + weight * delta, within_cov + between_cov)


def merge_moments(partials: Iterable[Moments]) -> Moments | None:
    """Merge all ``partials`` into one result, or return None if there are none."""
    partials = list(partials)
    return reduce(Moments.merge, partials) if partials else None


def moment_table(
    df: DataFrame, by: Sequence[str] = (), columns: Sequence[str] = MODEL_COLUMNS
) -> DataFrame:
    """Compute ``n_rows``, ``means`` and ``covariances`` per group; ``columns`` must have no nulls.

    Only partial aggregates are shuffled, so skewed groups are safe. Each row of the covariance
    matrix is aggregated under its own key, because a single aggregate for the whole matrix is
    too wide for Spark's code generation and runs several times slower.
    """
    values = array(*columns).cast("array<double>")
    value = col("value")
    column_stats = struct(
        "position",
        count("*").alias("n_rows"),
        stable_mean(value).alias("mean"),
        (F.min(value) < F.max(value)).alias("varies"),
        array(*[covar_pop(value, name) for name in columns]).alias("covariances"),
    )
    # Floating-point error leaves a constant column with tiny covariances; set them to exactly zero.
    covariances_sql = """transform(lines, own -> zip_with(
        own.covariances, lines, (figure, other) -> if(own.varies AND other.varies, figure, 0)
    )) AS covariances"""
    return (
        df.select(*by, *columns, posexplode(values).alias("position", "value"))
        .groupBy(*by, "position")
        .agg(column_stats.alias("line"))
        .groupBy(*by)
        .agg(sort_array(collect_list("line")).alias("lines"))
        .filter("size(lines) > 0")
        .selectExpr(
            *by, "lines[0].n_rows AS n_rows", "lines.mean AS means", covariances_sql
        )
    )


def collect_moments(
    df: DataFrame, by: Sequence[str], columns: Sequence[str] = MODEL_COLUMNS
) -> dict[tuple, Moments]:
    """Collect per-group moments in key order. Use only with low-cardinality keys, such as fold or year."""
    groups = sorted(moment_table(df, by, columns).collect())
    return {group[: len(by)]: Moments.unpack(*group[len(by) :]) for group in groups}


def total_moments(
    df: DataFrame, columns: Sequence[str] = MODEL_COLUMNS
) -> Moments | None:
    """Return the moments over all rows of ``df``, or None if it is empty."""
    return collect_moments(df, (), columns).get(())


def correlation_table(
    df: DataFrame, columns: Sequence[str] = MODEL_COLUMNS
) -> DataFrame:
    """Compute covariance and correlation for every ordered pair of ``columns`` in a single scan."""
    moments = total_moments(df, columns)
    pairs = [
        (name_a, name_b, *_pair_statistics(moments, i, j))
        for (i, name_a), (j, name_b) in product(enumerate(columns), repeat=2)
    ]
    schema = (
        "column_a string, column_b string, n_rows long, "
        "mean_a double, covariance double, correlation double"
    )
    return create_local_df(df.sparkSession, pairs, schema)


def _pair_statistics(moments: Moments | None, i: int, j: int) -> tuple:
    if moments is None:
        return 0, None, None, None
    covariance = moments.covariance
    scale = np.sqrt(covariance[i, i] * covariance[j, j])
    correlation = np.clip(covariance[i, j] / scale, -1, 1) if scale else None
    return moments.size, moments.mean[i], covariance[i, j], correlation
