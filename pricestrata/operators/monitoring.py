"""Feature drift, and the yearly figures that the operation is held to."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import ge, le, lt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log,
    map_from_arrays,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    when,
    year,
    zip_with,
)

from pricestrata.operators.quantiles import exact_percentiles
from pricestrata.operators.winsorize import SKETCH_ACCURACY
from pricestrata.schemas import FEATURES

PROFILE_PERCENTS = (1, 10, 25, 50, 75, 90, 99)
DECILE_PERCENTS = tuple(range(10, 100, 10))

# A feature has drifted at this population stability index.
DRIFT_LIMIT = 0.25

# An empty bin counts as this share, which keeps the index finite.
_MIN_BIN_SHARE = 0.0001


class KpiTarget(NamedTuple):
    """A figure is in order if ``meets(figure, value)`` holds."""

    meets: Callable[[Column, float], Column]
    value: float


KPI_TARGETS = {
    "alpha": KpiTarget(ge, 0.02),
    "hit_rate": KpiTarget(ge, 0.55),
    "information_ratio": KpiTarget(ge, 0.6),
    "turnover": KpiTarget(le, 2.5),
    "max_psi": KpiTarget(lt, DRIFT_LIMIT),
    "on_time_share": KpiTarget(ge, 1.0),
}


def approx_quantiles(
    features: DataFrame,
    columns: Sequence[str] = FEATURES,
    percents: Sequence[int] = PROFILE_PERCENTS,
) -> DataFrame:
    """Each feature's yearly percentiles, from mergeable sketches filled in one scan."""
    sketch = percentile_approx(
        "value", [pct / 100 for pct in percents], SKETCH_ACCURACY
    )
    by_percent = map_from_arrays(lit(list(percents)), "quantiles")
    return (
        _unpivot_features(features, columns)
        .groupBy("feature", "year")
        .agg(count("*").alias("value_count"), sketch.alias("quantiles"))
        .select("*", explode(by_percent).alias("pct", "quantile_value"))
        .select(_feature_name(columns), "year", "pct", "value_count", "quantile_value")
        .withColumn("year", col("year").cast("int"))
    )


def feature_drift(features: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Each feature's population stability index against the exact deciles of the year before.

    ``features`` is scanned three times, so pass a stored or staged frame.
    """
    group = ["feature", "year"]
    values = _unpivot_features(features, columns)
    deciles = sort_array(collect_list(struct("pct", "value", "at_or_below")))
    # One row per feature and year, so the calendar bounds the broadcast.
    base = broadcast(
        exact_percentiles(values, "value", DECILE_PERCENTS, group)
        .groupBy("feature", (col("year") + 1).cast("short").alias("year"))
        .agg(
            F.max("value_count").alias("base_count"),
            deciles["value"].alias("edges"),
            deciles["at_or_below"].alias("base_up_to"),
        )
    )
    up_to = [
        expr(f"count_if(value <= edges[{at}])") for at in range(len(DECILE_PERCENTS))
    ]
    terms = zip_with(
        _bin_shares("current_up_to", "current_count"),
        _bin_shares("base_up_to", "base_count"),
        lambda now, then: (now - then) * log(now / then),
    )
    return (
        values.join(base, group)
        .groupBy(*group)
        .agg(count("*").alias("current_count"), array(*up_to).alias("current_up_to"))
        .join(base, group)
        .select(
            _feature_name(columns),
            col("year").cast("int"),
            "base_count",
            "current_count",
            aggregate(terms, lit(0.0), lambda total, term: total + term).alias("psi"),
        )
        .withColumn("drifted", col("psi") >= DRIFT_LIMIT)
    )


def max_drift_by_year(drift: DataFrame) -> DataFrame:
    """Each year's ``max_psi`` in a :func:`feature_drift` report."""
    return drift.groupBy("year").agg(F.max("psi").alias("max_psi"))


def yearly_on_time_share(days: DataFrame) -> DataFrame:
    """Each year's ``on_time_share`` of bars, from the feed's daily deadline report."""
    share = F.sum("on_time_count") / F.sum("bar_count")
    return days.groupBy(year("date").alias("year")).agg(share.alias("on_time_share"))


def kpi_alerts(*yearly_reports: DataFrame) -> DataFrame:
    """Hold every column of the reports that has one of the :data:`TARGETS` against it."""
    verdicts = []
    for report in yearly_reports:
        per_kpi = [_evaluate_kpi(kpi) for kpi in KPI_TARGETS if kpi in report.columns]
        verdicts.append(report.select("year", inline(array(*per_kpi))))
    columns = "kpi", "year", "observed", "target", "status"
    return reduce(DataFrame.unionByName, verdicts).select(*columns)


def _evaluate_kpi(kpi: str) -> Column:
    meets, target = KPI_TARGETS[kpi]
    # Rounding keeps the last bits of a sum from deciding a figure that lies on its target.
    is_met = meets(F.round(kpi, 9), target)
    return struct(
        lit(kpi).alias("kpi"),
        col(kpi).alias("observed"),
        lit(target).alias("target"),
        when(is_met, "ok").when(~is_met, "alert").otherwise("unknown").alias("status"),
    )


def _unpivot_features(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per non-null value. The keys are narrow, so joins pack them into a single number."""
    values = posexplode(array(*columns).cast("array<double>")).alias(
        "position", "value"
    )
    long = features.withColumn("year", year("date").cast("short")).select(
        "year", values
    )
    return long.selectExpr("tinyint(position) AS feature", "year", "value").dropna()


def _feature_name(columns: Sequence[str]) -> Column:
    return lit(list(columns))[col("feature")].alias("feature")


def _bin_shares(up_to_edges: str, total: str) -> Column:
    """The share of values in each bin, from the counts up to and including each edge."""
    size, floor = col(total), lit(_MIN_BIN_SHARE)
    return zip_with(
        array_append(up_to_edges, size),
        array_prepend(up_to_edges, 0),
        lambda through, before: greatest((through - before) / size, floor),
    )
