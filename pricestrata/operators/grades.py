"""Daily security grades from 0 to 5, computed from point-in-time data."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    lit,
    try_divide,
    when,
    year,
)

from pricestrata.functions.clock import first_available_date
from pricestrata.functions.numeric import finite_or_null, is_positive
from pricestrata.functions.returns import hit_flag
from pricestrata.operators.asof import asof_join, asof_lookup
from pricestrata.operators.ranking import with_midranks
from pricestrata.schemas import KEY_COLUMNS, LABEL_COLUMN
from pricestrata.sources.scratch import stage

TOP_GRADE = 5
NEUTRAL_SCORE = 0.5


class Pillar(NamedTuple):
    """A grade component: its name, the signal column it ranks, and its weight."""

    name: str
    signal: str
    weight: float


PILLARS = (
    Pillar("fundamentals", "return_on_equity", 0.50),
    Pillar("technicals", "momentum_12m", 0.15),
    Pillar("outlook", "guided_growth", 0.20),
    Pillar("macro", "macro_growth", 0.15),
)


def attach_signals(
    bars: DataFrame,
    securities: DataFrame,
    filings: DataFrame,
    macro_releases: DataFrame,
) -> DataFrame:
    """As-of join listed tickers' ``bars`` to the company and macro signals known at the start of day.

    Matches are ranked by reporting period, then by publication time, so a restatement replaces
    the original filing but a late filing never overrides one for a later quarter.
    """
    equity = col("equity")
    filing_signals = filings.withColumns(
        {
            "date": first_available_date(col("filed_at")),
            "return_on_equity": when(
                is_positive(equity), finite_or_null(col("net_income")) / equity
            ),
            "guided_growth": finite_or_null(col("guided_growth")),
        }
    )
    macro_signals = macro_releases.withColumns(
        {
            "date": first_available_date(col("released_at")),
            "macro_growth": finite_or_null(col("growth")),
        }
    )
    filing_columns = [
        "period_end",
        "filed_at",
        "filing_id",
        "return_on_equity",
        "guided_growth",
    ]
    macro_columns = ["period_end", "released_at", "release_id", "macro_growth"]

    listed_df = bars.join(securities.select("ticker", "currency"), "ticker")
    joined_df = asof_join(listed_df, filing_signals, "ticker", filing_columns).drop(
        "period_end", "filed_at"
    )
    signals = asof_lookup(stage(joined_df), macro_signals, "currency", macro_columns)
    return signals.select(*bars.columns, *filing_columns[2:], *macro_columns[2:])


def grade_securities(
    signals: DataFrame,
    pillars: Sequence[Pillar] = PILLARS,
    keep: Sequence[str] = KEY_COLUMNS,
) -> DataFrame:
    """Score each signal by its daily percentile rank and combine the scores into a weighted grade.

    Missing signals get a neutral score, so each day's mean grade is the midpoint of the scale.
    """
    ranked_df = with_midranks(signals, [pillar.signal for pillar in pillars], ["date"])
    scores, weighted_score = [], lit(0.0)
    for name, signal, weight in pillars:
        percentile = try_divide(col(f"{signal}_rank") - 0.5, col(f"{signal}_count"))
        score = coalesce(percentile, lit(NEUTRAL_SCORE))
        scores.append(score.alias(f"{name}_score"))
        weighted_score += weight * score
    return ranked_df.select(*keep, *scores, (TOP_GRADE * weighted_score).alias("grade"))


def grade_outcomes(graded_df: DataFrame) -> DataFrame:
    """Summarise forward excess returns by year and integer grade band, excluding unlabelled bars."""
    # Round first so floating-point error cannot push a whole-number grade into the band below.
    band = floor(F.round("grade", 9)).cast("int")
    return (
        graded_df.filter(col(LABEL_COLUMN).isNotNull())
        .groupBy(year("date").alias("year"), band.alias("grade_band"))
        .agg(
            count("*").alias("n_rows"),
            avg(LABEL_COLUMN).alias("mean_excess"),
            avg(hit_flag(col(LABEL_COLUMN))).alias("hit_rate"),
        )
    )
