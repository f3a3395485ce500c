"""Training set assembly and row numbering."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, expr, row_number

from pricestrata.functions.returns import series_window
from pricestrata.operators.ranking import OrderedGroups
from pricestrata.schemas import FEATURES, KEY_COLUMNS, LABEL_COLUMN, require_columns
from pricestrata.sources.scratch import apply_join_hint, stage

TRAINING_COLUMNS = (*KEY_COLUMNS, *FEATURES, LABEL_COLUMN)


class NumberedRows(NamedTuple):
    """Rows whose ``ordinal`` column runs from 0 to ``size`` - 1."""

    rows: DataFrame
    size: int

    @property
    def features(self) -> tuple[str, ...]:
        """The feature column names: all columns except the ordinal, keys and label."""
        return feature_columns(self.rows.drop("ordinal", LABEL_COLUMN))


def feature_columns(features_df: DataFrame) -> tuple[str, ...]:
    """Return the names of all columns in a feature table except ticker and date."""
    require_columns(features_df, KEY_COLUMNS, "the feature table")
    return tuple(
        col_name for col_name in features_df.columns if col_name not in KEY_COLUMNS
    )


def join_features_labels(features_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Join the gold feature and label tables on ticker and date."""
    require_columns(features_df, KEY_COLUMNS, "the feature table")
    require_columns(labels_df, (*KEY_COLUMNS, LABEL_COLUMN), "the label table")
    return features_df.join(labels_df, list(KEY_COLUMNS))


def complete_rows(
    panel_df: DataFrame, feature_cols: Sequence[str] = FEATURES
) -> DataFrame:
    """Drop rows with a missing feature or label."""
    require_columns(
        panel_df, (*KEY_COLUMNS, *feature_cols, LABEL_COLUMN), "the training table"
    )
    return panel_df.dropna(subset=(*feature_cols, LABEL_COLUMN))


def number_rows(panel_df: DataFrame) -> NumberedRows:
    """Number the rows from 0 by ticker, then date, without a global sort.

    A row's ordinal is its index within its ticker plus the row counts of all preceding tickers,
    so only those counts need a global order. The returned rows are staged and cheap to reread.
    """
    observation = Observation()
    indexed_df = panel_df.withColumn("place", row_number().over(series_window()))
    staged_df = stage(
        indexed_df.observe(
            observation,
            expr("count(*) AS rows"),
            expr("count_if(place = 1) AS tickers"),
        )
    )
    ticker_count = observation.get["tickers"]
    offsets_df = apply_join_hint(
        series_offsets(staged_df, ticker_count).select("ticker", "earlier"),
        ticker_count,
    )
    numbered_df = staged_df.join(offsets_df, "ticker").withColumn(
        "ordinal", expr("earlier + place - 1")
    )
    return NumberedRows(
        numbered_df.select("ordinal", *panel_df.columns), observation.get["rows"]
    )


def series_offsets(panel_df: DataFrame, ticker_count: float = math.inf) -> DataFrame:
    """Return each ticker's row count (``size``), row offset (``earlier``) and the grand ``total``.

    Passing a known ``ticker_count`` can avoid the scan that counts the tickers.
    """
    sizes_df = panel_df.groupBy("ticker").agg(count("*").alias("size"))
    ordered_tickers = OrderedGroups(sizes_df, ["ticker"], largest_group=ticker_count)
    totals_df = ordered_tickers.running_total(col("size"), "through", "total").frame
    return stage(
        totals_df.selectExpr("ticker", "size", "through - size AS earlier", "total")
    )
