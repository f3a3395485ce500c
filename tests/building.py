"""Builders for small test inputs, and a helper that simulates a mid-job failure."""

import re
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest

from pricestrata.schemas import (
    BARS_SCHEMA,
    DELIVERIES_SCHEMA,
    FEATURES,
    LABEL_COLUMN,
    PRICE_COLUMNS,
)
from pricestrata.sources.scratch import create_local_df
from pricestrata.sources.warehouse import Transaction, Table


def make_date(day_of_year: int) -> date:
    """Return the date for a 1-based day of the year 2020."""
    return date(2019, 12, 31) + timedelta(days=day_of_year)


def make_bar(ticker="A", on=1, price=10.0, **overrides) -> dict:
    """Build a valid bar with all prices equal, then apply ``overrides``."""
    values = dict.fromkeys(PRICE_COLUMNS, price) | {"volume": 100}
    return {"date": make_date(on), **values, "ticker": ticker} | overrides


def make_delivery(delivery_id: int, offset_minutes: int, **overrides) -> dict:
    """Build a :func:`make_bar` feed message received ``offset_minutes`` after a fixed timestamp."""
    received_at = datetime(2020, 1, 1, 22, tzinfo=UTC) + timedelta(
        minutes=offset_minutes
    )
    return {"delivery_id": delivery_id, "received_at": received_at} | make_bar(
        **overrides
    )


def frame(spark, records, schema=BARS_SCHEMA):
    """Create a DataFrame from dict ``records`` using ``schema``."""
    return create_local_df(
        spark, [[record[name] for name in schema.names] for record in records], schema
    )


def make_feed_df(spark, *deliveries):
    """Create a feed DataFrame from ``deliveries``."""
    return frame(spark, deliveries, DELIVERIES_SCHEMA)


def collect_column(df, column, order="date") -> list:
    """Collect the values of ``column``, sorted by ``order``."""
    return [row[column] for row in df.orderBy(order).collect()]


def get_partition_years(paths: Iterable[str]) -> set[int]:
    """Extract the year partition values from file or directory paths."""
    return {int(year) for path in paths for year in re.findall(r"_year=(\d+)", path)}


def make_training_df(spark, feature_values: np.ndarray, labels: np.ndarray):
    """Create a training DataFrame with ordinals. ``feature_values`` has one row per feature."""
    ordinals = np.arange(len(labels))
    keys = {
        "ticker": [f"T{n // 100:04}" for n in ordinals],
        "date": [make_date(int(n % 100)) for n in ordinals],
    }
    columns = {
        "ordinal": ordinals,
        **keys,
        **dict(zip(FEATURES, feature_values)),
        LABEL_COLUMN: labels,
    }
    return spark.createDataFrame(pa.table(columns))


@contextmanager
def stop_at(table: Table):
    """Inject a failure after files for ``table`` are written but before they are committed.

    Asserts that the job in the ``with`` block raises the injected error.
    """
    original_append = Transaction.append

    def append_then_fail(transaction, target_table, df):
        count = original_append(transaction, target_table, df)
        if target_table == table:
            raise RuntimeError("stopped by the test")
        return count

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Transaction, "append", append_then_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
