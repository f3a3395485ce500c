"""Column groups and input table schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KEY_COLUMNS = ("ticker", "date")
OHLC_COLUMNS = ("open", "high", "low", "close")
PRICE_COLUMNS = (*OHLC_COLUMNS, "adj_close")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
FEATURES = (*BAR_VALUE_COLUMNS, "momentum_12m")
LABEL_COLUMN = "excess_return_12m"

_DATE, _INSTANT = DateType(), TimestampType()
_DOUBLE = DoubleType()
_LONG = LongType()
_TEXT = StringType()


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise :class:`MissingColumnsError` for ``table_name`` if ``df`` lacks any of ``columns``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )


def weight_column(feature: str) -> str:
    """Return the name of the column that stores a saved linear model's weight for ``feature``."""
    return f"w_{feature}"


def _schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


_BAR_VALUE_TYPES = {**dict.fromkeys(PRICE_COLUMNS, _DOUBLE), "volume": _LONG}

BARS_SCHEMA = _schema(date=_DATE, **_BAR_VALUE_TYPES, ticker=_TEXT)
SECTOR_BARS_SCHEMA = _schema(date=_DATE, **_BAR_VALUE_TYPES, sector=_TEXT)
DOWNLOADS_SCHEMA = _schema(file_id=_LONG, ticker=_TEXT, fetched_at=_INSTANT, body=_TEXT)
DELIVERIES_SCHEMA = _schema(
    delivery_id=_LONG,
    received_at=_INSTANT,
    ticker=_TEXT,
    date=_DATE,
    **_BAR_VALUE_TYPES,
)
SECURITIES_SCHEMA = _schema(
    ticker=_TEXT, issuer=_TEXT, venue=_TEXT, currency=_TEXT, sector=_TEXT
)
FILINGS_SCHEMA = _schema(
    filing_id=_LONG,
    ticker=_TEXT,
    period_end=_DATE,
    filed_at=_INSTANT,
    net_income=_DOUBLE,
    equity=_DOUBLE,
    guided_growth=_DOUBLE,
)
FX_RATES_SCHEMA = _schema(date=_DATE, currency=_TEXT, rate=_DOUBLE)
MACRO_RELEASES_SCHEMA = _schema(
    release_id=_LONG,
    currency=_TEXT,
    period_end=_DATE,
    released_at=_INSTANT,
    growth=_DOUBLE,
)
TRADING_COSTS_SCHEMA = _schema(
    cost_id=_LONG, venue=_TEXT, valid_from=_DATE, buy_bps=_DOUBLE, sell_bps=_DOUBLE
)
LINEAR_MODELS_SCHEMA = _schema(
    model_id=_LONG,
    saved_at=_INSTANT,
    intercept=_DOUBLE,
    **{weight_column(feature): _DOUBLE for feature in FEATURES},
)
