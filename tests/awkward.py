"""A small synthetic market dataset covering as many edge cases and data quality issues as possible."""

import math
import random
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pricestrata.defaults import BACKFILL_END
from pricestrata.schemas import (
    BAR_VALUE_COLUMNS,
    FEATURES,
    PRICE_COLUMNS,
    weight_column,
)
from pricestrata.sources.inputs import INPUT_SCHEMAS
from pricestrata.sources.vendor import HEADER_TO_COLUMN

# The last two sort differently by UTF-8 bytes than by UTF-16 code units.
STOCK_TICKERS = [
    "A",
    "a",
    "A ",
    "",
    "spy",
    "007.QX",
    'B,"b"',
    "null",
    "Ａ",
    "\U0001f402",
]
TRADING_DAYS = [
    day for n in range(1_150) if (day := date(2021, 11, 1) + timedelta(n)).weekday() < 5
]

_INVALID_PRICES = [None, math.nan, math.inf, -math.inf, 0.0, -3.0]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    bars = [
        bar
        for ticker in ["SPY", None, *STOCK_TICKERS]
        for bar in _generate_bars(rng, ticker)
    ]
    history = [bar for bar in bars if bar["date"] < BACKFILL_END]
    duplicate_bars = [
        _maybe_corrupt_bar(rng, bar, 0.5) for bar in rng.sample(history, 300)
    ]
    raw_prices = [
        *history,
        *duplicate_bars,
        history[40] | {"ticker": "ONCE"},
        *[history[5]] * 4_000,
    ]
    rng.shuffle(raw_prices)
    new_bars = [bar for bar in bars if bar["date"] >= BACKFILL_END]
    return {
        "raw_prices": raw_prices,
        "vendor_files": _generate_downloads(rng, bars),
        "nightly_bars": _generate_deliveries(rng, history, new_bars),
        "securities": _generate_securities(),
        "filings": _generate_filings(rng),
        "sector_prices": [
            bar | {"sector": sector}
            for sector in ("ore", "oil")
            for bar in _generate_bars(rng, sector) * 2
        ],
        "fx_rates": [
            {
                "date": day,
                "currency": currency,
                "rate": _generate_noisy_value(rng, 1, 3),
            }
            for currency in ("QMK", "QDL")
            for day in TRADING_DAYS[100::3]
        ]
        * 2,
        "macro_releases": _generate_macro_releases(rng),
        "linear_models": _generate_linear_models(rng),
        "trading_costs": _generate_trading_costs(rng),
    }


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table to a Parquet file in ``folder`` and return the directory path."""
    for table_name, rows in tables.items():
        write_rows(folder / f"{table_name}.parquet", table_name, rows)
    return str(folder)


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write ``rows`` to a single Parquet file using the input schema of ``table_name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name])), path
    )


def _generate_bars(rng: random.Random, ticker: str | None) -> list[dict]:
    price, bars = rng.uniform(20, 60), []
    for day_index, day in enumerate(TRADING_DAYS):
        price *= math.exp(rng.gauss(0, 0.02))
        is_suspended = ticker == "A" and 300 < day_index < 370
        if (
            is_suspended
            or (ticker == "null" and day_index > 600)
            or rng.random() < 0.02
        ):
            continue
        # Inflate one ticker's price for part of its history so that it is clipped to the pooled bounds.
        scaled_price = price * (400 if ticker == "a" and day_index > 500 else 1)
        prices = {
            column: round(scaled_price * rng.uniform(0.98, 1.02), 2)
            for column in PRICE_COLUMNS
        }
        if ticker == "spy" and day_index < 30:
            prices["adj_close"] = None
        bar = {
            "date": day,
            **prices,
            "volume": rng.choice([100, 5_000, 2**33]),
            "ticker": ticker,
        }
        bars.append(_maybe_corrupt_bar(rng, bar, 0.06))
    return bars


def _maybe_corrupt_bar(rng: random.Random, bar: dict, probability: float) -> dict:
    if rng.random() >= probability:
        return bar
    column = rng.choice([*BAR_VALUE_COLUMNS, "adj_close", "adj_close"])
    replacements = [None, 0, -5, 7] if column == "volume" else [*_INVALID_PRICES, 41.5]
    return bar | {column: rng.choice(replacements)}


def _generate_noisy_value(rng: random.Random, low: float, high: float) -> float | None:
    return (
        rng.choice(_INVALID_PRICES)
        if rng.random() < 0.2
        else round(rng.uniform(low, high), 1)
    )


def _make_timestamp(day: date, hours: float) -> datetime:
    return datetime.combine(day, time(), UTC) + timedelta(hours=hours)


def _generate_downloads(rng: random.Random, bars: list[dict]) -> list[dict]:
    corrupt_values = [
        "",
        "null",
        "NaN",
        "1e3",
        " 4",
        "2.5",
        "-0.5",
        "2023-02-30",
        "1,2",
    ]
    files = [
        ("A", None),
        ("A", ""),
        ("A", "\r\n\n"),
        ("A", "<html>"),
        ("A", "Date,Open,Open\n1,2,3"),
    ]
    for ticker in ["SPY", "SPY", "UNLISTED", *STOCK_TICKERS]:
        header = rng.sample([*HEADER_TO_COLUMN, "Dividends"], len(HEADER_TO_COLUMN) + 1)
        lines = [""] * rng.randrange(2) + [",".join(header)]
        for bar in [bar for bar in bars if bar["ticker"] == ticker][
            rng.randrange(100) :
        ]:
            cells = [str(bar.get(HEADER_TO_COLUMN.get(name), 0)) for name in header]
            if rng.random() < 0.05:
                cells[rng.randrange(len(cells))] = rng.choice(corrupt_values)
            lines.append(",".join(cells) if rng.random() > 0.01 else "")
        files.append((ticker, rng.choice(["\n", "\r\n"]).join(lines)))
    return [
        {
            "file_id": file_id,
            "ticker": ticker,
            "fetched_at": _make_timestamp(TRADING_DAYS[-1], 1),
            "body": body,
        }
        for file_id, (ticker, body) in enumerate(files)
    ]


def _generate_deliveries(
    rng: random.Random, history: list[dict], new_bars: list[dict]
) -> list[dict]:
    corrections = [
        _maybe_corrupt_bar(rng, bar, 1)
        for bar in rng.sample(history + new_bars * 9, 120)
    ]
    late_bars = [
        history[0] | {"ticker": ticker, "date": TRADING_DAYS[n]}
        for ticker in ("A", "SPY")
        for n in range(301, 380, 2)
    ]
    hot_key_bars = [_maybe_corrupt_bar(rng, new_bars[3], 0.3) for _ in range(300)]
    unmatched_bars = [new_bars[0] | {"date": None}, new_bars[1] | {"ticker": "NEW"}]
    bars = [*new_bars, *corrections, *late_bars, *hot_key_bars, *unmatched_bars]
    # The deadline falls 34 or 35 hours after midnight UTC, depending on daylight saving.
    arrival_hours = [22, 22, 33.99, 34, 34.5, 35, 90]
    deliveries = [
        bar
        | {
            "delivery_id": delivery_id,
            "received_at": _make_timestamp(sent_date, rng.choice(arrival_hours)),
        }
        for delivery_id, bar in zip(rng.sample(range(len(bars)), len(bars)), bars)
        for sent_date in [max(bar["date"] or BACKFILL_END, BACKFILL_END)]
    ]
    deliveries += rng.choices(deliveries, k=150)
    rng.shuffle(deliveries)
    return deliveries


def _generate_securities() -> list[dict]:
    venues = ["N", "S", None]
    currencies = ["QDL", "QMK", "QYN", None]
    sectors = ["ore", "oil", "oil", "tin", None]
    return [
        {
            "ticker": ticker,
            "venue": venues[n % 3],
            "currency": currencies[n % 4],
            "sector": sectors[n % 5],
        }
        for n, ticker in enumerate(["SPY", *STOCK_TICKERS[:-1], "NO BARS"])
    ]


def _generate_filings(rng: random.Random) -> list[dict]:
    filings = [
        {
            "ticker": ticker,
            "period_end": period_end,
            "filed_at": _make_timestamp(
                period_end, 24 * rng.choice([20, 20, 45.5, 130])
            ),
            "net_income": _generate_noisy_value(rng, -5, 9),
            "equity": _generate_noisy_value(rng, 10, 90),
            "guided_growth": _generate_noisy_value(rng, 0, 0.2),
        }
        for ticker in STOCK_TICKERS[1:]
        for period_end in TRADING_DAYS[::63] * 2
    ]
    return [
        filing | {"filing_id": filing_id} for filing_id, filing in enumerate(filings)
    ] * 2


def _generate_macro_releases(rng: random.Random) -> list[dict]:
    periods = [
        (currency, end)
        for currency in ("QDL", "QMK")
        for end in TRADING_DAYS[30::21] * 2
    ]
    return [
        {
            "release_id": release_id,
            "currency": currency,
            "period_end": period_end,
            "released_at": _make_timestamp(
                period_end, 24 * rng.choice([10, 10, 12.5, 50])
            ),
            "growth": _generate_noisy_value(rng, 0, 0.3),
        }
        for release_id, (currency, period_end) in enumerate(periods)
    ]


def _generate_trading_costs(rng: random.Random) -> list[dict]:
    """Generate two cost records per venue and effective date. One listed venue's records start late."""
    rate_changes = [("N", day) for day in TRADING_DAYS[::70]] + [
        (v, day) for v in "Sn" for day in TRADING_DAYS[500::90]
    ]
    return [
        {"cost_id": cost_id, "venue": venue, "valid_from": day}
        | {
            rate_column: _generate_noisy_value(rng, 1, 40)
            for rate_column in ("buy_bps", "sell_bps")
        }
        for cost_id, (venue, day) in enumerate(rate_changes * 2)
    ]


def _generate_linear_models(rng: random.Random) -> list[dict]:
    """Generate a model with a NaN weight, a constant model, and two identical models tied on ``saved_at``."""
    weights = {weight_column(feature): rng.uniform(-1e-3, 1e-3) for feature in FEATURES}
    weights |= {"w_volume": 1e-12, "w_momentum_12m": 0.2, "w_low": 0.0, "w_high": 0.0}
    variants = [
        weights | {"w_open": math.nan},
        dict.fromkeys(weights, 0.0),
        weights,
        weights,
    ]
    return [
        {
            "model_id": model_id,
            "saved_at": _make_timestamp(TRADING_DAYS[min(model_id, 2)], 0),
            "intercept": 0.01,
            **model_weights,
        }
        for model_id, model_weights in enumerate(variants)
    ]
