"""Raw layer ingestion: full backfills, batch appends and date range reloads."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from pricestrata.defaults import BACKFILL_END, BACKFILL_START
from pricestrata.functions.clock import date_literal
from pricestrata.operators.audits import series_spans
from pricestrata.plans import tables
from pricestrata.schemas import BARS_SCHEMA, require_columns
from pricestrata.sources import vendor
from pricestrata.sources.scratch import cached
from pricestrata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class LoadReport(NamedTuple):
    """Counts of loaded rows and tickers, and of rejected lines and files."""

    rows: int
    tickers: int
    bad_lines: int
    unusable_files: int


def backfill_raw(
    warehouse: Warehouse,
    downloads_df: DataFrame,
    tickers_df: DataFrame | None = None,
    start: date = BACKFILL_START,
    end: date | None = BACKFILL_END,
) -> LoadReport:
    """Overwrite the raw table with the bars for ``tickers_df`` in the range ``[start, end)``.

    Creates the namespace and typed table if missing. Bad lines, rejected files and per-ticker row
    counts are written in the same transaction. Streamed bars in the date range are deleted.
    """
    files_df = vendor.inspect_files(downloads_df, tickers_df)
    outputs = {
        tables.RAW: (vendor.is_loadable(start, end), BARS_SCHEMA.names),
        tables.BAD_LINES: (col("reason").isNotNull(), vendor.BAD_LINE_COLUMNS),
    }
    with warehouse.commit() as txn:
        row_count, bad_line_count = txn.replace_apart(
            vendor.parse_lines(files_df), outputs
        )
        if txn.exists(tables.LANDED_BARS):
            is_past_end = col("date") >= date_literal(end or date.max)
            is_out_of_range = (col("date") < date_literal(start)) | is_past_end
            txn.replace(
                tables.LANDED_BARS, txn.read(tables.LANDED_BARS).filter(is_out_of_range)
            )
        counts_df = (
            txn.read(tables.RAW).groupBy("ticker").agg(count("*").alias("loaded_rows"))
        )
        report = LoadReport(
            rows=row_count,
            tickers=txn.replace(tables.LOAD_COUNTS, counts_df),
            bad_lines=bad_line_count,
            unusable_files=txn.replace(
                tables.UNUSABLE_FILES, vendor.get_rejected_files(files_df)
            ),
        )
    log.info(
        "%s: %s; rows per ticker are in %s", tables.RAW, report, tables.LOAD_COUNTS
    )
    return report


def append_raw(warehouse: Warehouse, batch_df: DataFrame, batch_id: str) -> int:
    """Append ``batch_df`` as is and return the row count, or 0 if ``batch_id`` was already loaded."""
    require_columns(batch_df, BARS_SCHEMA.names, f"batch {batch_id}")
    idempotency_key = f"appended/{batch_id}"
    with warehouse.commit() as txn:
        if txn.note(idempotency_key):
            log.info("%s already holds batch %s", tables.RAW, batch_id)
            return 0
        txn.create(tables.RAW, BARS_SCHEMA)
        row_count = txn.append(tables.RAW, batch_df)
        txn.set_note(idempotency_key, True)
    warehouse.tidy(tables.RAW)
    log.info("%s: appended %d rows from batch %s", tables.RAW, row_count, batch_id)
    return row_count


def replace_ranges(warehouse: Warehouse, batch_df: DataFrame) -> int:
    """Overwrite each ticker's stored bars between its first and last date in ``batch_df``.

    Streamed bars are replaced too. Only the batch and one deletion range per ticker are written.
    """
    require_columns(batch_df, BARS_SCHEMA.names, "the batch")
    with cached(batch_df), warehouse.commit() as txn:
        txn.create(tables.RAW, BARS_SCHEMA)
        for table in filter(txn.exists, tables.RAW_LAYER):
            txn.withdraw(table, series_spans(batch_df).dropna())
        row_count = txn.append(tables.RAW, batch_df)
    warehouse.tidy(*tables.RAW_LAYER)
    log.info("%s: reloaded %d rows", tables.RAW, row_count)
    return row_count
