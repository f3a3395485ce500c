"""Streaming ingestion of vendor downloads."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricestrata.defaults import BACKFILL_START
from pricestrata.plans import tables
from pricestrata.schemas import BARS_SCHEMA
from pricestrata.sources import vendor
from pricestrata.sources.scratch import cached
from pricestrata.sources.warehouse import Transaction, Warehouse
from pricestrata.streaming.batches import start_stream


def stream_downloads(
    downloads_df: DataFrame,
    warehouse: Warehouse,
    tickers_df: DataFrame | None = None,
    start: date = BACKFILL_START,
    interval: str | None = None,
) -> StreamingQuery:
    """Append bars with their source file and line number, and quarantine rejected lines and files."""

    def process_batch(commit: Transaction, batch: DataFrame) -> None:
        files_df = vendor.inspect_files(batch, tickers_df)
        with cached(vendor.parse_lines(files_df)) as lines_df:
            loadable_df = lines_df.filter(vendor.is_loadable(start, None))
            commit.append(
                tables.LANDED_BARS,
                loadable_df.select("file_id", "line_no", *BARS_SCHEMA.names),
            )
            commit.upsert(tables.BAD_LINES, vendor.bad_lines(lines_df))
        commit.upsert(tables.UNUSABLE_FILES, vendor.get_rejected_files(files_df))

    output_tables = tables.LANDED_BARS, tables.BAD_LINES, tables.UNUSABLE_FILES
    return start_stream(
        downloads_df, warehouse, "downloads", process_batch, output_tables, interval
    )
