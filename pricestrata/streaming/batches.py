"""Exactly-once micro-batch processing for streams that write to a warehouse."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricestrata.sources.scratch import scratch_scope
from pricestrata.sources.warehouse import Transaction, Table, Warehouse


def start_stream(
    source_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    output_tables: Sequence[Table] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch.

    The query triggers every ``interval`` or, without one, processes all available data and stops.
    Spark can replay the last batch after a restart, so the batch ID is committed atomically with
    the batch's writes and already committed batches are skipped. The ``output_tables`` are
    compacted as needed after each batch.
    """
    progress_key = f"stream/{name}"

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(), warehouse.commit() as commit:
            if batch_id > commit.note(progress_key, -1):
                process_batch(commit, batch)
                commit.set_note(progress_key, batch_id)
        warehouse.tidy(*output_tables)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        source_df.writeStream.foreachBatch(process_batch_once)
        .option("checkpointLocation", warehouse.root.path_of(f"_streams/{name}"))
        .trigger(**trigger)
        .start()
    )
