"""Pack document pieces into as few fixed-size training sequences as possible.

Only the length histogram is collected to the driver, and the resulting packing plan is broadcast as
slot ranges. Pieces of equal length are interchangeable, so each is assigned a slot by its rank
within that length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from pricestrata.llm.configurations import Configuration, plan_sequences
from pricestrata.sources.scratch import create_local_df, stage

_MAX_SLICES = 1 << 16
_MIN_SLICE_ROWS = 256
_SLOT_RANGE_SCHEMA = "slot long, first_rank long, end_rank long, first_sequence long, each long, start long"


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and ``offset`` based on its ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Duplicate rows each get
    their own slot. Rows whose length is null or outside ``[1, capacity]`` get nulls. Existing
    ``sequence_id`` and ``offset`` columns are replaced and all others are preserved. Empty input
    produces empty output.
    """
    length = col("length").cast("long")
    rows = stage(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            when(length.between(1, capacity), length).otherwise(0).alias("length"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in rows.groupBy("length").count().collect():
        histogram[size] = count
    ranked = _rank_within_length(rows, histogram)
    histogram[0] = 0
    slot_ranges = create_local_df(
        pieces.sparkSession,
        _iter_slot_ranges(plan_sequences(histogram)),
        _SLOT_RANGE_SCHEMA,
    )
    join_condition = expr("length = slot AND rank >= first_rank AND rank < end_rank")
    return ranked.join(broadcast(slot_ranges), join_condition, "left").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV each AS sequence_id",
        "start + (rank - first_rank) % each * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its pieces' concatenated ``ids``, offsets and doc ids."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = (
        packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id").agg(parts)
    )
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.offset").alias("offsets"),
        col("parts.doc_id").alias("doc_ids"),
    )


def _rank_within_length(rows: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Rank rows from 0 within each length, salting common lengths into slices to avoid skew."""
    rows_per_slice = max(_MIN_SLICE_ROWS, int(histogram.sum()) // _MAX_SLICES)
    slice_counts = enumerate((histogram // rows_per_slice + 1).tolist())
    slices = create_local_df(
        rows.sparkSession, slice_counts, "length long, slices long"
    )
    salted = rows.join(broadcast(slices), "length").withColumn(
        "slice", pmod(xxhash64("serial"), "slices")
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("slice"))
    slice_sizes = salted.groupBy("length", "slice").count()
    slice_offsets = slice_sizes.select(
        "length", "slice", (running_total - col("count")).alias("before")
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy("serial")
    )
    numbered = salted.withColumn("number", row_number).join(
        broadcast(slice_offsets), ["length", "slice"]
    )
    return numbered.selectExpr("row", "length", "before + number - 1 AS rank")


def _iter_slot_ranges(plan: Counter[Configuration]) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece ranks assigned to each length in each configuration."""
    next_rank, first_sequence = Counter(), 0
    for configuration, count in plan.items():
        offset = 0
        for length, num_slots in Counter(configuration).items():
            yield length, next_rank[length], next_rank[
                length
            ] + num_slots * count, first_sequence, num_slots, offset
            next_rank[length] += num_slots * count
            offset += num_slots * length
        first_sequence += count
