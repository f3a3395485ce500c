"""Helpers for materialising intermediate results so that they survive executor loss."""

import math
import tempfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricestrata.sources.files import ScratchDirectory

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

# Broadcast threshold for narrow rows, which compress too well for file size to be a useful guide.
MAX_BROADCAST_ROWS = 1_000_000

# Target row count for a task that sorts its input several times.
SORTED_TASK_ROWS = 500_000

_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared root directory for intermediate results.

    A checkpoint directory must be configured, except in local mode, which falls back to the
    system temp directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_dir(spark: SparkSession) -> ScratchDirectory:
    """Create a directory under :func:`get_scratch_root`, deleted on scope or application exit."""
    scratch_dir = ScratchDirectory(spark, get_scratch_root(spark))
    if scope := _SCRATCH_SCOPE.get():
        scope.callback(scratch_dir.discard)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in the block or decorated function on exit.

    Results needed afterwards must be published or collected before the scope exits.
    """
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


def stage(frame: DataFrame, folder: ScratchDirectory | None = None) -> DataFrame:
    """Materialise ``frame`` as Parquet in shared storage and read it back.

    This truncates the lineage and gives all consumers the same rows. Unlike a checkpoint, the copy
    is columnar, so it supports column pruning and predicate pushdown. Spark also knows its actual
    size, so it is broadcast in a join only if it really is small.
    """
    spark = frame.sparkSession
    path = (folder or create_scratch_dir(spark)).path_of("rows")
    create_parquet_writer(frame).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def create_parquet_writer(frame: DataFrame) -> DataFrameWriter:
    """Create a writer with Parquet dictionary encoding disabled for double and binary columns.

    These values rarely repeat, so dictionary encoding would slow the write for little gain.
    """
    high_cardinality_columns = [
        name for name, dtype in frame.dtypes if dtype in ("double", "binary")
    ]
    return frame.write.options(
        **{
            f"parquet.enable.dictionary#{name}": False
            for name in high_cardinality_columns
        }
    )


def apply_join_hint(frame: DataFrame, rows: int | None = None) -> DataFrame:
    """Hint a broadcast join for a narrow ``frame`` with few rows, or a sort-merge join otherwise.

    If the row count ``rows`` is not given, the DataFrame is staged and counted.
    """
    if rows is None:
        frame = stage(frame)
        rows = frame.count()
    return frame.hint("broadcast" if rows <= MAX_BROADCAST_ROWS else "merge")


def spread(frame: DataFrame, by: Sequence[str], rows: int) -> DataFrame:
    """Repartition ``frame`` on the window keys ``by``, sizing tasks from the row count ``rows``.

    Spark sizes tasks by compressed bytes, which can give one task millions of narrow rows. The
    task then buffers them once for each sort order that its window functions need.
    """
    if not by or rows <= SORTED_TASK_ROWS:
        return frame
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return frame.repartition(max(parallelism, math.ceil(rows / SORTED_TASK_ROWS)), *by)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the actions inside the context. Lost cache blocks are recomputed."""
    was_cached = frame.is_cached
    try:
        yield frame if was_cached else frame.persist()
    finally:
        if not was_cached:
            frame.unpersist()


@contextmanager
def planned_with(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark configuration with ``settings``.

    The overrides are visible to other threads, so they must not affect query results.
    """
    with ExitStack() as stack:
        for key, value in settings.items():
            if (previous_value := spark.conf.get(key, None)) is None:
                stack.callback(spark.conf.unset, key)
            elif previous_value != value:
                stack.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, value)
        yield


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
