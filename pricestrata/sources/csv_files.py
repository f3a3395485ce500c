"""Sorted CSV exports that round-trip losslessly.

The latest export is always in the ``current`` subdirectory of the export path. A new export is
written to a staging directory and swapped in only once complete, so a failure leaves the previous
export intact. The previous export is deleted if this run wrote it; otherwise it is retained under
a hidden name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricestrata.sources.files import HadoopDirectory

_CURRENT, _OWN_NAME = "current", "_own_name"

# Spark pads part file numbers to five digits, so more files than this would not sort by name.
MAX_FILES = 100_000
_PARTITION_CONF_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def range_partition(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Range-partition ``df`` by ``order`` into at most ``MAX_FILES`` partitions."""
    num_partitions = max(
        int(df.sparkSession.conf.get(key) or 0) for key in _PARTITION_CONF_KEYS
    )
    return df.repartitionByRange(
        *([MAX_FILES] if num_partitions > MAX_FILES else []), *order
    )


def export_csv(
    df: DataFrame,
    path: str,
    order: Sequence[str | Column],
    columns: Sequence[str] | None = None,
    single_file: bool = False,
    is_in_ranges: bool = False,
) -> str:
    """Overwrite the export at ``path`` and return its output directory, which never changes.

    Reading the files in name order yields ``df`` sorted by ``order``. Use ``single_file`` only for
    reports whose size does not depend on the data. Set ``is_in_ranges`` to skip the shuffle when
    ``df`` is still partitioned by :func:`range_partition` on the leading columns of ``order``.
    """
    spark = df.sparkSession
    if single_file:
        partitioned_df = df.repartition(1)
    else:
        partitioned_df = df if is_in_ranges else range_partition(df, order)
    sorted_df = partitioned_df.sortWithinPartitions(*order).select(
        *(columns or df.columns)
    )

    export_dir = HadoopDirectory(spark, path)
    staging_name = export_dir.new_name("_export-")
    try:
        sorted_df.write.options(**_CSV_OPTIONS).csv(export_dir.path_of(staging_name))
        export_dir.publish_text(f"{staging_name}/{_OWN_NAME}", staging_name)
        _publish_export(export_dir, staging_name)
    except BaseException:
        export_dir.free(staging_name)
        raise
    return export_dir.path_of(_CURRENT)


def get_latest_export_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest completed export at ``path``."""
    export_dir = HadoopDirectory(spark, path)
    if not export_dir.has(_CURRENT):
        raise FileNotFoundError(f"there is no finished export at {path}")
    return export_dir.path_of(_CURRENT)


def read_export(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read the latest completed export, failing if a header or value does not match ``schema``."""
    # An empty field is read as null regardless of nullValue. Overriding the default prevents
    # quoted empty strings from also being read as null.
    strict_options = {
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
        "nullValue": "\0",
    }
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **strict_options)
        .csv(get_latest_export_path(spark, path))
    )


def _publish_export(export_dir: HadoopDirectory, staging_name: str) -> None:
    """Promote the staged export to ``current``, moving the previous one back to its staging name."""
    if not export_dir.has(_CURRENT):
        export_dir.rename(staging_name, _CURRENT)
        return
    if not export_dir.has(f"{_CURRENT}/{_OWN_NAME}"):
        raise FileExistsError(f"{export_dir.path_of(_CURRENT)} is not an export")
    previous_name = export_dir.read_text(f"{_CURRENT}/{_OWN_NAME}")
    export_dir.rename(_CURRENT, previous_name)
    try:
        export_dir.rename(staging_name, _CURRENT)
    except OSError:
        export_dir.rename(previous_name, _CURRENT)
        raise
    export_dir.free(previous_name)
