"""Join a large DataFrame to a lookup table when the join keys may be skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from pricestrata.sources.scratch import stage

BROADCAST_BYTES_SETTING = "spark.pricestrata.llm.broadcastBytes"
BROADCAST_BYTES = 16 << 20

# A key outside the 1,000 most frequent cannot account for more than 0.1% of the rows.
_MAX_SKEWED_KEYS = 1000
_SALT_BUCKETS = 1000
_CELL_BYTES = 8


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread: Column | str,
    how: str = "left",
    weight: str | None = None,
) -> DataFrame:
    """Join ``rows`` to the staged ``table``, which must have at most one row per join key.

    Uses a broadcast join if the table's measured size allows. Otherwise falls back to a salted
    shuffle join: each skewed key gets salt buckets in proportion to its frequency, and its rows
    are assigned to them by hashing ``spread``. ``weight`` names a column of ``table`` with the
    approximate row count per key; if omitted, the counts are computed from ``rows``.
    """
    keys = list(keys)
    if fits_broadcast(table):
        return rows.join(broadcast(table), keys, how)
    key_counts_df = table if weight else rows.groupBy(keys).count()
    salts_df = broadcast(
        _allocate_salts(
            key_counts_df.select(*keys, col(weight or "count").alias("_size"))
        )
    )
    n_salts = coalesce("_salts", lit(1))
    salted_df = rows.join(salts_df, keys, "left").withColumn(
        "_salt", pmod(F.hash(spread), n_salts)
    )
    exploded_salts = explode(sequence(lit(0), n_salts - 1))
    replicated_df = table.join(salts_df, keys, "left").withColumn(
        "_salt", exploded_salts
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the measured size of ``table`` is within the session's broadcast limit."""
    max_bytes = int(
        table.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES))
    )
    row_bytes = sum(map(_estimate_field_bytes, table.schema), lit(_CELL_BYTES))
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        variable_bytes = octet_length(field.name)
    elif isinstance(field.dataType, ArrayType | StructType):
        variable_bytes = octet_length(col(field.name).cast("string")).cast("long") * 3
    else:
        variable_bytes = lit(0)
    return coalesce(variable_bytes, lit(0)).cast("long") + _CELL_BYTES


def _allocate_salts(key_counts_df: DataFrame) -> DataFrame:
    """Divide a fixed number of salt buckets among the most frequent keys, by row count."""
    top_keys_df = stage(key_counts_df.orderBy(desc("_size")).limit(_MAX_SKEWED_KEYS))
    total_rows = top_keys_df.agg(F.sum("_size")).first()[0] or 1
    n_salts = least(ceil(col("_size") / total_rows * _SALT_BUCKETS), col("_size")).cast(
        "int"
    )
    return top_keys_df.withColumn("_salts", n_salts).filter("_salts > 1").drop("_size")
