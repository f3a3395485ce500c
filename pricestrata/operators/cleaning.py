"""Cast, validate and deduplicate raw bars to one bar per series and date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from pricestrata.functions.numeric import all_of, finite_or_null, is_positive
from pricestrata.schemas import (
    BARS_SCHEMA,
    PRICE_COLUMNS,
    OHLC_COLUMNS,
    require_columns,
)


def cast_schema(frame: DataFrame, schema: StructType = BARS_SCHEMA) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types.

    Fractional values are rounded half to even when cast to integers. A value that cannot be cast
    fails the job, whether or not the session is in ANSI mode.
    """
    require_columns(frame, schema.names, "the table to cast")
    source_schema = frame.schema
    return frame.select(
        *[_cast(source_schema[field.name], field.dataType) for field in schema]
    )


def nullify_non_finite(
    frame: DataFrame, columns: Sequence[str] = PRICE_COLUMNS
) -> DataFrame:
    """Replace NaN and infinity in ``columns`` with null, the only missing value used downstream."""
    return frame.withColumns({name: finite_or_null(col(name)) for name in columns})


def has_volume() -> Column:
    """Check that volume is positive; null if the volume is null."""
    return col("volume") > 0


def is_valid_bar() -> Column:
    """Check that volume and all four OHLC prices are positive; may be null instead of false.

    ``adj_close`` is not checked: the vendor derives it, and missing values are filled later.
    """
    return has_volume() & all_of(is_positive(col(name)) for name in OHLC_COLUMNS)


def valid_bars(bars: DataFrame) -> DataFrame:
    """Filter to valid ``bars`` and replace a non-finite ``adj_close`` with null."""
    return nullify_non_finite(bars.filter(is_valid_bar()), ["adj_close"])


def dedup_bars(valid_df: DataFrame, series: str = "ticker") -> DataFrame:
    """Deduplicate by series and date, preferring highest volume, then lowest prices, nulls last.

    Taking the minimum of a struct allows map-side partial aggregation before the shuffle, so a
    heavily duplicated bar does not cause skew.
    """
    sort_key = struct(
        (-col("volume")).alias("minus_volume"),
        *OHLC_COLUMNS,
        isnull("adj_close").alias("is_unadjusted"),
        "adj_close",
    )
    deduped_df = valid_df.groupBy(series, "date").agg(F.min(sort_key).alias("best"))
    volume = (-col("best.minus_volume")).alias("volume")
    return deduped_df.select(
        "date", *[f"best.{name}" for name in PRICE_COLUMNS], volume, series
    )


def clean_bars(bars: DataFrame, series: str = "ticker") -> DataFrame:
    """Filter typed ``bars``, then deduplicate, so an invalid row never replaces a valid one."""
    return dedup_bars(valid_bars(bars), series)


def _cast(field: StructField, target_type: DataType) -> Column:
    value = col(field.name)
    if field.dataType == target_type:
        return value
    converted = value.try_cast(target_type)
    if isinstance(target_type, IntegralType):
        if isinstance(field.dataType, StringType):
            converted = bround(value.try_cast("decimal(38, 18)")).try_cast(target_type)
        elif isinstance(field.dataType, FractionalType):
            value = finite_or_null(value)
            converted = bround(value).try_cast(target_type)
    message = lit(f"cannot cast {field.name} to {target_type.simpleString()}: ")
    cast_error = when(
        value.isNotNull(), raise_error(concat(message, value.cast("string")))
    )
    return coalesce(converted, cast_error).alias(field.name)
