"""Convert prices from multiple exchanges to a base currency."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from pricestrata.defaults import BASE_CURRENCY
from pricestrata.functions.numeric import is_positive
from pricestrata.operators.asof import asof_lookup
from pricestrata.schemas import KEY_COLUMNS


def convert_to_base_currency(
    bars: DataFrame,
    securities: DataFrame,
    fx_rates: DataFrame,
    base: str = BASE_CURRENCY,
) -> DataFrame:
    """Convert listed tickers' closes using the latest valid FX rate as of each bar's date."""
    listed_bars = bars.join(securities.select("ticker", "currency"), "ticker")
    valid_rates = fx_rates.filter(is_positive(col("rate"))).withColumn(
        "rate_date", col("date")
    )
    is_base = col("currency") == base
    rate = when(is_base, 1.0).otherwise(col("rate"))
    return asof_lookup(
        listed_bars, valid_rates, "currency", ["rate_date", "rate"]
    ).select(
        *KEY_COLUMNS,
        "currency",
        rate.alias("rate"),
        when(is_base, col("date")).otherwise(col("rate_date")).alias("rate_date"),
        (col("close") / rate).alias("close_base"),
        (col("adj_close") / rate).alias("adj_close_base"),
    )
