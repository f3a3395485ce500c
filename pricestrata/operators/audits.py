"""Data quality reports on dropped rows, remaining anomalies and gaps in the price history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from pricestrata.defaults import TRADING_DAYS_PER_YEAR
from pricestrata.functions.returns import series_window
from pricestrata.operators.cleaning import has_volume, is_valid_bar, valid_bars
from pricestrata.schemas import BAR_VALUE_COLUMNS, KEY_COLUMNS
from pricestrata.sources.scratch import apply_join_hint

# A close that rises or falls by more than this factor from the previous close is an anomaly.
JUMP_FACTOR = 2

# A series is stale if its last bar is more than this many days before the table's latest date.
STALE_AFTER_DAYS = 7

# A training row needs a one-year lookback and a one-year forward horizon.
MIN_BARS_TO_TRAIN = 2 * TRADING_DAYS_PER_YEAR + 1

# An HLL sketch with 2**14 buckets estimates distinct counts with a standard error below 1%.
_SKETCH_BITS = 14


def drop_report(raw: DataFrame) -> DataFrame:
    """Count each ticker's raw rows by outcome: bad volume, bad price, duplicate or bronze."""
    daily_counts = raw.groupBy(*KEY_COLUMNS).agg(
        count("*").alias("rows"),
        count_if(has_volume()).alias("traded"),
        count_if(is_valid_bar()).alias("valid"),
    )
    raw_count = F.sum("rows")
    traded_count = F.sum("traded")
    valid_count = F.sum("valid")
    bronze_count = count_if(col("valid") > 0)
    return daily_counts.groupBy("ticker").agg(
        raw_count.alias("raw_rows"),
        (raw_count - traded_count).alias("bad_volume_rows"),
        (traded_count - valid_count).alias("bad_price_rows"),
        (valid_count - bronze_count).alias("duplicate_rows"),
        bronze_count.alias("bronze_rows"),
    )


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Find bars whose valid duplicates conflict, so that the deduplication order matters."""
    versions = valid_bars(raw).groupBy(*KEY_COLUMNS, *BAR_VALUE_COLUMNS).count()
    return (
        versions.groupBy(*KEY_COLUMNS)
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("versions"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
            F.min("volume").alias("min_volume"),
            F.max("volume").alias("max_volume"),
        )
        .filter(col("versions") > 1)
    )


def bar_anomalies(bronze: DataFrame) -> DataFrame:
    """Find anomalies that the validity filter does not catch, one row per bar and anomaly."""
    high, low, close, adj_close = map(col, ("high", "low", "close", "adj_close"))
    prev_close = col("previous_close")
    checks = {
        "high_below_low": high < low,
        "outside_range": (greatest("open", close) > high)
        | (least("open", close) < low),
        "adj_close_missing": adj_close.isNull(),
        "adj_close_not_positive": adj_close <= 0,
        "price_jump": (close > prev_close * JUMP_FACTOR)
        | (close < prev_close / JUMP_FACTOR),
    }
    anomalies = array(*[when(condition, name) for name, condition in checks.items()])
    return (
        bronze.filter(col("ticker").isNotNull())
        .withColumn("previous_close", lag(close).over(series_window()))
        .select(*KEY_COLUMNS, explode(anomalies).alias("anomaly"), close, adj_close)
        .filter(col("anomaly").isNotNull())
    )


def calendar_gaps(bronze: DataFrame, securities: DataFrame) -> DataFrame:
    """Find ranges of venue trading days missing between each series' first and last bar.

    Trading days are numbered per venue, so a gap appears as a jump in the day number between
    consecutive bars and the missing days never have to be materialised.
    """
    listed_bars = bronze.join(securities, "ticker").filter(
        "venue IS NOT NULL AND date IS NOT NULL"
    )
    venue_window = series_window("venue")
    ticker_window = series_window()
    calendar = (
        listed_bars.select("venue", "date")
        .distinct()
        .withColumn("day_no", row_number().over(venue_window).cast("long"))
        .withColumn("day_before", lag("date").over(venue_window))
        .withColumn("day_after", lead("date").over(venue_window))
    )
    return (
        listed_bars.join(apply_join_hint(calendar), ["venue", "date"])
        .select(
            "ticker",
            "venue",
            lag("day_after").over(ticker_window).alias("gap_start"),
            col("day_before").alias("gap_end"),
            (col("day_no") - lag("day_no").over(ticker_window) - 1).alias(
                "missing_days"
            ),
        )
        .filter(col("missing_days") > 0)
    )


def series_spans(bars: DataFrame) -> DataFrame:
    """Return each ticker's ``bar_count``, ``first_date`` and ``last_date``."""
    return bars.groupBy("ticker").agg(
        count("*").alias("bar_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def reconcile(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Find bars that differ between two cleaned tables, in each ticker's ``fresh`` date range."""

    def pack_values(bars: DataFrame, name: str) -> DataFrame:
        return bars.select(*KEY_COLUMNS, struct(*BAR_VALUE_COLUMNS).alias(name))

    in_date_range = col("date").between(col("first_date"), col("last_date"))
    stored_in_range = stored.join(series_spans(fresh), "ticker").filter(in_date_range)
    difference = (
        when(isnull("fresh"), "only_stored")
        .when(isnull("stored"), "only_fresh")
        .when(col("stored") != col("fresh"), "changed")
    )
    value_columns = [
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in ("close", "adj_close", "volume")
        for side in ("stored", "fresh")
    ]
    return (
        pack_values(stored_in_range, "stored")
        .join(pack_values(fresh, "fresh"), list(KEY_COLUMNS), "full")
        .select(*KEY_COLUMNS, difference.alias("difference"), *value_columns)
        .filter(col("difference").isNotNull())
    )


def universe_coverage(bronze: DataFrame, securities: DataFrame) -> DataFrame:
    """Classify each known ticker as 'unlisted', 'no_bars', 'stale', 'short' or 'ready'."""
    latest_date = bronze.agg(F.max("date")).scalar()
    status = (
        when(isnull("listed"), "unlisted")
        .when(isnull("bar_count"), "no_bars")
        .when(datediff(latest_date, "last_date") > STALE_AFTER_DAYS, "stale")
        .when(col("bar_count") < MIN_BARS_TO_TRAIN, "short")
        .otherwise("ready")
    )
    return (
        series_spans(bronze.filter(col("ticker").isNotNull()))
        .join(securities.select("ticker", lit(True).alias("listed")), "ticker", "full")
        .select(
            "ticker", "bar_count", "first_date", "last_date", status.alias("status")
        )
        .fillna({"bar_count": 0})
    )


def approx_profile(raw: DataFrame) -> DataFrame:
    """Count rows and estimate distinct tickers and bars, per year and overall ('all').

    The yearly HLL sketches are merged for the total, so each row is read and hashed only once.
    """
    ticker = col("ticker")
    hashes = {"tickers": xxhash64(ticker), "bars": xxhash64(*KEY_COLUMNS)}
    yearly_sketches = raw.groupBy(year("date").alias("year")).agg(
        count("*").alias("rows"),
        *[
            hll_sketch_agg(when(ticker.isNotNull(), value), _SKETCH_BITS).alias(name)
            for name, value in hashes.items()
        ],
    )
    agg_exprs = [
        zeroifnull(F.sum("rows")).alias("row_count"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
            for name in hashes
        ],
    ]
    yearly = yearly_sketches.groupBy(col("year").cast("string").alias("period")).agg(
        *agg_exprs
    )
    return yearly.unionByName(
        yearly_sketches.agg(lit("all").alias("period"), *agg_exprs)
    )
