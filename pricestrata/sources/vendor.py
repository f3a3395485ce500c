"""Parse vendor CSV downloads: one file per ticker and request, each with its own column order.

Spark's CSV reader maps the fields of all files by position, so a vendor that reorders its
columns would silently swap prices. This module maps fields using each file's header instead. All
parsing is done with built-in expressions, file by file, without a shuffle.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_remove,
    array_size,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    nanvl,
    nullif,
    posexplode,
    regexp_count,
    regexp_extract,
    replace,
    rtrim,
    size,
    split,
    substring_index,
    transform,
    try_add,
    when,
    xxhash64,
)

from pricestrata.functions.clock import date_literal
from pricestrata.functions.numeric import all_of
from pricestrata.schemas import BAR_VALUE_COLUMNS, BARS_SCHEMA, PRICE_COLUMNS
from pricestrata.sources.scratch import apply_join_hint

# Maps vendor header names to raw column names.
HEADER_TO_COLUMN = {
    "Date": "date",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Adj Close": "adj_close",
    "Volume": "volume",
}

BAD_LINE_COLUMNS = ("file_id", "line_no", "ticker", "reason", "line")

_HEADER_PATTERN = r"\A((?:\r?\n)*+)([^\n]*?)(?:\r?\n|\z)"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NULLABLE_NUMBER_PATTERN = r"\A(?:-?[0-9]{1,15}(?:\.[0-9]+)?|null|NaN|)\z"


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files at ``folder/ticker=<symbol>/<name>.csv``, one row per file."""
    files_df = spark.read.schema("value string, ticker string").text(
        folder, wholetext=True, pathGlobFilter="*.csv"
    )
    return files_df.select(
        xxhash64("_metadata.file_path").alias("file_id"),
        "ticker",
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("body"),
    )


def read_bars(
    downloads_df: DataFrame, tickers_df: DataFrame | None, start: date, end: date | None
) -> DataFrame:
    """Parse the given tickers' bars from ``start`` (inclusive) to ``end`` (exclusive)."""
    return filter_loadable_bars(
        parse_lines(inspect_files(downloads_df, tickers_df)), start, end
    )


def inspect_files(
    downloads_df: DataFrame, tickers_df: DataFrame | None = None
) -> DataFrame:
    """Validate each download and add ``header``, ``missing_columns`` and ``status`` columns.

    The status is the first match among 'empty', 'bad_header' (a required column is missing or
    duplicated), 'unlisted' (not in ``tickers_df``, if provided) and 'loaded'.
    """
    if tickers_df is None:
        files_df = downloads_df.withColumn("listed", lit(True))
    else:
        listed_df = (
            tickers_df.select("ticker").distinct().withColumn("listed", lit(True))
        )
        files_df = downloads_df.join(
            apply_join_hint(listed_df, tickers_df.count()), "ticker", "left"
        )

    first_line = nullif(regexp_extract("body", _HEADER_PATTERN, 2), lit(""))
    header = col("header")
    required = lit(list(HEADER_TO_COLUMN))
    missing = array_except(required, header)
    matched = F.filter(header, lambda name: array_contains(required, name))
    status = (
        when(header.isNull(), "empty")
        .when(
            (size(missing) > 0) | (size(matched) != len(HEADER_TO_COLUMN)), "bad_header"
        )
        .when(col("listed").isNull(), "unlisted")
        .otherwise("loaded")
    )
    return (
        files_df.withColumn("header", split(first_line, ","))
        .withColumns({"status": status, "missing_columns": array_join(missing, ",")})
        .drop("listed")
    )


def parse_lines(files_df: DataFrame) -> DataFrame:
    """Parse the inspected files with status 'loaded' into one row per data line.

    Valid lines populate the bar columns. Malformed lines keep their raw text in ``line`` and get a
    ``reason``: 'cell_count', 'bad_date' or 'bad_number'. ``line_no`` is 1-based and counts every
    line of the body.
    """
    fields_df = _extract_required_fields(files_df.filter(col("status") == "loaded"))
    parsed_date = when(col("date").rlike(_DATE_PATTERN), col("date").try_cast("date"))
    has_valid_numbers = all_of(
        col(name).rlike(_NULLABLE_NUMBER_PATTERN) for name in BAR_VALUE_COLUMNS
    )
    reason = (
        when(~col("has_all_cells"), "cell_count")
        .when(col("date").isNull(), "bad_date")
        .when(~has_valid_numbers, "bad_number")
    )
    prices = {
        name: nanvl(col(name).try_cast("double"), lit(None)) for name in PRICE_COLUMNS
    }
    return (
        fields_df.withColumn("date", parsed_date)
        .withColumn("reason", reason)
        .withColumn("line", when(col("reason").isNotNull(), col("line")))
        .withColumns({**prices, "volume": _round_half_even(col("volume"))})
        .drop("has_all_cells")
    )


def is_loadable(start: date, end: date | None) -> Column:
    """Return a predicate for valid lines dated from ``start`` (inclusive) to ``end`` (exclusive)."""
    condition = col("reason").isNull() & (col("date") >= date_literal(start))
    return condition if end is None else condition & (col("date") < date_literal(end))


def filter_loadable_bars(
    lines_df: DataFrame, start: date, end: date | None
) -> DataFrame:
    """Return the parsed lines that satisfy :func:`is_loadable`, as raw bars."""
    return lines_df.filter(is_loadable(start, end)).select(*BARS_SCHEMA.names)


def bad_lines(lines_df: DataFrame) -> DataFrame:
    """Return the malformed lines with their file, line number and rejection reason."""
    return lines_df.filter(col("reason").isNotNull()).select(*BAD_LINE_COLUMNS)


def get_rejected_files(files_df: DataFrame) -> DataFrame:
    """Return the files that failed inspection, with the rejection reason."""
    rejected_df = files_df.filter(col("status") != "loaded")
    return rejected_df.select(
        "file_id", "ticker", "fetched_at", "status", "missing_columns"
    )


def audit_files(files_df: DataFrame, start: date, end: date | None) -> DataFrame:
    """Count each inspected file's data lines: total, malformed, out of range and loaded."""
    counts_df = (
        parse_lines(files_df)
        .groupBy("file_id")
        .agg(
            count("reason").alias("bad_lines"),
            count_if(col("reason").isNull() & ~is_loadable(start, end)).alias(
                "outside_lines"
            ),
            count_if(is_loadable(start, end)).alias("loaded_rows"),
        )
    )
    non_empty_count = array_size(array_remove(_split_body_lines(), ""))
    data_line_count = (
        greatest(non_empty_count - 1, lit(0)).cast("long").alias("data_lines")
    )
    return (
        files_df.select(
            "file_id", "ticker", "status", "missing_columns", data_line_count
        )
        .join(counts_df, "file_id", "left")
        .fillna(0, ["bad_lines", "outside_lines", "loaded_rows"])
    )


def _split_body_lines() -> Column:
    return split(replace("body", lit("\r\n"), lit("\n")), "\n")


def _extract_required_fields(files_df: DataFrame) -> DataFrame:
    """Return one row per non-empty line after the header, with the required fields as strings."""
    indices = transform(
        lit(list(HEADER_TO_COLUMN)), lambda name: array_position("header", name) - 1
    )
    leading_newlines = regexp_extract("body", _HEADER_PATTERN, 1)
    layout_columns = {
        "width": size("header"),
        "places": indices.cast("array<int>"),
        "header_offset": regexp_count(leading_newlines, lit("\n")),
    }
    return (
        files_df.withColumns(layout_columns)
        .select("*", posexplode(_split_body_lines()).alias("line_offset", "line"))
        .filter("line_offset > header_offset AND line != ''")
        # Split inside a generator so downstream filters don't re-evaluate the split for every field.
        .withColumn("cells", explode(array(split("line", ","))))
        .selectExpr(
            "file_id",
            "line_offset + 1 AS line_no",
            *[
                f"get(cells, places[{i}]) AS {name}"
                for i, name in enumerate(HEADER_TO_COLUMN.values())
            ],
            "ticker",
            "line",
            "size(cells) = width AS has_all_cells",
        )
    )


def _round_half_even(text: Column) -> Column:
    """Round a decimal string half to even, operating on its digits to avoid precision loss."""
    integer_part = substring_index(text, ".", 1).try_cast("long")
    fraction = rtrim(substring_index(text, ".", -1), lit("0"))
    rounds_up = (fraction > "5") | ((fraction == "5") & (integer_part % 2 != 0))
    sign = when(text.startswith("-"), -1).otherwise(1)
    return when(text.contains(".") & rounds_up, try_add(integer_part, sign)).otherwise(
        integer_part
    )
