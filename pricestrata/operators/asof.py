"""As-of joins: match each row to the highest-precedence fact known as of its date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from pricestrata.functions.returns import series_window
from pricestrata.sources.scratch import stage


def asof_join(
    rows: DataFrame, facts: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``columns`` from the fact with the same ``key`` that is effective on each row's date.

    Among the facts dated on or before the row, the one that sorts last by ``columns`` is used, so
    list the columns that determine precedence first. If no fact matches, the added columns are
    null.

    ``rows`` must be unique by key and date. Facts are aggregated to one per key and day and unioned
    with the rows, so there is one shuffle, no join fan-out, and each key's window size is bounded
    by the number of dates.
    """
    daily_facts = (
        facts.filter(col(key).isNotNull())
        .groupBy(key, "date")
        .agg(F.max(struct(*columns)).alias("_fact"))
    )
    timeline = rows.withColumn("_is_row", lit(True)).unionByName(
        daily_facts, allowMissingColumns=True
    )
    return (
        timeline.withColumn("_fact", F.max("_fact").over(series_window(key)))
        .filter("_is_row")
        .select(*rows.columns, "_fact.*")
    )


def asof_lookup(
    rows: DataFrame, facts: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Like :func:`asof_join`, for a ``key`` such as a currency that many rows share on a date.

    Facts are resolved once per distinct key and date and joined back, so that a hot key does not
    skew a window partition. ``rows`` is read twice.
    """
    key_dates = rows.select(key, "date").distinct()
    return rows.join(
        stage(asof_join(key_dates, facts, key, columns)), [key, "date"], "left"
    )
