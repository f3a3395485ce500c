"""Incremental refresh of the grades table, recomputing only the dates whose inputs changed."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json, xxhash64

from pricestrata.functions.clock import date_literal, first_available_date
from pricestrata.operators.grades import attach_signals, grade_securities
from pricestrata.plans import tables
from pricestrata.schemas import KEY_COLUMNS
from pricestrata.sources.warehouse import Transaction, collect_distinct_dates

_SOURCE_VERSION_KEY = f"{tables.GRADES}/source_version"


def refresh_grades(
    txn: Transaction,
    securities_df: DataFrame,
    filings_df: DataFrame,
    macro_releases_df: DataFrame,
) -> int:
    """Update the grades to match a full recompute, and return the number of rows written.

    Grades rank securities within a date, so a whole date is regraded if any of its features
    changed, or if a filing or macro release available by that date changed. Any change to the
    securities list triggers a full refresh.
    """
    last_version = txn.note(_SOURCE_VERSION_KEY, 0)
    txn.set_note(_SOURCE_VERSION_KEY, txn.version(tables.GOLD_FEATURES))
    first_changed = _find_first_changed_date(
        txn, securities_df, filings_df, macro_releases_df
    )

    def compute_grades(features_df: DataFrame) -> DataFrame:
        momentum_df = features_df.select(*KEY_COLUMNS, "momentum_12m")
        return grade_securities(
            attach_signals(momentum_df, securities_df, filings_df, macro_releases_df)
        )

    if first_changed == date.min or txn.was_replaced(
        tables.GOLD_FEATURES, last_version
    ):
        return txn.replace(
            tables.GRADES, compute_grades(txn.read(tables.GOLD_FEATURES))
        )
    changed_dates = [
        day
        for day in collect_distinct_dates(
            txn.changes(tables.GOLD_FEATURES, last_version)
        )
        if day < first_changed
    ]
    affected_df = txn.read_on(tables.GOLD_FEATURES, changed_dates)
    affected_df = affected_df.union(txn.read_from(tables.GOLD_FEATURES, first_changed))
    return txn.upsert(tables.GRADES, compute_grades(affected_df))


def _find_first_changed_date(
    txn: Transaction,
    securities_df: DataFrame,
    filings_df: DataFrame,
    macro_releases_df: DataFrame,
) -> date:
    """Store daily input checksums and return the first date that differs from the previous run.

    Returns ``date.max`` if nothing changed.
    """

    def compute_checksums(df: DataFrame, known_from: Column) -> DataFrame:
        checksum = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38, 0)"))
        return df.groupBy(known_from.alias("day")).agg(checksum.alias("checksum"))

    current_df = (
        compute_checksums(securities_df, date_literal(date.min))
        .union(compute_checksums(filings_df, first_available_date(col("filed_at"))))
        .union(
            compute_checksums(
                macro_releases_df, first_available_date(col("released_at"))
            )
        )
    )
    txn.create(tables.GRADED_INPUTS, current_df.schema)
    previous_df = txn.read(tables.GRADED_INPUTS)
    txn.replace(tables.GRADED_INPUTS, current_df)
    combined_df = previous_df.union(txn.read(tables.GRADED_INPUTS))
    unmatched_df = combined_df.groupBy("day", "checksum").count().filter("count = 1")
    return unmatched_df.agg(F.min("day")).first()[0] or date.max
