"""Data quality checks that validate a table before use, all evaluated in a single scan."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import zip_longest
from operator import eq, ge

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from pricestrata.defaults import MIN_RAW_ROWS
from pricestrata.schemas import BARS_SCHEMA


class QualityError(RuntimeError):
    """Raised when a table fails quality checks; the message lists every failure."""


@dataclass(frozen=True)
class QualityCheck:
    """A check that compares an aggregate count on a table with an expected value."""

    name: str
    observe: Callable[[DataFrame], Column]
    expected: int = 0
    passes: Callable[[Column, int], Column] = eq

    def outcome(self, df: DataFrame) -> Column:
        """Return an aggregate struct of ``check_name``, ``observed``, ``expected`` and ``passed``."""
        observed = self.observe(df).cast("long")
        return struct(
            lit(self.name).alias("check_name"),
            observed.alias("observed"),
            lit(self.expected).cast("long").alias("expected"),
            self.passes(observed, self.expected).alias("passed"),
        )


def expect_min_rows(min_rows: int) -> QualityCheck:
    """Expect the table to have at least ``min_rows`` rows."""
    return QualityCheck("min_rows", lambda _: count("*"), min_rows, ge)


def expect_not_null(column: str) -> QualityCheck:
    """Expect no nulls in ``column``. If the column is missing, every row counts as null."""

    def count_nulls(df: DataFrame) -> Column:
        return count_if(isnull(column)) if column in df.columns else count("*")

    return QualityCheck(f"{column}_not_null", count_nulls)


def expect_columns(names: Sequence[str]) -> QualityCheck:
    """Expect exactly the columns in ``names``, in order; reports the number of mismatched positions."""

    def count_mismatches(df: DataFrame) -> Column:
        return lit(
            sum(
                actual != expected
                for actual, expected in zip_longest(df.columns, names)
            )
        )

    return QualityCheck("exact_columns", count_mismatches)


def expect_has_column(column: str) -> QualityCheck:
    """Expect the table to have exactly one column named ``column``."""
    return QualityCheck(f"has_{column}", lambda df: lit(df.columns.count(column)), 1)


def raw_price_checks(min_rows: int = MIN_RAW_ROWS) -> list[QualityCheck]:
    """Return the checks that raw prices must pass before loading into the bronze layer."""
    return [
        expect_min_rows(min_rows),
        expect_not_null("ticker"),
        expect_columns(BARS_SCHEMA.names),
    ]


def run_checks(
    df: DataFrame, checks: Sequence[QualityCheck], strict: bool = False
) -> DataFrame:
    """Return one result row per check. With ``strict``, raise :class:`QualityError` on any failure."""
    outcomes = array(*[check.outcome(df) for check in checks])
    results = df.agg(outcomes.alias("outcomes")).select(inline("outcomes"))
    if strict and (failed := results.filter(~col("passed")).collect()):
        details = [
            f"{r.check_name} (observed {r.observed}, expected {r.expected})"
            for r in failed
        ]
        raise QualityError(f"failed checks: {'; '.join(details)}")
    return results
