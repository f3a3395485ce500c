import math

import pytest
from pyspark.errors import PySparkException

from pricestrata.operators.cleaning import cast_schema, clean_bars
from pricestrata.schemas import BARS_SCHEMA, MissingColumnsError
from pricestrata.sources.scratch import create_local_df
from tests.building import make_bar, collect_column, make_date, frame
from tests.comparing import assert_same_rows

EXPECTED_KEPT_BARS = [
    make_bar(on=2, close=10.5, volume=200),
    make_bar(on=7, adj_close=None),
    make_bar(on=8, adj_close=-5.0),
    make_bar(on=9, high=8.0, low=12.0),
    make_bar(None, on=2),
    make_bar("a", on=2),
    make_bar("A ", on=2),
]
EXPECTED_DROPPED_BARS = [
    make_bar(on=2, close=0.0, volume=900),
    make_bar(on=2),
    make_bar(on=3, volume=0),
    make_bar(on=4, volume=None),
    make_bar(on=5, low=math.nan),
    make_bar(on=5, high=math.inf),
    make_bar(on=6, open=None),
    make_bar(None, on=2),
]


def make_string_bars_df(spark, **overrides):
    record = {name: str(value) for name, value in make_bar().items()} | overrides
    return create_local_df(
        spark, [record.values()], ", ".join(f"{name} string" for name in record)
    )


def test_drops_invalid_bars_and_deduplicates(spark):
    assert_same_rows(
        clean_bars(frame(spark, EXPECTED_KEPT_BARS + EXPECTED_DROPPED_BARS)),
        frame(spark, EXPECTED_KEPT_BARS),
    )


def test_cleaning_is_idempotent_and_independent_of_order_and_duplicates(spark):
    shuffled_df = frame(
        spark, (EXPECTED_DROPPED_BARS + EXPECTED_KEPT_BARS)[::-1] * 3
    ).repartition(5)
    assert_same_rows(
        clean_bars(clean_bars(shuffled_df)), frame(spark, EXPECTED_KEPT_BARS)
    )


@pytest.mark.parametrize("missing", [None, math.nan, math.inf, -math.inf])
def test_missing_adjusted_close_becomes_null_and_ranks_last_in_tiebreak(spark, missing):
    bars = [
        make_bar(adj_close=missing),
        make_bar(adj_close=99.0),
        make_bar(on=2, adj_close=missing),
    ]
    assert collect_column(clean_bars(frame(spark, bars)), "adj_close") == [99.0, None]


def test_casts_strings_to_schema_types(spark):
    typed_df = cast_schema(make_string_bars_df(spark, volume="2.7", open=None))
    assert typed_df.dtypes == frame(spark, []).dtypes
    assert typed_df.first().asDict() == make_bar(volume=3, open=None)


def test_fractional_volumes_round_half_to_even(spark):
    volumes = [
        (make_date(n), volume) for n, volume in enumerate([2.5, 3.5, 2.7, math.nan])
    ]
    typed_df = cast_schema(
        create_local_df(spark, volumes, "date date, volume double"), BARS_SCHEMA[::6]
    )
    assert collect_column(typed_df, "volume") == [2, 4, 3, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_cast_raises_regardless_of_ansi_mode(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    with pytest.raises(PySparkException, match="cannot cast close to double: n/a"):
        cast_schema(make_string_bars_df(session, close="n/a")).collect()


def test_missing_columns_error_lists_column_names(spark):
    with pytest.raises(MissingColumnsError, match="low, volume"):
        cast_schema(frame(spark, EXPECTED_KEPT_BARS).drop("low", "volume"))
