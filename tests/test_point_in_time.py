from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from pricestrata.functions.clock import first_available_date, grade_deadline
from pricestrata.operators.asof import asof_join, asof_lookup
from pricestrata.operators.deliveries import revision_history
from pricestrata.sources.scratch import create_local_df
from tests.building import collect_column, make_date, make_delivery, make_feed_df


@pytest.mark.parametrize("join", [asof_join, asof_lookup])
def test_asof_join_selects_latest_period_available_on_each_date(spark, join):
    left_rows = [
        ("A", make_date(1)),
        ("A", make_date(2)),
        ("A", make_date(4)),
        ("A", make_date(6)),
        (None, make_date(7)),
        ("B", make_date(8)),
    ]
    right_rows = [
        ("A", make_date(2), 1, "first"),
        ("A", make_date(2), 1, "first"),
        ("A", make_date(3), 3, None),
        ("A", make_date(5), 2, "late report of an older period"),
        (None, make_date(1), 1, "nobody's"),
    ]
    joined_df = join(
        create_local_df(spark, left_rows, "key string, date date"),
        create_local_df(
            spark, right_rows, "key string, date date, period int, note string"
        ),
        "key",
        ["period", "note"],
    )
    assert collect_column(joined_df, "period") == [None, 1, 3, 3, None, None]
    assert collect_column(joined_df, "note") == [None, "first", None, None, None, None]


def test_value_published_at_midnight_is_first_available_next_day(spark):
    timestamps = datetime(2020, 1, 1, 23, 59, 59, 999_999, UTC), datetime(
        2020, 1, 2, tzinfo=UTC
    )
    published_df = create_local_df(spark, zip(timestamps), "at timestamp")
    available_df = published_df.select(first_available_date(col("at")).alias("date"))
    assert collect_column(available_df, "date") == [make_date(2), make_date(3)]


def test_grade_deadline_observes_daylight_saving_time(spark):
    dates_df = create_local_df(
        spark, zip([date(2024, 11, 1), date(2024, 11, 2)]), "date date"
    )
    deadlines = dates_df.select(grade_deadline(col("date"))).toArrow()[0].to_pylist()
    assert deadlines == [
        datetime(2024, 11, 2, 10, tzinfo=UTC),
        datetime(2024, 11, 3, 11, tzinfo=UTC),
    ]


def test_revision_history_creates_version_only_when_values_change(spark):
    prices = {1: 10.0, 2: 10.0, 3: 11.0, 4: -1.0, 5: 10.0}
    deliveries = [
        make_delivery(delivery_id, delivery_id // 2, price=price)
        for delivery_id, price in prices.items()
    ]
    versions_df = revision_history(make_feed_df(spark, *deliveries * 2))
    history = versions_df.orderBy("version").toArrow().to_pydict()
    assert history["delivery_id"] == [1, 3, 5]
    assert history["known_to"] == [*history["known_from"][1:], None]
