"""Test that price targets use the latest bar per ticker without shuffling the price history."""

from pyspark.sql.functions import lit

from pricestrata.operators.targets import price_targets
from pricestrata.schemas import KEY_COLUMNS
from tests.building import make_bar, make_date, frame
from tests.test_plans import get_shuffle_exchanges


def test_latest_close_lookup_does_not_shuffle_history(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    bronze = frame(
        session, [make_bar(ticker, day, 4.0 * day) for ticker in "AB" for day in (1, 2)]
    )
    return_columns = {"prediction": lit(0.25), "stock_fwd_ret": lit(0.5)}
    targets = price_targets(
        bronze.select(*KEY_COLUMNS).withColumns(return_columns), bronze
    )
    assert get_shuffle_exchanges(targets) == []
    assert sorted(targets.collect()) == [
        (ticker, make_date(2), 8, 0.25, 12, 12, 12) for ticker in "AB"
    ]
