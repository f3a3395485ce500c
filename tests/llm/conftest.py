import pytest

from pricestrata.llm.joins import BROADCAST_BYTES_SETTING


@pytest.fixture
def without_broadcasts(spark):
    """Force every lookup to use the salted shuffle join that large lookup tables use."""
    spark.conf.set(BROADCAST_BYTES_SETTING, "-1")
    yield
    spark.conf.unset(BROADCAST_BYTES_SETTING)
