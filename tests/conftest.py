"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from pricestrata.operators.ranking import SLICE_ROWS_SETTING
from pricestrata.session import build_session
from pricestrata.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables, write_tables
from tests.comparing import run_sql


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.001", help="the folder under TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use an unusual time zone to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def folder(request):
    """Run a test against both the sample dataset and the edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def training_rows(folder):
    """Return the training set for ``folder`` as a pandas DataFrame, with each row's fold and label end."""
    return run_sql(folder, "dated_training_rows").to_pandas().sort_values("ordinal")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(params=["whole groups", "sliced groups"])
def slicing(spark, request):
    """Run a test on both ranking paths: whole groups, and slices for groups too large for one task."""
    if request.param == "sliced groups":
        spark.conf.set(SLICE_ROWS_SETTING, "20")
    yield
    spark.conf.unset(SLICE_ROWS_SETTING)
