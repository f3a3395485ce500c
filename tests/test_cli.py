import pytest

from pricestrata.cli import main
from pricestrata.plans import tables
from tests.comparing import assert_same_rows


@pytest.fixture
def run(spark, warehouse):
    def run_cli(*args):
        return main([*map(str, args), "--warehouse", warehouse.root.path])

    return run_cli


def test_load_commands_filter_by_ticker_and_date_range(
    run, warehouse, awkward_dir, capsys
):
    date_args = "--start", "2024-01-01", "--end", "2024-02-01"
    source_args = "--data", awkward_dir, "--tickers", "A", "a", *date_args
    assert run("ingest", *source_args) == 0
    ingested_df = warehouse.read(tables.RAW)
    assert {(row.ticker, f"{row.date:%Y-%m}") for row in ingested_df.collect()} == {
        ("A", "2024-01"),
        ("a", "2024-01"),
    }
    assert run("append", "--run-id", "again", *source_args) == 0
    assert_same_rows(warehouse.read(tables.RAW), ingested_df.union(ingested_df))
    assert run("reload", *source_args) == 0
    assert_same_rows(warehouse.read(tables.RAW), ingested_df)
    assert run("ingest", *source_args) == run("unlisted") == 0
    assert f"{warehouse.root.path}/raw/prices/000001-" in capsys.readouterr().out


def test_failed_job_exits_nonzero_and_logs_reason(run, awkward_dir, caplog):
    assert run("ingest") == run("silver") == 1
    assert "no table bronze.prices" in caplog.text
    assert run("import-raw", "--data", awkward_dir) == 0
    assert run("check", "--strict") == 1
    assert "needs --data" in caplog.text and "ticker_not_null" in caplog.text
