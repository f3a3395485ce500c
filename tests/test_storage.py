import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from pricestrata.operators.audits import series_spans
from pricestrata.schemas import BARS_SCHEMA, KEY_COLUMNS, MissingColumnsError
from pricestrata.sources.csv_files import (
    get_latest_export_path,
    export_csv,
    read_export,
)
from pricestrata.sources.scratch import scratch_scope, get_scratch_root, stage
from pricestrata.sources.warehouse import ConcurrentWriteError, Table, Warehouse
from tests.building import (
    make_bar,
    collect_column,
    make_date,
    frame,
    get_partition_years,
)
from tests.comparing import assert_same_rows

PRICES = Table("test", "prices", KEY_COLUMNS)
OTHER = Table("test", "other")
YEAR_PARTITIONED_TABLE = Table("test", "yearly", KEY_COLUMNS, by_year=True)


def with_failing_column(bars):
    return bars.repartition(2).withColumn(
        "close", raise_error(lit("lost")).cast("double")
    )


def to_local_path(uri):
    return Path(uri.removeprefix("file:"))


def test_creates_empty_table_with_schema_only_if_not_exists(spark, warehouse):
    with warehouse.commit() as commit:
        commit.create(PRICES, BARS_SCHEMA)
    assert_same_rows(warehouse.read(PRICES), frame(spark, []))
    warehouse.replace(PRICES, frame(spark, [make_bar()]))
    with warehouse.commit() as commit:
        commit.create(PRICES, BARS_SCHEMA)
    assert Warehouse(spark, warehouse.root.path).read(PRICES).count() == 1


def test_failed_commit_publishes_no_tables_or_metadata(spark, warehouse):
    warehouse.replace(PRICES, frame(spark, [make_bar()]))
    with pytest.raises(PySparkException), warehouse.commit() as commit:
        commit.replace(PRICES, frame(spark, [make_bar(price=2.0)]))
        commit.set_note("done", True)
        commit.replace(OTHER, with_failing_column(frame(spark, [make_bar()])))
    snapshot = warehouse.snapshot()
    assert collect_column(snapshot.read(PRICES), "close") == [10.0]
    assert (snapshot.tables(), snapshot.note("done")) == ([PRICES], None)


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, warehouse):
    warehouse.replace(PRICES, frame(spark, [make_bar()]))
    old_df = warehouse.read(PRICES)
    warehouse.replace(PRICES, old_df.withColumn("close", col("close") + 1))
    assert (
        collect_column(old_df, "close"),
        collect_column(warehouse.read(PRICES), "close"),
    ) == ([10], [11])


def test_append_resolves_columns_by_name(spark, warehouse):
    bars = frame(spark, [make_bar(open=1.0, close=2.0)])
    with warehouse.commit() as commit:
        commit.append(PRICES, bars)
        commit.append(
            PRICES, bars.select(*reversed(bars.columns), lit(1).alias("extra"))
        )
        with pytest.raises(MissingColumnsError, match="volume"):
            commit.append(PRICES, bars.drop("volume"))
    assert_same_rows(warehouse.read(PRICES), bars.union(bars))


def test_upserts_write_only_changed_rows_and_survive_compaction(spark, warehouse):
    warehouse.replace(
        PRICES,
        frame(
            spark,
            [make_bar(on=1), make_bar(on=2), make_bar(None, on=3), make_bar(on=4)],
        ),
    )
    base_version = warehouse.snapshot().version(PRICES)
    base_files = warehouse.read(PRICES).inputFiles()
    with warehouse.commit() as commit:
        commit.upsert(
            PRICES,
            frame(spark, [make_bar(on=2, price=2.0), make_bar(None, on=3, price=3.0)]),
        )
        commit.withdraw(
            PRICES, series_spans(frame(spark, [make_bar(on=4), make_bar(on=5)]))
        )
        commit.upsert(
            PRICES,
            frame(spark, [make_bar(on=2, price=22.0), make_bar(on=5, price=5.0)]),
        )
    for keeps_base_files in (True, False):
        snapshot = warehouse.snapshot()
        assert collect_column(snapshot.read(PRICES), "close") == [10, 22, 3, 5]
        assert collect_column(
            snapshot.changes(PRICES, since=base_version), "close"
        ) == [22, 3, 5]
        assert (
            set(base_files).issubset(snapshot.read(PRICES).inputFiles())
            == keeps_base_files
        )
        warehouse.tidy(PRICES)


def test_compaction_is_noop_without_superseded_rows(spark, warehouse):
    warehouse.replace(PRICES, frame(spark, [make_bar()]))
    files = warehouse.read(PRICES).inputFiles()
    with warehouse.commit() as commit:
        commit.compact(PRICES)
    assert warehouse.read(PRICES).inputFiles() == files


def test_small_upserts_are_compacted_without_rewriting_base_files(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("pricestrata.sources.warehouse.MAX_FOLDERS", 2)
    warehouse.replace(PRICES, frame(spark, [make_bar(on=day) for day in range(30)]))
    base_files = set(warehouse.read(PRICES).inputFiles())
    for price in range(6):
        with warehouse.commit() as commit:
            commit.upsert(PRICES, frame(spark, [make_bar(on=price % 4, price=price)]))
        warehouse.tidy(PRICES)
    assert collect_column(warehouse.read(PRICES), "close") == [4, 5, 2, 3] + [10] * 26
    files = set(warehouse.read(PRICES).inputFiles())
    assert (
        base_files < files and len({to_local_path(file).parent for file in files}) <= 4
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.fixture
def four_years(spark, warehouse):
    bars = [make_bar(ticker, day) for ticker in "ABC" for day in (1, 400, 800, 1200)]
    warehouse.replace(
        YEAR_PARTITIONED_TABLE, frame(spark, [*bars, make_bar(date=None)])
    )
    return warehouse


def upsert(warehouse, *bars):
    with warehouse.commit() as commit:
        commit.upsert(YEAR_PARTITIONED_TABLE, frame(warehouse.spark, bars))
    return warehouse.read(YEAR_PARTITIONED_TABLE)


def test_reads_by_date_prune_year_partitions(four_years):
    snapshot = four_years.snapshot()
    on_dates_df = snapshot.read_on(YEAR_PARTITIONED_TABLE, [make_date(400), None])
    from_date_df = snapshot.read_from(YEAR_PARTITIONED_TABLE, make_date(801))
    assert (get_partition_years(on_dates_df.inputFiles()), on_dates_df.count()) == (
        {0, 2021},
        4,
    )
    assert (get_partition_years(from_date_df.inputFiles()), from_date_df.count()) == (
        {2022, 2023},
        3,
    )


def test_upsert_of_new_keys_adds_no_join_to_read_plan(four_years):
    df = upsert(four_years, make_bar("NEW", 400), make_bar("A", 1201))
    assert df.count() == 15 and "Join" not in get_physical_plan(df)


def test_large_upsert_uses_sort_merge_join_and_compacts_only_affected_partitions(
    four_years, monkeypatch
):
    monkeypatch.setattr("pricestrata.sources.scratch.MAX_BROADCAST_ROWS", 1)
    df = upsert(four_years, make_bar("A", 400, 1.0), make_bar("B", 400, 2.0))
    assert "SortMergeJoin" in get_physical_plan(df)
    assert "Join" not in get_physical_plan(
        four_years.snapshot().read_from(YEAR_PARTITIONED_TABLE, make_date(800))
    )
    assert sorted(collect_column(df, "close")) == [1, 2] + [10] * 11

    four_years.tidy(YEAR_PARTITIONED_TABLE)
    compacted_df = four_years.read(YEAR_PARTITIONED_TABLE)
    assert_same_rows(compacted_df, df)
    assert "Join" not in get_physical_plan(compacted_df)
    assert get_partition_years(
        set(compacted_df.inputFiles()) - set(df.inputFiles())
    ) == {2021}


def test_cleanup_deletes_only_replaced_folders_from_current_run(
    spark, warehouse, monkeypatch
):
    bars = frame(spark, [make_bar()])
    warehouse.replace(PRICES, bars)
    monkeypatch.setattr("pricestrata.sources.files._MADE_IN_THIS_RUN", set())
    for _ in range(3):
        warehouse.replace(PRICES, bars)
    previous_run_folder, *current_run_folders = warehouse.unlisted_folders(PRICES)
    warehouse.free_replaced(PRICES)
    assert len(current_run_folders) == 2 and warehouse.unlisted_folders(PRICES) == [
        previous_run_folder
    ]
    assert_same_rows(warehouse.read(PRICES), bars)


def test_latest_snapshot_does_not_require_older_commit_files(spark, warehouse):
    for price in (1.0, 2.0, 3.0):
        warehouse.replace(PRICES, frame(spark, [make_bar(price=price)]))
    min(to_local_path(warehouse.root.path).glob("_commits/*.json")).unlink()
    assert collect_column(warehouse.read(PRICES), "close") == [3.0]


def test_concurrent_writes_conflict_only_on_same_table(spark, warehouse):
    bars = frame(spark, [make_bar()])
    with warehouse.commit() as commit:
        commit.append(PRICES, bars)
        warehouse.replace(OTHER, bars)
    assert warehouse.snapshot().tables() == [OTHER, PRICES]
    with pytest.raises(ConcurrentWriteError), warehouse.commit() as commit:
        commit.append(PRICES, bars)
        warehouse.replace(PRICES, bars.limit(0))
    assert warehouse.read(PRICES).isEmpty()


def test_stage_writes_under_scratch_root(spark):
    [file, *_] = stage(frame(spark, [make_bar()])).inputFiles()
    assert to_local_path(file).is_relative_to(to_local_path(get_scratch_root(spark)))


def test_scratch_scope_deletes_only_files_staged_inside_it(spark):
    outer_df = stage(frame(spark, [make_bar()]))
    with scratch_scope():
        [file, *_] = stage(outer_df).inputFiles()
    assert not to_local_path(file).exists()
    assert outer_df.count() == stage(outer_df).count() == 1


def test_scratch_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_csv_round_trip_preserves_values(spark, tmp_path):
    tickers = [
        None,
        "",
        " ",
        " a ",
        "007",
        "null",
        'a,"b"',
        '"',
        '""',
        "a\\",
        "#a",
        "a\nb",
        "a\r\nb",
        "工",
    ]
    prices = [None, 0.1 + 0.2, 5e-324, -1e300, math.inf]
    bars = frame(
        spark, [make_bar(ticker, i, prices[i % 5]) for i, ticker in enumerate(tickers)]
    )
    bars = bars.select("ticker", "date", "close", "volume")
    export_csv(bars, str(tmp_path), KEY_COLUMNS)
    assert_same_rows(read_export(spark, str(tmp_path), bars.schema), bars, tolerance=0)


def test_export_is_sorted_within_and_across_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("pricestrata.sources.csv_files.MAX_FILES", 3)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    bars = frame(
        session, [make_bar(ticker, day) for day in range(40, 0, -1) for ticker in "bAa"]
    )
    files = sorted(
        to_local_path(export_csv(bars, str(tmp_path), KEY_COLUMNS, KEY_COLUMNS)).glob(
            "*.csv"
        )
    )
    contents = [file.read_text().splitlines() for file in files]
    assert len(files) == 3
    assert {lines[0] for lines in contents} == {"ticker,date"}
    expected = [
        f"{ticker},{make_date(day)}" for ticker in "Aab" for day in range(1, 41)
    ]
    assert [line for lines in contents for line in lines[1:]] == expected


def test_export_overwrites_same_path_only_on_success(spark, tmp_path):
    def read_exported_closes():
        return [file.read_text().split() for file in tmp_path.rglob("*.csv")]

    bars = frame(spark, [make_bar()])
    path = str(tmp_path)
    first_path = export_csv(bars, path, KEY_COLUMNS, ["close"])
    with pytest.raises(PySparkException):
        export_csv(with_failing_column(bars), path, KEY_COLUMNS, ["close"])
    assert read_exported_closes() == [["close", "10.0"]]
    second_path = export_csv(
        frame(spark, [make_bar(price=2.0)]), path, KEY_COLUMNS, ["close"]
    )
    assert first_path == second_path == get_latest_export_path(spark, path)
    assert read_exported_closes() == [["close", "2.0"]]


def test_export_does_not_delete_files_from_other_runs(spark, tmp_path, monkeypatch):
    bars = frame(spark, [make_bar()])
    export_csv(bars, str(tmp_path), KEY_COLUMNS)
    monkeypatch.setattr("pricestrata.sources.files._MADE_IN_THIS_RUN", set())
    current_dir = to_local_path(export_csv(bars, str(tmp_path), KEY_COLUMNS))
    assert (
        len(list(current_dir.glob("*.csv"))),
        len(list(tmp_path.rglob("*.csv"))),
    ) == (1, 2)
    (tmp_path / "other" / "current").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        export_csv(bars, str(tmp_path / "other"), KEY_COLUMNS)
