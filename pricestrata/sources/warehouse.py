"""Namespaced Parquet tables with atomic commits.

Spark writes every change to a new folder. A small numbered JSON commit file then lists the folders
that make up each table, and readers use the latest commit. As a result, a failed job publishes
nothing, multiple tables can be updated atomically, and data files are immutable.

Daily tables are partitioned by year and sorted by date, so date-filtered reads skip most other
data. Upserts are merge-on-read: they write only the new rows, plus delete keys for the rows they
replace. Reads apply those deletes with an anti join on just the affected years, until those years
are compacted. A large upsert of contiguous time series records one range delete per ticker instead
of individual keys.
"""

from __future__ import annotations

import copy
import json
import threading
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, zeroifnull
from pyspark.sql.types import LongType, StructType

from pricestrata.functions.clock import date_literal
from pricestrata.functions.numeric import all_of
from pricestrata.schemas import KEY_COLUMNS, require_columns
from pricestrata.sources import scratch
from pricestrata.sources.files import HadoopDirectory
from pricestrata.sources.scratch import apply_join_hint, create_local_df

_WRITTEN_AT = "_table_version"
_YEAR = "_year"
_TABLE = "_table"
_DATE_RANGES_SCHEMA = "ticker string, first_date date, last_date date"
_PUBLISH_LOCK = threading.Lock()
_MAX_RETAINED_COMMITS = 10

# Compact a table once upserts may have superseded more than this fraction of its rows.
COMPACTION_THRESHOLD = 0.5

# When a year has more folders than this, the smaller half of them are merged into one.
MAX_FOLDERS = 32

# Prices and returns compress much better with this codec than with Spark's default.
_COMPRESSION = "zstd"

# With one open writer per year, rows only need sorting by date, which is much faster than by two keys.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64"}

# Maps each folder name to its approximate row count.
_DirRowCounts = dict[str, int]


class MissingTableError(LookupError):
    """Raised when a required table has not been created yet."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another job committed to a table that this transaction also modified."""


@dataclass(frozen=True)
class Table:
    """A table identifier and the key columns used to match rows in upserts.

    ``by_year`` partitions the table by the year of its ``date`` column.
    """

    namespace: str
    name: str
    key: tuple[str, ...] = ()
    by_year: bool = False

    def __str__(self) -> str:
        return f"{self.namespace}.{self.name}"


@dataclass
class _TableManifest:
    """A table's metadata and the folders holding its data, delete keys and range deletes."""

    schema: dict
    key: list[str]
    version: int
    replaced_at: int
    by_year: bool = False
    row_folders: _DirRowCounts = field(default_factory=dict)
    key_folders: _DirRowCounts = field(default_factory=dict)
    range_folders: _DirRowCounts = field(default_factory=dict)
    upserted_in_ranges: int = 0


def collect_distinct_dates(df: DataFrame) -> list[date | None]:
    """Collect the distinct dates to the driver. The result size is bounded by the calendar."""
    return [row.date for row in df.select("date").distinct().collect()]


def get_ticker_date_ranges(df: DataFrame) -> DataFrame:
    """Return the ``first_date`` and ``last_date`` of each ``ticker``."""
    date_bounds = F.min("date").alias("first_date"), F.max("date").alias("last_date")
    return df.groupBy("ticker").agg(*date_bounds)


def prefilter_by_key_ranges(
    stored_df: DataFrame, keys: DataFrame, key_count: int
) -> DataFrame:
    """Filter ``stored_df`` to the rows that could match ``keys`` on ticker and date.

    A join with too many keys to broadcast shuffles both sides. One date range per ticker is much
    smaller, and filtering on it keeps the rest of the history out of that shuffle.
    """
    if key_count <= scratch.MAX_BROADCAST_ROWS or not set(KEY_COLUMNS) <= set(
        keys.columns
    ):
        return stored_df
    ranges_df = apply_join_hint(get_ticker_date_ranges(keys))
    may_match = stored_df.date.isNull() | stored_df.date.between(
        ranges_df.first_date, ranges_df.last_date
    )
    return stored_df.join(
        ranges_df,
        stored_df.ticker.eqNullSafe(ranges_df.ticker) & may_match,
        "left_semi",
    )


class Snapshot:
    """A point-in-time view of a warehouse's tables and metadata, isolated from later commits."""

    def __init__(
        self,
        root: HadoopDirectory,
        manifests: dict[str, _TableManifest],
        notes: dict[str, Any],
    ):
        self.spark = root.spark
        self._root = root
        self._listings = manifests
        self._notes = notes

    def tables(self) -> list[Table]:
        """Return all tables, sorted by name."""
        manifests = sorted(self._listings.items())
        return [
            Table(*name.split("."), tuple(manifest.key), manifest.by_year)
            for name, manifest in manifests
        ]

    def create_views(self) -> None:
        """Register each table as the Spark SQL temporary view ``<namespace>_<name>``."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(f"{table.namespace}_{table.name}")

    def exists(self, table: Table) -> bool:
        """Return whether ``table`` exists."""
        return str(table) in self._listings

    def version(self, table: Table) -> int:
        """Return the table version, which increases with each data change, or 0 if it is missing."""
        return self._listing(table).version if self.exists(table) else 0

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value committed alongside the tables, such as a job's progress."""
        return self._notes.get(name, default)

    def read(self, table: Table, version_column: str | None = None) -> DataFrame:
        """Read ``table``, optionally adding the version that wrote each row as ``version_column``."""
        df = self._live_rows(table)
        if version_column is None:
            return df.drop(_WRITTEN_AT)
        return df.withColumnRenamed(_WRITTEN_AT, version_column)

    def read_on(self, table: Table, dates: Collection[date | None]) -> DataFrame:
        """Read the rows of ``table`` whose date is in ``dates``."""
        years = {day.year if day else 0 for day in dates}
        date_literals = (
            ", ".join(f"DATE '{day.isoformat()}'" for day in dates if day) or "NULL"
        )
        predicate = f"date IN ({date_literals})" + (
            " OR date IS NULL" if None in dates else ""
        )
        return (
            self._live_rows(table, reaches=years.__contains__)
            .filter(predicate)
            .drop(_WRITTEN_AT)
        )

    def read_from(self, table: Table, start: date) -> DataFrame:
        """Read the rows of ``table`` dated on or after ``start``."""
        df = self._live_rows(table, reaches=lambda year: year >= start.year)
        return df.filter(col("date") >= date_literal(start)).drop(_WRITTEN_AT)

    def was_replaced(self, table: Table, since: int) -> bool:
        """Return whether ``table`` was created or fully overwritten after version ``since``."""
        return self.exists(table) and self._listing(table).replaced_at > since

    def changes(self, table: Table, since: int) -> DataFrame:
        """Read the rows of ``table`` written after version ``since``."""
        return (
            self._live_rows(table, since)
            .filter(col(_WRITTEN_AT) > since)
            .drop(_WRITTEN_AT)
        )

    def _listing(self, table: Table) -> _TableManifest:
        if not self.exists(table):
            raise MissingTableError(f"there is no table {table} in {self._root.path}")
        return self._listings[str(table)]

    def _schema(self, table: Table, columns: Sequence[str] = ()) -> StructType:
        schema = StructType.fromJson(self._listing(table).schema)
        return StructType([schema[name] for name in columns or schema.names])

    def _live_rows(
        self,
        table: Table,
        since: int = 0,
        reaches: Callable[[int], bool] = lambda year: True,
    ) -> DataFrame:
        """Read folders written after ``since`` whose year satisfies ``reaches``, applying deletes."""
        manifest = self._listing(table)
        schema = self._schema(table)
        row_folders = _prune_dirs(manifest.row_folders, since, reaches)
        # The oldest rows of interest have version ``since + 1``, so only later deletes can apply.
        key_folders = _prune_dirs(manifest.key_folders, since + 1, reaches)
        affected_folders = _filter_dirs_by_matching_years(key_folders, row_folders)
        df = self._scan(schema, row_folders.keys() - affected_folders.keys())
        if affected_folders:
            affected_df = self._scan(schema, affected_folders)
            deletes_df = self._hiding(self._schema(table, manifest.key), key_folders)
            keys_match = all_of(
                affected_df[name].eqNullSafe(deletes_df[name]) for name in manifest.key
            )
            df = df.union(_apply_deletes(affected_df, deletes_df, keys_match))
        if range_folders := _prune_dirs(manifest.range_folders, since + 1, reaches):
            ranges_df = self._hiding(
                StructType.fromDDL(_DATE_RANGES_SCHEMA), range_folders
            )
            df = _apply_deletes(df, ranges_df, _in_date_range(df, ranges_df))
        return df

    def _hiding(self, schema: StructType, folders: _DirRowCounts) -> DataFrame:
        return apply_join_hint(self._scan(schema, folders), sum(folders.values()))

    def _scan(self, schema: StructType, folders: Collection[str]) -> DataFrame:
        versioned_schema = StructType(list(schema)).add(_WRITTEN_AT, LongType())
        if not folders:
            return create_local_df(self.spark, [], versioned_schema)
        return self.spark.read.schema(versioned_schema).parquet(
            *map(self._root.path_of, sorted(folders))
        )


class Transaction(Snapshot):
    """A set of changes committed atomically. Reads include the transaction's uncommitted writes."""

    def create(self, table: Table, schema: StructType) -> None:
        """Create the namespace and an empty ``table`` with ``schema``, if it does not exist."""
        if not self.exists(table):
            self._start_over(table, schema)

    def replace(self, table: Table, df: DataFrame) -> int:
        """Overwrite the data and schema of ``table`` with ``df`` and return the row count."""
        self._start_over(table, df.schema)
        return self.append(table, df)

    def replace_apart(
        self, df: DataFrame, routes: Mapping[Table, tuple[Column, Sequence[str]]]
    ) -> list[int]:
        """Overwrite multiple unpartitioned tables in a single pass and return their row counts.

        ``routes`` maps each table to a condition and its output columns. Each row is routed to the
        first table whose condition it satisfies.
        """
        for table, (_, columns) in routes.items():
            self._start_over(table, df.select(*columns).schema)
        folder = self._new_folder(max(routes, key=self.version))
        observation = Observation()
        versions = lit([self.version(table) for table in routes])
        table_index = coalesce(
            *[when(condition, i) for i, (condition, _) in enumerate(routes.values())]
        )
        count_exprs = [
            count_if(col(_TABLE) == i).alias(str(i)) for i in range(len(routes))
        ]
        routed_df = (
            df.withColumn(_TABLE, table_index)
            .observe(observation, *count_exprs)
            .dropna(subset=_TABLE)
        )
        versioned_df = _with_write_version(routed_df, versions[col(_TABLE)])
        versioned_df.write.partitionBy(_TABLE).parquet(self._root.path_of(folder))
        row_counts = [observation.get[str(i)] for i in range(len(routes))]
        for i, table in enumerate(routes):
            if row_counts[i]:
                self._listing(table).row_folders[f"{folder}/{_TABLE}={i}"] = row_counts[
                    i
                ]
        return row_counts

    def append(self, table: Table, df: DataFrame) -> int:
        """Append ``df``, resolving columns by name, and return the row count."""
        self.create(table, df.schema)
        return self._add(
            table, df, self._schema(table), self._listing(table).row_folders
        )

    def upsert(
        self, table: Table, df: DataFrame, ranges_df: DataFrame | None = None
    ) -> int:
        """Upsert ``df``, which must have one row per key, and return the row count.

        ``ranges_df`` holds date ranges (see :func:`get_ticker_date_ranges`) within which ``df``
        replaces every stored row. If there are too many keys to broadcast, these are written as
        range deletes instead, which avoids shuffling the table.
        """
        if not table.key:
            raise ValueError(f"{table} has no key to match rows on")
        self.create(table, df.schema)
        manifest = self._listing(table)
        base_snapshot = Snapshot(self._root, {str(table): copy.deepcopy(manifest)}, {})
        had_rows = bool(manifest.row_folders)
        row_count = self.append(table, df)
        if row_count and had_rows:
            keys_df = self.changes(table, since=base_snapshot.version(table)).select(
                *table.key
            )
            key_count = row_count
            if ranges_df is not None and row_count > scratch.MAX_BROADCAST_ROWS:
                keys_df = self._hide_spans(table, ranges_df, keys_df)
                key_count = keys_df.count()
                manifest.upserted_in_ranges += row_count - key_count
            if manifest.by_year:
                stored_df = base_snapshot.read_on(
                    table, collect_distinct_dates(keys_df)
                ).select(*table.key)
                stored_df = prefilter_by_key_ranges(stored_df, keys_df, key_count)
                keys_match = all_of(
                    stored_df[name].eqNullSafe(keys_df[name]) for name in table.key
                )
                keys_df = stored_df.join(
                    apply_join_hint(keys_df, key_count), keys_match, "left_semi"
                )
            manifest.key_folders |= self._write(
                table, _with_write_version(keys_df, manifest.version)
            )
        return row_count

    def withdraw(self, table: Table, ranges_df: DataFrame) -> None:
        """Logically delete each ``ticker``'s rows from ``first_date`` to ``last_date``, inclusive."""
        self._add(
            table,
            ranges_df,
            StructType.fromDDL(_DATE_RANGES_SCHEMA),
            self._listing(table).range_folders,
        )

    def compact(self, table: Table) -> None:
        """Rewrite the partitions of ``table`` that have deletes, dropping the deleted rows."""
        manifest = self._listing(table)
        if stale_folders := _filter_dirs_by_matching_years(
            manifest.key_folders | manifest.range_folders, manifest.row_folders
        ):
            live_df = self._live_rows(
                table,
                reaches=set(map(_parse_partition_year, stale_folders)).__contains__,
            )
            self._rewrite(table, manifest.row_folders, stale_folders, live_df)
        manifest.key_folders, manifest.range_folders, manifest.upserted_in_ranges = (
            {},
            {},
            0,
        )

    def tidy(self, table: Table) -> None:
        """Compact ``table`` and merge its small folders, only as needed to keep reads shuffle-free."""
        manifest = self._listing(table)
        delete_count = sum((manifest.key_folders | manifest.range_folders).values())
        row_count = sum(manifest.row_folders.values())
        superseded_count = delete_count + manifest.upserted_in_ranges
        if (
            superseded_count > COMPACTION_THRESHOLD * row_count
            or delete_count > scratch.MAX_BROADCAST_ROWS
        ):
            self.compact(table)
        for folders, schema in (
            (manifest.row_folders, self._schema(table)),
            (manifest.key_folders, self._schema(table, manifest.key)),
            (manifest.range_folders, StructType.fromDDL(_DATE_RANGES_SCHEMA)),
        ):
            for year in set(map(_parse_partition_year, folders)):
                year_folders = sorted(
                    (name for name in folders if _parse_partition_year(name) == year),
                    key=folders.get,
                )
                if len(year_folders) > MAX_FOLDERS:
                    small_folders = year_folders[: len(year_folders) // 2 + 1]
                    merged_df = self._scan(schema, small_folders).hint("rebalance")
                    self._rewrite(table, folders, small_folders, merged_df)

    def set_note(self, name: str, value: Any) -> None:
        """Set a JSON-serializable metadata value, committed atomically with the tables."""
        self._notes[name] = value

    def _start_over(self, table: Table, schema: StructType) -> None:
        self._root.create(f"{table.namespace}/{table.name}")
        version = self.version(table) + 1
        schema_json = schema.toNullable().jsonValue()
        manifest = _TableManifest(
            schema_json, list(table.key), version, version, table.by_year
        )
        self._listings[str(table)] = manifest

    def _add(
        self, table: Table, df: DataFrame, schema: StructType, folders: _DirRowCounts
    ) -> int:
        """Write ``df`` as the next table version and register it in ``folders``, unless empty."""
        require_columns(df, schema.names, f"the batch for {table}")
        manifest = self._listing(table)
        manifest.version += 1
        if not (
            new_folders := self._write(
                table, _with_write_version(df.to(schema), manifest.version)
            )
        ):
            manifest.version -= 1
        folders |= new_folders
        return sum(new_folders.values())

    def _hide_spans(
        self, table: Table, ranges_df: DataFrame, keys: DataFrame
    ) -> DataFrame:
        """Write range deletes for earlier versions and return the ``keys`` outside those ranges."""
        manifest = self._listing(table)
        schema = StructType.fromDDL(_DATE_RANGES_SCHEMA)
        new_folders = self._write(
            table, _with_write_version(ranges_df.to(schema), manifest.version)
        )
        manifest.range_folders |= new_folders
        deletes_df = self._hiding(schema, new_folders)
        return keys.join(deletes_df, _in_date_range(keys, deletes_df), "left_anti")

    def _rewrite(
        self,
        table: Table,
        folders: _DirRowCounts,
        old_folders: Collection[str],
        df: DataFrame,
    ) -> None:
        folders |= self._write(table, df)
        for folder in old_folders:
            del folders[folder]

    def _new_folder(self, table: Table) -> str:
        """Return a new folder name prefixed with the table version, an upper bound on its row versions."""
        return self._root.new_name(
            f"{table.namespace}/{table.name}/{self.version(table):06}-"
        )

    def _write(self, table: Table, df: DataFrame) -> _DirRowCounts:
        """Write ``df`` and return the new folders, with the row count split evenly across them."""
        folder = self._new_folder(table)
        observation = Observation()
        by_year = self._listing(table).by_year and "date" in df.columns
        df = df.observe(observation, count("*").alias("rows"))
        if by_year:
            df = df.withColumn(_YEAR, zeroifnull(F.year("date")))
            df = df.sortWithinPartitions("date")
        writer = scratch.create_parquet_writer(df).option("compression", _COMPRESSION)
        with scratch.planned_with(
            df.sparkSession, _CONCURRENT_WRITER_CONF if by_year else {}
        ):
            writer.parquet(
                self._root.path_of(folder), partitionBy=[_YEAR] if by_year else None
            )
        if not (row_count := observation.get["rows"]):
            self._root.free(folder)
            return {}
        if not by_year:
            return {folder: row_count}
        partitions = self._root.names(f"{folder}/{_YEAR}=*")
        return {
            f"{folder}/{name}": (row_count + i) // len(partitions)
            for i, name in enumerate(partitions)
        }


class Warehouse:
    """A collection of tables stored under ``root``.

    Each table supports one writer at a time. Separate applications can write different tables
    concurrently only on file systems where rename fails if the target exists, such as HDFS.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = HadoopDirectory(spark, root)
        self._log = HadoopDirectory(spark, self.root.path_of("_commits"))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit."""
        return Snapshot(
            self.root, *self._load(self._log.highest_number(suffix=".json"))
        )

    def read(self, table: Table) -> DataFrame:
        """Read the latest committed version of ``table``."""
        return self.snapshot().read(table)

    def replace(self, table: Table, df: DataFrame) -> int:
        """Overwrite ``table`` with ``df`` in a single commit and return the row count."""
        with self.commit() as commit:
            return commit.replace(table, df)

    @contextmanager
    def commit(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically on exit, or is discarded if the block raises."""
        base_snapshot = self.snapshot()
        commit = Transaction(
            self.root,
            copy.deepcopy(base_snapshot._listings),
            dict(base_snapshot._notes),
        )
        yield commit
        changed_manifests = _get_changed_entries(
            base_snapshot._listings, commit._listings
        )
        changed_notes = _get_changed_entries(base_snapshot._notes, commit._notes)
        if changed_manifests or changed_notes:
            self._publish(base_snapshot, changed_manifests, changed_notes)

    def tidy(self, *tables: Table) -> None:
        """Run :meth:`Transaction.tidy` on each of ``tables`` that exists."""
        with self.commit() as commit:
            for table in filter(commit.exists, tables):
                commit.tidy(table)

    def unlisted_folders(self, *tables: Table) -> list[str]:
        """Return the folders of ``tables`` that no current manifest references, relative to the root."""
        referenced_folders = {
            "/".join(folder.split("/")[:3])
            for manifest in self.snapshot()._listings.values()
            for folder in manifest.row_folders
            | manifest.key_folders
            | manifest.range_folders
        }
        table_paths = [f"{table.namespace}/{table.name}" for table in tables]
        all_folders = (
            f"{path}/{name}"
            for path in table_paths
            for name in self.root.names(f"{path}/*")
        )
        return sorted(set(all_folders) - referenced_folders)

    def free_replaced(self, *tables: Table) -> None:
        """Delete the superseded folders of ``tables`` and the old commit files that this run wrote.

        Those versions must have no active readers or writers. Files written by other runs are never
        deleted; :meth:`unlisted_folders` lists their orphaned folders for a retention job.
        """
        for folder in self.unlisted_folders(*tables):
            self.root.free(folder)
        for name in self._log.names("*.json")[:-_MAX_RETAINED_COMMITS]:
            self._log.free(name)

    def _load(self, commit_id: int) -> tuple[dict[str, _TableManifest], dict[str, Any]]:
        if commit_id == 0:
            return {}, {}
        state = json.loads(self._log.read_text(f"{commit_id:010}.json"))
        return {
            name: _TableManifest(**entry) for name, entry in state["tables"].items()
        }, state["notes"]

    def _publish(self, base_snapshot: Snapshot, manifests: dict, notes: dict) -> None:
        """Commit the changes on top of the latest state, which other tables' writers may have advanced."""
        with _PUBLISH_LOCK:
            while True:
                commit_id = self._log.highest_number(suffix=".json")
                latest_manifests, latest_notes = self._load(commit_id)
                for name in manifests:
                    if latest_manifests.get(name) != base_snapshot._listings.get(name):
                        raise ConcurrentWriteError(f"{name} was changed by another job")
                tables = {
                    name: asdict(manifest)
                    for name, manifest in (latest_manifests | manifests).items()
                }
                state = json.dumps({"tables": tables, "notes": latest_notes | notes})
                if self._log.publish_text(f"{commit_id + 1:010}.json", state):
                    return


def _with_write_version(df: DataFrame, version: int | Column) -> DataFrame:
    return df.withColumn(_WRITTEN_AT, lit(version).cast("long"))


def _in_date_range(df: DataFrame, ranges_df: DataFrame) -> Column:
    return (df.ticker == ranges_df.ticker) & df.date.between(
        ranges_df.first_date, ranges_df.last_date
    )


def _apply_deletes(
    df: DataFrame, deletes_df: DataFrame, condition: Column
) -> DataFrame:
    return df.join(
        deletes_df, condition & (df[_WRITTEN_AT] < deletes_df[_WRITTEN_AT]), "left_anti"
    )


def _parse_partition_year(folder: str) -> int | None:
    """Return the folder's partition year, or None if it is unpartitioned and may hold any year."""
    _, separator, year = folder.rpartition(f"/{_YEAR}=")
    return int(year) if separator else None


def _prune_dirs(
    folders: _DirRowCounts, after_version: int, reaches: Callable[[int], bool]
) -> _DirRowCounts:
    return {
        folder: row_count
        for folder, row_count in folders.items()
        if int(folder.split("/")[2].split("-")[0]) > after_version
        if _parse_partition_year(folder) is None
        or reaches(_parse_partition_year(folder))
    }


def _filter_dirs_by_matching_years(
    reference_folders: _DirRowCounts, folders: _DirRowCounts
) -> _DirRowCounts:
    years = set(map(_parse_partition_year, reference_folders))
    return {
        name: row_count
        for name, row_count in folders.items()
        if years & {None, _parse_partition_year(name)}
    }


def _get_changed_entries(before: dict, after: dict) -> dict:
    return {name: value for name, value in after.items() if before.get(name) != value}
