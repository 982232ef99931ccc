"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder in place leaves it unreadable if the job fails midway. Instead, every write is
staged in a new folder and then published by a manifest that lists the table's current folders::

    <root>/data/load_folder=<table>-<id>/[<partition>/]part-*.parquet
    <root>/tables/<table>/<version>.json

The manifest also records the schema and layout. A job that fails before publishing leaves the table unchanged.
Data from earlier runs is never deleted here: folders that no table references any more are reported by
``Warehouse.retired_folders``. Each table supports one writer at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaultloom.functions.dates import utc_now
from vaultloom.operators.frames import estimate_size_bytes, create_empty_df
from vaultloom.operators.pruning import build_range_filter
from vaultloom.sources.clustered import rebalance_by_bucket, passing_name, read_buckets
from vaultloom.sources.files import FileSystem
from vaultloom.sources.partitioning import BY_LOAD_DATE, DateRange
from vaultloom.sources.schema import TableSpec

_log = logging.getLogger(__name__)

# A job's result: the number of rows written, keyed by table name.
RowsWritten = dict[str, int]

# Below this size, even the largest partition of a write fits in one task.
_SMALL_WRITE_BYTES = 32 * 2**20
_MIN_BUCKETS = 4
_INDEXED_DAY = "_indexed_day"


@dataclass(frozen=True)
class TableVersion:
    """The manifest of a table version. ``marks`` holds job progress markers, committed together with the rows."""

    number: int = 0
    schema: str = ""
    folders: list[str] = field(default_factory=list)
    marks: dict[str, Any] = field(default_factory=dict)
    layout: dict[str, Any] = field(default_factory=dict)
    buckets: int = 0


@dataclass(frozen=True)
class StagedLoad:
    """Data that has been written but not yet published to a table."""

    folders: list[str]
    rows: int


@dataclass(frozen=True)
class Warehouse:
    """The tables under ``root``, opened with the run timestamp ``as_of`` (default: the current UTC time).

    ``as_of`` is the load timestamp and the reference for relative dates, so a rerun with the same value
    produces the same tables. ``buckets`` is the bucket count for new bucketed tables, by default one for
    every two cluster cores. A table keeps its initial bucket count.
    """

    spark: SparkSession
    root: str
    as_of: datetime = field(default_factory=utc_now)
    buckets: int | None = None
    own_folders: set[str] = field(default_factory=set, compare=False, repr=False)

    def __post_init__(self) -> None:
        if self.as_of.tzinfo:
            raise ValueError(
                f"stored times have no zone, so the run time {self.as_of} must not have one"
            )

    @cached_property
    def files(self) -> FileSystem:
        return FileSystem(self.spark, self.root)

    @cached_property
    def buckets_for_new_tables(self) -> int:
        return self.buckets or max(
            self.spark.sparkContext.defaultParallelism // 2, _MIN_BUCKETS
        )

    def at(self, as_of: datetime) -> Warehouse:
        """Return this warehouse with a different run timestamp."""
        return replace(self, as_of=as_of)

    def table(self, spec: TableSpec) -> Table:
        return Table(self, spec)

    def table_names(self) -> list[str]:
        return self.files.names(f"{self.root}/tables")

    def open(self, name: str) -> Table:
        """Open a published table using its stored schema and layout."""
        version = self.version(name)
        if not version.number:
            raise LookupError(f"no table {name} in {self.root}")
        return self.table(TableSpec.stored_as(name, version.schema, version.layout))

    def read(self, name: str) -> DataFrame:
        """Read the current version of a published table."""
        return self.open(name).read()

    def store(self, name: str, rows: DataFrame) -> int:
        """Overwrite the unpartitioned table ``name`` with ``rows``, adopting their schema."""
        return self.table(TableSpec.of(name, rows)).replace(rows)

    def scan(self, folders: Iterable[str], ddl: str) -> DataFrame:
        """Read data folders as one Parquet relation."""
        schema = StructType.fromDDL(ddl)
        paths = [f"{self.root}/data/{folder}" for folder in folders]
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.root}/data")
        return reader.parquet(*paths).selectExpr(
            *[f"`{name}`" for name in schema.names]
        )

    def version(self, name: str, number: int | None = None) -> TableVersion:
        """Return a table version, by default the latest. Version 0 is the empty table before any write."""
        number = self._latest_number(name) if number is None else number
        return (
            TableVersion(**self.files.read_json(self.version_file(name, number)))
            if number
            else TableVersion()
        )

    def _latest_number(self, name: str) -> int:
        # Version numbers are contiguous, so exponential search finds the latest quickly even in a long history.
        number, step = 0, 1
        while step:
            if self.files.exists(self.version_file(name, number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number

    def version_file(self, name: str, number: int) -> str:
        return f"{self.root}/tables/{name}/{number:08d}.json"

    def retired_folders(
        self, keep_versions: int = 2, lookback: int = 1000
    ) -> list[str]:
        """List data folders referenced only by expired versions, for the storage retention policy to remove.

        Only the last ``lookback`` expired versions of each table are read, so call this at least that often.
        """
        retained = set()
        expired = set()
        keep_versions = max(keep_versions, 2)
        for name in self.table_names():
            latest = self._latest_number(name)
            for number in range(latest, max(latest - keep_versions - lookback, 0), -1):
                (retained if number > latest - keep_versions else expired).update(
                    self.version(name, number).folders
                )
        return [f"{self.root}/data/{folder}" for folder in sorted(expired - retained)]

    def discard_old_copies(self, names: Iterable[str]) -> list[str]:
        """Find these tables' load folders that no current version references; delete this run's, return the rest."""
        referenced = {
            folder.partition("/")[0]
            for name in self.table_names()
            for folder in self.version(name).folders
        }
        prefixes = tuple(f"load_folder={name}-" for name in names)
        load_folders = (
            name
            for name in self.files.names(f"{self.root}/data")
            if name.startswith(prefixes)
        )
        unreferenced = {
            f"{self.root}/data/{name}"
            for name in load_folders
            if name not in referenced
        }
        for location in self.own_folders:
            if location in unreferenced:
                self.files.delete_folder(location)
        return sorted(unreferenced - self.own_folders)


@dataclass(frozen=True)
class Table:
    """A warehouse table. It reads as empty until its first write."""

    warehouse: Warehouse
    spec: TableSpec

    def version(self) -> TableVersion:
        return self.warehouse.version(self.spec.name)

    def read(
        self, folders: Iterable[str] | None = None, *, partition_columns: bool = False
    ) -> DataFrame:
        """Read a snapshot of the table, or only the given ``folders``. Later writes do not affect the DataFrame.

        If the table has a rollup, its partial aggregates are merged into one row per key.
        """
        ddl = (
            f"{self.spec.ddl}, {self.spec.partitioning.schema}"
            if partition_columns
            else self.spec.ddl
        )
        rows = self.warehouse.scan(
            self.version().folders if folders is None else folders, ddl
        )
        return self.spec.rollup.combine(rows) if self.spec.rollup else rows

    def read_in_buckets(self) -> DataFrame:
        """Read the table as bucketed, so that joins and aggregations on the bucket column do not shuffle it."""
        current = self.version()
        if not (current.buckets and current.folders):
            return self.read()
        pattern = f"{self.warehouse.files.absolute(self.warehouse.root)}/data/{{{','.join(current.folders)}}}"
        return read_buckets(
            self.warehouse.spark,
            pattern,
            self.spec.ddl,
            current.buckets,
            current.layout["bucket_by"],
        )

    def read_near(
        self, date_ranges: Iterable[tuple[date, date]], folders: Iterable[str]
    ) -> DataFrame:
        """Read rows from ``folders`` whose ``day_index`` is null or in ``date_ranges``. May include a few others."""
        rows = self.warehouse.scan(folders, f"{self.spec.ddl}, {_INDEXED_DAY} date")
        return rows.filter(
            build_range_filter(_INDEXED_DAY, date_ranges) | F.isnull(_INDEXED_DAY)
        ).drop(_INDEXED_DAY)

    def newest_folders(self) -> list[str]:
        """List the folders added by the latest version."""
        current = self.version()
        previous = self.warehouse.version(self.spec.name, max(current.number - 1, 0))
        return sorted(set(current.folders) - set(previous.folders))

    def folders_within(self, *date_ranges: DateRange) -> list[str]:
        """List the partition folders that overlap any of ``date_ranges``."""
        folder_bounds = {
            folder: self.spec.partitioning.days(folder)
            for folder in self.version().folders
        }
        return [
            folder
            for folder, bounds in folder_bounds.items()
            if bounds and any(map(bounds.overlaps, date_ranges))
        ]

    def read_days(self, days: DateRange) -> DataFrame:
        """Read the rows in a date range. Other partitions are pruned without being listed or read."""
        day = F.col(self.spec.partitioning.column).cast("date")
        return self.read(self.folders_within(days)).filter(
            day.between(days.first.isoformat(), days.last.isoformat())
        )

    def append(self, rows: DataFrame, marks: Mapping[str, Any] | None = None) -> int:
        """Append ``rows`` and return the row count. Skip the write if ``marks`` are already committed."""
        current = self.version()
        if current.number and current.schema != self.spec.ddl:
            raise ValueError(
                f"{self.spec.name} is stored as ({current.schema}); replace it to change its schema"
            )
        if marks and all(
            current.marks.get(key) == value for key, value in marks.items()
        ):
            return 0
        staged = self.write(rows)
        self.publish(current, current.folders + staged.folders, marks)
        return staged.rows

    def replace(self, rows: DataFrame, marks: Mapping[str, Any] | None = None) -> int:
        """Overwrite the table with ``rows``, which may be derived from it, and return the row count."""
        current = self.version()
        staged = self.write(rows)
        self.publish(current, staged.folders, marks)
        return staged.rows

    def truncate(self) -> None:
        self.publish(self.version(), [])

    def clone(self, name: str) -> Table:
        """Return a table called ``name`` with the same schema and layout, without copying any data."""
        return self.warehouse.table(self.spec.named(name))

    def write(self, rows: DataFrame, *, regroup: bool = False) -> StagedLoad:
        """Stage ``rows`` in a new folder with the declared layout, counting them in the same pass.

        Rows are first repartitioned by the partition columns. Tables partitioned by load date skip this unless
        ``regroup`` is set, because a load's rows share one partition. Bucketed tables are always repartitioned.
        """
        partition_exprs = (
            self.spec.partitioning.values(self.warehouse.as_of)
            if self.spec.partitioning
            else {}
        )
        rows = self.spec.conform(rows).withColumns(partition_exprs)
        num_buckets = self._buckets(self.version()) if self.spec.bucket_by else 0
        if num_buckets:
            rows = _rebalance_buckets(
                rows, num_buckets, self.spec.bucket_by, list(partition_exprs)
            )
        elif partition_exprs and (regroup or self.spec.partitioning != BY_LOAD_DATE):
            rows = _rebalance_partitions(rows, list(partition_exprs))
        if self.spec.day_index:
            rows = rows.withColumn(
                _INDEXED_DAY, F.col(self.spec.day_index).cast("date")
            )
        observation = Observation()
        rows = rows.observe(observation, F.count("*").alias("rows"))

        load_folder = f"load_folder={self.spec.name}-{uuid.uuid4().hex}"
        location = f"{self.warehouse.root}/data/{load_folder}"
        self.warehouse.own_folders.add(location)
        self._write_files(rows, location, list(partition_exprs), num_buckets)
        folders = [
            f"{load_folder}/{path}"
            for path in self.warehouse.files.partitions(location, list(partition_exprs))
        ]
        staged = StagedLoad(
            (folders or [load_folder]) if observation.get["rows"] else [],
            observation.get["rows"],
        )
        _log.info("%s: %d rows written", self.spec.name, staged.rows)
        return staged

    def _write_files(
        self, rows: DataFrame, path: str, partition_by: list[str], num_buckets: int
    ) -> None:
        sort_by = list(self.spec.sort_by)
        if not num_buckets:
            (
                rows.sortWithinPartitions(*partition_by, *sort_by) if sort_by else rows
            ).write.parquet(path, None, partition_by)
            return
        writer = rows.write.partitionBy(partition_by).bucketBy(
            num_buckets, self.spec.bucket_by
        )
        path = self.warehouse.files.absolute(path)
        with passing_name(self.warehouse.spark) as temp_table:
            (writer.sortBy(sort_by) if sort_by else writer).saveAsTable(
                temp_table, format="parquet", path=path
            )

    def _buckets(self, base: TableVersion) -> int:
        """Return the bucket count for a write after ``base``, or 0 if the stored data is not bucketed as declared."""
        if not self.spec.bucket_by:
            return 0
        if not base.folders:
            return self.warehouse.buckets_for_new_tables
        return (
            base.buckets if base.layout.get("bucket_by") == self.spec.bucket_by else 0
        )

    def publish(
        self,
        base: TableVersion,
        folders: Iterable[str],
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit a version containing exactly ``folders``. Fails if another writer has committed since ``base``."""
        marks = {**base.marks, **(marks or {})}
        layout = self.spec.layout
        version = TableVersion(
            base.number + 1,
            self.spec.ddl,
            sorted(set(folders)),
            marks,
            layout,
            self._buckets(base),
        )
        self.warehouse.files.create_json(
            self.warehouse.version_file(self.spec.name, version.number), asdict(version)
        )


def _rebalance_partitions(rows: DataFrame, partition_by: list[str]) -> DataFrame:
    """Repartition so that each table partition gets a few large files rather than one per task."""
    if estimate_size_bytes(rows) <= _SMALL_WRITE_BYTES:
        # Opening files dominates the cost of a small write, and a rebalance would do it all in one task.
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *partition_by
        )
    return rows.hint("rebalance", *partition_by)


def _rebalance_buckets(
    rows: DataFrame, num_buckets: int, bucket_by: str, partition_by: list[str]
) -> DataFrame:
    if estimate_size_bytes(rows) <= _SMALL_WRITE_BYTES:
        return rows.repartition(num_buckets, bucket_by)
    return rebalance_by_bucket(rows, num_buckets, [bucket_by], partition_by)
