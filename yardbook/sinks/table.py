"""Parquet tables with atomic commits.

Spark's overwrite modes delete old files before the new ones are committed, one partition at
a time, so a job that fails midway would lose rows. Here Spark writes every change to a new
directory, which is committed by a small JSON manifest listing the table's directories::

    work_orders/write=20240626T060000-1f3a9c2e/lastupdateddate=2024-06-16/part-....parquet
    work_orders/_versions/000000000007.json

Files are never deleted or modified: a failed job leaves the table unchanged, and a reader keeps
the snapshot that it opened. Jobs use only ``read``, ``append``, ``overwrite`` and
``replace_periods``, so a deployment can substitute a transactional table format.
"""

from __future__ import annotations

import bisect
import hashlib
import json
import logging
import uuid
from collections import Counter
from collections.abc import Container
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from yardbook.errors import (
    ConcurrentWriteError,
    NotFoundError,
    SchemaError,
    StreamProgressError,
)
from yardbook.folders import Folder
from yardbook.session import NO_SUCCESS_FILE_CONF, create_empty_df

log = logging.getLogger(__name__)

_VERSIONS_DIR = "_versions"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, DDL schema and optional date partition column (``period``).

    Rows are normally shuffled by period before writing to produce fewer, larger files.
    ``arrives_by_period`` skips that shuffle for rows read directly from per-period files.
    """

    name: str
    columns: str
    period: str | None = None
    arrives_by_period: bool = False


@dataclass(frozen=True)
class Warehouse:
    """The root directory for a deployment's tables and streaming checkpoints."""

    spark: SparkSession
    root: str

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.root}/{spec.name}", spec)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def has(self, name: str) -> bool:
        return self._versions(name).has(_TableSnapshot.file_name(1))

    def open(self, name: str) -> Table:
        """Open an existing table by name."""
        snapshot = _TableSnapshot.latest(self._versions(name))
        if snapshot is None:
            raise NotFoundError(f"{self.root} has no table {name}")
        return self.table(TableSpec(name, snapshot.columns, snapshot.period))

    def _versions(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.root}/{name}/{_VERSIONS_DIR}")


class Table:
    """A snapshot of a table at the time it was opened, plus changes made through this instance.

    A table that was never written reads as empty, and its first write creates it. Writes use
    optimistic concurrency: one fails if another writer has committed since the table was opened.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.period = spec.period
        self._spec = spec
        self._versions = Folder(spark, f"{path}/{_VERSIONS_DIR}")
        self._now = _TableSnapshot.latest(self._versions) or _TableSnapshot(
            0, spec.columns, spec.period
        )

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self._now.columns)

    @property
    def folders(self) -> list[str]:
        return self._now.folders

    def periods(self) -> list[date]:
        """Return the dates of non-empty partitions, oldest first."""
        return sorted(self.folders_per_period())

    def folders_per_period(self) -> Counter[date]:
        return Counter(map(_parse_partition_date, self.folders))

    def period_versions(self) -> dict[date, str]:
        """Return a hash of each partition's paths, which changes whenever its rows may have."""
        digests = {period: hashlib.sha256() for period in self.periods()}
        for folder in self.folders:
            digests[_parse_partition_date(folder)].update(folder.encode())
        return {period: digest.hexdigest()[:16] for period, digest in digests.items()}

    def superseded_folders(self) -> list[str]:
        """List paths used only by old snapshots or failed writes, for a retention job to expire."""
        all_dirs = _list_partition_dirs(self.spark, self.path)
        if self.period:
            all_dirs = [
                f"{w}/{p}"
                for w in all_dirs
                for p in _list_partition_dirs(self.spark, f"{self.path}/{w}")
            ]
        return [
            f"{self.path}/{folder}"
            for folder in sorted(set(all_dirs) - set(self.folders))
        ]

    def read(self, periods: Container[date] | None = None) -> DataFrame:
        """Read all partitions, or only the given ones. Others are pruned before file listing."""
        return self._read(
            [
                f
                for f in self.folders
                if periods is None or _parse_partition_date(f) in periods
            ]
        )

    def last_batch(self) -> DataFrame:
        """Read the latest micro-batch committed by :meth:`append_batch`."""
        return self._read(self._now.batch_folders)

    def append(self, df: DataFrame) -> None:
        self._publish(self._write(df, self._now))

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows and discard any undeclared columns added by earlier writes."""
        self._publish(
            self._write(df, replace(self._now, columns=self._spec.columns, folders=[]))
        )

    def replace_periods(self, periods: Container[date], df: DataFrame) -> None:
        """Atomically drop the given partitions and append ``df``."""
        retained = [
            folder
            for folder in self.folders
            if _parse_partition_date(folder) not in periods
        ]
        self._publish(self._write(df, replace(self._now, folders=retained)))

    def append_batch(self, df: DataFrame, batch_id: int) -> list[date]:
        """Idempotently append a micro-batch and return its partition dates."""
        if batch_id < self._now.batch_id:
            raise StreamProgressError(
                f"{self.path} is ahead of its stream's saved progress"
            )
        if batch_id > self._now.batch_id:
            staged = self._write(df, self._now)
            new_dirs = staged.folders[len(self.folders) :]
            self._publish(replace(staged, batch_id=batch_id, batch_folders=new_dirs))
        return sorted(map(_parse_partition_date, self._now.batch_folders))

    def merge_folders(self, folders: list[str]) -> None:
        """Compact the given directories into one per partition without changing the data."""
        retained = [folder for folder in self.folders if folder not in folders]
        self._publish(
            self._write(self._read(folders), replace(self._now, folders=retained))
        )

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self._now.columns)
        schema = self.schema
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).to(
            schema
        )

    def _write(self, df: DataFrame, base: _TableSnapshot) -> _TableSnapshot:
        """Write ``df`` to a new directory and return an uncommitted snapshot extending ``base``."""
        schema_ddl = self._widened(StructType.fromDDL(base.columns), df.schema).toDDL()
        write_dir = f"write={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        path = f"{self.path}/{write_dir}"
        if self.period and not self._spec.arrives_by_period:
            # Unlike a plain repartition, rebalancing splits a large partition across many tasks.
            df = df.hint("rebalance", self.period)
        df.write.options(**NO_SUCCESS_FILE_CONF).parquet(path, partitionBy=self.period)
        new_dirs = (
            [f"{write_dir}/{p}" for p in _list_partition_dirs(self.spark, path)]
            if self.period
            else [write_dir]
        )
        return replace(base, columns=schema_ddl, folders=base.folders + new_dirs)

    def _publish(self, staged: _TableSnapshot) -> None:
        if staged.number and staged == self._now:
            return
        snapshot = replace(staged, number=staged.number + 1)
        manifest_name = _TableSnapshot.file_name(snapshot.number)
        if not self._versions.publish_text(manifest_name, json.dumps(asdict(snapshot))):
            raise ConcurrentWriteError(
                f"{self.path} changed during this run; run the job again"
            )
        before = set(self.folders)
        after = set(snapshot.folders)
        changes = len(after - before), len(before - after)
        log.info(
            "%s: version %d adds %d folders and drops %d",
            self.path,
            snapshot.number,
            *changes,
        )
        self._now = snapshot

    def _widened(self, base: StructType, incoming: StructType) -> StructType:
        """Validate the ``incoming`` schema and merge its new columns into ``base`` by name."""
        incoming_types = {
            column.name: column.dataType.simpleString() for column in incoming
        }
        declared = StructType.fromDDL(self._spec.columns).names
        missing = [name for name in declared if name not in incoming_types]
        type_mismatches = [
            column.name
            for column in base
            if column.name in incoming_types
            and incoming_types[column.name] != column.dataType.simpleString()
        ]
        if invalid := missing + type_mismatches:
            raise SchemaError(
                f"rows for {self.path} lack or mistype: {', '.join(invalid)}"
            )
        new_fields = [
            column for column in incoming.toNullable() if column.name not in base.names
        ]
        return StructType(base.fields + new_fields)


@dataclass(frozen=True)
class _TableSnapshot:
    """Metadata for one table version: its schema, data directories and latest micro-batch."""

    number: int
    columns: str
    period: str | None
    folders: list[str] = field(default_factory=list)
    batch_id: int = -1
    batch_folders: list[str] = field(default_factory=list)

    @staticmethod
    def file_name(version: int) -> str:
        return f"{version:012d}.json"

    @classmethod
    def latest(cls, versions_dir: Folder) -> _TableSnapshot | None:
        """Load the latest snapshot. Versions are contiguous, so binary search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not versions_dir.has(cls.file_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = bisect.bisect_left(range(1, upper_bound), True, key=is_missing)
        return (
            cls(**json.loads(versions_dir.read_text(cls.file_name(latest_version))))
            if latest_version
            else None
        )


def _list_partition_dirs(spark: SparkSession, path: str) -> list[str]:
    return [name for name in Folder(spark, path).names() if "=" in name]


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])
