"""Reader for a directory of Parquet tables containing raw, unmodified export rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from yardbook.errors import NotFoundError, SchemaError
from yardbook.folders import Folder
from yardbook.session import create_empty_df
from yardbook.sources.arrivals import read_file_stream
from yardbook.sources.feeds import Feed, to_ddl
from yardbook.sources.footers import find_distinct_file_schemas
from yardbook.sources.polls import POLL_COLUMNS

POLL_TABLE = "call_payloads"
MAPPING_TABLE = "event_service_mapping"
MAPPING_COLUMNS = {"event": "string", "service_type": "string"}
ARCHIVE_COLUMNS = {
    "file_path": "string",
    "modified_at": "timestamp_ntz",
    "file_bytes": "binary",
}


@dataclass(frozen=True)
class Exports:
    """Reads ``<folder>/<table>.parquet`` with the table's declared schema."""

    spark: SparkSession
    folder: str

    def rows(self, feed: Feed) -> DataFrame:
        """Read a feed's raw rows. Monthly reports also keep undeclared columns."""
        return self._read(
            feed.source,
            feed.raw_columns,
            required=(*feed.required, *feed.origin),
            keep_others=bool(feed.measures),
        )

    def delivered(self, feed: Feed) -> DataFrame:
        """Like :meth:`rows`, but return an empty DataFrame if the feed was never delivered."""
        if self._has(feed.source):
            return self.rows(feed)
        return create_empty_df(self.spark, to_ddl(feed.raw_columns))

    def watch(self, feed: Feed) -> DataFrame:
        """Stream the feed's rows as files are added to its table."""
        return read_file_stream(self.spark, self.path(feed.source), feed.raw_columns)

    def mapping(self) -> DataFrame:
        """Read the manually maintained event-to-service mapping."""
        return self._read(MAPPING_TABLE, MAPPING_COLUMNS, MAPPING_COLUMNS)

    def polls(self) -> DataFrame:
        """Read the responses polled from the call desks' phone systems."""
        return self._read(POLL_TABLE, POLL_COLUMNS, POLL_COLUMNS)

    def archived_files(self) -> DataFrame:
        """Read the landing directory archive, which has one row per file."""
        return self._read("export_files", ARCHIVE_COLUMNS, ARCHIVE_COLUMNS)

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _has(self, table: str) -> bool:
        """Check if a table exists. Raise on a missing root so a typo is not treated as no data."""
        if Folder(self.spark, self.path(table)).exists():
            return True
        if not Folder(self.spark, self.folder).exists():
            raise NotFoundError(f"there is no exports folder {self.folder}")
        return False

    def _read(
        self,
        table: str,
        declared_columns: Mapping[str, str],
        required: Iterable[str],
        keep_others: bool = False,
    ) -> DataFrame:
        """Validate each file's schema before reading, as Spark reads missing columns as null."""
        if not self._has(table):
            raise NotFoundError(f"{self.folder} has no export table {table}")
        path = self.path(table)
        if Folder(self.spark, path).is_file():
            file_schemas = {path: self.spark.read.parquet(path).columns}
        else:
            file_schemas = find_distinct_file_schemas(self.spark, path)
        columns = dict(declared_columns)
        for file, file_columns in file_schemas.items():
            if missing := [name for name in required if name not in file_columns]:
                raise SchemaError(
                    f"{file} lacks required columns: {', '.join(missing)}"
                )
            if keep_others and not columns.keys() >= set(file_columns):
                for name, data_type in self.spark.read.parquet(file).dtypes:
                    columns.setdefault(name, data_type)
        return self.spark.read.schema(to_ddl(columns)).parquet(path)
