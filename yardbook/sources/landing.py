"""List and read the files that branches upload to the landing zone.

Executors list and open the files directly, so only paths are shuffled and only files due for
loading are read. Spark's ``binaryFile`` source is unsuitable because it skips empty files: an empty
upload must be reported, or an older version would load in its place.
"""

from __future__ import annotations

import itertools
import math
import posixpath
import sys
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.errors import NotFoundError
from yardbook.folders import Folder
from yardbook.session import materialize
from yardbook.sources import xlsx

# Pickle these modules by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORKBOOK_BYTES_PER_TASK = 16 * 2**20

_ROWS_PER_BATCH = 10_000
_LISTING_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("modified_at", pa.timestamp("us")),
        ("size_bytes", pa.int64()),
    ]
)
_DECODED_SCHEMA = pa.schema(
    [
        ("row_no", pa.int32()),
        ("cells", pa.list_(pa.string())),
        ("kinds", pa.string()),
        ("error", pa.string()),
    ]
)

Batches = Iterator[pa.RecordBatch]


class Landing:
    """A landing folder on a file system accessible to every executor."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._store, self._root = Folder(spark, folder).for_tasks()

    def restore(self, archive: DataFrame) -> Landing:
        """Write each archived ``file_bytes`` to its ``file_path`` under the folder.

        Each file is written atomically, so streams never see partial files and task retries are
        idempotent.
        """
        self._store.create_dir(self._root)
        write = partial(_write_files, self._store, self._root)
        written = archive.select("file_path", "file_bytes").mapInArrow(
            write, "file_path string"
        )
        written.write.format("noop").mode("append").save()
        return self

    def list_files(self) -> DataFrame:
        """Return each file's relative ``file_path``, ``modified_at`` (UTC) and ``size_bytes``.

        Each branch folder is listed recursively in a task. The listing is materialized so that
        downstream steps and retried tasks see the same snapshot while new files arrive.
        """
        if self._store.get_file_info(self._root).type != fs.FileType.Directory:
            raise NotFoundError(f"there is no landing folder {self.folder}")
        paths = [
            entry.path
            for entry in self._store.get_file_info(fs.FileSelector(self._root))
        ]
        branches = self.spark.createDataFrame(
            pa.table({"path": pa.array(paths, pa.string())})
        )
        walk = partial(_list_files_recursive, self._store, self._root)
        listing_ddl = "file_path string, modified_at timestamp_ntz, size_bytes bigint"
        return materialize(branches.mapInArrow(walk, listing_ddl))

    def read_sheets(self, files: DataFrame, last_row: float = math.inf) -> DataFrame:
        """Decode the first sheet of each listed file into a grid, keeping the listing's columns.

        Each non-empty row has a ``row_no``, ``cells`` and ``kinds`` (one type code per cell). Every
        file also gets a sentinel row 0 holding its parse ``error``, if any. Rows after
        ``last_row`` are checked for parse errors but not returned.
        """
        total_bytes = files.agg(F.sum("size_bytes")).first()[0] or 0
        parallelism = self.spark.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism, math.ceil(total_bytes / WORKBOOK_BYTES_PER_TASK)
        )
        repartitioned = files.drop("size_bytes").repartition(
            num_partitions, "file_path"
        )
        decode = partial(_decode_workbooks, self._store, self._root, last_row)
        decoded_ddl = "row_no int, cells array<string>, kinds string, error string"
        return repartitioned.mapInArrow(
            decode, f"{repartitioned.schema.toDDL()}, {decoded_ddl}"
        )


def _write_files(store: fs.FileSystem, root: str, batches: Batches) -> Batches:
    for batch in batches:
        for path, content in zip(batch["file_path"].to_pylist(), batch["file_bytes"]):
            if path.startswith("/") or ".." in path.split("/"):
                raise ValueError(f"archived path leaves the landing folder: {path}")
            folder = posixpath.dirname(f"{root}/{path}")
            temp_path = f"{folder}/.{uuid.uuid4().hex}"
            store.create_dir(folder)
            with store.open_output_stream(temp_path) as stream:
                stream.write(content.as_buffer())
            store.move(temp_path, f"{root}/{path}")
        yield batch.select(["file_path"])


def _list_files_recursive(store: fs.FileSystem, root: str, batches: Batches) -> Batches:
    for batch in batches:
        for top_entry in store.get_file_info(batch["path"].to_pylist()):
            selector = fs.FileSelector(
                top_entry.path, recursive=True, allow_not_found=True
            )
            entries = (
                [top_entry] if top_entry.is_file else store.get_file_info(selector)
            )
            files = [entry for entry in entries if entry.is_file]
            paths = [posixpath.relpath(file.path, root) for file in files]
            mtimes = [file.mtime for file in files]
            sizes = [file.size for file in files]
            yield pa.record_batch([paths, mtimes, sizes], _LISTING_SCHEMA)


def _decode_workbooks(
    store: fs.FileSystem, root: str, last_row: float, batches: Batches
) -> Batches:
    for batch in batches:
        schema = pa.schema([*batch.schema, *_DECODED_SCHEMA])
        rows = (
            (file_index, *row)
            for file_index, path in enumerate(batch["file_path"].to_pylist())
            for row in _read_sheet(store, f"{root}/{path}")
            if row[0] <= last_row
        )
        while chunk := list(itertools.islice(rows, _ROWS_PER_BATCH)):
            file_indices, *decoded_cols = map(list, zip(*chunk))
            yield pa.record_batch(
                [*batch.take(file_indices).columns, *decoded_cols], schema
            )


def _read_sheet(store: fs.FileSystem, path: str) -> list[tuple]:
    """Read a workbook's first sheet, reporting any parse error in row 0.

    Storage errors propagate so that Spark retries the task.
    """
    with store.open_input_file(path) as stream:
        content = stream.read()
    try:
        rows = xlsx.read_first_sheet(content)
    except MemoryError:
        raise
    except Exception as error:
        return [(0, [], "", f"{type(error).__name__}: {error}")]
    return [(0, [], "", None), *((*row, None) for row in rows)]
