"""Lightweight metadata operations on the file system that Spark is configured to use."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession


class Folder:
    """A path on a local disk, HDFS or an object store, accessed with Spark's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._store = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme, as Spark's file sources report it."""
        return self._store.makeQualified(self._path).toString()

    @property
    def uri(self) -> str:
        """The absolute path as a percent-encoded URI."""
        return self._store.makeQualified(self._path).toUri().toASCIIString()

    def for_tasks(self) -> tuple[fs.FileSystem, str]:
        """Return the PyArrow file system and path for accessing the folder from executors."""
        return fs.FileSystem.from_uri(self.uri.replace("s3a://", "s3://", 1))

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def is_file(self) -> bool:
        return self._store.getFileStatus(self._path).isFile()

    def size_bytes(self) -> int:
        return self._store.getContentSummary(self._path).getLength()

    def has(self, name: str) -> bool:
        return self._store.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        return sorted(
            child.getPath().getName() for child in self._store.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        stream = self._store.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        temp_path = self._child(f".{uuid.uuid4().hex}")
        stream = self._store.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        published = not self.has(name) and self._store.rename(
            temp_path, self._child(name)
        )
        if not published:
            self._store.delete(temp_path, False)
        return published

    def new_child_until_exit(self, prefix: str) -> str:
        """Create a uniquely named temporary subfolder that is deleted on application exit."""
        child = self._new_child(prefix)
        self._store.deleteOnExit(child)
        return child.toString()

    @contextmanager
    def new_child_for_block(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named temporary subfolder that is deleted when the context exits."""
        child = self._new_child(prefix)
        try:
            yield child.toString()
        finally:
            self._store.delete(child, True)

    def _new_child(self, prefix: str):
        child = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._store.mkdirs(child)
        return child

    def _child(self, name: str):
        return self._path_class(self._path, name)
