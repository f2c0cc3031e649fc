"""Spark session helpers and the shared scratch directory for intermediate results."""

from __future__ import annotations

import contextvars
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from yardbook.errors import YardbookError
from yardbook.folders import Folder

T = TypeVar("T")

# By default, Spark launches one task per file just to list the files of a micro-batch.
FILE_LISTING_CONF = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "32"}

DEFAULT_SETTINGS = {
    **FILE_LISTING_CONF,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default codegen cache is too small for one micro-batch, so every batch would recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Skip the _SUCCESS marker for directories that are only read after their write has returned.
NO_SUCCESS_FILE_CONF = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_application_folders: dict[tuple[str, str], str] = {}
_applications_with_library: set[str] = set()
_library_upload_lock = threading.Lock()
_scope_folder: contextvars.ContextVar[str | None] = contextvars.ContextVar(
    "scope", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default settings. Any other session works too."""
    builder = SparkSession.builder.appName("yardbook")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        yield


def create_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh path under ``spark.checkpoint.dir``.

    It lasts until the enclosing :func:`scratch_scope` ends or, without one, the application.
    """
    scratch_dir = _scope_folder.get() or _get_app_scratch_dir(spark)
    return f"{scratch_dir}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate results on exit. Required for long-running jobs."""
    with Folder(spark, _get_app_scratch_dir(spark)).new_child_for_block(
        "scope"
    ) as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to the scratch directory, or a new ``path``, and read it back.

    The result survives executor loss and has no lineage. Spark also knows its actual size,
    so it is broadcast in a join only if it fits under the broadcast threshold.
    """
    spark = df.sparkSession
    path = path or create_scratch_path(spark, "step")
    df.write.options(**NO_SUCCESS_FILE_CONF).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, waiting for all before raising any failure."""
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
    return [future.result() for future in futures]


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to executors so tasks can import it where it is not installed."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _library_upload_lock:
        # A package that is not a directory came from an archive, which Spark already distributes.
        if sc.applicationId in _applications_with_library or not package_dir.is_dir():
            return
        target = Folder(
            spark, f"{_get_app_scratch_dir(spark)}/{package_dir.name}-library.zip"
        )
        fs, path = target.for_tasks()
        with fs.open_output_stream(path) as stream, zipfile.ZipFile(
            stream, "w"
        ) as archive:
            for file in package_dir.rglob("*.py"):
                archive.writestr(
                    file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
                )
        sc.addPyFile(target.uri)
        _applications_with_library.add(sc.applicationId)


def _get_app_scratch_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared scratch root."""
    scratch_root = _get_scratch_root(spark)
    key = (spark.sparkContext.applicationId, scratch_root)
    if key not in _application_folders:
        _application_folders[key] = Folder(spark, scratch_root).new_child_until_exit(
            "yardbook"
        )
    return _application_folders[key]


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise YardbookError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"
