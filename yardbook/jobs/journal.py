"""The record that jobs leave: how long they took, what they loaded, and what they set aside."""

from __future__ import annotations

import functools
import logging
import time
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.session import scratch_scope
from yardbook.sinks.table import TableSpec, Warehouse
from yardbook.sinks.updates import compact, replace_matching
from yardbook.sources.feeds import FILE_KEY

T = TypeVar("T")

_FILE_COLUMNS = "feed string, branch string, file_date date, file_name string"


def job(run: Callable[..., T]) -> Callable[..., T]:
    """Mark a function of a warehouse as a job: it is timed and leaves no intermediate results."""

    @functools.wraps(run)
    def timed(warehouse: Warehouse, *args, **kwargs) -> T:
        started = time.monotonic()
        with scratch_scope(warehouse.spark):
            outcome = run(warehouse, *args, **kwargs)
        seconds = time.monotonic() - started
        logging.getLogger(run.__module__).info(
            "%s finished in %.1f s", run.__name__, seconds
        )
        return outcome

    return timed


def quarantine_table(name: str) -> TableSpec:
    """The files that a job rejected. They stay where they landed; this lists them."""
    return TableSpec(f"quarantine/{name}", f"{_FILE_COLUMNS}, reason string")


def load_log_table(name: str) -> TableSpec:
    """One row for each file that a run of the job looked at."""
    columns = (
        f"logged_at timestamp, {_FILE_COLUMNS}, row_count bigint, rows_loaded bigint"
    )
    return TableSpec(f"load_log/{name}", f"{columns}, reason string")


def quarantine_files(warehouse: Warehouse, name: str, files: DataFrame) -> None:
    """List the files that have a ``reason``, and release those among them that no longer do."""
    keys = files.select("feed", *FILE_KEY)
    rejected = files.filter(F.col("reason").isNotNull()).select(*keys.columns, "reason")
    replace_matching(warehouse.table(quarantine_table(name)), rejected, keys)


def log_files(warehouse: Warehouse, name: str, files: DataFrame) -> None:
    """Log files with their ``row_count``, ``reason`` and any further statistics."""
    loaded = F.when(F.col("reason").isNull(), F.col("row_count")).otherwise(0)
    entries = files.withColumns(
        {"logged_at": F.current_timestamp(), "rows_loaded": loaded}
    )
    table = warehouse.table(load_log_table(name))
    table.append(entries)
    compact(table)
