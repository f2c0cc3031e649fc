"""Streaming ingestion of monthly workbooks from the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yardbook.cleaning.monthly import filter_accepted_files
from yardbook.cleaning.workbooks import Workbooks
from yardbook.folders import Folder
from yardbook.jobs.journal import quarantine_files
from yardbook.jobs.workbooks import journal_entries, store_reports
from yardbook.session import run_in_parallel, materialize, scratch_scope
from yardbook.sinks.table import Table, TableSpec, Warehouse
from yardbook.sinks.updates import collect_distinct_dates, replace_matching
from yardbook.sources.arrivals import FILES_PER_BATCH, read_file_stream
from yardbook.sources.feeds import MONTHLY_FEEDS, PERIOD_COLUMN, to_ddl
from yardbook.sources.landing import Landing
from yardbook.sources.routing import SLOT, monthly_versions
from yardbook.streaming.runner import start

JOB_NAME = "monthly_workbook_stream"

BEST_VERSIONS = TableSpec(
    "stream_state/best_workbooks_by_month",
    "branch string, feed string, file_date date, file_path string",
    "file_date",
)
_MANIFEST_COLUMNS = {
    "file_path": "string",
    "modified_at": "timestamp_ntz",
    "size_bytes": "bigint",
}


def start_monthly_workbook_stream(
    warehouse: Warehouse,
    landing: Landing,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> StreamingQuery:
    """Load the highest valid workbook version for each branch and month.

    Unlike a scheduled reload, a file replaces only its own month, so a late file cannot erase newer
    data. An invalid correction is quarantined and leaves the previous version in place.

    The stream reads a manifest of new or changed files listed by the executors, so it sees the same
    files as a scheduled load. ``every`` is the listing interval; if None, files are listed once.
    """

    def apply_batch(files: DataFrame, _: int) -> None:
        workbooks = Workbooks.open(landing, files, MONTHLY_FEEDS)
        run_in_parallel(
            warehouse.spark,
            lambda: quarantine_files(
                warehouse, JOB_NAME, journal_entries(workbooks.checks)
            ),
            lambda: store_reports(
                warehouse,
                _resolve_best_versions(warehouse, workbooks),
                _replace_branch_months,
            ),
        )

    def ingest_new_files() -> StreamingQuery:
        manifest_path = f"{warehouse.root}/stream_state/landed_workbooks"
        _extend_manifest(landing, manifest_path, files_per_batch)
        files = read_file_stream(
            warehouse.spark, manifest_path, _MANIFEST_COLUMNS, files_per_batch=1
        )
        return start(
            warehouse,
            f"{JOB_NAME}_manifest",
            monthly_versions(files),
            apply_batch,
            None,
        )

    if every is None:
        return ingest_new_files()
    rate_stream = warehouse.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1
    )
    return start(
        warehouse,
        f"{JOB_NAME}_clock",
        rate_stream,
        lambda *_: ingest_new_files().awaitTermination(),
        every,
    )


def _extend_manifest(
    landing: Landing, manifest_path: str, files_per_batch: int
) -> None:
    spark = landing.spark
    with scratch_scope(spark):
        new_files = monthly_versions(landing.list_files()).select(*_MANIFEST_COLUMNS)
        if Folder(spark, manifest_path).exists():
            existing_files = spark.read.schema(to_ddl(_MANIFEST_COLUMNS)).parquet(
                manifest_path
            )
            new_files = materialize(new_files.subtract(existing_files))
            if new_files.isEmpty():
                return
        writer = new_files.hint("rebalance").write.option(
            "maxRecordsPerFile", files_per_batch
        )
        writer.parquet(manifest_path, mode="append")


def _resolve_best_versions(warehouse: Warehouse, workbooks: Workbooks) -> Workbooks:
    """Record the highest valid version per branch, feed and month, and filter the batch to those.

    A replayed batch selects the same files again, so it completes any unfinished writes.
    """
    state = warehouse.table(BEST_VERSIONS)
    valid_files = filter_accepted_files(workbooks.checks)
    months = collect_distinct_dates(valid_files, "file_date")
    candidates = state.read(months).unionByName(valid_files.select(*SLOT, "file_path"))
    state.replace_periods(
        months, candidates.groupBy(*SLOT).agg(F.max("file_path").alias("file_path"))
    )
    selected_files = valid_files.join(state.read(months), "file_path", "left_semi")
    return Workbooks(workbooks.grid, materialize(selected_files))


def _replace_branch_months(table: Table, rows: DataFrame, files: DataFrame) -> None:
    replace_matching(
        table, rows, files.select("branch", F.col("file_date").alias(PERIOD_COLUMN))
    )
