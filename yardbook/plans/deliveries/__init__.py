"""Queries for landed files, their load jobs and delivery audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from yardbook.functions.columns import union_all
from yardbook.periods import Schedule
from yardbook.plans.inputs import Inputs, create_scratch_warehouse
from yardbook.reports import deliveries, finance
from yardbook.sources.feeds import (
    ALL_FEEDS,
    MONTHLY_FEEDS,
    PAID_INVOICES,
    PERIOD_COLUMN,
    Feed,
)


def late_file_audit(
    spark: SparkSession, data_dir: str, schedule: Schedule = Schedule()
) -> DataFrame:
    """Find files that arrived too late to be loaded by a scheduled run.

    Returns one row per file that arrived after its period's run (by default 06:00 on Wednesday or
    on the 2nd of the month). Loading these files requires a backfill.
    """
    return deliveries.find_late_files(Inputs(spark, data_dir).listing(), schedule)


def missing_export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing weekly and monthly exports for each branch.

    Every branch is expected to deliver each period for which any export of the same frequency
    exists. Returns one row per missing export, with the branch's previous delivered period.
    """
    return deliveries.find_missing_exports(_load_all_feeds(spark, data_dir))


def export_size_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exports with unusually high or low row counts for their branch.

    Returns one row per outlier file, with its row count and the median row count of the branch's
    previous eight files.
    """
    return deliveries.find_size_outliers(_load_all_feeds(spark, data_dir))


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile row counts and per-column non-null counts for each raw monthly export.

    Returns one row per file and column, including rejected files. Cleaning fills nulls with zeros,
    so this is the only report that reveals a column that arrived empty.
    """
    inputs = Inputs(spark, data_dir)
    return deliveries.profile_exports(
        {feed: inputs.rows(feed) for feed in MONTHLY_FEEDS}
    )


def export_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each corrected invoice export against its previous version.

    Returns one row per raw row whose occurrence count differs between the versions. An edited row
    appears twice, once with its old values and once with its new ones.
    """
    return deliveries.diff_latest_versions(
        Inputs(spark, data_dir).rows(PAID_INVOICES), PAID_INVOICES
    )


def work_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completion date range and late-arriving row count of each weekly export.

    The weekly report groups rows by the week they were filed. Returns one row per branch and file,
    with counts of rows completed before or after that week and rows with no date.
    """
    return deliveries.work_date_bounds(Inputs(spark, data_dir).orders())


def _load_all_feeds(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return {feed: inputs.delivered(feed) for feed in ALL_FEEDS}
