"""Audit source exports for completeness, late arrival and changes between versions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardbook.cleaning.monthly import (
    get_latest_files,
    non_null_counts,
    file_version_rank,
)
from yardbook.cleaning.workbooks import text_cells
from yardbook.functions.columns import union_all
from yardbook.functions.dates import is_month_start, week_end
from yardbook.periods import Schedule
from yardbook.session import materialize
from yardbook.sources.feeds import FILE_KEY, SHEET_KEY, PERIOD_COLUMN, Feed
from yardbook.sources.routing import SLOT, monthly_versions, weekly_files


def find_missing_exports(exports: Mapping[Feed, DataFrame]) -> DataFrame:
    """Find weeks and months where a branch's feed has no rows but other exports exist."""
    file_date = F.col("file_date")
    weekly_feeds = [feed.source for feed in exports if not feed.measures]
    delivered = materialize(
        union_all(
            df.select(*SHEET_KEY, F.lit(feed.source).alias("feed"))
            for feed, df in exports.items()
        ).distinct()
    )
    is_weekly = F.col("feed").isin(*weekly_feeds)
    weeks, months = (
        delivered.filter(condition).agg(F.collect_set(file_date)).scalar()
        for condition in (is_weekly, ~is_weekly & is_month_start(file_date))
    )
    expected = (
        delivered.select("branch")
        .distinct()
        .withColumn("feed", F.explode(F.lit([feed.source for feed in exports])))
        .withColumn("calendar", F.when(is_weekly, weeks).otherwise(months))
        .select("branch", "feed", F.explode("calendar").alias("file_date"))
    )
    feed_window = Window.partitionBy("branch", "feed").orderBy(file_date)
    return (
        expected.join(delivered.withColumn("delivered", file_date), SLOT, "left")
        .withColumn("last_delivered", F.max("delivered").over(feed_window))
        .filter(F.col("delivered").isNull())
        .drop("delivered")
    )


def find_size_outliers(
    exports: Mapping[Feed, DataFrame], factor: float = 1.5
) -> DataFrame:
    """Find exports whose row count is far from the median of the previous eight.

    The median is computed per feed, branch and cadence. This catches truncated files and files
    with duplicated contents, which pass all row-level checks. The count must be off by more than
    ``factor`` and exceed a noise threshold, which avoids false positives on small files.
    """

    def count_rows_per_file(feed: Feed, df: DataFrame) -> DataFrame:
        files = df.groupBy(*feed.origin).agg(F.count("*").alias("row_count"))
        if feed.measures:
            files = files.withColumn("age", file_version_rank()).filter(
                F.col("age") == 1
            )
        is_monthly = is_month_start("file_date") & F.lit(bool(feed.measures))
        return files.withColumns({"feed": F.lit(feed.source), "monthly": is_monthly})

    feed_window = Window.partitionBy("feed", "branch", "monthly").orderBy("file_date")
    trailing_window = feed_window.rowsBetween(-8, -1)
    row_count = F.col("row_count")
    median_rows = F.col("usual_rows")
    return (
        union_all(count_rows_per_file(feed, df) for feed, df in exports.items())
        .withColumn("usual_rows", F.percentile(row_count, 0.5).over(trailing_window))
        .filter(~row_count.between(median_rows / factor, median_rows * factor))
        .filter(F.abs(row_count - median_rows) > 4 * F.sqrt(median_rows))
        .select("feed", *SHEET_KEY, "row_count", "usual_rows")
    )


def profile_exports(exports: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count rows and non-null values per column in the latest version of each monthly file."""

    def profile_feed(feed: Feed, df: DataFrame) -> DataFrame:
        files = get_latest_files(
            df.filter(is_month_start("file_date")), feed, non_null_counts(df)
        )
        return files.select(
            F.lit(feed.source).alias("feed"), *SHEET_KEY, "row_count", "non_null"
        )

    return (
        union_all(profile_feed(feed, df) for feed, df in exports.items())
        .select(
            "feed",
            *SHEET_KEY,
            "row_count",
            F.explode("non_null").alias("column_name", "non_null"),
        )
        .select("feed", *SHEET_KEY, "column_name", "row_count", "non_null")
    )


def diff_latest_versions(df: DataFrame, feed: Feed) -> DataFrame:
    """Return raw rows whose occurrence count differs between a report's two latest versions."""
    version_rank = F.col("age")
    latest_versions = materialize(
        df.select(*FILE_KEY)
        .distinct()
        .withColumn("age", file_version_rank())
        .filter(version_rank <= 2)
        .withColumn("versions", F.count("*").over(Window.partitionBy(*SHEET_KEY)))
        .filter(F.col("versions") == 2)
    )
    return (
        df.select(*FILE_KEY, *feed.columns)
        .join(latest_versions, FILE_KEY)
        .groupBy(*SHEET_KEY, *feed.columns)
        .agg(
            F.count_if(version_rank == 2).alias("old_count"),
            F.count_if(version_rank == 1).alias("new_count"),
        )
        .filter(F.col("old_count") != F.col("new_count"))
    )


def work_date_bounds(orders: DataFrame) -> DataFrame:
    """Compare each weekly file's completion dates with its week and the overall date range."""
    completed_date = F.col("completeddate")
    week_start = F.col(PERIOD_COLUMN)
    file_stats = materialize(
        orders.groupBy("branch", week_start.alias("file_date")).agg(
            F.count("*").alias("row_count"),
            F.min(completed_date).alias("first_date"),
            F.max(completed_date).alias("last_date"),
            F.count_if(completed_date < week_start).alias("late_rows"),
            F.count_if(completed_date > week_end(week_start)).alias("future_rows"),
            F.count_if(completed_date.isNull()).alias("undated_rows"),
        )
    )
    return file_stats.select(
        *SHEET_KEY,
        "row_count",
        "first_date",
        "last_date",
        file_stats.agg(F.min("first_date")).scalar().alias("history_first"),
        file_stats.agg(F.max("last_date")).scalar().alias("history_last"),
        "late_rows",
        "future_rows",
        "undated_rows",
    )


def detect_header_drift(grid: DataFrame) -> DataFrame:
    """Find headers added or dropped since the branch's previous readable monthly workbook."""
    report_window = Window.partitionBy("branch", "report").orderBy("month")
    headers = F.when(F.col("row_no") == 1, text_cells()).otherwise(F.array())
    changes = F.stack(
        F.lit(2),
        F.lit("added"),
        F.array_except("headings", "before"),
        F.lit("dropped"),
        F.array_except("before", "headings"),
    )
    return (
        grid.filter(F.col("error").isNull() & (F.col("row_no") <= 1))
        .groupBy(
            "branch", F.col("feed").alias("report"), F.col("file_date").alias("month")
        )
        .agg(F.max(headers).alias("headings"))
        .withColumn("previous_month", F.lag("month").over(report_window))
        .withColumn("before", F.lag("headings").over(report_window))
        .select("*", changes.alias("change", "changed"))
        .withColumn("heading", F.explode("changed"))
        .select("branch", "report", "month", "previous_month", "heading", "change")
    )


def find_late_files(files: DataFrame, schedule: Schedule = Schedule()) -> DataFrame:
    """Find exports that arrived after the ``scheduled_run`` for their period.

    Regular runs will not load them, so they need a backfill. ``days_late`` counts calendar days.
    """
    weekly = weekly_files(files).withColumn(
        "scheduled_run", schedule.weekly_run("file_date")
    )
    monthly = monthly_versions(files).withColumn(
        "scheduled_run", schedule.monthly_run("file_date")
    )
    days_late = F.datediff("modified_at", "scheduled_run").alias("days_late")
    return (
        weekly.union(monthly)
        .filter(F.col("modified_at") > F.col("scheduled_run"))
        .select("file_path", *SLOT, "modified_at", "scheduled_run", days_late)
    )
