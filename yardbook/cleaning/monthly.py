"""Select, validate and clean the file versions of a monthly report.

A first pass aggregates the rows to one validation result per file. The rows are then filtered by
that small table, which avoids a shuffle as long as it fits under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardbook.functions.columns import literal_map
from yardbook.functions.dates import is_month_start
from yardbook.functions.numbers import finite_or_null, parse_measure
from yardbook.functions.text import MISSING_TEXT_DEFAULT, is_blank
from yardbook.session import materialize
from yardbook.sources.feeds import FILE_KEY, SHEET_KEY, PERIOD_COLUMN, Feed

_FLOAT_TYPES = ("float", "double")


def file_version_rank() -> Column:
    """Rank files per branch and date by descending file name. Expects one row per file."""
    return F.row_number().over(
        Window.partitionBy(*SHEET_KEY).orderBy(F.desc("file_name"))
    )


def get_latest_files(raw_df: DataFrame, feed: Feed, *extra_aggs: Column) -> DataFrame:
    """Return the latest file per branch and date, with its ``row_count`` and any extra aggregates.

    A single non-numeric measure rejects the file, and ``reason`` lists the invalid columns. There
    is no fallback to an older version, since the branch has withdrawn it.
    """
    string_measures = [
        name for name in feed.measures if dict(raw_df.dtypes)[name] == "string"
    ]
    invalid_columns = (
        F.when(F.bool_or(parse_measure(name).isNull()), name)
        for name in string_measures
    )
    reason = F.concat(
        F.lit("not a number: "),
        F.nullif(F.concat_ws(", ", *invalid_columns), F.lit("")),
    )
    return (
        raw_df.groupBy(*FILE_KEY)
        .agg(F.count("*").alias("row_count"), reason.alias("reason"), *extra_aggs)
        .withColumn("age", file_version_rank())
        .filter(F.col("age") == 1)
        .drop("age")
    )


def non_null_counts(raw_df: DataFrame) -> Column:
    """Aggregate to a map of each export column's non-null count, excluding blanks and NaN."""

    def count_non_null(name: str, data_type: str) -> Column:
        column = F.col(f"`{name}`")
        if data_type == "string":
            return F.count_if(~is_blank(column))
        return F.count(
            F.nanvl(column, F.lit(None)) if data_type in _FLOAT_TYPES else column
        )

    counts = {
        name: count_non_null(name, dtype)
        for name, dtype in raw_df.dtypes
        if name not in FILE_KEY
    }
    return literal_map(counts).alias("non_null")


def filter_accepted_files(files_df: DataFrame) -> DataFrame:
    return files_df.filter(F.col("reason").isNull())


def filter_rows_by_files(raw_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the rows that came from the given files."""
    return raw_df.join(files_df.select(*FILE_KEY), FILE_KEY, "left_semi")


def clean_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Cast the measures of accepted files to double, fill missing values and set the period.

    Blank, NaN and infinite numbers become 0 and null strings become ``'0'``. Dates stay null.
    """
    numeric_columns = {
        name: finite_or_null(F.col(f"`{name}`").try_cast("double"))
        for name, data_type in df.dtypes
        if name in feed.measures or data_type in _FLOAT_TYPES
    }
    fill_subset = None if feed.fills_absent_columns else list(feed.columns)
    filled_df = (
        df.withColumns(numeric_columns)
        .fillna(0, fill_subset)
        .fillna(MISSING_TEXT_DEFAULT, fill_subset)
    )
    return filled_df.withColumnRenamed("file_date", PERIOD_COLUMN)


def clean_monthly_report(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the cleaned rows that a full load of all months would store."""
    monthly_df = raw_df.filter(is_month_start("file_date"))
    files_df = materialize(
        filter_accepted_files(get_latest_files(monthly_df, feed)).select(*FILE_KEY)
    )
    return clean_rows(filter_rows_by_files(monthly_df, files_df), feed)
