"""Clean work orders and material lines for storage. Supports batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.cleaning.services import label_materials, label_work_orders
from yardbook.functions.numbers import finite_or_null
from yardbook.sources.feeds import MATERIALS, PERIOD_COLUMN, WORK_ORDERS, Feed


def normalize_weekly_export(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Select the feed's columns, branch and week.

    NaN and infinities become null, and nulls are not filled.
    """
    feed_columns = [
        finite_or_null(name).alias(name) if data_type == "double" else name
        for name, data_type in feed.columns.items()
    ]
    return raw_df.select(
        *feed_columns, "branch", F.col("file_date").alias(PERIOD_COLUMN)
    )


def clean_work_orders(raw_df: DataFrame, mapping: DataFrame) -> DataFrame:
    return label_work_orders(normalize_weekly_export(raw_df, WORK_ORDERS), mapping)


def clean_materials(raw_df: DataFrame, mapping: DataFrame) -> DataFrame:
    return label_materials(normalize_weekly_export(raw_df, MATERIALS), mapping)
