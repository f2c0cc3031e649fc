"""Load and merge jobs, each run against an empty warehouse."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.functions.columns import union_all
from yardbook.functions.dates import is_week_start
from yardbook.jobs import erasure
from yardbook.plans.inputs import (
    ERASURE_RUN_DATE,
    EXTRA_APPEND_RUN_DATE,
    Inputs,
    create_scratch_warehouse,
)
from yardbook.session import run_in_parallel, materialize
from yardbook.sinks.table import Warehouse
from yardbook.sinks.updates import collect_distinct_dates
from yardbook.sources import feeds
from yardbook.sources.feeds import PERIOD_COLUMN, Feed


def _merge_latest_period(
    warehouse: Warehouse, df: DataFrame, merge: Callable[[Warehouse, DataFrame], None]
) -> None:
    latest_period = df.agg(F.max(PERIOD_COLUMN)).first()[0]
    merge(warehouse, df.filter(F.col(PERIOD_COLUMN) < latest_period))
    merge(warehouse, df.filter(F.col(PERIOD_COLUMN) == latest_period))
