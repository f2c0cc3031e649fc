"""Erase former customers' PII (names, addresses and job notes) without affecting any metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.functions.columns import union_all
from yardbook.jobs.journal import job
from yardbook.jobs.weekly import MATERIAL_TABLE, WORK_ORDER_TABLE
from yardbook.operators.joins import sparse_join
from yardbook.periods import Span
from yardbook.session import run_in_parallel, materialize
from yardbook.sinks.table import TableSpec, Warehouse
from yardbook.sources.feeds import PERIOD_COLUMN

RETENTION_DAYS = 60
ERASURE_LOG = TableSpec(
    "load_log/erasures", "logged_at timestamp, table string, rows_erased bigint"
)


class PiiSpec(NamedTuple):
    """A table, its account and order key columns, and the string columns that hold PII."""

    table: TableSpec
    account: str
    order: str
    columns: Sequence[str]


ORDER_PII = PiiSpec(
    WORK_ORDER_TABLE, "accountid", "woheaderid", ("emailaddress", "description")
)
MATERIAL_PII = PiiSpec(MATERIAL_TABLE, "accountnum", "wonumber", ("name",))
PII_SPECS = (ORDER_PII, MATERIAL_PII)


def find_former_accounts(
    warehouse: Warehouse,
    growth: DataFrame,
    run_date: date,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Return accounts with no program at the end of their latest month and no recent service.

    Accounts without ``growth`` rows are never returned, nor are the IDs null and 0, which represent
    a missing account number.
    """
    retention_window = Span(first=run_date - timedelta(days=retention_days))
    recently_served_df = union_all(
        warehouse.table(spec.table)
        .read(retention_window)
        .select(F.col(spec.account).alias("accountid"))
        for spec in PII_SPECS
    )
    latest_month = F.max(
        F.struct(PERIOD_COLUMN, (F.col("prgcountend") > 0).alias("has_program"))
    )
    return (
        growth.filter(F.col("accountid") != 0)
        .groupBy("accountid")
        .agg(latest_month["has_program"].alias("has_program"))
        .filter(~F.col("has_program"))
        .join(recently_served_df.distinct(), "accountid", "left_anti")
        .select("accountid")
    )


def flag_former_accounts(
    df: DataFrame, data: PiiSpec, accounts: DataFrame, regroup_by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``former`` flag, avoiding a shuffle if ``accounts`` is small enough to broadcast.

    Otherwise only the rows that may match are shuffled, salted by order and week, and then
    repartitioned by ``regroup_by``.
    """
    flags_df = accounts.select(
        F.col("accountid").alias(data.account), F.lit(True).alias("former")
    )
    flagged_df = sparse_join(
        df, flags_df, data.account, [data.order, "branch", PERIOD_COLUMN], regroup_by
    )
    return flagged_df.fillna({"former": False})


@job
def erase_former_customers(
    warehouse: Warehouse,
    growth: DataFrame,
    run_date: date,
    retention_days: int = RETENTION_DAYS,
) -> list[str]:
    """Null out the PII of the accounts from :func:`find_former_accounts` in all stored weeks.

    Only weekly partitions with PII to erase are rewritten, so the job is idempotent. Older versions
    of those partitions still contain the PII: erasure is complete only once the deployment has
    expired the returned folders.
    """
    spark = warehouse.spark
    accounts = materialize(
        find_former_accounts(warehouse, growth, run_date, retention_days)
    )
    erased_counts = run_in_parallel(
        spark,
        *(partial(_erase_table_pii, warehouse, accounts, spec) for spec in PII_SPECS),
    )
    log_entries = [
        (spec.table.name, count) for spec, count in zip(PII_SPECS, erased_counts)
    ]
    log_df = spark.createDataFrame(
        log_entries, "table string, rows_erased bigint"
    ).coalesce(1)
    warehouse.table(ERASURE_LOG).append(
        log_df.withColumn("logged_at", F.current_timestamp())
    )
    tables = (warehouse.table(spec.table) for spec in PII_SPECS)
    return [folder for table in tables for folder in table.superseded_folders()]


def _erase_table_pii(warehouse: Warehouse, accounts: DataFrame, data: PiiSpec) -> int:
    """Erase the accounts' PII from one table and return the number of rows changed."""
    table = warehouse.table(data.table)
    is_former = F.col("former")
    with_pii_df = table.read().filter(F.coalesce(*data.columns).isNotNull())
    to_erase_df = flag_former_accounts(with_pii_df, data, accounts).filter(is_former)
    rows_per_week = dict(to_erase_df.groupBy(PERIOD_COLUMN).count().collect())
    if rows_per_week:
        flagged_df = flag_former_accounts(
            table.read(rows_per_week), data, accounts, regroup_by=[PERIOD_COLUMN]
        )
        redacted_columns = {
            name: F.when(~is_former, F.col(name)) for name in data.columns
        }
        table.replace_periods(
            rows_per_week, flagged_df.withColumns(redacted_columns).drop("former")
        )
    return sum(rows_per_week.values())
