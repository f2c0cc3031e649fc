"""Streaming queries for work orders and material lines."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yardbook.cleaning.weekly import clean_work_orders, normalize_weekly_export
from yardbook.functions.columns import union_all
from yardbook.functions.dates import count_distinct_days, trunc_to_week
from yardbook.functions.numbers import exact_sum
from yardbook.functions.text import folded
from yardbook.jobs.weekly import WORK_ORDER_TABLE
from yardbook.operators.joins import salted_join
from yardbook.session import materialize
from yardbook.sinks.table import TableSpec, Warehouse
from yardbook.sinks.updates import append_distinct, compact
from yardbook.sources.feeds import MATERIALS, PERIOD_COLUMN, WORK_ORDERS
from yardbook.streaming.runner import start_summary_stream, start

# Maximum gap between the export weeks of an order and a matching material line.
MAX_JOIN_DATE_GAP = timedelta(days=14)

DISTINCT_ORDERS = TableSpec(
    "distinct_work_orders", WORK_ORDER_TABLE.columns, PERIOD_COLUMN
)
TECHNICIAN_TOTALS = TableSpec(
    "technician_totals",
    """week date, employeenumber bigint, service string, day_worked bigint, jobs bigint,
        revenue decimal(18,2)""",
    "week",
)
ORDER_MATERIALS = TableSpec(
    "order_materials",
    """woheaderid bigint, order_week date, material_week date, employeenumber bigint,
        measurement double, itemdescription string, materialquantity double, useunit string""",
    "order_week",
)

_COUNTED_JOBS = TableSpec(
    "stream_state/technician_jobs",
    """week date, employeenumber bigint, service string, completeddate date, woheaderid bigint,
        completedamount double""",
    "week",
)
_JOIN_STATE = TableSpec(
    "stream_state/orders_and_lines",
    f"""batch_id bigint, is_order boolean, woheaderid bigint, {PERIOD_COLUMN} date, employeenumber bigint,
        measurement double, itemdescription string, materialquantity double, useunit string""",
    PERIOD_COLUMN,
    arrives_by_period=True,
)
_ORDER_VALUE_COLUMNS = ["employeenumber", "measurement"]
_LINE_VALUE_COLUMNS = ["itemdescription", "materialquantity", "useunit"]


def load_distinct_orders(
    warehouse: Warehouse,
    orders: DataFrame,
    mapping: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Label and append incoming work orders, deduplicating within each weekly partition."""

    def apply_batch(batch: DataFrame, _: int) -> None:
        table = warehouse.table(DISTINCT_ORDERS)
        append_distinct(table, batch, source=["branch"])
        compact(table)

    stream = clean_work_orders(orders, mapping)
    return start(warehouse, DISTINCT_ORDERS.name, stream, apply_batch, every)


def keep_technician_totals(
    warehouse: Warehouse,
    orders: DataFrame,
    mapping: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain exact totals by completion week, employee and service, including late rows."""
    stream = (
        clean_work_orders(orders, mapping)
        .dropna(subset=["employeenumber", "completeddate"])
        .select(
            trunc_to_week("completeddate").alias("week"),
            "employeenumber",
            folded("service"),
            "completeddate",
            "woheaderid",
            "completedamount",
        )
    )

    def aggregate(jobs: DataFrame) -> DataFrame:
        return jobs.groupBy("week", "employeenumber", "service").agg(
            count_distinct_days("completeddate").alias("day_worked"),
            F.count_distinct("woheaderid").alias("jobs"),
            exact_sum("completedamount").alias("revenue"),
        )

    keys = ["employeenumber", "service"]
    return start_summary_stream(
        warehouse, stream, _COUNTED_JOBS, TECHNICIAN_TOTALS, keys, aggregate, every
    )


def start_order_materials_stream(
    warehouse: Warehouse, orders: DataFrame, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Join orders to their material lines, appending each match once both sides have arrived.

    A match is emitted by the batch in which its later side arrives. Each batch reads only the weeks
    within ``MAX_JOIN_DATE_GAP`` of its own, and joins only the rows that share its order numbers.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        state = warehouse.table(_JOIN_STATE)
        target = warehouse.table(ORDER_MATERIALS)
        batch_with_id = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        weeks = state.append_batch(batch_with_id, batch_id)
        join_periods = [
            p
            for p in state.periods()
            if any(abs(p - week) <= MAX_JOIN_DATE_GAP for week in weeks)
        ]
        new = state.last_batch()
        existing = state.read(join_periods).filter(F.col("batch_id") != batch_id)
        existing = materialize(
            existing.join(new.select("woheaderid"), "woheaderid", "left_semi")
        )
        combined = new.unionByName(existing)
        target.append_batch(
            _join_orders_with_lines(new, combined).union(
                _join_orders_with_lines(existing, new)
            ),
            batch_id,
        )
        compact(state)
        compact(target)

    order_side = normalize_weekly_export(orders, WORK_ORDERS).selectExpr(
        "true AS is_order", "woheaderid", PERIOD_COLUMN, *_ORDER_VALUE_COLUMNS
    )
    line_side = normalize_weekly_export(lines, MATERIALS).selectExpr(
        "false AS is_order",
        "wonumber AS woheaderid",
        PERIOD_COLUMN,
        *_LINE_VALUE_COLUMNS,
    )
    stream = union_all([order_side, line_side]).dropna(subset="woheaderid")
    return start(warehouse, ORDER_MATERIALS.name, stream, apply_batch, every)


def _join_orders_with_lines(
    order_source: DataFrame, line_source: DataFrame
) -> DataFrame:
    orders = order_source.filter("is_order").selectExpr(
        "woheaderid", f"{PERIOD_COLUMN} AS order_week", *_ORDER_VALUE_COLUMNS
    )
    lines = line_source.filter("NOT is_order").selectExpr(
        "woheaderid", f"{PERIOD_COLUMN} AS material_week", *_LINE_VALUE_COLUMNS
    )
    return (
        salted_join(
            lines, orders, ["woheaderid"], ["material_week", *_LINE_VALUE_COLUMNS]
        )
        .filter(
            F.abs(F.datediff("order_week", "material_week")) <= MAX_JOIN_DATE_GAP.days
        )
        .select(
            "woheaderid",
            "order_week",
            "material_week",
            *_ORDER_VALUE_COLUMNS,
            *_LINE_VALUE_COLUMNS,
        )
    )
