"""Streaming queries that replay a full table in micro-batches and run to completion."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from yardbook.plans.inputs import Inputs, create_scratch_warehouse
from yardbook.reports.finance import control_totals
from yardbook.session import FILE_LISTING_CONF, scratch_scope, with_settings
from yardbook.sinks.table import Warehouse
from yardbook.sources.arrivals import replay_as_stream
from yardbook.sources.exports import POLL_TABLE
from yardbook.sources.feeds import MATERIALS, WORK_ORDERS, Feed
from yardbook.streaming import calls, work_orders, workbooks

_NUM_BATCHES = 3


def work_order_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, label and store work orders as they arrive.

    Only exact duplicates are dropped. An order that is resent with any change, or in a different
    week, is stored again.
    """
    warehouse = _run_order_stream(spark, data_dir, work_orders.load_distinct_orders)
    return warehouse.read(work_orders.DISTINCT_ORDERS)


def technician_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update weekly totals per technician and service as work orders arrive.

    Days worked, job counts and revenue are exact and are attributed to the week the work was
    completed. A late-arriving order updates that week's totals.
    """
    warehouse = _run_order_stream(spark, data_dir, work_orders.keep_technician_totals)
    return warehouse.read(work_orders.TECHNICIAN_TOTALS)


def material_order_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the material line and work order streams, regardless of arrival order.

    Returns one row per pair of line and order row that share an order number and were filed within
    14 days of each other. Each line is enriched with the order's technician and area.
    """
    inputs = Inputs(spark, data_dir)

    def start_query(warehouse: Warehouse) -> StreamingQuery:
        orders = _replay_feed(inputs, WORK_ORDERS)
        material_lines = _replay_feed(inputs, MATERIALS)
        return work_orders.start_order_materials_stream(
            warehouse, orders, material_lines
        )

    return _run_stream_to_completion(spark, start_query).read(
        work_orders.ORDER_MATERIALS
    )


def _run_stream_to_completion(
    spark: SparkSession, start: Callable[[Warehouse], StreamingQuery]
) -> Warehouse:
    """Run a stream to completion in a new scratch warehouse and return the warehouse.

    Temporary copies of the input are deleted before returning.
    """
    warehouse = create_scratch_warehouse(spark)
    with scratch_scope(spark), with_settings(spark, FILE_LISTING_CONF):
        start(warehouse).awaitTermination()
    return warehouse


def _run_poll_stream(
    spark: SparkSession, data_dir: str, keep: Callable[..., StreamingQuery]
) -> Warehouse:
    inputs = Inputs(spark, data_dir)

    def start_query(warehouse: Warehouse) -> StreamingQuery:
        polls = replay_as_stream(
            spark, inputs.path(POLL_TABLE), dict(inputs.polls().dtypes), _NUM_BATCHES
        )
        return keep(warehouse, polls, every=None)

    return _run_stream_to_completion(spark, start_query)


def _run_order_stream(
    spark: SparkSession, data_dir: str, keep: Callable[..., StreamingQuery]
) -> Warehouse:
    inputs = Inputs(spark, data_dir)

    def start_query(warehouse: Warehouse) -> StreamingQuery:
        return keep(warehouse, _replay_feed(inputs, WORK_ORDERS), inputs.mapping())

    return _run_stream_to_completion(spark, start_query)


def _replay_feed(inputs: Inputs, feed: Feed) -> DataFrame:
    return replay_as_stream(
        inputs.spark,
        inputs.path(feed.source),
        dict(inputs.rows(feed).dtypes),
        _NUM_BATCHES,
    )
