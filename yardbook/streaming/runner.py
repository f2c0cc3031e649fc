"""Helpers for starting streaming queries that update warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yardbook.session import scratch_scope
from yardbook.sinks.table import TableSpec, Warehouse
from yardbook.sinks.updates import compact


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint if one exists.

    ``every`` is the trigger interval, such as ``"5 minutes"``. If it is None, the query processes
    the available data and stops.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            apply_batch(batch, batch_id)

    return (
        stream.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", f"{warehouse.root}/stream_progress/{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )


def start_summary_stream(
    warehouse: Warehouse,
    stream: DataFrame,
    detail_spec: TableSpec,
    summary_spec: TableSpec,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    every: str | None,
) -> StreamingQuery:
    """Maintain exact aggregates of a stream, no matter how late its rows arrive.

    Each batch is appended to the detail table, and only the affected groups of ``keys`` are
    re-aggregated. Both tables must be partitioned by the same period, and no group may span two
    partitions.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        details = warehouse.table(detail_spec)
        periods = details.append_batch(batch, batch_id)
        summary = warehouse.table(summary_spec)
        group_key = F.struct(detail_spec.period, *keys)
        changed_keys = (
            details.last_batch().select(group_key.alias("changed")).distinct()
        )
        affected = details.read(periods).join(
            changed_keys, group_key == F.col("changed"), "left_semi"
        )
        unchanged = summary.read(periods).join(
            changed_keys, group_key == F.col("changed"), "left_anti"
        )
        summary.replace_periods(periods, unchanged.unionByName(aggregate(affected)))
        compact(details)

    return start(warehouse, summary_spec.name, stream, apply_batch, every)
