"""Streaming queries that maintain the call desk tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yardbook.functions.columns import union_all
from yardbook.jobs.calls import (
    AGENT_HISTORY,
    CALL_DATE,
    SNAPSHOT,
    record_history,
    refresh_snapshot,
    with_call_date,
)
from yardbook.periods import Span
from yardbook.reports import calls
from yardbook.session import materialize
from yardbook.sinks.table import TableSpec, Warehouse
from yardbook.sinks.updates import compact
from yardbook.sources.polls import parse_polls
from yardbook.streaming.runner import start_summary_stream, start

POLLING_INTERVAL = "5 minutes"

QUEUE_WINDOWS = TableSpec(
    "call_queue_windows",
    f"""site string, window_start timestamp_ntz, polls bigint, max_waiting bigint,
        mean_waiting double, {CALL_DATE} date""",
    CALL_DATE,
)
BACKLOG_EPISODES = TableSpec(
    "call_backlog_episodes",
    f"""site string, started_at timestamp_ntz, ended_at timestamp_ntz, polls bigint,
        peak_waiting bigint, {CALL_DATE} date""",
    CALL_DATE,
)

_READING_DDL = f"poll_id bigint, site string, waiting bigint, {CALL_DATE} date"
_WINDOW_READINGS = TableSpec(
    "stream_state/window_readings",
    f"{_READING_DDL}, window_start timestamp_ntz",
    CALL_DATE,
)
_BACKLOG_READINGS = TableSpec(
    "stream_state/backlog_readings",
    f"{_READING_DDL}, captured_at timestamp_ntz",
    CALL_DATE,
)


def keep_snapshot(
    warehouse: Warehouse, polls: DataFrame, every: str | None = POLLING_INTERVAL
) -> StreamingQuery:
    """Refresh the snapshot on each trigger, every five minutes by default.

    If ``every`` is None, process the available data and stop.
    """
    return start(
        warehouse,
        SNAPSHOT.name,
        polls,
        lambda batch, _: refresh_snapshot(warehouse, batch),
        every,
    )


def start_agent_history_stream(
    warehouse: Warehouse, polls: DataFrame, every: str | None = POLLING_INTERVAL
) -> StreamingQuery:
    """Add the polls from each new file to the agent history table."""
    name = AGENT_HISTORY.name
    return start(
        warehouse, name, polls, lambda batch, _: record_history(warehouse, batch), every
    )


def keep_queue_windows(
    warehouse: Warehouse, polls: DataFrame, every: str | None = POLLING_INTERVAL
) -> StreamingQuery:
    """Maintain sliding-window aggregates of queue length, partitioned by window start date."""
    stream = with_call_date(
        calls.assign_sliding_windows(parse_polls(polls)), "window_start"
    )

    def aggregate(readings: DataFrame) -> DataFrame:
        return with_call_date(calls.aggregate_queue_windows(readings), "window_start")

    keys = ["site", "window_start"]
    return start_summary_stream(
        warehouse, stream, _WINDOW_READINGS, QUEUE_WINDOWS, keys, aggregate, every
    )


def keep_backlog_episodes(
    warehouse: Warehouse, polls: DataFrame, every: str | None = POLLING_INTERVAL
) -> StreamingQuery:
    """Maintain the backlog episodes table, partitioned by episode end date.

    A poll can only extend or merge episodes at its site that end on or after the previous day.
    Those episodes are recomputed from the stored readings, from their earliest start date onward.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        readings = warehouse.table(_BACKLOG_READINGS)
        episodes = warehouse.table(BACKLOG_EPISODES)
        batch_dates = readings.append_batch(batch, batch_id)
        if not batch_dates:
            return
        affected_periods = Span(first=batch_dates[0] - timedelta(days=1))
        day = F.col(CALL_DATE)
        first_day = F.col("first_day")
        sites = (
            readings.last_batch()
            .groupBy("site")
            .agg(F.date_sub(F.min(day), 1).alias("first_day"))
        )
        existing = episodes.read(affected_periods).join(sites, "site", "left")
        earliest_starts = (
            existing.filter(day >= first_day)
            .groupBy("site")
            .agg(F.min("started_at").alias("at"))
        )
        since = F.least(F.to_date("at"), first_day).alias("since")
        sites = materialize(
            sites.join(earliest_starts, "site", "left").select("site", first_day, since)
        )

        recent = readings.read(Span(first=sites.agg(F.min("since")).first()[0]))
        affected_readings = (
            recent.join(sites, "site")
            .filter(day >= F.col("since"))
            .select(recent.columns)
        )
        recomputed = with_call_date(
            calls.backlog_episodes(affected_readings), "ended_at"
        ).join(sites, "site")
        dfs = existing.filter(
            first_day.isNull() | (day < first_day)
        ), recomputed.filter(day >= first_day)
        episodes.replace_periods(
            affected_periods, union_all(dfs).select(episodes.schema.names)
        )
        compact(readings)

    stream = with_call_date(calls.filter_backlog_readings(parse_polls(polls)))
    return start(warehouse, BACKLOG_EPISODES.name, stream, apply_batch, every)
