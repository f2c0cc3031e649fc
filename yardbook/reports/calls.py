"""Call center metrics derived from phone system polls.

``parsed_polls`` is the output of :func:`yardbook.sources.polls.parse_polls`. Redelivered polls are
deduplicated by aggregation before any window function is applied, and windows are partitioned by
day and by site or agent.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from yardbook.functions.dates import hour_of, to_interval
from yardbook.operators.latest import greatest_per_key
from yardbook.operators.runs import sessionize
from yardbook.sources.polls import (
    POLL_KEY,
    STATUS_OK,
    explode_agents,
    filter_valid_polls,
)

# 1.5 times the polling interval.
STALENESS_THRESHOLD = timedelta(seconds=450)
SPELL_GAP = timedelta(minutes=15)
EPISODE_GAP = timedelta(minutes=12)
QUEUE_WINDOW = "30 minutes"
QUEUE_WINDOW_STEP = "10 minutes"


def poll_statuses(parsed_polls: DataFrame) -> DataFrame:
    """Return one row per poll, with its delivery count and whether it is valid for the snapshot."""
    agent_count = F.when(F.col("status") == STATUS_OK, F.size("agents")).alias(
        "agent_count"
    )
    return (
        parsed_polls.groupBy(*POLL_KEY, "status", agent_count)
        .agg(F.count("*").alias("deliveries"))
        .select(*POLL_KEY, "deliveries", "status", "agent_count")
    )


def agent_daily_calls(parsed_polls: DataFrame) -> DataFrame:
    """Count answered, inbound and outgoing calls per agent and day."""
    counters = {
        metric: f"agt_calls_{metric}" for metric in ("answered", "inbound", "outgoing")
    }
    group_keys = ["site", "agt_id", "call_date"]
    window = Window.partitionBy(*group_keys).orderBy("captured_at")
    return (
        _deduplicate_agent_readings(parsed_polls, *counters.values())
        .withColumn("call_date", F.to_date("captured_at"))
        .withColumns(
            {
                metric: _counter_delta(counter, window)
                for metric, counter in counters.items()
            }
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("polls"),
            *(F.sum(metric).alias(metric) for metric in counters),
        )
    )


def hourly_queue(parsed_polls: DataFrame) -> DataFrame:
    """Count queued and abandoned calls per site and clock hour."""
    counters = {"queued": "grp_queue_calls_total", "abandoned": "grp_calls_abandoned"}
    valid_polls = filter_valid_polls(parsed_polls).select(*POLL_KEY, *counters.values())
    window = Window.partitionBy("site", "day").orderBy("captured_at")
    return (
        greatest_per_key(valid_polls, ["site", "captured_at"], ["poll_id"])
        .withColumn("day", F.to_date("captured_at"))
        .withColumns(
            {
                metric: _counter_delta(counter, window)
                for metric, counter in counters.items()
            }
        )
        .groupBy("site", "day", hour_of("captured_at").alias("hour_start"))
        .agg(
            F.count("*").alias("polls"),
            *(F.zeroifnull(F.sum(k)).alias(k) for k in counters),
        )
        .withColumn("abandon_rate", F.try_divide("abandoned", "queued"))
        .drop("day")
    )


def presence_spells(
    parsed_polls: DataFrame, max_gap: timedelta = SPELL_GAP
) -> DataFrame:
    """Sessionize each agent's readings into continuous periods in the same presence state."""
    readings = _deduplicate_agent_readings(parsed_polls, "agt_presence_agt")
    sessions = sessionize(
        readings,
        ["site", "agt_id"],
        "captured_at",
        max_gap,
        states=["agt_presence_agt"],
    )
    return sessions.withColumnsRenamed(
        {"agt_presence_agt": "presence", "readings": "polls"}
    )


def find_poll_gaps(
    parsed_polls: DataFrame, stale_after: timedelta = STALENESS_THRESHOLD
) -> DataFrame:
    """Find gaps longer than ``stale_after`` between a site's valid polls, with failed poll counts.

    Gaps are first computed within each day. Only each day's first and last gaps are then compared
    across days, to resolve the bounds of gaps that span midnight.
    """
    start, end = F.col("gap_start"), F.col("gap_end")
    lookback, lookahead = _site_day_windows()
    return (
        _find_intraday_gaps(parsed_polls)
        .withColumn("day", F.when(~F.col("at_edge"), F.col("day")))
        .withColumn(
            "gap_start", F.coalesce(start, F.max(F.greatest(start, end)).over(lookback))
        )
        .withColumn("gap_end", F.min(end).over(lookahead))
        .filter(end - start > to_interval(stale_after))
        .groupBy("site", "gap_start", "gap_end")
        .agg(
            (end - start).cast("bigint").alias("gap_seconds"),
            F.sum("failed_polls").alias("failed_polls"),
        )
    )


def assign_sliding_windows(parsed_polls: DataFrame) -> DataFrame:
    """Return each valid poll's ``waiting`` count once per sliding window that contains the poll."""
    window = F.window("captured_at", QUEUE_WINDOW, QUEUE_WINDOW_STEP)
    readings = _with_waiting(parsed_polls).dropna(subset="waiting")
    return readings.select(
        "poll_id", "site", "waiting", window["start"].alias("window_start")
    )


def filter_backlog_readings(parsed_polls: DataFrame) -> DataFrame:
    """Return valid polls where the number of callers ``waiting`` exceeds the number of agents."""
    backlog = _with_waiting(parsed_polls).filter(
        F.col("waiting") > F.col("total_agents")
    )
    return backlog.select(*POLL_KEY, "waiting")


def aggregate_queue_windows(readings: DataFrame) -> DataFrame:
    """Aggregate queue length per site and window from :func:`assign_sliding_windows` output."""
    return (
        readings.distinct()
        .groupBy("site", "window_start")
        .agg(
            F.count("*").alias("polls"),
            F.max("waiting").alias("max_waiting"),
            F.avg("waiting").alias("mean_waiting"),
        )
    )


def backlog_episodes(
    readings: DataFrame, max_gap: timedelta = EPISODE_GAP
) -> DataFrame:
    """Sessionize :func:`filter_backlog_readings` output into backlog episodes per site."""
    polls = readings.distinct()
    episodes = sessionize(polls, ["site"], "captured_at", max_gap, peaks=["waiting"])
    return episodes.withColumnsRenamed({"readings": "polls", "waiting": "peak_waiting"})


def _with_waiting(parsed_polls: DataFrame) -> DataFrame:
    return filter_valid_polls(parsed_polls).withColumnRenamed(
        "grp_queue_calls", "waiting"
    )


def _deduplicate_agent_readings(parsed_polls: DataFrame, *fields: str) -> DataFrame:
    """Deduplicate by site, agent and timestamp, keeping the first entry of the highest poll ID."""
    agents = explode_agents(filter_valid_polls(parsed_polls)).filter(
        F.col("agt_id").isNotNull()
    )
    entries = agents.select(
        *POLL_KEY, "agt_id", (-F.col("agent_no")).alias("earliness"), *fields
    )
    return greatest_per_key(
        entries, ["site", "agt_id", "captured_at"], ["poll_id", "earliness"]
    )


def _counter_delta(counter: str, window: WindowSpec) -> Column:
    """Return a cumulative counter's increase since its previous non-null value.

    For the first reading or after a counter reset, the delta is the current value.
    """
    lookback = window.rowsBetween(Window.unboundedPreceding, -1)
    current = F.col(counter)
    previous = F.last(counter, ignorenulls=True).over(lookback)
    return F.when(current >= previous, current - previous).otherwise(current)


def _find_intraday_gaps(parsed_polls: DataFrame) -> DataFrame:
    """Split each site's day into gaps between valid polls.

    A gap at a day boundary may have a null start or end.
    """
    captured_at = F.col("captured_at")
    valid_poll_time = F.when(F.col("is_usable"), captured_at)
    lookback, lookahead = _site_day_windows()
    is_first = F.count("*").over(lookback) == 0
    is_last = F.count("*").over(lookahead) == 1
    gap_columns = {
        "gap_start": F.max(valid_poll_time).over(lookback),
        "gap_end": F.min(valid_poll_time).over(lookahead),
        "at_edge": is_first | is_last,
    }
    polls_by_timestamp = parsed_polls.groupBy("site", "captured_at").agg(
        F.bool_or(F.col("status") == STATUS_OK).alias("is_usable"),
        F.count_distinct("poll_id").alias("polls"),
    )
    return (
        polls_by_timestamp.withColumn("day", F.to_date(captured_at))
        .withColumns(gap_columns)
        .groupBy("site", "day", "gap_start", "gap_end")
        .agg(
            F.min(captured_at).alias("captured_at"),
            F.sum(F.when(F.col("is_usable"), 0).otherwise(F.col("polls"))).alias(
                "failed_polls"
            ),
            F.bool_or("at_edge").alias("at_edge"),
        )
    )


def _site_day_windows() -> tuple[WindowSpec, WindowSpec]:
    """Return lookback and lookahead windows partitioned by ``site`` and ``day``.

    The lookback covers all earlier rows, and the lookahead covers the current and all later rows.
    The lookahead sorts descending because Spark recomputes an unbounded following frame for every
    row.
    """
    site_day_window = Window.partitionBy("site", "day")
    return (
        site_day_window.orderBy("captured_at").rowsBetween(
            Window.unboundedPreceding, -1
        ),
        site_day_window.orderBy(F.desc("captured_at")).rowsBetween(
            Window.unboundedPreceding, 0
        ),
    )
