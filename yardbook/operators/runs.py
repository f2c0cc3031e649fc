"""Sessionize timestamped readings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardbook.functions.dates import to_interval


def sessionize(
    readings: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: timedelta,
    *,
    states: Sequence[str] = (),
    peaks: Sequence[str] = (),
) -> DataFrame:
    """Group each key's readings into sessions with equal ``states`` and no gap over ``max_gap``.

    Returns one row per session with ``started_at``, ``ended_at``, the number of ``readings`` and
    the maximum of each ``peaks`` column. Sessions are first built per day. Only a day's first and
    last sessions can cross midnight, so their ``day`` is set to null and they are merged in a
    second pass. The task that spans a key's full history thus gets at most two rows per day.
    """
    window = Window.partitionBy(*keys, "day").orderBy("started_at")
    is_continuation = F.col("started_at") - F.lag("ended_at").over(
        window
    ) <= to_interval(max_gap)
    for state in states:
        is_continuation &= F.col(state).eqNullSafe(F.lag(state).over(window))

    def merge_intervals(intervals: DataFrame, merge_condition: Column) -> DataFrame:
        return (
            intervals.withColumn("starts_run", ~merge_condition.eqNullSafe(True))
            .withColumn("run", F.count_if("starts_run").over(window))
            .groupBy(*keys, "day", "run", *states)
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("readings").alias("readings"),
                F.bool_or("opens_day").alias("opens_day"),
                F.bool_or("closes_day").alias("closes_day"),
                *(F.max(name).alias(name) for name in peaks),
            )
        )

    reading_intervals = (
        readings.withColumns(
            {"started_at": F.col(time_col), "ended_at": F.col(time_col)}
        )
        .withColumns({"day": F.to_date(time_col), "readings": F.lit(1)})
        .withColumn("opens_day", F.lag("started_at").over(window).isNull())
        .withColumn("closes_day", F.lead("started_at").over(window).isNull())
    )
    daily_sessions = merge_intervals(reading_intervals, is_continuation)
    is_interior_session = ~F.col("opens_day") & ~F.col("closes_day")
    regrouped = daily_sessions.withColumn(
        "day", F.when(is_interior_session, F.col("day"))
    )
    sessions = merge_intervals(regrouped, is_continuation & F.col("opens_day"))
    return sessions.select(*keys, "started_at", "ended_at", *states, "readings", *peaks)
