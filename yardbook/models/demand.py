"""Forecast weekly job counts per branch and service."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.functions.text import folded
from yardbook.operators.joins import lookup_join
from yardbook.session import materialize
from yardbook.sources.feeds import PERIOD_COLUMN

_SERIES_KEY = ["branch", "service"]


def forecast_demand(
    orders: DataFrame,
    first_week: date,
    horizon_weeks: int = 4,
    decay: float = 0.8,
    damping: float = 0.5,
) -> DataFrame:
    """Forecast ``horizon_weeks`` weeks starting at ``first_week``, using only earlier data.

    Each series' level is an exponentially weighted mean over the weeks in which the branch
    delivered a file, with weights decaying by a factor of ``decay`` per week. Individual series are
    too noisy for trend estimation, so the trend is fitted per service across all branches, by
    linear regression over all past weeks with the same weights. Seasonal growth levels off, so each
    forecast week adds ``damping`` times the previous week's growth. The output also includes the
    actuals and a naive baseline: the job count in the week before ``first_week``.
    """
    week, age = F.col("week"), F.col("age")
    weekly_jobs = materialize(
        orders.dropna(subset="service")
        .groupBy("branch", folded("service"), F.col(PERIOD_COLUMN).alias("week"))
        .agg(F.count_distinct("woheaderid").alias("jobs"))
    )
    history = weekly_jobs.filter(week < first_week).withColumn(
        "age", F.datediff(F.lit(first_week), week) / 7
    )
    weight = F.pow(F.lit(decay), age)
    reported_weeks = history.select("branch", "age").distinct()
    branch_weights = reported_weeks.groupBy("branch").agg(
        F.sum(weight).alias("weight"),
        F.try_divide(F.sum(weight * age), F.sum(weight)).alias("mean_age"),
    )
    series = history.groupBy(*_SERIES_KEY).agg(
        F.sum(weight * F.col("jobs")).alias("weighted_jobs"),
        F.sum(F.when(age == 1, F.col("jobs")).otherwise(0)).alias("naive_jobs"),
    )
    growth = _estimate_weekly_growth(history, weight)
    series = lookup_join(
        series.join(branch_weights, "branch"), growth, "service", "left"
    )
    forecast_dates = [
        first_week + timedelta(weeks=offset) for offset in range(horizon_weeks)
    ]
    return (
        series.withColumn("week", F.explode(F.lit(forecast_dates)))
        .join(weekly_jobs, [*_SERIES_KEY, "week"], "left")
        .select(
            *_SERIES_KEY,
            "week",
            F.zeroifnull("jobs").alias("actual_jobs"),
            "naive_jobs",
            _project_demand(first_week, damping).alias("forecast_jobs"),
        )
    )


def _estimate_weekly_growth(history: DataFrame, weight: Column) -> DataFrame:
    """Estimate growth per service as the weighted slope of total jobs over their weighted mean."""
    age, jobs = F.col("age"), F.col("jobs")

    def mean(value: Column) -> Column:
        return F.try_divide(F.sum(weight * value), F.sum(weight))

    slope = F.try_divide(
        mean(age) * mean(jobs) - mean(age * jobs), mean(age**2) - mean(age) ** 2
    )
    return (
        history.groupBy("service", "age")
        .agg(F.sum("jobs").alias("jobs"))
        .groupBy("service")
        .agg(F.when(F.count("*") > 1, F.try_divide(slope, mean(jobs))).alias("growth"))
    )


def _project_demand(first_week: date, damping: float) -> Column:
    """Apply a damped trend to the level, first correcting for its lag behind the latest week."""
    level = F.try_divide("weighted_jobs", "weight")
    lag_weeks = F.col("mean_age") - 1
    weeks_ahead = F.datediff("week", F.lit(first_week)) / 7 + 1
    damped_weeks = (
        damping * (1 - damping**weeks_ahead) / (1 - damping)
        if damping < 1
        else weeks_ahead
    )
    growth = F.zeroifnull("growth") * (lag_weeks + damped_weeks)
    return F.round(F.greatest(level * (1 + growth), F.lit(0.0)), 3)
