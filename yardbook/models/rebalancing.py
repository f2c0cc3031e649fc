"""Propose account moves that balance the workload of a branch's technicians.

Every route has a lead technician, whose load is the number of jobs on their routes. A technician's
fair share of the branch's jobs is proportional to their paid hours. Technicians above their share
(donors) give up accounts, largest first so that few customers are affected, to those below it
(receivers).

Matching uses a range join to avoid a cross join. Within each branch, cumulative job counts map
donor surpluses and receiver capacities to intervals, and an account is assigned to the receiver
whose interval contains the account's midpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.cleaning.payroll import PAID_COLUMNS
from yardbook.functions.columns import sum_columns
from yardbook.functions.names import (
    PERSON_NAME_COLUMNS,
    parse_payroll_name,
    parse_work_order_name,
)
from yardbook.functions.numbers import from_units, rounded_ratio, to_units
from yardbook.functions.text import fold
from yardbook.operators.joins import lookup_join
from yardbook.operators.latest import greatest_per_key
from yardbook.operators.ordering import with_running_totals
from yardbook.session import run_in_parallel, materialize
from yardbook.sources.feeds import PERIOD_COLUMN

_TECHNICIAN_KEY = ["branch", "employeenumber"]
_ROUTE_KEY = ["branch", "route"]

# Intervals are split into bins of this many jobs so that the range join runs as an equi-join.
_RANGE_BIN_SIZE = 256


def propose_moves(
    orders: DataFrame,
    payroll: DataFrame,
    tolerance: float = 0.05,
    recent_weeks: int = 8,
) -> DataFrame:
    """Return one row per account to move, with both technicians' loads before and after all moves.

    Loads are multiples of the fair share. Only technicians more than ``tolerance`` above it give
    up accounts, and no technician ends up further from it than they started. Accounts on several
    routes of a branch, such as property managers, are never moved, nor are those of pool crews.
    """
    jobs = orders.dropna(subset=["woheaderid", "routename"]).withColumn(
        "route", fold("routename")
    )
    visits = jobs.groupBy(*_ROUTE_KEY, "accountid").agg(
        F.count_distinct("woheaderid").alias("jobs")
    )
    stops, hours = run_in_parallel(
        orders.sparkSession,
        lambda: materialize(
            lookup_join(visits, _find_route_leads(jobs, recent_weeks), _ROUTE_KEY)
        ),
        lambda: materialize(_mean_weekly_hours(jobs, payroll)),
    )
    technicians = materialize(
        _compute_lead_loads(stops).join(hours, _TECHNICIAN_KEY, "left")
    )
    intervals = materialize(
        _assign_load_intervals(_with_fair_shares(technicians), tolerance)
    )
    moves = materialize(
        _match_accounts_to_receivers(
            _select_candidate_accounts(stops, intervals), intervals
        )
    )
    return _with_loads(moves, intervals)


def _find_route_leads(jobs: DataFrame, recent_weeks: int) -> DataFrame:
    """Return the technician with the most recent-week jobs per route; total jobs break ties."""
    last_week = jobs.agg(F.max(PERIOD_COLUMN)).scalar()
    counts = (
        jobs.dropna(subset="employeenumber")
        .withColumn(
            "is_recent", F.datediff(last_week, PERIOD_COLUMN) < 7 * recent_weeks
        )
        .groupBy(*_ROUTE_KEY, "employeenumber")
        .agg(F.count_if("is_recent").alias("recent"), F.count("*").alias("ever"))
    )
    return greatest_per_key(counts, _ROUTE_KEY, ["recent", "ever"]).drop(
        "recent", "ever"
    )


def _mean_weekly_hours(jobs: DataFrame, payroll: DataFrame) -> DataFrame:
    """Return each technician's mean weekly paid hours, matching payroll on branch and name."""
    hours = sum_columns(map(to_units, PAID_COLUMNS)).alias("hours")
    paid_hours = (
        payroll.select("branch", *parse_payroll_name(), hours)
        .withColumn("hours", F.when(F.col("hours") > 0, F.col("hours")))
        .groupBy("branch", *PERSON_NAME_COLUMNS)
        .agg(F.sum("hours").alias("hours"), F.count("hours").alias("weeks"))
    )
    names = jobs.select(*_TECHNICIAN_KEY, *parse_work_order_name()).distinct()
    return (
        lookup_join(names, paid_hours, ["branch", *PERSON_NAME_COLUMNS])
        .groupBy(*_TECHNICIAN_KEY)
        .agg(rounded_ratio(from_units(F.sum("hours")), F.sum("weeks")).alias("hours"))
    )


def _compute_lead_loads(stops: DataFrame) -> DataFrame:
    """Return each lead's ``load`` in their majority branch, dropping pool crews, who have none."""
    leads = (
        stops.groupBy(*_TECHNICIAN_KEY, "route")
        .agg(F.sum("jobs").alias("jobs"))
        .groupBy(*_TECHNICIAN_KEY)
        .agg(
            F.sum("jobs").alias("load"),
            F.min(F.struct("jobs", "route"))["route"].alias("lightest_route"),
        )
    )
    busiest_branch = F.max(F.struct("load", "branch", "lightest_route")).alias(
        "busiest"
    )
    return (
        leads.groupBy("employeenumber")
        .agg(busiest_branch, F.sum("load").alias("whole_load"))
        .filter(F.col("busiest.load") > F.col("whole_load") / 2)
        .select("employeenumber", "busiest.*")
    )


def _with_fair_shares(technicians: DataFrame) -> DataFrame:
    """Add each technician's ``fair`` load. Missing hours default to the branch mean."""
    branch_means = technicians.groupBy("branch").agg(
        F.avg("load").alias("mean_load"), F.avg("hours").alias("mean_hours")
    )
    hours_ratio = F.coalesce(F.col("hours") / F.col("mean_hours"), F.lit(1))
    return lookup_join(technicians, branch_means, "branch").select(
        *_TECHNICIAN_KEY,
        "lightest_route",
        "load",
        (F.col("mean_load") * hours_ratio).alias("fair"),
    )


def _assign_load_intervals(technicians: DataFrame, tolerance: float) -> DataFrame:
    """Assign an interval (``start``, ``size``) to each donor's surplus and receiver's capacity."""
    load = F.col("load")
    fair_share = F.col("fair")
    size = F.col("size")
    imbalanced = (
        technicians.filter((load < fair_share) | (load > fair_share * (1 + tolerance)))
        .withColumns(
            {"gives": load > fair_share, "size": F.floor(F.abs(load - fair_share))}
        )
        .filter(size > 0)
    )
    intervals = with_running_totals(
        imbalanced,
        [size.desc(), "employeenumber"],
        {"end": size},
        within=["branch", "gives"],
    )
    return intervals.withColumn("start", F.col("end") - size)


def _select_candidate_accounts(stops: DataFrame, intervals: DataFrame) -> DataFrame:
    """Select the largest movable accounts that fit each donor's surplus, with their midpoints."""
    account_key = ["branch", "accountid"]
    jobs = F.col("jobs")
    single_route_accounts = (
        stops.groupBy(*account_key).count().filter(F.col("count") == 1)
    )
    candidates = (
        lookup_join(stops, single_route_accounts, account_key, "left_semi")
        .join(
            intervals.filter("gives").select(*_TECHNICIAN_KEY, "size", "start"),
            _TECHNICIAN_KEY,
        )
        .filter(jobs <= F.col("size"))
    )
    cumulative = with_running_totals(
        candidates,
        [jobs.desc(), "accountid"],
        {"offered": jobs},
        within=_TECHNICIAN_KEY,
    )
    return cumulative.filter(F.col("offered") <= F.col("size")).select(
        *account_key,
        "jobs",
        F.col("route").alias("from_route"),
        F.col("employeenumber").alias("from_employeenumber"),
        (F.col("start") + F.col("offered") - F.ceil(jobs / 2)).alias("middle"),
    )


def _match_accounts_to_receivers(
    candidates: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Range-join accounts to receivers, skipping any that exceed the receiver's spare capacity."""
    first = F.col("start")
    last = F.col("end") - 1
    midpoint = F.col("middle")
    bins = F.sequence(F.floor(first / _RANGE_BIN_SIZE), F.floor(last / _RANGE_BIN_SIZE))
    receivers = intervals.filter("NOT gives").withColumn("stretch", F.explode(bins))
    return (
        candidates.withColumn("stretch", F.floor(midpoint / _RANGE_BIN_SIZE))
        .join(receivers, ["branch", "stretch"])
        .filter(midpoint.between(first, last) & (F.col("jobs") <= F.col("size")))
        .select(
            "branch",
            "accountid",
            "jobs",
            "from_route",
            F.col("lightest_route").alias("to_route"),
            "from_employeenumber",
            F.col("employeenumber").alias("to_employeenumber"),
        )
    )


def _with_loads(moves: DataFrame, intervals: DataFrame) -> DataFrame:
    deltas = "stack(2, from_employeenumber, -jobs, to_employeenumber, jobs) (employeenumber, gain)"
    load, fair_share = F.col("load"), F.col("fair")
    loads = (
        moves.selectExpr("branch", deltas)
        .groupBy(*_TECHNICIAN_KEY)
        .agg(F.sum("gain").alias("gain"))
        .join(intervals, _TECHNICIAN_KEY)
        .select(
            *_TECHNICIAN_KEY,
            F.round(load / fair_share, 4),
            F.round((load + F.col("gain")) / fair_share, 4),
        )
    )
    for side in ("from", "to"):
        join_key = ["branch", f"{side}_employeenumber"]
        load_cols = [f"{side}_load_before", f"{side}_load_after"]
        moves = lookup_join(moves, loads.toDF(*join_key, *load_cols), join_key).select(
            *moves.columns, *load_cols
        )
    return moves
