"""Queries for the weekly report, its components and other technician metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from yardbook.models import pricing, rebalancing
from yardbook.plans.inputs import WEEKLY_RUN_DATE, Inputs, create_scratch_warehouse
from yardbook.reports import technicians


def technician_week_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per paid hour for each technician and week.

    Returns exactly one row per employee number and week, across all services and using only that
    week's hours. Unlike the weekly report, the rows can be safely summed.
    """
    inputs = Inputs(spark, data_dir)
    return technicians.week_productivity(inputs.orders(), inputs.payroll())


def technician_service_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each technician's weekly paid hours across services so that they are additive.

    Returns one row per week, employee number and service. Each payroll row is allocated once, in
    proportion to job count, including across technicians with the same name. Hours are null for
    technicians missing from that week's payroll.
    """
    inputs = Inputs(spark, data_dir)
    return technicians.allocate_service_hours(
        inputs.labelled_orders(), inputs.payroll()
    )


def weekly_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate each technician's reported weekly revenue, with a breakdown of the adjustments.

    Returns one row per week and employee number. Starts from the revenue filed that week, subtracts
    duplicate and superseded orders and work completed in other weeks, and adds work completed that
    week but filed in another.
    """
    inputs = Inputs(spark, data_dir)
    return technicians.restate_revenue(
        inputs.orders(), inputs.current_orders("employeenumber")
    )


def technician_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten technicians by revenue per day for each week and service.

    A corrected order is counted once, in the week it was last filed. Ties are broken by lowest
    employee number.
    """
    current_orders = Inputs(spark, data_dir).labelled_current_orders(up_to="eventname")
    return technicians.leaderboard(current_orders)


def technician_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each technician's weekly revenue with previous weeks.

    Orders are attributed to the week they were completed, regardless of when they were filed. Weeks
    without work count as zero in both the prior-week value and the four-week moving average.
    """
    return technicians.revenue_trend(
        Inputs(spark, data_dir).current_orders(up_to="employeenumber")
    )


def recall_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each recall to the original visit and technician.

    Returns one row per recall. The original visit is the latest regular visit on an earlier day for
    the same account, route and service, or null if there is none.
    """
    return technicians.attribute_recalls(
        Inputs(spark, data_dir).labelled_current_orders()
    )


def technician_recall_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each technician's 30-day recall rate.

    Returns one row per employee number. A job with multiple recalls is counted once. Rank by the
    lower bound ``at_least``, which accounts for small sample sizes.
    """
    return technicians.recall_rates(Inputs(spark, data_dir).labelled_current_orders())


def quality_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample two jobs per technician and week for inspection.

    Every order is equally likely to be selected, regardless of duplicates. Sampling is
    deterministic, so an inspector can verify that the jobs were not hand-picked.
    """
    return technicians.sample_orders_for_audit(Inputs(spark, data_dir).orders())


def technician_route_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate technician and route effects on billing relative to list value.

    Returns one price index per technician and per route, where 1 is list value. The effects are
    fitted jointly so that a high-value route does not inflate a technician's index.
    """
    return pricing.fit_technician_route_effects(
        Inputs(spark, data_dir).current_orders()
    )


def route_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose account moves between a branch's routes to balance technician workloads.

    Returns one row per move, with both technicians' workloads before and after as multiples of
    their target share. Targets are proportional to paid hours. Large accounts move first so that
    fewer customers are affected.
    """
    inputs = Inputs(spark, data_dir)
    return rebalancing.propose_moves(inputs.orders(), inputs.payroll())
