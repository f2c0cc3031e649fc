"""Queries for paid hours and for reconciling payroll against work orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardbook.models import linkage
from yardbook.plans.inputs import Inputs
from yardbook.reports import payroll


def payroll_match_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names without a one-to-one match between work orders and payroll.

    ``issue`` is no_payroll, no_work or ambiguous. In the weekly report, no_payroll leaves a
    technician's hours blank and ambiguous duplicates their rows.
    """
    inputs = Inputs(spark, data_dir)
    return payroll.find_match_exceptions(inputs.orders(), inputs.payroll())


def payroll_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unmatched technicians to payroll names within an edit distance of three.

    Returns one row per candidate pair, with ``choice`` 1 for the closest. These are likely typos or
    initials for the payroll clerk to correct.
    """
    return payroll.find_near_matches(payroll_match_exceptions(spark, data_dir))


def technician_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employee numbers and pay codes by shared name.

    Returns one row per number or code. Rehires and name changes are linked transitively, but so are
    different people with the same name. Use ``payroll_identity_linkage`` to distinguish them.
    """
    inputs = Inputs(spark, data_dir)
    return payroll.cluster_identities(inputs.orders(), inputs.payroll())


def payroll_identity_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link pay codes to employee numbers with a model trained on names, branches and days worked.

    Returns one row per link, with its match probability and supporting evidence. An unmatched or
    ambiguous code appears once with a null employee number, and ``status`` gives the reason.
    """
    inputs = Inputs(spark, data_dir)
    return linkage.link_pay_codes(inputs.orders(), inputs.payroll())


def payroll_sum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payroll rows whose hours do not sum to the reported total.

    The seven daily values and the pay categories (including unpaid hours) should each sum to the
    total. Returns one row per payroll row that fails either check.
    """
    return payroll.audit_payroll_totals(Inputs(spark, data_dir).payroll())


def overtime_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each employee's streaks of consecutive weeks with overtime.

    Returns one row per pay code and streak, with its length and overtime hours. A week with no
    overtime or no payroll row ends the streak. Long streaks suggest an understaffed crew.
    """
    return payroll.overtime_streaks(Inputs(spark, data_dir).payroll())


def timesheet_job_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with jobs but no hours, or hours but no jobs.

    Returns one row per name and mismatched day. Only people present in both feeds are checked, and
    only on days covered by one of their timesheets.
    """
    inputs = Inputs(spark, data_dir)
    return payroll.find_timesheet_mismatches(inputs.orders(), inputs.payroll())
