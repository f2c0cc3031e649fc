"""Customer, program and billing queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from yardbook.cleaning.ledgers import INVOICE_DEDUP
from yardbook.models import cancellation, segments
from yardbook.plans.inputs import CLOSING_DATE, FIRST_SCORED_MONTH, Inputs
from yardbook.reports import accounts, finance, programs
from yardbook.sources.feeds import (
    CUSTOMER_GROWTH,
    EMPLOYEE_TOTALS,
    PAID_INVOICES,
    ROUTE_WORK,
)


def account_visit_gaps(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Compute the intervals between visits to identify overdue customers.

    Returns one row per account and service, with the maximum and median gap between distinct visit
    dates and the number of days from the last visit to ``as_of``.
    """
    return accounts.visit_gaps(Inputs(spark, data_dir).labelled_orders(), as_of)


def account_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all accounts by revenue, with their cumulative share of the total.

    Shows how concentrated revenue is in the largest accounts. Credits are included, and corrected
    orders are counted once.
    """
    return accounts.revenue_ranking(
        Inputs(spark, data_dir).current_orders(up_to="accountid")
    )


def account_household_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into households by shared email address.

    Returns one row per account, with the lowest account ID in its household. Links are transitive.
    Addresses used by more than 20 accounts are treated as placeholders and ignored.
    """
    return accounts.cluster_households(Inputs(spark, data_dir).orders())


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by visits, spending and recalls using k-means.

    Returns one row per account. Segments are numbered from 0 in ascending order of revenue.
    """
    return segments.segment_accounts(
        Inputs(spark, data_dir).current_orders(up_to="eventname")
    )


def account_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly cohort with an active program in later months.

    Returns one row per cohort and month. An account's cohort is the first month it ended with an
    active program. Accounts that reactivate after a gap count as retained again.
    """
    return programs.cohort_retention(Inputs(spark, data_dir).monthly(CUSTOMER_GROWTH))


def growth_rollforward_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find programs whose annual value fails roll-forward reconciliation.

    ``movement_gap`` is the change within a month not explained by additions and cancellations, such
    as a price increase. ``carry_gap`` is the difference between one month's closing value and the
    next month's opening value.
    """
    return programs.audit_rollforward(Inputs(spark, data_dir).monthly(CUSTOMER_GROWTH))


def program_churn_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly additions, cancellations and churn per program category.

    Aggregates across all branches. Churn is cancellations as a share of the month's opening total,
    both by program count and by annual dollar value.
    """
    return programs.monthly_churn(Inputs(spark, data_dir).monthly(CUSTOMER_GROWTH))


def program_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute association metrics for program categories that customers hold together.

    Returns one row per month and ordered category pair. ``confidence`` is the share of customers
    with the first category who also have the second. A ``lift`` above 1 means the pair co-occurs
    more often than expected by chance.
    """
    return programs.cross_sell(Inputs(spark, data_dir).monthly(CUSTOMER_GROWTH))


def program_cancel_risk(
    spark: SparkSession, data_dir: str, score_from: date = FIRST_SCORED_MONTH
) -> DataFrame:
    """Predict the probability that each active program is cancelled in the following month.

    Returns one row per program and month from ``score_from`` onward, scored by a model trained on
    earlier months. ``cancelled`` is the actual outcome, where known.
    """
    inputs = Inputs(spark, data_dir)
    growth = inputs.monthly(CUSTOMER_GROWTH)
    return cancellation.predict_cancellation_risk(growth, inputs.orders(), score_from)


def route_month_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's monthly billing, field revenue and open balance.

    Each metric comes from a different export and is null if that export has no rows for the route.
    ``billing_gap`` should be near zero.
    """
    inputs = Inputs(spark, data_dir)
    route_work = inputs.monthly(ROUTE_WORK)
    invoices = inputs.monthly(PAID_INVOICES)
    return finance.route_scorecard(route_work, invoices, inputs.current_orders())


def commission_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each employee's commissionable totals against their work orders.

    Returns one row per employee number and month in either export, with the difference and the
    commission as a share of the work actually filed.
    """
    inputs = Inputs(spark, data_dir)
    totals = inputs.monthly(EMPLOYEE_TOTALS)
    return finance.reconcile_commissions(
        totals, inputs.current_orders(up_to="employeenumber")
    )


def receivables_aging(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Aggregate open invoice balances into aging buckets per branch and route.

    Uses the latest version of each invoice. Age is measured from the invoice date to ``as_of``,
    and the five buckets sum to the open balance.
    """
    return finance.receivables_aging(Inputs(spark, data_dir).invoice_ledger(), as_of)


def account_billing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile completed work against invoices per account and month.

    Returns one row per mismatch. ``unbilled`` is the work amount minus the invoiced amount.
    ``issue`` is not_invoiced, no_work, amount_differs or no_export. A no_export row is inconclusive
    because the branch's invoice export for the month is missing or was rejected.
    """
    inputs = Inputs(spark, data_dir)
    invoices = inputs.monthly(PAID_INVOICES)
    return finance.find_billing_gaps(
        inputs.current_orders(), INVOICE_DEDUP.current(invoices), invoices
    )


def invoice_collection_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to payment per branch, accounting for invoices that are still open.

    Returns one row per branch and observed number of days to settlement. ``share_settled`` is
    cumulative, and the share remaining once it plateaus is what the branch never collects.
    """
    return finance.collection_curve(Inputs(spark, data_dir).invoice_ledger())
