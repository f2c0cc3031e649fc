"""Billing, commission and receivables reports, reconciled against completed work orders."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardbook.functions.columns import literal_map, union_all
from yardbook.functions.dates import trunc_to_month
from yardbook.functions.numbers import exact_sum, from_units, to_units
from yardbook.functions.text import MISSING_TEXT_DEFAULT, folded
from yardbook.sources.feeds import PERIOD_COLUMN, Feed


def route_scorecard(
    route_work: DataFrame, invoices: DataFrame, current_orders: DataFrame
) -> DataFrame:
    """Summarize billing, field revenue and open invoice balance per route and month."""
    group_keys = ["branch", "month", "routename"]
    sources = [
        _with_load_month(route_work).select(
            *group_keys, to_units("amountbilled").alias("billed")
        ),
        _with_load_month(invoices).select(
            *group_keys, to_units("balance").alias("open_balance")
        ),
        _prepare_field_work(current_orders)
        .fillna({"routename": MISSING_TEXT_DEFAULT})
        .select(*group_keys, "field_amount"),
    ]
    billed_total = F.sum("billed")
    field_total = F.sum("field_amount")
    return (
        union_all(sources)
        .groupBy("branch", "month", folded("routename"))
        .agg(
            from_units(billed_total).alias("billed"),
            from_units(field_total).alias("field_revenue"),
            from_units(billed_total - field_total).alias("billing_gap"),
            from_units(F.sum("open_balance")).alias("open_balance"),
        )
    )


def reconcile_commissions(
    employee_totals: DataFrame, current_orders: DataFrame
) -> DataFrame:
    """Reconcile each employee's monthly commissionable total against their work orders."""
    group_keys = ["employeenumber", "month"]
    reported_amounts = _with_load_month(employee_totals).select(
        *group_keys,
        to_units("completedamount").alias("reported"),
        to_units("commissionamount").alias("paid"),
    )
    reported_total = F.sum("reported")
    field_total = F.sum("field_amount")
    commission = F.sum("paid")
    return (
        union_all(
            [
                reported_amounts,
                _prepare_field_work(current_orders).select(*group_keys, "field_amount"),
            ]
        )
        .filter(F.col("employeenumber") != 0)
        .groupBy(*group_keys)
        .agg(
            from_units(reported_total).alias("reported_amount"),
            from_units(field_total).alias("field_amount"),
            from_units(reported_total - field_total).alias("difference"),
            from_units(commission).alias("commission"),
            F.try_divide(commission, field_total).alias("commission_rate"),
        )
    )


def find_billing_gaps(
    current_orders: DataFrame, ledger: DataFrame, loaded_invoices: DataFrame
) -> DataFrame:
    """Find accounts and months where the invoiced total differs from the completed work total.

    If ``loaded_invoices`` has no rows for a branch and month, invoices may exist that were never
    loaded. These gaps are flagged as ``no_export``.
    """
    exported_months = loaded_invoices.selectExpr(
        "branch", f"{PERIOD_COLUMN} AS month", "true AS exported"
    ).distinct()
    group_keys = ["branch", "accountid", "month"]
    invoices = ledger.dropna(subset="invoicedate").withColumns(
        {"month": trunc_to_month("invoicedate"), "due": to_units("invoicedue")}
    )
    sources = [
        _prepare_field_work(current_orders).select(*group_keys, "field_amount"),
        invoices.select(*group_keys, "due"),
    ]
    field_total, invoiced_total = (
        F.zeroifnull(F.sum(name)) for name in ("field_amount", "due")
    )
    issue = (
        F.when(F.col("jobs") == 0, "no_work")
        .when(F.col("exported").isNull(), "no_export")
        .when(F.col("invoices") == 0, "not_invoiced")
    )
    return (
        union_all(sources)
        .filter(F.col("accountid") != 0)
        .groupBy(*group_keys)
        .agg(
            F.count("field_amount").alias("jobs"),
            F.count("due").alias("invoices"),
            from_units(field_total).alias("field_amount"),
            from_units(invoiced_total).alias("invoiced_amount"),
            from_units(field_total - invoiced_total).alias("unbilled"),
        )
        .filter(F.col("unbilled") != 0)
        .join(exported_months, ["branch", "month"], "left")
        .withColumn("issue", issue.otherwise("amount_differs"))
        .select(
            *group_keys,
            "jobs",
            "invoices",
            "field_amount",
            "invoiced_amount",
            "unbilled",
            "issue",
        )
    )


def collection_curve(ledger: DataFrame) -> DataFrame:
    """Estimate each branch's cumulative share of invoices settled, by days since invoicing.

    Using only settled invoices would bias the curve upward, since slow-paying ones are still open.
    This Kaplan-Meier estimate censors each open invoice at the end of the last month it appeared.
    """
    is_settled = F.col("balance") <= 0
    observation_end = F.when(is_settled, F.col("paiddate")).otherwise(
        F.last_day(PERIOD_COLUMN)
    )
    branch_window = Window.partitionBy("branch")
    survival_rate = 1 - F.col("settled") / F.col("open_before")
    return (
        ledger.filter(F.col("invoicedue") > 0)
        .withColumn("days", F.datediff(observation_end, "invoicedate"))
        .dropna(subset="days")
        .groupBy("branch", F.greatest("days", F.lit(0)).alias("days"))
        .agg(F.count("*").alias("leaving"), F.count_if(is_settled).alias("settled"))
        .withColumn(
            "open_before", F.sum("leaving").over(branch_window.orderBy(F.desc("days")))
        )
        .withColumn(
            "share_settled",
            1 - F.product(survival_rate).over(branch_window.orderBy("days")),
        )
        .filter(F.col("settled") > 0)
        .select("branch", "days", "open_before", "settled", "share_settled")
    )


def receivables_aging(ledger: DataFrame, as_of: date) -> DataFrame:
    """Sum open invoice balances into aging buckets per branch and route."""
    age_days = F.datediff(F.lit(as_of), "invoicedate")
    buckets = {
        "days_0_30": age_days <= 30,
        "days_31_60": age_days.between(31, 60),
        "days_61_90": age_days.between(61, 90),
        "days_over_90": age_days > 90,
        "undated": age_days.isNull(),
    }
    balance = F.col("balance")
    return (
        ledger.filter(balance > 0)
        .groupBy("branch", folded("routename"))
        .agg(
            F.count("*").alias("open_invoices"),
            exact_sum(balance).alias("open_balance"),
            *(
                exact_sum(F.when(condition, balance)).alias(name)
                for name, condition in buckets.items()
            ),
        )
    )


def control_totals(reports: Mapping[Feed, DataFrame]) -> DataFrame:
    """Compute row counts and measure totals per report, branch and month to reconcile a load."""

    def compute_totals(feed: Feed, df: DataFrame) -> DataFrame:
        sums = literal_map({name: exact_sum(name) for name in feed.measures})
        grouped = df.groupBy(F.lit(feed.name).alias("report"), "branch", PERIOD_COLUMN)
        return grouped.agg(F.count("*").alias("row_count"), sums.alias("totals"))

    return (
        union_all(compute_totals(feed, df) for feed, df in reports.items())
        .select("*", F.explode("totals").alias("measure", "total"))
        .select("report", "branch", PERIOD_COLUMN, "measure", "row_count", "total")
    )


def _with_load_month(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed(PERIOD_COLUMN, "month")


def _prepare_field_work(current_orders: DataFrame) -> DataFrame:
    amount = F.zeroifnull(to_units("completedamount"))
    return current_orders.dropna(subset="completeddate").withColumns(
        {"month": trunc_to_month("completeddate"), "field_amount": amount}
    )
