"""Account-level reports: visit frequency, revenue ranking and household clustering."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardbook.functions.numbers import MONEY_TYPE, exact_sum
from yardbook.functions.text import folded
from yardbook.operators.components import cluster_by_shared_links
from yardbook.operators.joins import lookup_join
from yardbook.operators.ordering import with_running_totals
from yardbook.session import materialize


def visit_gaps(orders: DataFrame, as_of: date) -> DataFrame:
    """Summarize visit intervals per account and service. A visit is a distinct completion date."""
    visit_date = F.col("completeddate")
    visit_window = Window.partitionBy("accountid", "service").orderBy(visit_date)
    return (
        orders.dropna(subset=["accountid", "service"])
        .filter(visit_date <= as_of)
        .select("accountid", folded("service"), visit_date)
        .distinct()
        .withColumn("gap", F.datediff(visit_date, F.lag(visit_date).over(visit_window)))
        .groupBy("accountid", "service")
        .agg(
            F.count("*").alias("visits"),
            F.min(visit_date).alias("first_visit"),
            F.max(visit_date).alias("last_visit"),
            F.max("gap").alias("longest_gap_days"),
            F.median("gap").alias("median_gap_days"),
            F.datediff(F.lit(as_of), F.max(visit_date)).alias("days_since_last"),
        )
    )


def revenue_ranking(current_orders: DataFrame) -> DataFrame:
    """Rank all accounts by revenue, with their cumulative share of the total."""
    account_totals = materialize(
        current_orders.dropna(subset="accountid")
        .groupBy("accountid")
        .agg(F.count("*").alias("jobs"), exact_sum("completedamount").alias("revenue"))
    )
    ranked = with_running_totals(
        account_totals,
        order=[F.desc("revenue"), "accountid"],
        totals={"place": F.lit(1), "running_revenue": F.col("revenue")},
    )
    total_revenue = account_totals.agg(F.sum("revenue").cast("double")).scalar()
    return ranked.withColumns(
        {
            "running_revenue": F.col("running_revenue").cast(MONEY_TYPE),
            "running_share": F.try_divide("running_revenue", total_revenue),
        }
    )


def cluster_households(
    orders: DataFrame, max_accounts_per_address: int = 20
) -> DataFrame:
    """Cluster accounts into households by shared email address.

    Addresses used by more than ``max_accounts_per_address`` accounts are treated as placeholders
    and ignored.
    """
    email = F.lower(F.trim("piece"))
    account_emails = (
        orders.dropna(subset="accountid")
        .select(
            "accountid", F.explode_outer(F.split("emailaddress", ";")).alias("piece")
        )
        .select(
            F.col("accountid").alias("member"),
            F.when(email.contains("@"), email).alias("link"),
        )
    )
    members = cluster_by_shared_links(account_emails, max_accounts_per_address)
    return lookup_join(
        members, members.groupBy("cluster").count(), "cluster"
    ).selectExpr(
        "member AS accountid", "cluster AS household_id", "count AS household_size"
    )
