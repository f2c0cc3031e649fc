"""Product usage reports and reconciliation of material lines against work orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.functions.dates import count_distinct_days, trunc_to_month
from yardbook.functions.numbers import exact_sum, finite_or_null
from yardbook.functions.text import fold
from yardbook.operators.joins import lookup_join
from yardbook.operators.ordering import exact_medians
from yardbook.reports.productivity import TRACKED_PRODUCTS, TrackedProduct
from yardbook.session import materialize

_PRODUCT_KEY = ["item", "unit"]


def reconcile_orders(current_orders: DataFrame, materials: DataFrame) -> DataFrame:
    """Count material lines per order number, and those that do not match the current order.

    Orders and lines are unioned and counted by account and date value. Avoiding a join lets each
    task partially aggregate a skewed order's lines before the shuffle.
    """
    columns = ("woheaderid", "account", "day", "is_order")
    orders = current_orders.select(
        "woheaderid", "accountid", "completeddate", F.lit(True)
    )
    lines = materials.select("wonumber", "accountnum", "completeddate", F.lit(False))
    unpivot_expr = (
        "stack(2, 'account', account, 'date', bigint(unix_date(day))) AS (fact, value)"
    )
    value_counts = (
        orders.union(lines.dropna(subset="wonumber"))
        .toDF(*columns)
        .selectExpr("woheaderid", "is_order", unpivot_expr)
        .groupBy("woheaderid", "fact", "value")
        .agg(
            F.count_if(~F.col("is_order")).alias("lines"),
            F.bool_or("is_order").alias("of_order"),
        )
    )

    def count_lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("lines")).otherwise(0))

    def count_mismatches(field: str) -> Column:
        has_value = (F.col("fact") == field) & F.col("value").isNotNull()
        matches_order = F.col("of_order")
        return F.when(
            F.bool_or(has_value & matches_order),
            count_lines_where(has_value & ~matches_order),
        ).otherwise(0)

    line_count = count_lines_where(F.col("fact") == "account")
    status = (
        F.when(~F.bool_or("of_order"), "no_order")
        .when(line_count == 0, "no_materials")
        .when(count_mismatches("account") + count_mismatches("date") > 0, "mismatch")
        .otherwise("ok")
    )
    return value_counts.groupBy("woheaderid").agg(
        line_count.alias("line_count"),
        count_mismatches("account").alias("account_mismatches"),
        count_mismatches("date").alias("date_mismatches"),
        status.alias("status"),
    )


def find_dose_outliers(
    current_orders: DataFrame,
    materials: DataFrame,
    products: Sequence[TrackedProduct] = TRACKED_PRODUCTS,
    factor: float = 3.0,
) -> DataFrame:
    """Find applications whose dose per 1,000 square feet exceeds ``factor`` times the median."""
    lines = _with_product_key(materials).filter(
        F.col("item").isin(*(product.item.lower() for product in products))
        & F.col("unit").isNotNull()
        & (F.col("materialquantity") > 0)
    )
    areas = current_orders.filter(F.col("measurement") > 0).select(
        F.col("woheaderid").alias("wonumber"), "employeenumber", "measurement"
    )
    dose = (F.col("materialquantity") * 1000 / F.col("measurement")).alias("dose")
    doses = materialize(
        lookup_join(lines, areas, "wonumber").select(
            "wonumber",
            "employeenumber",
            *_PRODUCT_KEY,
            "materialquantity",
            "measurement",
            dose,
        )
    )
    medians = materialize(exact_medians(doses, _PRODUCT_KEY, "dose"))
    return (
        doses.join(medians, _PRODUCT_KEY)
        .filter(F.col("dose") > factor * F.col("median"))
        .select(*doses.columns, F.col("median").alias("median_dose"))
    )


def monthly_product_usage(materials: DataFrame) -> DataFrame:
    """Summarize usage per product, branch and month after dropping exact duplicate lines."""
    return (
        _with_product_key(
            materials.dropna(subset=["completeddate", "itemdescription"]).distinct()
        )
        .groupBy(
            "branch", trunc_to_month("completeddate").alias("month"), *_PRODUCT_KEY
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("accountnum").alias("accounts"),
            count_distinct_days("completeddate").alias("days_used"),
            exact_sum(finite_or_null("materialquantity"), 3, "decimal(18,3)").alias(
                "quantity"
            ),
        )
    )


def _with_product_key(materials: DataFrame) -> DataFrame:
    return materials.withColumns(
        {"item": fold("itemdescription"), "unit": fold("useunit")}
    )
