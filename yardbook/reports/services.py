"""Revenue and customer metrics by service, and quality checks on the event-to-service mapping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardbook.cleaning.services import resolve_mapping
from yardbook.functions.columns import union_all
from yardbook.functions.dates import trunc_to_month
from yardbook.functions.events import match_service_keyword
from yardbook.functions.numbers import MONEY_TYPE, exact_sum, from_units, to_units
from yardbook.functions.text import fold, folded
from yardbook.sources.feeds import PERIOD_COLUMN

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def find_classification_conflicts(
    orders: DataFrame, materials: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Find duplicate order numbers within a week and duplicate events in the mapping."""
    order_counts = (
        orders.dropna(subset="woheaderid")
        .groupBy(F.col(PERIOD_COLUMN).alias("file_date"), "woheaderid")
        .agg(F.count("*").alias("row_count"), F.count("*").alias("affected_rows"))
        .withColumn("kind", F.lit("repeated_order"))
    )
    event_usage = _union_event_rows(orders, materials).groupBy("event").count()
    mapping_counts = (
        resolve_mapping(mapping)
        .join(event_usage, "event", "left")
        .select(
            F.when(F.col("conflicting"), "conflicting_mapping")
            .otherwise("repeated_mapping")
            .alias("kind"),
            "event",
            F.col("mapping_rows").alias("row_count"),
            F.zeroifnull("count").alias("affected_rows"),
        )
    )
    return (
        union_all([order_counts, mapping_counts])
        .filter(F.col("row_count") > 1)
        .select(
            "kind", "file_date", "woheaderid", "event", "row_count", "affected_rows"
        )
    )


def mapping_impact(orders: DataFrame) -> DataFrame:
    """Summarize classified orders and revenue by keyword-derived service and assigned service."""
    event = fold("eventname").alias("event")
    return (
        orders.dropna(subset="woheaderid")
        .groupBy(event, fold("service").alias("mapped_service"))
        .agg(
            F.count("*").alias("row_count"),
            exact_sum("completedamount").alias("revenue"),
        )
        .groupBy(
            F.lower(match_service_keyword("event")).alias("keyword_service"),
            "mapped_service",
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("event").alias("events"),
            F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
        )
    )


def find_unmapped_events(
    orders: DataFrame, materials: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Find events missing from the mapping, with their row counts, branch count and week range."""
    return (
        _union_event_rows(orders, materials)
        .groupBy("event")
        .agg(
            F.lower(match_service_keyword("event")).alias("keyword_service"),
            F.count_if("is_order").alias("order_rows"),
            F.count_if(~F.col("is_order")).alias("material_rows"),
            F.count_distinct("branch").alias("branches"),
            F.min(PERIOD_COLUMN).alias("first_week"),
            F.max(PERIOD_COLUMN).alias("last_week"),
        )
        .join(mapping.select(folded("event")), "event", "left_anti")
    )


def revenue_rollup(current_orders: DataFrame) -> DataFrame:
    """Roll up jobs, customers and revenue by month, service, branch and route, with subtotals."""
    dimensions = ["month", "service", "branch", "routename"]
    month = trunc_to_month("completeddate").alias("month")
    depth = (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth")
    cents = F.zeroifnull(to_units("completedamount")).alias("cents")
    return (
        current_orders.select(
            month, folded("service"), "branch", folded("routename"), "accountid", cents
        )
        .rollup(*dimensions)
        .agg(
            depth,
            F.count("*").alias("jobs"),
            F.count_distinct("accountid").alias("accounts"),
            from_units(F.sum("cents")).alias("revenue"),
        )
        .select("depth", *dimensions, "jobs", "accounts", "revenue")
    )


def estimate_accounts_served(orders: DataFrame) -> DataFrame:
    """Estimate weekly, rolling four-week and cumulative distinct customers per service.

    One HyperLogLog sketch is built per service and week. Longer windows merge those sketches
    instead of re-aggregating rows.
    """
    service_window = Window.partitionBy("service").orderBy(F.unix_date("week"))

    def estimate_accounts_since(offset_days: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(service_window.rangeBetween(offset_days, 0))
        )

    return (
        orders.dropna(subset=["accountid", "service"])
        .groupBy(folded("service"), F.col(PERIOD_COLUMN).alias("week"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("accountid", _HLL_LG_CONFIG_K).alias("sketch"),
        )
        .withColumns(
            {
                "week_accounts": F.hll_sketch_estimate("sketch"),
                "recent_accounts": estimate_accounts_since(-21),
                "accounts_to_date": estimate_accounts_since(Window.unboundedPreceding),
            }
        )
        .drop("sketch")
    )


def job_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate billed amount percentiles per service and month, within 0.01% rank error."""
    percentiles = (50, 90, 99)
    values = F.percentile_approx(
        "completedamount", [p / 100 for p in percentiles], 10_000
    )
    return (
        orders.dropna(subset=["service", "completeddate"])
        .filter(F.col("completedamount") > 0)
        .groupBy(folded("service"), trunc_to_month("completeddate").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                values[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def _union_event_rows(orders: DataFrame, materials: DataFrame) -> DataFrame:
    event = fold("eventname").alias("event")
    return union_all(
        df.dropna(subset="eventname").select(
            event, "branch", PERIOD_COLUMN, F.lit(df is orders).alias("is_order")
        )
        for df in (orders, materials)
    )
