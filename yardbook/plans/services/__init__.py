"""Queries for services, the event-to-service mapping and product usage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from yardbook.models import demand, pricing, suggestions
from yardbook.plans.inputs import FIRST_FORECAST_WEEK, Inputs
from yardbook.reports import materials, services
from yardbook.sources.feeds import MATERIALS


def classification_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate work orders and mapping events that make single-row lookups ambiguous.

    ``kind`` is repeated_order for an order number filed more than once in a week, and
    repeated_mapping or conflicting_mapping for an event listed more than once. ``affected_rows``
    measures the impact of each conflict.
    """
    inputs = Inputs(spark, data_dir)
    return services.find_classification_conflicts(
        inputs.orders(), inputs.materials(), inputs.mapping()
    )


def mapping_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the orders and revenue reclassified by the service mapping.

    Returns one row per pair of keyword-derived service and assigned service, showing how much
    depends on the manually maintained mapping.
    """
    return services.mapping_impact(Inputs(spark, data_dir).labelled_orders())


def unmapped_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event names that are in use but missing from the mapping.

    Returns one row per event, with its keyword-derived service and its usage by volume, location
    and date, so that the most used events can be mapped first.
    """
    inputs = Inputs(spark, data_dir)
    return services.find_unmapped_events(
        inputs.orders(), inputs.materials(), inputs.mapping()
    )


def event_service_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a service for each event based on the products used.

    Returns one row per event name, with a confidence between 0 and 1. Suggestions for events
    labelled 'other' are candidate mapping rows. A suggestion that differs from a known service may
    indicate an incorrect label.
    """
    return suggestions.suggest_services(Inputs(spark, data_dir).labelled_materials())


def service_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up jobs, customers and revenue by month, service, branch and route.

    ``depth`` is how many of the four levels a row is grouped by, which distinguishes subtotals from
    null grouping keys. Corrected orders are counted once.
    """
    return services.revenue_rollup(Inputs(spark, data_dir).labelled_current_orders())


def accounts_served_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly, rolling four-week and cumulative distinct customers per service.

    Returns one row per service and week. Counts come from mergeable sketches and are typically
    accurate to within one percent.
    """
    return services.estimate_accounts_served(Inputs(spark, data_dir).labelled_orders())


def job_value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the amount billed per job, by service and month.

    Returns the median, 90th and 99th percentiles. Only positive amounts are included, so credits
    and free recalls do not bias the results downward.
    """
    return services.job_value_quantiles(Inputs(spark, data_dir).labelled_orders())


def job_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each job's amount with the expected price for its service and measured area.

    The expected price comes from a linear regression on each service's billed jobs. Returns one row
    per current order with an amount and an area. A large residual suggests an incorrect price or
    measurement.
    """
    current_orders = Inputs(spark, data_dir).labelled_current_orders(up_to="eventname")
    return pricing.estimate_expected_prices(current_orders)


def service_demand_forecast(
    spark: SparkSession, data_dir: str, first_week: date = FIRST_FORECAST_WEEK
) -> DataFrame:
    """Forecast job counts four weeks ahead for staffing, and compare them with actuals.

    Returns one row per branch, service and week from ``first_week`` onward. ``naive_jobs`` is the
    baseline forecast, which repeats the last observed week.
    """
    return demand.forecast_demand(Inputs(spark, data_dir).labelled_orders(), first_week)


def material_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile material lines against work orders.

    Returns one row per order number in either feed, with a ``status`` of no_order, no_materials,
    mismatch or ok. A missing account or date is not treated as a mismatch.
    """
    inputs = Inputs(spark, data_dir)
    current_orders = inputs.current_orders(up_to="accountid")
    return materials.reconcile_orders(current_orders, inputs.materials())


def application_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applications of tracked products at more than three times the median dose.

    Dose is the quantity per 1,000 square feet of the order's area. The median is computed exactly
    per product and unit. Returns one row per outlier line, which may indicate a spill or a
    misplaced decimal point.
    """
    inputs = Inputs(spark, data_dir)
    return materials.find_dose_outliers(
        inputs.current_orders(up_to="measurement"), inputs.materials()
    )


def product_usage_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly product usage per branch for purchasing and chemical-use records.

    Returns one row per branch, month, product and unit. Redelivered lines are deduplicated, and
    units are not converted.
    """
    return materials.monthly_product_usage(Inputs(spark, data_dir).rows(MATERIALS))
