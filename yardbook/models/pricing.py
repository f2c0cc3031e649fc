"""Estimate expected job prices, and technician and route effects on the markup over list price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.functions.columns import union_all
from yardbook.functions.text import fold, folded
from yardbook.operators.ridge import fit_two_way_effects
from yardbook.session import materialize


def estimate_expected_prices(current_orders: DataFrame) -> DataFrame:
    """Estimate each paid job's price with a per-service linear regression of amount on area."""
    amount = F.col("completedamount")
    area = F.col("measurement")
    slope = F.col("slope")
    jobs = materialize(
        current_orders.filter(
            F.col("service").isNotNull() & (amount > 0) & (area > 0)
        ).select("woheaderid", folded("service"), amount, area)
    )
    fitted_slope = F.when(
        F.min(area) < F.max(area), F.regr_slope(amount, area)
    ).otherwise(0.0)
    service_models = jobs.groupBy("service").agg(
        fitted_slope.alias("slope"),
        F.avg(amount).alias("mean_amount"),
        F.avg(area).alias("mean_area"),
        F.count("*").alias("training_jobs"),
    )
    return jobs.join(materialize(service_models), "service").select(
        "woheaderid",
        "service",
        amount,
        (F.col("mean_amount") + slope * (area - F.col("mean_area"))).alias(
            "expected_amount"
        ),
        (slope * 1000).alias("dollar_per_1000_sqft"),
        "training_jobs",
    )


def fit_technician_route_effects(
    current_orders: DataFrame, penalty: float = 50.0
) -> DataFrame:
    """Fit a price index per technician and per route, each controlling for the other.

    The markup over list price is modeled as a technician effect plus a route effect. The ridge
    ``penalty`` acts as a pseudo-count of jobs at list price, shrinking the index toward 1 for
    technicians and routes with few jobs.
    """
    billed_amount = F.col("completedamount")
    list_price = F.col("prodamount")
    markups = (
        current_orders.dropna(subset=["employeenumber", "routename"])
        .filter((billed_amount > 0) & (list_price > 0))
        .select("employeenumber", fold("routename"), billed_amount / list_price - 1)
    )
    effects = fit_two_way_effects(markups.toDF("a", "b", "value"), penalty)
    return union_all(
        factor_effects.select(
            F.lit(factor).alias("kind"),
            F.col("level").cast("string").alias("subject"),
            F.col("observations").alias("jobs"),
            (1 + F.col("effect")).alias("price_index"),
        )
        for factor, factor_effects in zip(("technician", "route"), effects)
    )
