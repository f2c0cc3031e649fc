"""Program enrollment, retention and churn metrics from the loaded growth report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardbook.functions.numbers import exact_sum, from_units, to_units
from yardbook.functions.text import MISSING_TEXT_DEFAULT, fold
from yardbook.session import materialize
from yardbook.sources.feeds import PERIOD_COLUMN

PROGRAM_KEY = ["branch", "accountid", "category"]


def normalize_programs(growth: DataFrame) -> DataFrame:
    """Add ``month`` and normalized ``category`` columns to the growth report."""
    return growth.withColumns(
        {"month": F.col(PERIOD_COLUMN), "category": fold("programcategory")}
    )


def audit_rollforward(growth: DataFrame) -> DataFrame:
    """Find programs whose annual value does not reconcile with net changes or the prior month."""
    program_window = Window.partitionBy(*PROGRAM_KEY).orderBy("month")
    is_consecutive = F.lag("month").over(program_window) == F.add_months("month", -1)
    start_value = F.col("start")
    end_value = F.col("end")
    return (
        _filter_known_accounts(growth)
        .groupBy(*PROGRAM_KEY, "month")
        .agg(
            F.sum(to_units("annualstart")).alias("start"),
            F.sum(to_units("annualend")).alias("end"),
            _net_annual_cents().alias("net"),
        )
        .select(
            *PROGRAM_KEY,
            "month",
            (end_value - start_value - F.col("net")).alias("movement_gap"),
            F.when(
                is_consecutive, start_value - F.lag(end_value).over(program_window)
            ).alias("carry_gap"),
        )
        .filter((F.col("movement_gap") != 0) | (F.col("carry_gap") != 0))
        .withColumns({name: from_units(name) for name in ("movement_gap", "carry_gap")})
    )


def monthly_churn(growth: DataFrame) -> DataFrame:
    """Summarize additions, cancellations and churn (by count and value) per month and category."""

    def compute_rate(numerator: str, denominator: str) -> Column:
        return F.try_divide(F.sum(to_units(numerator)), F.sum(to_units(denominator)))

    return (
        normalize_programs(growth)
        .groupBy("month", "category")
        .agg(
            exact_sum("prgcountstart").alias("programs_start"),
            exact_sum("prgcountbetween").alias("programs_added"),
            exact_sum("prgcountcancelbetween").alias("programs_cancelled"),
            exact_sum("prgcountend").alias("programs_end"),
            from_units(_net_annual_cents()).alias("net_annual"),
            compute_rate("prgcountcancelbetween", "prgcountstart").alias("churn_rate"),
            compute_rate("annualcancelbetween", "annualstart").alias(
                "value_churn_rate"
            ),
        )
    )


def cohort_retention(growth: DataFrame) -> DataFrame:
    """Compute monthly retention for account cohorts defined by their first active month."""
    all_months = (
        growth.select(PERIOD_COLUMN)
        .distinct()
        .agg(F.collect_list(PERIOD_COLUMN))
        .scalar()
    )
    first_month = F.min("month").over(Window.partitionBy("accountid"))
    cohorts = (
        _filter_active_programs(growth)
        .select("accountid", "month")
        .distinct()
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", "month")
        .count()
        .groupBy("cohort_month")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "count"))).alias(
                "active"
            )
        )
    )
    active_by_month = F.col("active")
    return (
        cohorts.withColumn("calendar", all_months)
        .withColumn("month", F.explode("calendar"))
        .filter(F.col("month") >= F.col("cohort_month"))
        .select(
            "cohort_month",
            "month",
            active_by_month[F.col("cohort_month")].alias("cohort_size"),
            F.zeroifnull(active_by_month[F.col("month")]).alias("active_accounts"),
        )
        .withColumn("retention", F.col("active_accounts") / F.col("cohort_size"))
    )


def cross_sell(growth: DataFrame) -> DataFrame:
    """Compute monthly confidence and lift for pairs of categories held by the same account.

    Accounts are pre-aggregated by basket (their distinct set of categories) before pairs are
    generated, so the number of pairs scales with the catalog rather than the customer count.
    """
    baskets = materialize(
        _filter_active_programs(growth)
        .filter(F.col("programcategory") != MISSING_TEXT_DEFAULT)
        .groupBy("month", "accountid")
        .agg(F.sort_array(F.collect_set("category")).alias("basket"))
        .groupBy("month", "basket")
        .count()
    )
    basket_items = baskets.withColumn("category", F.explode("basket"))
    account_totals = baskets.groupBy("month").agg(F.sum("count").alias("accounts"))
    category_counts = basket_items.groupBy("month", "category").agg(
        F.sum("count").alias("holders")
    )
    confidence = F.col("both_holders") / F.col("holders")
    return (
        basket_items.withColumn(
            "other_category", F.explode(F.array_remove("basket", F.col("category")))
        )
        .groupBy("month", "category", "other_category")
        .agg(F.sum("count").alias("both_holders"))
        .join(category_counts, ["month", "category"])
        .join(
            category_counts.toDF("month", "other_category", "other_holders"),
            ["month", "other_category"],
        )
        .join(account_totals, "month")
        .select(
            "month",
            "category",
            "other_category",
            "holders",
            "both_holders",
            confidence.alias("confidence"),
            (confidence * F.col("accounts") / F.col("other_holders")).alias("lift"),
        )
    )


def _filter_known_accounts(growth: DataFrame) -> DataFrame:
    return normalize_programs(growth).filter(F.col("accountid") != 0)


def _filter_active_programs(growth: DataFrame) -> DataFrame:
    return _filter_known_accounts(growth).filter(F.col("prgcountend") > 0)


def _net_annual_cents() -> Column:
    return F.sum(to_units("annualbetween")) - F.sum(to_units("annualcancelbetween"))
