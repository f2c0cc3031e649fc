"""Technician performance and name history reports that supplement the weekly report.

``orders`` holds the loaded work orders and ``current_orders`` is the current orders table. Window
functions run over rows pre-aggregated by week or day, so the date range bounds partition size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardbook.cleaning.payroll import PAID_COLUMNS
from yardbook.functions.columns import sum_columns, union_all
from yardbook.functions.dates import trunc_to_week
from yardbook.functions.events import is_recall
from yardbook.functions.names import (
    PERSON_NAME_COLUMNS,
    parse_payroll_name,
    parse_work_order_name,
)
from yardbook.functions.numbers import (
    MONEY_TYPE,
    exact_sum,
    from_units,
    rounded_ratio,
    to_units,
)
from yardbook.functions.text import fold, folded
from yardbook.operators.joins import lookup_join
from yardbook.session import materialize
from yardbook.sources.feeds import PERIOD_COLUMN

_EMPLOYEE_WEEK_KEY = ["week", "employeenumber"]


def week_productivity(orders: DataFrame, payroll: DataFrame) -> DataFrame:
    """Compute revenue per paid hour by employee and week, counting each week's hours once."""
    return (
        _aggregate_weekly_work(orders)
        .join(_aggregate_weekly_pay(orders, payroll), _EMPLOYEE_WEEK_KEY, "left")
        .fillna({"pay_codes": 0})
        .withColumn("paid_hours", from_units("hundredths"))
        .withColumn("dollar_per_hour", rounded_ratio("revenue", "paid_hours"))
        .drop("hundredths")
    )


def allocate_service_hours(orders: DataFrame, payroll: DataFrame) -> DataFrame:
    """Allocate each week's paid hours to employees and services in proportion to job count.

    Each payroll row is allocated once, to jobs with a matching name in the same branch or, if there
    are none, in any branch. Unlike the hours in the weekly report, these are therefore additive.
    Rounding is applied to running totals, not individual shares, so shares sum to the hours paid.
    """
    orders_with_id = orders.dropna(subset="woheaderid")
    name_key = ["week", *PERSON_NAME_COLUMNS]
    service_key = [*_EMPLOYEE_WEEK_KEY, "service"]
    job_counts = materialize(
        _filter_assigned_orders(orders_with_id)
        .groupBy(
            *_EMPLOYEE_WEEK_KEY, folded("service"), "branch", *parse_work_order_name()
        )
        .agg(F.count_distinct("woheaderid").alias("jobs"))
    )
    paid_hours = payroll.groupBy(
        F.col(PERIOD_COLUMN).alias("week"), *parse_payroll_name(), "branch"
    ).agg(F.sum(sum_columns(map(to_units, PAID_COLUMNS))).alias("hundredths"))
    unmatched_by_name = paid_hours.join(
        job_counts, [*name_key, "branch"], "left_anti"
    ).groupBy(*name_key)
    matched_dfs = (
        job_counts.join(paid_hours, [*name_key, "branch"]).withColumn(
            "pool", F.col("branch")
        ),
        job_counts.join(
            unmatched_by_name.agg(F.sum("hundredths").alias("hundredths")), name_key
        ),
    )
    pool_window = Window.partitionBy(*name_key, "pool")
    share_expr = (
        "hundredths * so_far div all_jobs - hundredths * (so_far - jobs) div all_jobs"
    )
    allocated_hours = (
        union_all(matched_dfs)
        .withColumn(
            "so_far", F.sum("jobs").over(pool_window.orderBy(*service_key, "branch"))
        )
        .withColumn("all_jobs", F.sum("jobs").over(pool_window))
        .select(*service_key, F.expr(share_expr).alias("hundredths"))
    )
    return (
        union_all(
            [_aggregate_weekly_work(orders_with_id, folded("service")), allocated_hours]
        )
        .groupBy(*service_key)
        .agg(
            F.max("jobs").alias("jobs"),
            F.max("revenue").alias("revenue"),
            from_units(F.sum("hundredths")).alias("hours"),
        )
        .withColumn("dollar_per_hour", rounded_ratio("revenue", "hours"))
    )


def restate_revenue(orders: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Restate each employee's revenue from week reported to week worked, counting each order once.

    Current orders and all rows without an order number are retained. Any other reported revenue
    is counted as ``superseded``.
    """
    columns = ["employeenumber", PERIOD_COLUMN, "completeddate", "completedamount"]
    retained_df = current_orders.select(columns).union(
        orders.filter("woheaderid IS NULL").select(columns)
    )
    cents = to_units("completedamount")
    report_week = F.col(PERIOD_COLUMN)
    work_week = F.coalesce(trunc_to_week("completeddate"), report_week)
    moved = F.when(work_week != report_week, cents)
    null = F.lit(None).cast("bigint")
    stacked_weeks = F.stack(
        F.lit(2), report_week, cents, moved, null, work_week, null, null, moved
    )
    entries = (
        orders.select(
            "employeenumber", report_week.alias("week"), cents.alias("reported")
        ),
        retained_df.select(
            "employeenumber", stacked_weeks.alias("week", "stands", "out", "in")
        ),
    )
    reported, retained, moved_out, moved_in = (
        F.zeroifnull(F.sum(c)) for c in ("reported", "stands", "out", "in")
    )
    amounts = {
        "reported": reported,
        "superseded": reported - retained,
        "moved_out": moved_out,
        "moved_in": moved_in,
        "restated": retained - moved_out + moved_in,
    }
    grouped = union_all(entries).groupBy(*_EMPLOYEE_WEEK_KEY)
    return grouped.agg(
        *(from_units(amount).alias(name) for name, amount in amounts.items())
    )


def leaderboard(current_orders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top technicians by revenue per day worked for each week and service."""
    rank_window = Window.partitionBy("week", "service").orderBy(
        F.desc("dollar_per_day"), "employeenumber"
    )
    return (
        current_orders.dropna(subset=["employeenumber", "service", "completeddate"])
        .groupBy(
            F.col(PERIOD_COLUMN).alias("week"), folded("service"), "employeenumber"
        )
        .agg(
            F.count_distinct("completeddate").alias("day_worked"),
            exact_sum("completedamount").alias("revenue"),
        )
        .withColumn("dollar_per_day", rounded_ratio("revenue", "day_worked"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "week",
            "service",
            "place",
            "employeenumber",
            "day_worked",
            "revenue",
            "dollar_per_day",
        )
    )


def revenue_trend(current_orders: DataFrame) -> DataFrame:
    """Compute revenue by week worked, with the prior week, four-week average and running total."""
    employee_window = Window.partitionBy("employeenumber").orderBy(F.unix_date("week"))

    def sum_revenue_over_days(start: int, end: int) -> Column:
        return F.zeroifnull(
            F.sum("revenue").over(employee_window.rangeBetween(start, end))
        ).cast(MONEY_TYPE)

    return (
        current_orders.dropna(subset=["employeenumber", "completeddate"])
        .groupBy("employeenumber", trunc_to_week("completeddate").alias("week"))
        .agg(F.count("*").alias("jobs"), exact_sum("completedamount").alias("revenue"))
        .withColumns(
            {
                "previous_revenue": sum_revenue_over_days(-7, -7),
                "average_4_weeks": rounded_ratio(
                    sum_revenue_over_days(-21, 0), F.lit(4)
                ),
                "revenue_to_date": sum_revenue_over_days(Window.unboundedPreceding, 0),
            }
        )
    )


def attribute_recalls(current_orders: DataFrame) -> DataFrame:
    """Match each recall to the latest prior regular visit for its account, route and service."""
    service_key = ["accountid", "routename", "service"]
    daily_key = [*service_key, "completeddate"]
    visits = current_orders.withColumns(
        {"routename": fold("routename"), "service": fold("service")}
    )
    regular_visit = F.when(
        ~is_recall(), F.struct("completeddate", "woheaderid", "employeenumber")
    )
    visit_window = Window.partitionBy(*service_key).orderBy("completeddate")
    prior_days_window = visit_window.rowsBetween(Window.unboundedPreceding, -1)
    causes = (
        visits.dropna(subset=daily_key)
        .groupBy(*daily_key)
        .agg(
            F.max(regular_visit).alias("regular"),
            F.bool_or(is_recall()).alias("has_recall"),
        )
        .withColumn("cause", F.max("regular").over(prior_days_window))
        .filter("has_recall")
    )
    return lookup_join(visits.filter(is_recall()), causes, daily_key, "left").select(
        "woheaderid",
        "accountid",
        "completeddate",
        F.col("cause.woheaderid").alias("cause_woheaderid"),
        F.col("cause.employeenumber").alias("cause_employeenumber"),
        F.datediff("completeddate", "cause.completeddate").alias("days_after"),
    )


def recall_rates(current_orders: DataFrame, within_days: int = 30) -> DataFrame:
    """Compute the fraction of each employee's regular jobs recalled within ``within_days``.

    ``at_least`` is the lower bound of the rate's 95% Wilson score interval. Ranking by it prevents
    a single recall from putting an employee with few jobs at the top.
    """
    regular_jobs = current_orders.filter(~is_recall()).select(
        "employeenumber", "woheaderid"
    )
    recalled_jobs = (
        attribute_recalls(current_orders)
        .filter(F.col("days_after") <= within_days)
        .selectExpr("cause_employeenumber AS employeenumber", "cause_woheaderid")
        .distinct()
    )
    job_count = F.col("jobs")
    recalled_count = F.col("redone_jobs")
    z = 1.96
    margin = z * F.sqrt(recalled_count * (1 - recalled_count / job_count) + z**2 / 4)
    return (
        union_all([regular_jobs, recalled_jobs])
        .dropna(subset="employeenumber")
        .groupBy("employeenumber")
        .agg(
            F.count("woheaderid").alias("jobs"),
            F.count("cause_woheaderid").alias("redone_jobs"),
        )
        .withColumn("recall_rate", recalled_count / job_count)
        .withColumn(
            "at_least", (recalled_count + z**2 / 2 - margin) / (job_count + z**2)
        )
    )


def name_history(orders: DataFrame) -> DataFrame:
    """Build validity intervals for each employee number from its most frequent name per week."""
    name_cols = ["emplastname", "empfirstname"]
    employee_window = Window.partitionBy("employeenumber").orderBy("valid_from")
    weekly_names = (
        orders.dropna(subset=["employeenumber", *name_cols])
        .groupBy(
            "employeenumber",
            F.col(PERIOD_COLUMN).alias("valid_from"),
            *map(folded, name_cols),
        )
        .count()
        .groupBy("employeenumber", "valid_from")
        .agg(
            F.min_by(F.struct(*name_cols), F.struct(-F.col("count"), *name_cols)).alias(
                "name"
            )
        )
    )
    return (
        weekly_names.withColumn(
            "changed", ~F.col("name").eqNullSafe(F.lag("name").over(employee_window))
        )
        .withColumn("run", F.count_if("changed").over(employee_window))
        .groupBy("employeenumber", "run", "name")
        .agg(F.min("valid_from").alias("valid_from"), F.count("*").alias("weeks"))
        .select(
            "employeenumber",
            "valid_from",
            F.lead("valid_from").over(employee_window).alias("valid_to"),
            "name.empfirstname",
            "name.emplastname",
            "weeks",
        )
    )


def sample_orders_for_audit(
    orders: DataFrame, sample_size: int = 2, seed: int = 0
) -> DataFrame:
    """Return a deterministic, uniform sample of orders per employee and week for auditing.

    Orders are ranked by a seeded hash. Each task shuffles only its top rows per group.
    """
    population = orders.select(
        F.col(PERIOD_COLUMN).alias("week"), "employeenumber", "woheaderid"
    )
    population = population.dropna().distinct()
    row_hash = F.xxhash64(F.lit(seed), *population.columns)
    sample_window = Window.partitionBy(*_EMPLOYEE_WEEK_KEY).orderBy(
        row_hash, "woheaderid"
    )
    group_sizes = population.groupBy(*_EMPLOYEE_WEEK_KEY).agg(
        F.count("*").alias("population")
    )
    return (
        population.select(
            *_EMPLOYEE_WEEK_KEY,
            F.row_number().over(sample_window).alias("pick_no"),
            "woheaderid",
        )
        .filter(F.col("pick_no") <= sample_size)
        .join(group_sizes, _EMPLOYEE_WEEK_KEY)
    )


def _filter_assigned_orders(orders: DataFrame) -> DataFrame:
    return orders.withColumnRenamed(PERIOD_COLUMN, "week").dropna(
        subset="employeenumber"
    )


def _aggregate_weekly_work(orders: DataFrame, *extra_keys: Column) -> DataFrame:
    job_count = F.count_distinct("woheaderid")
    revenue = exact_sum("completedamount")
    grouped = _filter_assigned_orders(orders).groupBy(*_EMPLOYEE_WEEK_KEY, *extra_keys)
    return grouped.agg(job_count.alias("jobs"), revenue.alias("revenue"))


def _aggregate_weekly_pay(orders: DataFrame, payroll: DataFrame) -> DataFrame:
    """Count pay codes and sum hundredths of hours per employee and week, joining by name."""
    raw_names = (
        _filter_assigned_orders(orders)
        .select(*_EMPLOYEE_WEEK_KEY, "empfirstname", "emplastname")
        .distinct()
    )
    parsed_names = raw_names.select(
        *_EMPLOYEE_WEEK_KEY, *parse_work_order_name()
    ).distinct()
    paid_hours = payroll.groupBy(
        F.col(PERIOD_COLUMN).alias("week"), *parse_payroll_name(), "emp_code"
    ).agg(F.sum(sum_columns(map(to_units, PAID_COLUMNS))).alias("hundredths"))
    code_count = F.count_distinct("emp_code")
    hundredths = F.sum("hundredths")
    grouped = parsed_names.join(paid_hours, ["week", *PERSON_NAME_COLUMNS]).groupBy(
        *_EMPLOYEE_WEEK_KEY
    )
    return grouped.agg(code_count.alias("pay_codes"), hundredths.alias("hundredths"))
