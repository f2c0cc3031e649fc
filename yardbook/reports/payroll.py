"""Data quality checks for payroll and the employee names used to join it to work orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardbook.cleaning.payroll import DAY_COLUMNS, OVERTIME_COLUMNS, PAID_COLUMNS
from yardbook.functions.columns import sum_columns, with_pushdown_barrier
from yardbook.functions.names import (
    PERSON_NAME_COLUMNS,
    parse_payroll_name,
    parse_work_order_name,
)
from yardbook.functions.numbers import MONEY_TYPE, exact_sum, from_units, to_units
from yardbook.functions.text import MISSING_TEXT_DEFAULT
from yardbook.operators.components import cluster_by_shared_links
from yardbook.operators.edit_distance import edit_distance_join
from yardbook.operators.joins import lookup_join
from yardbook.reports.hours import paid_hours
from yardbook.session import materialize

NO_PAYROLL, NO_WORK = "no_payroll", "no_work"


def find_match_exceptions(orders: DataFrame, payroll: DataFrame) -> DataFrame:
    """Find names that do not map to exactly one employee number and one pay code."""
    employee_number_count = F.col("employee_numbers")
    pay_code_count = F.col("pay_codes")
    order_names = (
        _normalize_employee_names(orders)
        .groupBy(*PERSON_NAME_COLUMNS)
        .agg(F.count_distinct("employeenumber").alias("employee_numbers"))
    )
    payroll_names = (
        paid_hours(payroll)
        .groupBy(*PERSON_NAME_COLUMNS)
        .agg(
            F.count("*").alias("pay_codes"),
            F.sum("total_hours").cast(MONEY_TYPE).alias("total_hours"),
        )
    )
    issue = (
        F.when(pay_code_count == 0, NO_PAYROLL)
        .when(employee_number_count == 0, NO_WORK)
        .otherwise("ambiguous")
    )
    return (
        order_names.dropna(subset=PERSON_NAME_COLUMNS)
        .join(payroll_names, PERSON_NAME_COLUMNS, "full")
        .fillna({"employee_numbers": 0, "pay_codes": 0})
        .filter((employee_number_count != 1) | (pay_code_count != 1))
        .withColumn("issue", issue)
    )


def find_near_matches(exceptions: DataFrame, max_distance: int = 3) -> DataFrame:
    """Fuzzy-match unmatched work order and payroll names, ranking candidates by edit distance."""
    full_name = F.concat_ws(" ", *PERSON_NAME_COLUMNS).alias("name")
    names = materialize(exceptions.select("issue", full_name).distinct())
    order_names, payroll_names = (
        names.filter(F.col("issue") == issue).select("name")
        for issue in (NO_PAYROLL, NO_WORK)
    )
    pairs = edit_distance_join(
        order_names.toDF("work_name"), payroll_names.toDF("payroll_name"), max_distance
    )
    rank_window = Window.partitionBy("work_name").orderBy("distance", "payroll_name")
    return pairs.withColumn("choice", F.row_number().over(rank_window))


def cluster_identities(orders: DataFrame, payroll: DataFrame) -> DataFrame:
    """Group employee numbers and pay codes into connected components linked by shared names."""
    has_full_name = (F.col("last_name") != "") & (F.col("first_name") != "")
    link = F.when(has_full_name, F.struct(*PERSON_NAME_COLUMNS)).alias("link")
    employee_links = (
        _normalize_employee_names(orders)
        .dropna(subset="employeenumber")
        .select(F.format_string("emp:%d", "employeenumber").alias("member"), link)
    )
    pay_code_links = (
        paid_hours(payroll)
        .filter(F.col("emp_code") != MISSING_TEXT_DEFAULT)
        .select(F.format_string("pay:%s", "emp_code").alias("member"), link)
    )
    members = cluster_by_shared_links(employee_links.union(pay_code_links)).toDF(
        "member", "cluster_id"
    )
    is_employee_number = F.col("member").startswith("emp:")
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count_if(is_employee_number).alias("employee_numbers"),
        F.count_if(~is_employee_number).alias("pay_codes"),
    )
    return lookup_join(members, cluster_sizes, "cluster_id").select(
        "member", *cluster_sizes.columns
    )


def audit_payroll_totals(payroll: DataFrame) -> DataFrame:
    """Find rows whose daily hours or pay category hours do not sum to the stated total."""
    id_columns = ["branch", "start_of_week", "emp_code", "name"]
    totals = {
        "day_hours": sum_columns(map(to_units, DAY_COLUMNS)),
        "category_hours": sum_columns(map(to_units, (*PAID_COLUMNS, "unpaid"))),
        "stated_hours": to_units("total"),
    }
    return (
        payroll.select(*id_columns, with_pushdown_barrier(totals))
        .filter(F.least(*totals) != F.greatest(*totals))
        .withColumns({name: from_units(name) for name in totals})
    )


def overtime_streaks(payroll: DataFrame) -> DataFrame:
    """Find streaks of consecutive weeks with overtime for each pay code."""
    pay_code_window = Window.partitionBy("emp_code").orderBy("start_of_week")
    gap_days = F.datediff("start_of_week", F.lag("start_of_week").over(pay_code_window))
    return (
        payroll.filter(F.col("emp_code") != MISSING_TEXT_DEFAULT)
        .distinct()
        .groupBy("emp_code", "start_of_week")
        .agg(F.sum(sum_columns(map(to_units, OVERTIME_COLUMNS))).alias("overtime"))
        .filter(F.col("overtime") > 0)
        .withColumn("starts", ~gap_days.eqNullSafe(7))
        .withColumn("streak", F.count_if("starts").over(pay_code_window))
        .groupBy("emp_code", "streak")
        .agg(
            F.min("start_of_week").alias("first_week"),
            F.max("start_of_week").alias("last_week"),
            F.count("*").alias("weeks"),
            from_units(F.sum("overtime")).alias("overtime_hours"),
        )
        .drop("streak")
    )


def find_timesheet_mismatches(orders: DataFrame, payroll: DataFrame) -> DataFrame:
    """Find timesheet days where a technician has jobs but no hours, or hours but no jobs."""
    join_keys = [*PERSON_NAME_COLUMNS, "work_date"]
    daily_jobs = materialize(
        orders.groupBy(
            *parse_work_order_name(), F.col("completeddate").alias("work_date")
        ).agg(F.count_distinct("woheaderid").alias("jobs"))
    )
    daily_hours = F.posexplode(F.array(*DAY_COLUMNS)).alias("weekday", "hours")
    timesheets = (
        payroll.select(*parse_payroll_name(), "start_of_week", *DAY_COLUMNS)
        .join(
            daily_jobs.select(*PERSON_NAME_COLUMNS).distinct(),
            PERSON_NAME_COLUMNS,
            "left_semi",
        )
        .select(*PERSON_NAME_COLUMNS, "start_of_week", daily_hours)
        .groupBy(
            *PERSON_NAME_COLUMNS,
            F.date_add("start_of_week", "weekday").alias("work_date"),
        )
        .agg(exact_sum("hours").alias("hours"))
    )
    has_jobs = F.col("jobs") > 0
    has_hours = F.col("hours") > 0
    return (
        timesheets.join(daily_jobs, join_keys, "left")
        .fillna({"jobs": 0})
        .filter(has_jobs != has_hours)
        .withColumn("issue", F.when(has_jobs, "no_hours").otherwise("no_jobs"))
    )


def _normalize_employee_names(orders: DataFrame) -> DataFrame:
    """Return normalized names per employee number, parsing each distinct spelling only once."""
    distinct_names = orders.select(
        "employeenumber", "empfirstname", "emplastname"
    ).distinct()
    return distinct_names.select("employeenumber", *parse_work_order_name())
