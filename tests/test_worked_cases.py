"""Test audits and reports on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from tests.support.builders import make_queue_group, make_poll, report_path
from tests.support.compare import rows, values
from tests.support.frames import make_export_df, frame, make_polls_df
from yardbook.operators.joins import salted_join, with_group_totals
from yardbook.periods import Schedule
from yardbook.reports.deliveries import find_late_files, find_size_outliers
from yardbook.reports.finance import find_billing_gaps, collection_curve
from yardbook.reports.technicians import (
    recall_rates,
    restate_revenue,
    allocate_service_hours,
)
from yardbook.sources.feeds import PAID_INVOICES, WORK_ORDERS
from yardbook.sources.polls import parse_polls

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)
WEEK = date(2024, 6, 2)
NEXT_WEEK = date(2024, 6, 9)


def make_table_df(spark, spec, column_names, records, **defaults):
    """Build a DataFrame with the table's schema from values for a subset of its columns."""
    return frame(
        spark,
        spec.columns,
        [defaults | dict(zip(column_names.split(), r)) for r in records],
    )


def test_file_is_late_from_one_minute_after_scheduled_run(spark):
    weekly_path = "{}/weekly/material_report_2024-06-02.xlsx".format
    arrivals = [
        (weekly_path("in time"), datetime(2024, 6, 12, 5, 59)),
        (weekly_path("next day"), datetime(2024, 6, 13)),
        (report_path("in time", MAY), datetime(2024, 6, 1, 23)),
        (report_path("same day", MAY), datetime(2024, 6, 2, 6, 1)),
    ]
    files_df = frame(spark, "file_path string, modified_at timestamp_ntz", arrivals)
    assert rows(find_late_files(files_df), "branch", "days_late") == [
        ("next day", 1),
        ("same day", 0),
    ]
    assert find_late_files(files_df, Schedule(weekday=5, day_of_month=3)).isEmpty()


def test_truncated_export_is_flagged_as_branch_size_outlier(spark):
    weeks = [WEEK + timedelta(weeks=n) for n in range(10)]
    orders = [
        {"file_date": week}
        for week, n in zip(weeks, [100] * 8 + [10, 105])
        for _ in range(n)
    ]
    export_df = make_export_df(spark, WORK_ORDERS, orders, branch="n")
    assert values(find_size_outliers({WORK_ORDERS: export_df}), "file_date") == [
        weeks[8]
    ]


def test_parse_polls_flags_trailing_data_and_non_string_fields_as_malformed(spark):
    valid_poll = make_poll(
        0, "2024-06-28", make_queue_group(agents=[{"agt_id": "7", "agt_name": None}])
    )
    suffixes = [',"x":1', ",{}", '],"x":[1', "]}"]
    malformed_polls = [
        valid_poll | {"poll_id": 1, "body": valid_poll["body"] + suffix}
        for suffix in suffixes
    ]
    for agent in ({"agt_id": {"a": 1}}, {"agt_id": 7}, {"agt_name": ["Ann"]}):
        malformed_polls.append(
            make_poll(1, "2024-06-28", make_queue_group(agents=[agent]))
        )
    statuses = rows(
        parse_polls(make_polls_df(spark, [valid_poll, *malformed_polls])),
        "poll_id",
        "status",
    )
    assert statuses == [(0, "ok"), *[(1, "malformed")] * 7]


def test_salting_preserves_join_results_and_group_totals(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, -1, id div 2) AS key"
    )
    totals_df = skewed_df.groupBy("key").agg(F.sum("id").alias("total"))
    expected = rows(skewed_df.join(totals_df, "key"))
    assert (
        rows(with_group_totals(skewed_df, ["key"], {"total": F.sum("id")}, ["id"]))
        == expected
    )
    assert rows(salted_join(skewed_df, totals_df, ["key"], ["id"])) == expected
