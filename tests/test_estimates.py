"""Test sketch estimates and samples against exact values computed in Python."""

import bisect
import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from tests.support.compare import to_records, rows
from tests.support.frames import frame
from yardbook.plans.inputs import Inputs
from yardbook.reports.services import estimate_accounts_served, job_value_quantiles
from yardbook.reports.technicians import sample_orders_for_audit
from yardbook.sources.feeds import PERIOD_COLUMN

WEEK = date(2024, 1, 7)


@pytest.fixture(params=["odd_dir", "sample_dir"])
def orders(spark, request):
    return Inputs(spark, request.getfixturevalue(request.param)).labelled_orders()


def normalize_for_comparison(text):
    return text.rstrip(" ").lower()


def assert_account_estimates_close(orders_df):
    weekly_accounts = defaultdict(list)
    for row in to_records(orders_df.dropna(subset=["accountid", "service"])):
        weekly_accounts[
            normalize_for_comparison(row["service"]), row[PERIOD_COLUMN]
        ].append(row["accountid"])

    def count_distinct_accounts(service, end_week, lookback_days):
        window_keys = [
            key
            for key in weekly_accounts
            if key[0] == service and 0 <= (end_week - key[1]).days <= lookback_days
        ]
        return len({account for key in window_keys for account in weekly_accounts[key]})

    actual = rows(estimate_accounts_served(orders_df))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(ids)) for key, ids in weekly_accounts.items()
    )
    for service, week, _, *estimates in actual:
        exact_counts = [
            count_distinct_accounts(service, week, days) for days in (0, 21, math.inf)
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_account_estimates_are_within_five_percent(orders):
    assert_account_estimates_close(orders)


def test_account_estimates_stay_accurate_at_high_cardinality(spark):
    rng = random.Random(1)
    weeks = [WEEK + timedelta(weeks=n) for n in (0, 1, 3, 4, 9)]
    visits = [
        (rng.randrange(150_000), "Lawn", rng.choice(weeks)) for _ in range(150_000)
    ]
    schema_ddl = f"accountid bigint, service string, {PERIOD_COLUMN} date"
    assert_account_estimates_close(frame(spark, schema_ddl, visits))


def test_quantiles_are_input_values_within_rank_error_bound(orders):
    amounts = defaultdict(list)
    for row in to_records(orders.dropna(subset=["service", "completeddate"])):
        if (row["completedamount"] or 0) > 0:
            key = normalize_for_comparison(row["service"]), row[
                "completeddate"
            ].replace(day=1)
            bisect.insort(amounts[key], row["completedamount"])
    actual = rows(job_value_quantiles(orders))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(a)) for key, a in amounts.items()
    )
    for service, month, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                n
                for n, value in enumerate(amounts[service, month], 1)
                if value == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )


def test_audit_sample_is_uniform_and_ignores_row_order_and_duplicates(orders):
    populations = defaultdict(set)
    for row in to_records(orders.dropna(subset=["employeenumber", "woheaderid"])):
        populations[row[PERIOD_COLUMN], row["employeenumber"]].add(row["woheaderid"])
    sampled_rows = rows(sample_orders_for_audit(orders))

    sample_sizes = Counter(
        key[:2]
        for key in {
            (week, employee, order_id)
            for week, employee, _, order_id, _ in sampled_rows
        }
    )
    assert sample_sizes == {
        key: min(2, len(order_ids)) for key, order_ids in populations.items()
    }
    assert all(
        size == len(populations[week, employee])
        for week, employee, _, _, size in sampled_rows
    )
    relative_ranks = [
        (sorted(populations[week, employee]).index(order_id) + 0.5) / size
        for week, employee, _, order_id, size in sampled_rows
    ]
    assert statistics.mean(relative_ranks) == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(relative_ranks))
    )

    reshuffled_df = orders.union(orders.filter("woheaderid % 2 = 0")).repartition(5)
    assert rows(sample_orders_for_audit(reshuffled_df)) == sampled_rows
    assert rows(sample_orders_for_audit(orders, seed=1)) != sampled_rows
