"""Test models against closed-form solutions, holdout data and synthetic ground truth.

All people in the test data are fictional.
"""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, rows, values
from tests.support.frames import frame
from yardbook.models.cancellation import predict_cancellation_risk
from yardbook.models.demand import forecast_demand
from yardbook.models.linkage import link_pay_codes
from yardbook.models.pricing import fit_technician_route_effects
from yardbook.models.rebalancing import propose_moves
from yardbook.models.segments import segment_accounts
from yardbook.models.suggestions import suggest_services
from yardbook.plans.inputs import FIRST_FORECAST_WEEK, FIRST_SCORED_MONTH, Inputs
from yardbook.sources.feeds import CUSTOMER_GROWTH, PERIOD_COLUMN

WEEKS = [date(2024, 1, 7) + timedelta(weeks=n) for n in range(8)]


@pytest.fixture
def sample(spark, sample_dir):
    return Inputs(spark, sample_dir)


@pytest.fixture(params=["odd_dir", "sample_dir"])
def inputs(spark, request):
    return Inputs(spark, request.getfixturevalue(request.param))


def test_price_indexes_match_closed_form_solution(inputs):
    jobs = (
        inputs.current_orders()
        .dropna(subset=["employeenumber", "routename"])
        .toPandas()
    )
    jobs = jobs[(jobs.completedamount > 0) & (jobs.prodamount > 0)]
    levels = {
        "technician": jobs.employeenumber.astype(str),
        "route": jobs.routename.str.rstrip(" ").str.lower(),
    }
    design = pd.concat(
        {factor: pd.get_dummies(level) for factor, level in levels.items()}, axis=1
    )
    matrix = design.to_numpy(float)
    markup = jobs.completedamount / jobs.prodamount - 1
    effects = np.linalg.solve(
        matrix.T @ matrix + 50 * np.eye(design.shape[1]), matrix.T @ markup
    )

    actual = rows(fit_technician_route_effects(inputs.current_orders()))
    assert {row[:2]: row[2] for row in actual} == design.sum().to_dict()
    expected = dict(zip(design.columns, 1 + effects))
    assert {row[:2]: row[3] for row in actual} == pytest.approx(expected, rel=1e-3)


class TestSegments:
    def test_most_accounts_are_assigned_to_nearest_centroid(self, inputs):
        accounts = segment_accounts(inputs.current_orders()).toPandas()
        features = np.c_[
            np.log1p(accounts.jobs), np.log1p(accounts.revenue), accounts.recall_share
        ]
        scaled = (features - features.mean(0)) / features.std(0)
        segment_ids = np.unique(accounts.segment)
        centroids = np.array(
            [scaled[accounts.segment == segment].mean(0) for segment in segment_ids]
        )
        nearest = segment_ids[
            np.linalg.norm(scaled[:, None] - centroids, axis=2).argmin(1)
        ]
        assert segment_ids.tolist() == [0, 1, 2, 3, 4]
        assert (nearest == accounts.segment).mean() >= 0.98

    @pytest.mark.parametrize("amounts", [[5], [0] * 10, [0, 0, 7, 90, 90]])
    def test_few_distinct_profiles_get_one_segment_each_ordered_by_revenue(
        self, spark, amounts
    ):
        orders = [
            (account, amount or -5, None) for account, amount in enumerate(amounts)
        ]
        orders_df = frame(
            spark, "accountid bigint, completedamount double, eventname string", orders
        )
        distinct_amounts = sorted(set(amounts))
        expected = [
            (n, 1, amount, 0, distinct_amounts.index(amount))
            for n, amount in enumerate(amounts)
        ]
        assert rows(segment_accounts(orders_df)) == expected


class TestForecast:
    def test_outperforms_naive_baseline_on_holdout_weeks(self, sample):
        forecast = forecast_demand(
            sample.labelled_orders(), FIRST_FORECAST_WEEK
        ).toPandas()
        errors = (
            forecast[["forecast_jobs", "naive_jobs"]]
            .sub(forecast.actual_jobs, axis=0)
            .abs()
            .sum()
        )
        assert errors.forecast_jobs < errors.naive_jobs

    def test_counts_jobs_exactly_and_trains_only_on_history(self, inputs):
        orders_df = inputs.labelled_orders()
        job_rows = rows(
            orders_df.dropna(subset="service"),
            "branch",
            "service",
            PERIOD_COLUMN,
            "woheaderid",
        )
        distinct_jobs = {
            (b, service.rstrip().lower(), *rest) for b, service, *rest in job_rows
        }
        job_counts = Counter(key[:3] for key in distinct_jobs)
        horizon = [FIRST_FORECAST_WEEK + timedelta(weeks=n) for n in range(4)]
        expected = {
            (branch, service, week, job_counts[branch, service, week])
            + (job_counts[branch, service, FIRST_FORECAST_WEEK - timedelta(weeks=1)],)
            for branch, service, period in job_counts
            for week in horizon
            if period < FIRST_FORECAST_WEEK
        }
        actual = rows(forecast_demand(orders_df, FIRST_FORECAST_WEEK))
        assert [row[:5] for row in actual] == sorted(expected)
        history_df = orders_df.where(F.col(PERIOD_COLUMN) < FIRST_FORECAST_WEEK)
        history_only_forecast = rows(forecast_demand(history_df, FIRST_FORECAST_WEEK))
        assert [row[5] for row in actual] == [row[5] for row in history_only_forecast]
        assert all(0 <= row[5] < np.inf for row in actual)


class TestCancellationRisk:
    def test_cancelled_programs_rank_higher_in_holdout_month(self, sample):
        growth_df = sample.monthly(CUSTOMER_GROWTH)
        labelled = (
            predict_cancellation_risk(growth_df, sample.orders(), FIRST_SCORED_MONTH)
            .dropna()
            .toPandas()
        )
        cancelled, retained = (
            labelled.risk[labelled.cancelled == label].to_numpy()
            for label in (True, False)
        )
        assert (np.sign(cancelled[:, None] - retained).mean() + 1) / 2 >= 0.6

    def test_scores_do_not_leak_future_data(self, inputs):
        growth_df = inputs.monthly(CUSTOMER_GROWTH)
        orders_df = inputs.orders()
        within_cutoff = F.col(PERIOD_COLUMN) <= date(2024, 5, 31)
        past_orders_df = orders_df.where(
            within_cutoff & (F.col("completeddate") <= date(2024, 5, 31))
        )
        as_of_scores_df = predict_cancellation_risk(
            growth_df.where(within_cutoff), past_orders_df, FIRST_SCORED_MONTH
        )
        all_scores_df = predict_cancellation_risk(
            growth_df, orders_df, FIRST_SCORED_MONTH
        )
        may_scores_df = all_scores_df.where(F.col("month") == FIRST_SCORED_MONTH)
        assert_same_rows(
            may_scores_df.drop("cancelled"), as_of_scores_df.drop("cancelled")
        )
        assert all(0 <= risk <= 1 for risk in values(all_scores_df, "risk"))

    def test_risk_is_zero_without_training_data(self, spark, odd_dir):
        edge_cases = Inputs(spark, odd_dir)
        scores_df = predict_cancellation_risk(
            edge_cases.monthly(CUSTOMER_GROWTH), edge_cases.orders(), date(2020, 1, 1)
        )
        assert set(values(scores_df, "risk")) == {0.0}


class TestRebalancing:

    def test_moves_balance_route_loads_and_reassign_few_accounts(self, sample):
        orders_df = sample.orders()
        moves = propose_moves(orders_df, sample.payroll()).toPandas()
        assert 0 < len(moves) < 0.15 * orders_df.select("accountid").distinct().count()
        assert not moves.duplicated(["branch", "accountid"]).any()

        stops_df = orders_df.select(
            "branch", F.lower(F.rtrim("routename")), "accountid"
        ).distinct()
        stops = set(rows(stops_df))
        assert set(zip(moves.branch, moves.from_route, moves.accountid)) <= stops
        assert set(zip(moves.branch, moves.to_route)) <= {stop[:2] for stop in stops}
        for side in ("from", "to"):
            before, after = (
                (moves[f"{side}_load_{t}"] - 1).abs() for t in ("before", "after")
            )
            assert (after <= before).all() and after.mean() < before.mean() / 5
