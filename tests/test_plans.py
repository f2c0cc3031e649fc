"""Test the physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest

from tests.support.compare import assert_same_rows
from yardbook.operators.joins import lookup_join
from yardbook.plans import calls, customers, technicians
from yardbook.plans.inputs import Inputs
from yardbook.session import with_settings
from yardbook.sources.feeds import PAID_INVOICES, WORK_ORDERS


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with with_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan):
    return re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)


@pytest.fixture
def no_automatic_broadcast(spark):
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_labelling_shuffles_only_the_mapping(spark, sample_dir, plan_of):
    plan = plan_of(Inputs(spark, sample_dir).labelled_orders())
    assert "BroadcastHashJoin" in plan and len(extract_shuffle_keys(plan)) == 1


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_large_mapping_falls_back_to_shuffle_join_with_same_labels(
    spark, odd_dir, plan_of, monkeypatch
):
    broadcast_df = Inputs(spark, odd_dir).labelled_orders()
    monkeypatch.setattr("yardbook.operators.joins.MAX_BROADCAST_BYTES", 10)
    shuffled_df = Inputs(spark, odd_dir).labelled_orders()
    assert "Broadcast" not in plan_of(shuffled_df)
    assert_same_rows(shuffled_df, broadcast_df)


def test_cleaning_does_not_shuffle_rows(spark, sample_dir, plan_of):
    inputs = Inputs(spark, sample_dir)
    for cleaned_df in (inputs.monthly(PAID_INVOICES), inputs.payroll()):
        assert extract_shuffle_keys(plan_of(cleaned_df)) == []


def test_current_orders_prunes_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(technicians.technician_revenue_trend(spark, sample_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    expected_columns = {
        "woheaderid",
        "completeddate",
        "employeenumber",
        "completedamount",
        "file_date",
    }
    assert set(re.findall(r"(\w+):", read_schema)) == expected_columns


@pytest.mark.parametrize("query", [calls.call_agent_daily, calls.call_queue_hourly])
def test_poll_response_json_is_parsed_once(spark, sample_dir, plan_of, query):
    assert plan_of(query(spark, sample_dir)).count("from_json") == 1


def test_leaderboard_applies_partial_top_n_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(technicians.technician_leaderboard(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_account_ranking_sorts_within_partitions(spark, sample_dir, plan_of):
    plan = plan_of(customers.account_revenue_ranking(spark, sample_dir))
    window_partition_keys = re.findall(
        r"windowspecdefinition\((\w+)#\d+, revenue#", plan
    )
    assert set(window_partition_keys) == {"slice"}


def test_lookup_join_splits_skewed_key_when_joining_own_aggregate(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    skewed_df = session.range(100_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 > 0, 0, id) key"
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in plan_of(joined_df)
