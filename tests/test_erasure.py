"""Tests for erasing former customers' data. All names, addresses and notes are synthetic."""

from datetime import date

import pytest

from tests.support.compare import rows
from tests.support.frames import frame
from yardbook.jobs.erasure import erase_former_customers
from yardbook.operators import joins
from yardbook.sources.feeds import CUSTOMER_GROWTH

MARCH = date(2024, 3, 1)
APRIL = date(2024, 4, 1)
RUN_DATE = date(2024, 7, 4)
OLD_WEEK = date(2024, 3, 3)
SIXTY_DAYS_AGO = date(2024, 5, 5)
GONE = 1
RESUBSCRIBED = 2
SERVED_LATELY = 3
NEVER_SUBSCRIBED = 4
ACCOUNTS = [None, 0, GONE, GONE, RESUBSCRIBED, SERVED_LATELY, NEVER_SUBSCRIBED]
PROGRAMS = [
    (0, APRIL, 0.0),
    (GONE, MARCH, 1.0),
    (GONE, APRIL, 0.0),
    (RESUBSCRIBED, MARCH, 0.0),
    (RESUBSCRIBED, APRIL, 0.0),
    (RESUBSCRIBED, APRIL, 1.0),
    (SERVED_LATELY, APRIL, 0.0),
]


def get_shuffle_write_bytes(spark):
    spark_context = spark.sparkContext._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_sparse_join_is_exact_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "_FILTER_WORDS", 4)
    visits_df = spark.range(1000).selectExpr("nullif(id % 500 - 250, 7) account", "id")
    former_accounts_df = spark.range(-300, 300, 5).selectExpr(
        "int(id) account", "true former"
    )
    expected = rows(visits_df.join(former_accounts_df, "account", "left"))
    assert (
        rows(joins.sparse_join(visits_df, former_accounts_df, "account", ["id"]))
        == expected
    )
