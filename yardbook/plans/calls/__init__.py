"""Call desk queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from yardbook.plans.inputs import Inputs, create_scratch_warehouse
from yardbook.reports import calls
from yardbook.session import create_scratch_path
from yardbook.sources.polls import parse_polls, read_poll_files, write_poll_files


def call_payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each poll response for use in the snapshot.

    One row per poll, with a ``status`` of http_error, malformed, no_group, incomplete or ok.
    """
    return calls.poll_statuses(_load_parsed_polls(spark, data_dir))


def call_agent_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls answered, received and made per agent and day.

    The phone system reports cumulative counters that reset at midnight and on restart. Daily
    counts are the sum of the counter increments, with any decrease treated as a reset.
    """
    return calls.agent_daily_calls(_load_parsed_polls(spark, data_dir))


def call_queue_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls queued and abandoned per desk and hour.

    Derived from cumulative counters, as for agents. The abandon rate shows the hours in which a
    desk is understaffed.
    """
    return calls.hourly_queue(_load_parsed_polls(spark, data_dir))


def agent_presence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's continuous sessions in one presence state.

    One row per session, which ends when the state changes or after a gap of over 15 minutes.
    """
    return calls.presence_spells(_load_parsed_polls(spark, data_dir))


def call_poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a desk's snapshot was stale.

    One row per gap of over 7.5 minutes between valid polls. A gap with no ``failed_polls``
    indicates a poller outage; otherwise the phone system was down.
    """
    return calls.find_poll_gaps(_load_parsed_polls(spark, data_dir))


def _load_parsed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_polls(Inputs(spark, data_dir).polls())
