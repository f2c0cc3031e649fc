"""Test that queries return the same results from live folders and from export tables."""

import os

import pytest

from tests.support.compare import assert_same_rows
from yardbook.plans import calls
from yardbook.sources.exports import Exports
from yardbook.sources.feeds import WORK_ORDERS
from yardbook.sources.polls import write_poll_files


@pytest.fixture
def exports(spark, odd_dir):
    return Exports(spark, odd_dir)


def test_call_reports_read_live_polls_folder(spark, exports, tmp_path):
    write_poll_files(exports.polls(), f"{tmp_path}/polls")
    expected_df = calls.call_poll_gaps(spark, exports.folder)
    assert_same_rows(calls.call_poll_gaps(spark, str(tmp_path)), expected_df)
