"""Test that retries are idempotent when a task fails after completing its work."""

from tests.support.compare import rows
from tests.support.faults import fail_first_attempts
from yardbook.plans.inputs import Inputs
from yardbook.reports.accounts import revenue_ranking
from yardbook.sources.feeds import WORK_ORDERS
from yardbook.sources.landing import Landing


def test_retried_restore_leaves_no_partial_or_extra_files(spark, odd_dir, tmp_path):
    archive_df = Inputs(spark, odd_dir).archived_files()
    landing = Landing(spark, str(tmp_path)).restore(fail_first_attempts(archive_df))
    sizes = rows(landing.list_files(), "file_path", "size_bytes")
    assert sizes == rows(archive_df.selectExpr("file_path", "length(file_bytes)"))
