"""Fault injection helpers for testing job failures and task retries."""

from contextlib import contextmanager

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from yardbook.folders import Folder

INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stopping_before_commit(table_name):
    """Inject a failure just before a commit to ``table_name`` and assert that the block raises it."""
    original_publish = Folder.publish_text

    def publish_or_fail(folder, name, text):
        if folder.qualified.endswith(f"/warehouse/{table_name}/_versions"):
            raise OSError(INJECTED_FAILURE_MESSAGE)
        return original_publish(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Folder, "publish_text", publish_or_fail)
        yield


def inject_failure(df, condition):
    """Return the same rows, but fail any task that evaluates a row matching ``condition``."""
    return df.filter(
        F.when(F.expr(condition), F.raise_error(INJECTED_FAILURE_MESSAGE)).otherwise(
            True
        )
    )


def fail_first_attempts(df):
    """Return the same rows, but fail each task's first attempt after it has emitted all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)
