from pathlib import Path
from types import SimpleNamespace

import pytest

from yardbook.errors import YardbookError
from yardbook.session import (
    run_in_parallel,
    materialize,
    create_scratch_path,
    scratch_scope,
)


def get_input_file_path(df):
    return Path(df.inputFiles()[0].removeprefix("file:")).resolve()


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir")).resolve()
    assert get_input_file_path(materialize(spark.range(3))).is_relative_to(
        checkpoint_dir
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_path = get_input_file_path(materialize(spark.range(3)))
    with scratch_scope(spark):
        (scoped_path,) = run_in_parallel(
            spark, lambda: get_input_file_path(materialize(spark.range(3)))
        )
        assert scoped_path.exists()
    assert unscoped_path.exists() and not scoped_path.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(YardbookError, match="spark.checkpoint.dir"):
        create_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "step")


def test_run_in_parallel_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
