"""Shared pytest fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest

from tests.support.frames import write_exports
from tests.support.odd_exports import generate_edge_case_exports
from yardbook.session import build_session
from yardbook.sinks.table import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # The suite runs thousands of tiny jobs, which end before full JIT compilation pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    # Allow one retry per task, so failed tasks are rerun as they would be on a cluster.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample data directory, which holds six months of exports from a few branches."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Return a directory of small export tables in which nearly every row is an edge case."""
    return write_exports(
        tmp_path_factory.mktemp("odd"), generate_edge_case_exports(seed=1)
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
