"""Shared SparkSession and data directory fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from logstrata.session import local_session
from tests.samples import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a SparkSession in a time zone with daylight saving time to expose time zone dependencies."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        # Keep small tables spread over several tasks to catch bugs at partition boundaries.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = local_session(
        str(tmp_path_factory.mktemp("spark")), settings=settings, task_attempts=4
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset: five weeks of a small shop's traffic."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to a dataset large enough to evaluate models and estimates."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Create a directory of small edge-case tables with ties, boundary values and malformed text."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")
