"""Shared fixtures for the Spark session and sample data."""

import os
from pathlib import Path

import pytest

from fleetdeed.session import build_session
from tests.messy import write_messy_folder
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn600m",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample tables with about ten thousand ownership records."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Sample tables with about a thousand ownership records."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    """Small random tables with many key collisions and edge-case values."""
    return write_messy_folder(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Empty tables."""
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session options, and restore them after the test."""
    original_options = {}

    def set_options(options: dict[str, object]) -> None:
        for name, value in options.items():
            original_options.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_options.items():
        spark.conf.set(name, value)


@pytest.fixture
def scattered(configure):
    """Split even small inputs across several partitions and Arrow batches to mimic large data."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )
