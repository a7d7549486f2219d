"""Shared fixtures for the Spark session and test data folders."""

import os
from contextlib import ExitStack

import pytest

from footfall.session import build_session, overridden
from tests import odd_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a small Spark session with task retries and a deliberately non-UTC time zone."""
    session = build_session(
        "footfall tests",
        {
            "spark.master": "local[8,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Provide a function that overrides Spark settings for the duration of one test."""
    with ExitStack() as stack:

        def apply_overrides(overrides):
            for key, value in overrides.items():
                stack.enter_context(overridden(spark, key, value))

        yield apply_overrides


@pytest.fixture
def several_partitions(settings):
    """Disable AQE coalescing so that small shuffles keep multiple partitions, like large ones."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(params=["busy", "crowded"])
def split_users(request, monkeypatch, several_partitions):
    """Force skew handling for some ``odd_shop`` users, with and without a hot time slot."""
    stub_result = ["kiosk", "ann", "bo", "lost", ""], request.param == "crowded"
    monkeypatch.setattr(
        "footfall.operators.timelines.find_busy_users", lambda *_: stub_result
    )


@pytest.fixture(scope="session")
def medium_dir():
    """Return the path to a dataset of about 13,000 events with typical data quality issues."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return the path to a dataset large enough to test model accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write a small synthetic shop dataset with many edge cases and return its path."""
    return odd_shop.write(tmp_path_factory.mktemp("odd_shop"))
