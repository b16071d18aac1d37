"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tablework.session import get_session
from tests.support import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session in a time zone with DST, to expose any time zone dependence. Tasks get two attempts."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*, 2]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(tables):
    return str(tables / "sf0.01")


@pytest.fixture(scope="session")
def large(tables):
    return str(tables / "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    """Small edge-case tables with ties, nulls, duplicates, hot keys and boundary values for every rule."""
    return awkward.write_all(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins so that tiny inputs are planned like large ones."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key in conf:
        spark.conf.unset(key)
