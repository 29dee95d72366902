"""Shared fixtures for the Spark session, test data and output folders."""

import os
from pathlib import Path

import pytest

from loadloom.operators.hot_keys import HOT_KEY_ROWS_SETTING
from loadloom.session import build_session
from loadloom.sources.workspace import Workspace


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST to expose any dependence on the session zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace.open(spark, str(tmp_path / "output"))


@pytest.fixture
def hot_keys(spark):
    """Lower the hot-key threshold so that small test inputs trigger skew handling."""
    spark.conf.set(HOT_KEY_ROWS_SETTING, "25")
    yield
    spark.conf.unset(HOT_KEY_ROWS_SETTING)
