"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from crescendo.operators.skew import (
    MAX_BROADCAST_BYTES_SETTING,
    MAX_GROUP_ROWS_SETTING,
    TASK_BYTES_SETTING,
)
from crescendo.session import build_session
from crescendo.sources.schemas import SCHEMAS
from tests.tables import generate_dirty_tables, write_tables

# The tests run thousands of tiny jobs, so the C1 JIT compiler is sufficient.
JAVA_OPTIONS = (
    "-XX:+UseParallelGC -Xms4g -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1"
)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": JAVA_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), generate_dirty_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), {table: [] for table in SCHEMAS}
    )


@pytest.fixture
def limits(spark):
    """Lower the group size and broadcast thresholds for one test, so small inputs exercise the skew handling paths."""

    def set_limits(
        group_rows: int | None = None, broadcast_bytes: int | None = None
    ) -> None:
        for setting, value in (
            (MAX_GROUP_ROWS_SETTING, group_rows),
            (MAX_BROADCAST_BYTES_SETTING, broadcast_bytes),
        ):
            if value is not None:
                spark.conf.set(setting, value)

    yield set_limits
    spark.conf.unset(MAX_GROUP_ROWS_SETTING)
    spark.conf.unset(MAX_BROADCAST_BYTES_SETTING)


@pytest.fixture
def task_bytes(spark):
    """Lower the target bytes per task for one test, so small inputs need more tasks than the session default."""
    yield lambda size: spark.conf.set(TASK_BYTES_SETTING, size)
    spark.conf.unset(TASK_BYTES_SETTING)
