"""Shared pytest fixtures. The TEST_DATA_DIR environment variable points to the sample tables."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from millrace.session import build_session
from tests.support import LARGE_TABLE_CONF, settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "millrace-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone, so test in one with a UTC offset and daylight saving time.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture
def large_table_plans(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_plan(request: pytest.FixtureRequest) -> None:
    """Run a test once with the small-table plans and once with the distributed ones."""
    if request.param == "large":
        request.getfixturevalue("large_table_plans")


def _get_sample_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set the environment variable TEST_DATA_DIR to the folder that holds {scale}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
