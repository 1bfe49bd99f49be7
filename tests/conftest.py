"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from clinicstar.operators.sizing import Limit
from clinicstar.session import build_session
from clinicstar.sources.scratch import scratch_scope
from tests.samples import write_empty_feeds, write_edge_case_feeds
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone with daylight saving time, which must not affect results."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The optimizing JIT compiler costs more time than it saves on thousands of tiny jobs.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def tidy_scratch() -> Iterator[None]:
    with scratch_scope():
        yield


@pytest.fixture(params=["whole groups", "split groups"])
def either_layout(request, spark) -> Iterator[None]:
    """Run a test twice: with default settings, and with skew handling forced on small groups."""
    skew_settings = {
        Limit.HOT_GROUP_ROWS.setting: "4",
        Limit.SMALL_INPUT_BYTES.setting: "0",
    }
    with settings(spark, skew_settings if request.param == "split groups" else {}):
        yield


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_feeds(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_feeds(tmp_path_factory.mktemp("empty"))
