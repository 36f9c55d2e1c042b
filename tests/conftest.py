"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tallymap.session import create_session
from tallymap.sources.store import Store
from tests.odd_rows import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "3",
        # Results must not depend on the session time zone, so test with a large UTC offset.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("local[8]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _test_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_dir():
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _test_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write a dataset whose tables are all empty except for one row in `stats_files`."""
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        stats_files=[{"file_name": "voter_stats_20251104.txt"}],
    )


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "output"))
