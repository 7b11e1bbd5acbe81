import os
from pathlib import Path

import pytest

from gradestar.session import build_session, session_setting
from tests.odd_tables import write_edge_case_tables
from tests.support import INPUT_TABLES, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with midnight DST transitions to expose time zone dependencies."""
    session = build_session(
        "gradestar-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    """Disable partition coalescing and automatic broadcast joins so small inputs exercise large-data plans."""
    with (
        session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        yield


def sample_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(directory)
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        write_table(directory, table, [])
    return str(directory)


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Return a temporary directory path for input tables written by the test."""
    return str(tmp_path / "input")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
