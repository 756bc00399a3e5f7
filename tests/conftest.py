from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from worksledger.sources.warehouse import Warehouse


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        help="compare the jobs on this folder of TEST_DATA_DIR, not on the awkward tables",
    )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        # The tests run many short queries, so the JVM's optimizing compiler isn't worth its overhead.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "8")
        # Use a non-UTC zone, since jobs must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Manila")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(
    request: pytest.FixtureRequest,
    test_data: Path,
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    """Return the data directory used to compare jobs with their reference implementations."""
    if name := request.config.getoption("--tables", None):
        return str(test_data / name)
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(test_data / "sf0.01", data_dir)
    return str(data_dir)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure: Callable[[dict], None]) -> None:
    """Disable AQE partition coalescing so that small inputs still exercise multi-partition logic."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
