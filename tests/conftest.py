"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from habitlens.session import build_session
from tests import awkward

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session in a daylight saving time zone; results must not depend on the time zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # The suite's thousands of tiny jobs run faster without the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("habitlens-tests", "local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the directory of the smallest realistic dataset."""
    return _get_tables_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the directory of a realistic dataset large enough to train models on."""
    return _get_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the directory of a realistic dataset that spans many cells, buckets and tiles."""
    return _get_tables_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write synthetic tables with nulls, ties, duplicates, skewed keys and malformed text."""
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def tables_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the small and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_slices(configure) -> None:
    """Disable AQE partition coalescing so that tiny tables still span multiple partitions."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def _get_tables_dir(scale_factor: str) -> str:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(data_dir, scale_factor)
