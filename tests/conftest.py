from __future__ import annotations

import os
from pathlib import Path

import pytest

from skytally.session import build_session
from tests.airlines import messy_airline, small_airline, write_tables
from tests.support import SMALL_PARTITION_SETTINGS, session_settings

TEST_SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "2",
    # Keep the working directory off the workers' sys.path: real executors lack this package too.
    "spark.executorEnv.PYTHONSAFEPATH": "1",
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": (
        "-Xms3g -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
    ),
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        local_cores=min(os.cpu_count(), 8), settings=TEST_SPARK_SETTINGS
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder containing the sample exports sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def export(tmp_path_factory):
    """Return a factory that writes tables (row lists) to a new folder. Omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("export"), tables)


@pytest.fixture(scope="session")
def small(export) -> str:
    return export(**small_airline())


@pytest.fixture(scope="session")
def messy(export) -> str:
    return export(**messy_airline(seed=1))


@pytest.fixture(scope="session")
def empty(export) -> str:
    return export()


@pytest.fixture
def tiny_slices(spark):
    with session_settings(spark, SMALL_PARTITION_SETTINGS):
        yield
