import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import odd_tables
from tests.support.sessions import SHORT_JOB_JVM_OPTIONS


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.driver.extraJavaOptions", SHORT_JOB_JVM_OPTIONS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Hand-written tables covering every data quality issue the jobs must handle."""
    return odd_tables.write_all(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return odd_tables.write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")
