"""Shared fixtures: a small local Spark session and the test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from touchtrail.settings import BROADCAST_BYTES, ROWS_PER_PART

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session that allows two attempts per task.

    The session time zone is deliberately far from UTC, since no result should depend on it.
    """
    session = (
        SparkSession.builder.master("local[4,2]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(configure):
    """Force large-scale code paths on small data: split skewed keys and disable lookup broadcasts."""
    configure(ROWS_PER_PART.name, 10)
    configure(BROADCAST_BYTES.name, 0)


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_data_dir(
        tmp_path_factory.mktemp("odd"), **made_up.generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_data_dir(tmp_path_factory.mktemp("empty"))
