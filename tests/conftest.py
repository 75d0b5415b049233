"""Shared fixtures for Spark sessions, datasets and scratch tables."""

import os
import uuid
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from bookwright.operators.skew import BROADCAST_KEYS, HOT_GROUP_ROWS
from bookwright.session import build_session
from tests.awkward import write_edge_case_dataset
from tests.topic import Topic


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A session with a large UTC offset, to expose any dependence on the session time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.default.parallelism": "4",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def slicing_spark(spark) -> SparkSession:
    """A session with low thresholds, so that small inputs exercise the large-data code paths.

    The hot-group threshold is 12 rows, and only some micro-batches are small enough to broadcast
    their keys.
    """
    session = spark.newSession()
    session.conf.set(HOT_GROUP_ROWS, "12")
    session.conf.set(BROADCAST_KEYS, "130")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """The directory of a small edge-case dataset with ties, nulls and extreme values."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(data_dir, seed=7)
    return str(data_dir)


@pytest.fixture
def database(spark) -> str:
    """The name of a new, empty database."""
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


@pytest.fixture
def topic(spark, tmp_path, database) -> Topic:
    """A new, empty topic."""
    return Topic(spark, tmp_path, database)
