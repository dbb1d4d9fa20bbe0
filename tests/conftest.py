"""Shared fixtures: one local Spark session and the test-data folders."""

import os
import tempfile
import time

import pytest
from pyspark.sql import SparkSession


# Timestamps come back to Python in the process's local zone; pin it to UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="devicewire-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("devicewire-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch)
        .config("spark.sql.streaming.forceDeleteTempCheckpointLocation", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def odd_dir():
    """Small tables with nulls, repeated rows and repeated keys."""
    return os.path.join(_data_root(), "odd")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(_data_root(), "sf0.01")
