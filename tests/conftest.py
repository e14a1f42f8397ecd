"""Shared Spark session and test-data locations."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from portolan.session import build_session


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1; must be given by TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", app_name="portolan-tests",
                            conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        # The shared folder is unset here, so tests use a fresh local one.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="portolan-tests-"))
    yield session


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for one test's stored tables."""
    return tempfile.mkdtemp(prefix="portolan-test-")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return f"{data_dir()}/sf0.01"
