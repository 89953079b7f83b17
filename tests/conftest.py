"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (set TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="gemtrail-tests-")
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("gemtrail-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="gemtrail-case-")
