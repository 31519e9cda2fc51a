"""Shared fixtures: one local Spark session and a DuckDB view of the test tables."""

from __future__ import annotations

import os
import tempfile
import time
from pathlib import Path

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

from pyspark.sql import SparkSession

from tests.compare import duckdb_views


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("sparkvault-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root() / "odd")


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    return duckdb_views(sf001)
