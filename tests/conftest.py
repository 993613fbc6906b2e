"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, from TEST_DATA_DIR."""
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    return f"{base.rstrip('/')}/{scale}"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    work = tempfile.mkdtemp(prefix="spillway-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("spillway-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", f"{work}/catalog")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{work}/checkpoints")
        session.conf.set("spark.checkpoint.dir", f"{work}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def oracle_dir(request) -> str:
    """Tables the DuckDB comparisons run on: a regular scale and the odd-rows copy."""
    return data_dir(request.param)
