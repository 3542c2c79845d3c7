"""Shared fixtures: one local Spark session and the test data folders.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders; there is deliberately no default.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import SparkSession

from farebox.session import ensure_checkpoint_dir

# Collected timestamps are converted in the Python process zone; pin it to UTC.
os.environ["TZ"] = "UTC"
time.tzset()


def _data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("farebox-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="farebox-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{_data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{_data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{_data_dir()}/odd"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="farebox-test-")
