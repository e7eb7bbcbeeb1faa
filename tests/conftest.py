"""Shared fixtures: one local Spark session and the table folders."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root(scale: str) -> str:
    """Folder holding one scale of the tables, under ``TEST_DATA_DIR``."""
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    from rasflow.session import build_session

    folder = tempfile.mkdtemp(prefix="rasflow-tests-")
    session = build_session(
        "rasflow-tests",
        master="local[4]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "4",
            "spark.checkpoint.dir": folder,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    return data_root("odd")
