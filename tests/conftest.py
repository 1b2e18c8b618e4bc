"""Shared fixtures: one local Spark session and the landed test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from staylake.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    s = build_session("local[4]", shuffle_partitions=4, app_name="staylake-tests")
    yield s


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def sf_small(request) -> str:
    """The small scale and the copy with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return os.path.join(data_root(), "sf0.001")
