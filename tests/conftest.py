"""Shared fixtures: one local Spark session, the test tables and a DuckDB
connection with the same tables registered as views."""

from __future__ import annotations

import os
import tempfile

import pytest

from supporter_analytics.session import build_session

from compare import duck_for

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.01") -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="supporter-analytics-tests",
        master="local[4]",
        shuffle_partitions=8,
    )
    # Tests name their own checkpoint folder; a cluster names a shared one.
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sa-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(DATA_ROOT, "odd")


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)
