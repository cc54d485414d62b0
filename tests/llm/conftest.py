"""A small local session; executors import the package from the source tree."""

import os
from pathlib import Path

import pytest

ROOT = str(Path(__file__).resolve().parents[2])


@pytest.fixture(scope="session")
def spark():
    os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])
    from supporter_analytics.session import build_session

    return build_session("corpus-tests", master="local[4]", shuffle_partitions=4)
