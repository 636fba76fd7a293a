"""Shared Spark session and data folders for the tests.

The folder holding the sf0.001, sf0.01 and sf0.1 tables (and the small ``odd``
copies with nulls and repeated keys) comes from the environment variable
TEST_DATA_DIR; there is no default.
"""

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from fleetflow.session import build_session, work_root
    session = build_session("local[*]", "fleetflow-tests", shuffle_partitions=8)
    work_root(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Small copies of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")
