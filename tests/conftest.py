"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os

import pytest

from tidal.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app="tidal-tests", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
