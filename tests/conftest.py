"""Shared fixtures: one local Spark session and the data folders named by TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from jobsift.runtime import local_session


def data_dir(name: str) -> str:
    """Folder ``name`` (sf0.001, sf0.01, odd, ...) below TEST_DATA_DIR."""
    base = os.environ["TEST_DATA_DIR"]
    return str(Path(base) / name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(app="jobsift-tests", cores=4, shuffle_partitions=8)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="jobsift-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
