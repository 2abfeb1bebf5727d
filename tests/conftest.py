"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from uptake.session import create_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1",
                    returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    session = create_session(master="local[4]", app_name="uptake-tests", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="uptake-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
