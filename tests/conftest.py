"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` must name the folder that holds ``sf0.001``, ``sf0.01``
and ``sf0.1``; the small table copy with nulls and repeated keys sits in
``odd`` beside it.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from ovenline.session import build_session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return str(data_root.parent / "odd" if not (data_root / "odd").exists() else data_root / "odd")


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="ovenline-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session("local[8]", shuffle_partitions=8, app="ovenline-tests")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()
