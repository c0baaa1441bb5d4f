"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1 (and the
``odd`` tables with nulls, repeated rows and repeated keys beside them).
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from candlewick.session import build_session


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def scale_dir(name: str) -> str:
    root = data_root()
    candidates = [root / name, root.parent / name]
    for c in candidates:
        if c.exists():
            return str(c)
    pytest.skip(f"test tables {name} not found")


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        master="local[4]",
        app_name="candlewick-tests",
        shuffle_partitions=8,
        extra={"spark.checkpoint.dir": folder, "spark.sql.warehouse.dir": folder + "/warehouse"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def out_root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
