"""Shared fixtures: one local session and the test-data folders.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


@pytest.fixture(scope="session")
def spark():
    from ingestwatch.session import build_session

    session = build_session("local[4]", "ingestwatch-tests",
                            {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    conf_dir = session.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not (conf_dir or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    odd_dir = data_dir / "odd"
    if not odd_dir.exists():
        pytest.skip("no odd-rows tables next to the scale folders")
    return str(odd_dir)


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
