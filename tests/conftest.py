"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
import tempfile
import time
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))
os.environ["TZ"] = "UTC"
os.environ["PYTHONPATH"] = str(ROOT) + os.pathsep + os.environ.get("PYTHONPATH", "")

time.tzset()


@pytest.fixture(scope="session")
def spark():
    from shelfwise.session import build_session
    session = build_session("local[4]", extra={"spark.sql.shuffle.partitions": "8",
                                               "spark.driver.memory": "6g"})
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-test-ck-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return str(data_dir / "sf0.001")
