"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import pytest

from ledgerline.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 (and the odd-rows copy)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("spark-work")
    session = build_session("local[4]", "ledgerline-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(work / "checkpoints"),
        "spark.local.dir": str(work / "local"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
