"""Fixtures: one local Spark session for all tests and the table folders."""

from __future__ import annotations

import os

import pytest

from gleaner.session import build_session
from helpers import data_dir

os.environ.setdefault("TZ", "UTC")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", 8, app_name="gleaner-tests",
                            extra={"spark.sql.session.timeZone": "UTC",
                                   "spark.checkpoint.dir": str(tmp_path_factory.mktemp("work"))})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf01() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.001")
