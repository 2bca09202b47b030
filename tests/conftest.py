"""Shared Spark session for the tests.

The session uses a small local master; when the environment names no
checkpoint folder, a fresh temporary one is set for the test run.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from platewise import build_session


REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    # Python workers (geocoder client, feed source) import the package and the
    # test modules that define the fakes.
    os.environ["PYTHONPATH"] = os.pathsep.join(
        p for p in (REPO, os.path.join(REPO, "tests"), os.environ.get("PYTHONPATH", "")) if p)
    session = build_session("local[4]", app_name="platewise-tests", extra={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    })
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="platewise-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for files one test writes."""
    return tempfile.mkdtemp(prefix="platewise-run-")


def data_dir(scale: str) -> str:
    """Folder of the landed tables at ``scale`` under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
