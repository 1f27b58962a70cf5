"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` must name the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``; there is no default.
"""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import SparkSession

from equiframe.session import NAMESPACE_CONF, build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01, sf0.1 and odd")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def sf_small(data_dir: str) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_dir: str) -> str:
    return f"{data_dir}/odd"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", app_name="equiframe-tests", shuffle_partitions=8,
                            extra={"spark.ui.showConsoleProgress": "false",
                                   "spark.sql.adaptive.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    # Tests run on one machine, so a fresh local folder stands in for the
    # cluster's shared checkpoint folder when none is configured.
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="equiframe-tests-", dir="/tmp"))
    # A fresh state namespace per test run, so stateful jobs start empty.
    session.conf.set(NAMESPACE_CONF, f"tests-{uuid.uuid4().hex[:12]}")
    yield session
    session.stop()


def rows_as_dicts(df, order_by=None):
    """Collect a small result as a list of dicts, sorted for stable comparison."""
    out = [r.asDict(recursive=True) for r in df.collect()]
    if order_by:
        out.sort(key=lambda d: tuple((d[k] is not None, d[k]) for k in order_by))
    return out
