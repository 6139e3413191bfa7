"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
# Python workers start from their own environment, so give them the package too.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in [ROOT, os.environ.get("PYTHONPATH", "")] if p)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    work = tempfile.mkdtemp(prefix="sapor-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("sapor-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{work}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def rows(df, *order):
    """Collected rows as plain tuples, sorted for comparison."""
    return sorted(tuple(r) for r in df.select(*order).collect()) if order else sorted(tuple(r) for r in df.collect())
