"""Shared fixtures: a local Spark session, the test-data folders and a DuckDB
connection with the source tables registered as views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from staffline.session import build_session

TABLES = ("employees", "departments", "dept_emp", "dept_manager", "salaries", "statement_lines")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="staffline-tests-")
    session = build_session("local[4]", 4, extra={"spark.checkpoint.dir": checkpoint})
    session.sparkContext.setCheckpointDir(checkpoint)
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    folder = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    alt = data_dir("odd")
    if os.path.isdir(alt):
        return alt
    if os.path.isdir(folder):
        return folder
    pytest.skip("no folder of odd rows next to the test data")
