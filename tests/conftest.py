"""Shared fixtures: a local Spark session, the table folders, DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from taxilens.session import build_session

TABLES = ("trips", "trip_export_lines", "community_areas")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_folder(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "taxilens-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="taxilens-test-"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="taxilens-test-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con
