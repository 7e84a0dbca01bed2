"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR
environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from stratus.session import build_session

TABLES = ["weather_obs", "obs_feed_lines", "station_coords", "station_climate", "fare_trips"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="stratus-tests",
                            shared_folder=tempfile.mkdtemp(prefix="stratus-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``folder``."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
