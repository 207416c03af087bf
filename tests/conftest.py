"""Shared fixtures: one local Spark session and the test store folders.

The folder holding the store copies (``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``)
comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import sys

import pytest

from deedline.session import local_session

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

TABLES = ("counties", "captures", "roll_rows", "ledger_lines", "asset_rows", "worker_log", "parcel_points", "stored_records")


def store(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="deedline-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return store("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return store("odd")


def duck(root: str):
    """A DuckDB connection with the store tables of ``root`` as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con
