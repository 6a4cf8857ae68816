from __future__ import annotations

import os

import pytest

from deckhand.session import build_session
from deckhand.sources.tables import SCHEMAS


def data_root(sf: str = "0.01") -> str:
    base = os.environ["TEST_DATA_DIR"]
    return f"{base.rstrip('/')}/sf{sf}"


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8, app_name="deckhand-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return data_root("0.01")


@pytest.fixture(scope="session")
def duck(root):
    import duckdb

    con = duckdb.connect()
    for name in SCHEMAS:
        path = f"{root}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


@pytest.fixture(scope="session")
def odd_root() -> str:
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/odd"


@pytest.fixture(scope="session")
def odd_duck(odd_root):
    import duckdb

    con = duckdb.connect()
    for name in SCHEMAS:
        path = f"{odd_root}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()
