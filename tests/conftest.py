"""Shared fixtures: one local Spark session and DuckDB views of the test tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the environment
variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

TABLES = ["net_samples", "container_stats", "task_log", "label_lines", "series_responses", "runs", "host_policies"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding the test tables")
    return root


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    from surgeguard.session import local_session, ship_package

    s = local_session(shuffle_partitions=8)
    ship_package(s)
    yield s


@pytest.fixture(scope="session")
def duck_views():
    import duckdb

    cache = {}

    def get(name: str):
        if name not in cache:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for t in TABLES:
                path = os.path.join(data_dir(name), f"{t}.parquet")
                if os.path.exists(path):
                    con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
            cache[name] = con
        return cache[name]

    return get
