"""Series read by database and name, whatever form they are stored in."""

from __future__ import annotations

import math
import os
from datetime import datetime

import pytest

from surgeguard import schemas
from surgeguard.sinks.files import CSV_OPTIONS
from surgeguard.sources.series import read_series
from surgeguard.sources.tables import MissingSourceError

# Rows made up for the test: odd text, numbers that need all their digits, nulls and a repeat.
ROWS = [
    (1, datetime(2026, 3, 2, 0, 0, 0, 123456), 2**62, "Node-1 ", ' a,"b"\r\nc\n', 0.1 + 0.2, 5, None, 0),
    (1, datetime(2026, 3, 2, 0, 0, 0, 123456), 2**62, "Node-1 ", ' a,"b"\r\nc\n', 0.1 + 0.2, 5, None, 0),
    (2, datetime(1999, 12, 31, 23, 59, 59), -1, "node-1", "\\", 1e-300, None, 7, 8),
    (3, datetime(2026, 3, 2), 4, None, "漢\tx", None, None, None, None),
    (4, datetime(2026, 3, 2), 5, "null", "# no comment", math.inf, 1, 1, 1),
]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("store"))
    rows = spark.createDataFrame(ROWS, schemas.CONTAINER_STATS)
    turned = rows.select(*rows.columns[::-1])
    rows.write.parquet(f"{base}/landed/stats.parquet")
    turned.write.options(**CSV_OPTIONS).csv(f"{base}/exported/stats.csv")
    turned.write.option("timestampFormat", CSV_OPTIONS["timestampFormat"]).json(f"{base}/fetched/stats.json")
    turned.write.parquet(f"{base}/elsewhere")
    spark.sql("CREATE DATABASE IF NOT EXISTS kept")
    spark.sql("DROP TABLE IF EXISTS kept.stats")
    spark.catalog.createTable("kept.stats", path=f"{base}/elsewhere", source="parquet")
    yield base
    spark.sql("DROP TABLE kept.stats")


@pytest.mark.parametrize("database", ["landed", "exported", "fetched", "kept"])
def test_all_forms_give_the_same_rows(spark, store, database):
    got = read_series(spark, store, database, "stats")
    assert got.schema == schemas.CONTAINER_STATS
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, ROWS))


def test_unknown_and_doubtful_series_fail(spark, store, tmp_path):
    for database, series in (("landed", "network"), ("landed", "cpu"), ("nowhere", "stats"), ("kept", "network")):
        with pytest.raises(MissingSourceError):
            read_series(spark, store, database, series)
    for database in ("../landed", "", "a`b"):
        with pytest.raises(ValueError):
            read_series(spark, store, database, "stats")
    some = spark.createDataFrame(ROWS, schemas.CONTAINER_STATS)
    some.write.parquet(f"{tmp_path}/twice/stats.parquet")
    some.write.json(f"{tmp_path}/twice/stats.json")
    some.drop("cpu_usage").write.options(**CSV_OPTIONS).csv(f"{tmp_path}/narrow/stats.csv")
    for database in ("twice", "narrow"):
        with pytest.raises(ValueError):
            read_series(spark, str(tmp_path), database, "stats")


def test_files_of_one_folder_that_disagree_on_their_columns_fail(spark, tmp_path):
    some = spark.createDataFrame(ROWS, schemas.CONTAINER_STATS).coalesce(1)
    for k, columns in enumerate((some.columns, some.columns[::-1])):
        some.select(*columns).write.options(**CSV_OPTIONS).csv(f"{tmp_path}/{k}")
    os.makedirs(f"{tmp_path}/mixed/stats.csv")
    for k in range(2):
        part = next(f for f in os.listdir(f"{tmp_path}/{k}") if f.endswith(".csv"))
        os.link(f"{tmp_path}/{k}/{part}", f"{tmp_path}/mixed/stats.csv/{k}.csv")
    with pytest.raises(Exception, match="(?i)header"):
        read_series(spark, str(tmp_path), "mixed", "stats").collect()
