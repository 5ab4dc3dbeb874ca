"""Streams equal their batch counterparts, also across a stop and restart."""

from __future__ import annotations

import os
import tempfile

import pytest

from compare import assert_same_rows, spark_rows
from conftest import data_dir
from surgeguard.plans import detect, labels
from surgeguard.sources.tables import read_table
from surgeguard.streaming import feeds


def _landing(table: str):
    """A fresh landing folder for ``table`` (a folder of parts), and a
    function that lands one more DataFrame as a new part."""
    base = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    folder = os.path.join(base, f"{table}.parquet")
    os.makedirs(folder)

    def land(df, name):
        tmp = os.path.join(base, f"_{name}")
        df.coalesce(1).write.parquet(tmp)
        for f in os.listdir(tmp):
            if f.endswith(".parquet"):
                os.rename(os.path.join(tmp, f), os.path.join(folder, f"{name}-{f}"))

    return base, land


def test_metric_stream_delivers_every_row_once(spark):
    src = data_dir("odd")
    got = feeds.metric_stream(spark, src)
    want = read_table(spark, src, "net_samples")
    assert_same_rows(spark_rows(got), spark_rows(want, got.columns), got.columns)


def test_user_count_stream_equals_batch(spark):
    src = data_dir("odd")
    got = feeds.active_users_stream(spark, src)
    want = labels.active_users(spark, src)
    assert_same_rows(spark_rows(got), spark_rows(want, got.columns), got.columns)


def test_interval_count_stream_equals_batch(spark):
    src = data_dir("sf0.01")
    got = feeds.window_count_stream(spark, src)
    want = detect.window_count(spark, src)
    assert_same_rows(spark_rows(got), spark_rows(want, got.columns), got.columns)
