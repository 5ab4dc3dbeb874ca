"""The as-of join by sorting, used where the label side is too large to broadcast."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_rows, spark_rows
from conftest import data_dir
from surgeguard.operators import asof
from surgeguard.plans import labels, labels_sql


@pytest.mark.parametrize("name, sql", [("label_metrics", labels_sql.LABEL_METRICS_SQL), ("training_set", labels_sql.TRAINING_SET_SQL), ("label_log_reconcile", labels_sql.LABEL_LOG_RECONCILE_SQL)])
def test_labels_are_the_same_without_broadcasting(spark, duck_views, monkeypatch, name, sql):
    monkeypatch.setattr(asof, "MAX_BROADCAST_ROWS", -1)
    got = getattr(labels, name)(spark, data_dir("odd"))
    assert_same_rows(spark_rows(got), duck_rows(duck_views("odd"), sql, got.columns), got.columns)


def test_a_run_is_spread_over_pieces_and_labels_carry_over(spark):
    # One run made up for the test: a sample every second for an hour, three changes, and rows without a key or time.
    samples = spark.range(3600).selectExpr("1 AS run_id", "timestamp_seconds(id) AS ts", "id")
    samples = samples.union(spark.sql("SELECT null, timestamp_seconds(5), -1L UNION ALL SELECT 1, null, -2L"))
    changes = spark.createDataFrame([(1, 10, 1), (1, 700, 2), (1, 700, 3), (None, 1, 9), (1, None, 8)], "run_id int, s long, seq int").selectExpr("run_id", "timestamp_seconds(s) AS at", "seq")
    joined = asof.merge_join(samples, changes, ["run_id"], samples["ts"], "at", ["seq"], ["seq"], piece_seconds=60)
    got = {r["id"]: r["seq"] for r in joined.collect()}
    assert got == {i: None if i < 10 else 1 if i < 700 else 3 for i in range(3600)} | {-1: None, -2: None}
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(run_id#" not in "".join(line for line in plan.splitlines() if "_row" in line)
