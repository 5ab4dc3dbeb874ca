"""The chunked plans, used when a key is too big for one task, give the
same results as the SQL statements.  Chunking is forced here with a row
limit of one per key and chunks of 45 seconds, so every key is split at
many boundaries."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_rows, spark_rows
from conftest import data_dir
from surgeguard.operators import windows
from surgeguard.plans import detect, detect_sql, labels, labels_sql

CASES = {
    "scaling_decisions": (detect.scaling_decisions, detect_sql.SCALING_DECISIONS_SQL),
    "policy_thresholds": (detect.policy_thresholds, detect_sql.POLICY_THRESHOLDS_SQL),
    "window_trace": (detect.window_trace, detect_sql.WINDOW_TRACE_SQL),
    "poll_windows": (detect.poll_windows, detect_sql.POLL_WINDOWS_SQL),
    "scale_out_intervals": (detect.scale_out_intervals, detect_sql.SCALE_OUT_INTERVALS_SQL),
    "scale_out_share": (detect.scale_out_share, detect_sql.SCALE_OUT_SHARE_SQL),
    "mitigation_bursts": (detect.mitigation_bursts, detect_sql.MITIGATION_BURSTS_SQL),
    "controller_state_table": (detect.controller_state_table, detect_sql.CONTROLLER_STATE_TABLE_SQL),
    "sample_gaps": (detect.sample_gaps, detect_sql.SAMPLE_GAPS_SQL),
    "decision_labels": (labels.decision_labels, labels_sql.DECISION_LABELS_SQL),
}


@pytest.fixture
def forced_chunks(monkeypatch):
    monkeypatch.setattr(windows, "MAX_ROWS_PER_KEY", 1)
    monkeypatch.setattr(windows, "DEFAULT_CHUNK_SECONDS", 45)


@pytest.mark.parametrize("name", sorted(CASES))
def test_chunked_plan_matches_sql(spark, duck_views, forced_chunks, name):
    fn, sql = CASES[name]
    df = fn(spark, data_dir("odd"))
    cols = df.columns
    assert_same_rows(spark_rows(df), duck_rows(duck_views("odd"), sql, cols), cols)


def test_chunked_poll_cadence_equals_unchunked(spark, monkeypatch):
    plain = spark_rows(detect.poll_cadence_decisions(spark, data_dir("sf0.001")))
    monkeypatch.setattr(windows, "MAX_ROWS_PER_KEY", 1)
    monkeypatch.setattr(windows, "DEFAULT_CHUNK_SECONDS", 45)
    df = detect.poll_cadence_decisions(spark, data_dir("sf0.001"))
    assert_same_rows(spark_rows(df), plain, df.columns)


def test_session_setting_forces_chunks(spark, duck_views):
    spark.conf.set("surgeguard.chunk.seconds", "60")
    try:
        df = detect.scaling_decisions(spark, data_dir("sf0.001"))
        plan = df._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("surgeguard.chunk.seconds")
    assert "_chunk" in plan
    cols = df.columns
    assert_same_rows(spark_rows(df), duck_rows(duck_views("sf0.001"), detect_sql.SCALING_DECISIONS_SQL, cols), cols)
