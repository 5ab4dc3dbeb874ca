"""Every query with a SQL statement of its result, compared with it on the
test tables and on the odd copy (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_rows, spark_rows
from conftest import data_dir
from surgeguard.plans import detect, detect_sql, export, export_sql, labels, labels_sql

CASES = {
    "scaling_decisions": (detect.scaling_decisions, detect_sql.SCALING_DECISIONS_SQL),
    "scale_up_vote": (detect.scale_up_vote, detect_sql.SCALE_UP_VOTE_SQL),
    "scale_down_vote": (detect.scale_down_vote, detect_sql.SCALE_DOWN_VOTE_SQL),
    "baseline_vote": (detect.baseline_vote, detect_sql.BASELINE_VOTE_SQL),
    "ddos_vote": (detect.ddos_vote, detect_sql.DDOS_VOTE_SQL),
    "action_counts": (detect.action_counts, detect_sql.ACTION_COUNTS_SQL),
    "policy_thresholds": (detect.policy_thresholds, detect_sql.POLICY_THRESHOLDS_SQL),
    "policy_decision_diff": (detect.policy_decision_diff, detect_sql.POLICY_DECISION_DIFF_SQL),
    "window_trace": (detect.window_trace, detect_sql.WINDOW_TRACE_SQL),
    "scale_out_intervals": (detect.scale_out_intervals, detect_sql.SCALE_OUT_INTERVALS_SQL),
    "scale_out_share": (detect.scale_out_share, detect_sql.SCALE_OUT_SHARE_SQL),
    "mitigation_bursts": (detect.mitigation_bursts, detect_sql.MITIGATION_BURSTS_SQL),
    "controller_state_table": (detect.controller_state_table, detect_sql.CONTROLLER_STATE_TABLE_SQL),
    "sample_gaps": (detect.sample_gaps, detect_sql.SAMPLE_GAPS_SQL),
    "window_count": (detect.window_count, detect_sql.WINDOW_COUNT_SQL),
    "server_load_share": (detect.server_load_share, detect_sql.SERVER_LOAD_SHARE_SQL),
    "poll_windows": (detect.poll_windows, detect_sql.POLL_WINDOWS_SQL),
    "action_sink": (detect.action_sink, export_sql.ACTION_SINK_SQL),
    "kill_matches": (labels.kill_matches, labels_sql.KILL_MATCHES_SQL),
    "active_users": (labels.active_users, labels_sql.ACTIVE_USERS_SQL),
    "attack_flags": (labels.attack_flags, labels_sql.ATTACK_FLAGS_SQL),
    "attack_episodes": (labels.attack_episodes, labels_sql.ATTACK_EPISODES_SQL),
    "label_metrics": (labels.label_metrics, labels_sql.LABEL_METRICS_SQL),
    "stats_training_set": (labels.stats_training_set, labels_sql.STATS_TRAINING_SET_SQL),
    "decision_labels": (labels.decision_labels, labels_sql.DECISION_LABELS_SQL),
    "decision_label_agreement": (labels.decision_label_agreement, labels_sql.DECISION_LABEL_AGREEMENT_SQL),
    "detection_latency": (labels.detection_latency, labels_sql.DETECTION_LATENCY_SQL),
    "run_summary": (labels.run_summary, labels_sql.RUN_SUMMARY_SQL),
    "label_log_read": (labels.label_log_read, labels_sql.LABEL_LOG_READ_SQL),
    "training_set": (labels.training_set, labels_sql.TRAINING_SET_SQL),
    "label_log_reconcile": (labels.label_log_reconcile, labels_sql.LABEL_LOG_RECONCILE_SQL),
    "label_log_write": (export.label_log_write, labels_sql.LABEL_LOG_WRITE_SQL),
    "label_log_io": (export.label_log_io, labels_sql.LABEL_LOG_IO_SQL),
    "series_scan": (export.series_scan, export_sql.SERIES_SCAN_SQL),
    "project_counters": (export.project_counters, export_sql.PROJECT_COUNTERS_SQL),
    "filter_tags": (export.filter_tags, export_sql.FILTER_TAGS_SQL),
    "filter_regex": (export.filter_regex, export_sql.FILTER_REGEX_SQL),
    "threshold_flags": (export.threshold_flags, export_sql.THRESHOLD_FLAGS_SQL),
    "inout_ratio": (export.inout_ratio, export_sql.INOUT_RATIO_SQL),
    "latest_n": (export.latest_n, export_sql.LATEST_N_SQL),
    "latest_n_global": (export.latest_n_global, export_sql.LATEST_N_GLOBAL_SQL),
    "container_lifetimes": (export.container_lifetimes, export_sql.CONTAINER_LIFETIMES_SQL),
    "net_samples_ingest": (export.net_samples_ingest, export_sql.NET_SAMPLES_INGEST_SQL),
    "container_stats_ingest": (export.container_stats_ingest, export_sql.CONTAINER_STATS_INGEST_SQL),
    "csv_export": (export.primary_host_export, export_sql.CSV_EXPORT_SQL),
    "selection_export": (export.serving_counters_export, export_sql.SELECTION_EXPORT_SQL),
}

JSON_COLUMNS = {"action_sink": ("payload",)}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, duck_views, name, dataset):
    fn, sql = CASES[name]
    df = fn(spark, data_dir(dataset))
    cols = df.columns
    assert_same_rows(spark_rows(df), duck_rows(duck_views(dataset), sql, cols), cols, JSON_COLUMNS.get(name, ()))
