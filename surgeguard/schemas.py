"""Declared schemas of the telemetry tables.

Tables are always read with these schemas, never inferred, so a renamed or
retyped column fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

NET_SAMPLES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("sequence_number", T.LongType()),
        T.StructField("hostname", T.StringType()),
        T.StructField("interface_name", T.StringType()),
        T.StructField("network_in_bytes", T.LongType()),
        T.StructField("network_out_bytes", T.LongType()),
    ]
)

CONTAINER_STATS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("sequence_number", T.LongType()),
        T.StructField("hostname", T.StringType()),
        T.StructField("container_name", T.StringType()),
        T.StructField("cpu_usage", T.DoubleType()),
        T.StructField("memory_usage", T.LongType()),
        T.StructField("rx_bytes", T.LongType()),
        T.StructField("tx_bytes", T.LongType()),
    ]
)

TASK_LOG = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("task", T.StringType()),
        T.StructField("users", T.LongType()),
        T.StructField("target", T.StringType()),
    ]
)

LABEL_LINES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

SERIES_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("db_name", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("scenario", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("primary_host", T.StringType()),
        T.StructField("standby_host", T.StringType()),
        T.StructField("servers", T.IntegerType()),
        T.StructField("note", T.StringType()),
    ]
)

HOST_POLICIES = T.StructType(
    [
        T.StructField("hostname", T.StringType()),
        T.StructField("low_in", T.LongType()),
        T.StructField("high_in", T.LongType()),
        T.StructField("baseline", T.LongType()),
        T.StructField("ratio_inout", T.DoubleType()),
        T.StructField("tolerance", T.IntegerType()),
    ]
)

# Table name -> declared schema.
TABLES = {
    "net_samples": NET_SAMPLES,
    "container_stats": CONTAINER_STATS,
    "task_log": TASK_LOG,
    "label_lines": LABEL_LINES,
    "series_responses": SERIES_RESPONSES,
    "runs": RUNS,
    "host_policies": HOST_POLICIES,
}

# Columns of one controller decision, shared by batch, incremental and stream.
DECISIONS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("hostname", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("sequence_number", T.LongType()),
        T.StructField("n_samples", T.IntegerType()),
        T.StructField("n_high", T.IntegerType()),
        T.StructField("n_low", T.IntegerType()),
        T.StructField("n_idle", T.IntegerType()),
        T.StructField("n_skewed", T.IntegerType()),
        T.StructField("action", T.StringType()),
        T.StructField("scaled_out", T.BooleanType()),
    ]
)

ACTIONS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("hostname", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("sequence_number", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)
