"""Store-query, landing and command queries stated as plain SQL (DuckDB
dialect) over the landed tables, as test oracles for
:mod:`surgeguard.plans.export` and the command sink."""

from surgeguard.plans.detect_sql import SCALING_DECISIONS_SQL

SAMPLE_COLUMNS = "run_id, ts, sequence_number, hostname, interface_name, network_in_bytes, network_out_bytes"
STATS_COLUMNS = "run_id, ts, sequence_number, hostname, container_name, cpu_usage, memory_usage, rx_bytes, tx_bytes"

SERIES_SCAN_SQL = f"SELECT {SAMPLE_COLUMNS} FROM net_samples"

PROJECT_COUNTERS_SQL = "SELECT run_id, hostname, interface_name, ts, sequence_number, network_in_bytes, network_out_bytes FROM net_samples"

FILTER_TAGS_SQL = f"SELECT {SAMPLE_COLUMNS} FROM net_samples WHERE hostname = 'node-00001' AND interface_name = 'eth1'"

FILTER_REGEX_SQL = f"SELECT {STATS_COLUMNS} FROM container_stats WHERE hostname = 'node-00001' AND regexp_matches(container_name, 'dns-sl*')"

THRESHOLD_FLAGS_SQL = """
SELECT run_id, hostname, interface_name, ts, sequence_number, network_in_bytes,
  network_in_bytes > 30000 AS is_high, network_in_bytes < 17000 AS is_low, network_in_bytes < 10000 AS is_idle
FROM (SELECT DISTINCT * FROM net_samples)"""

INOUT_RATIO_SQL = """
SELECT run_id, hostname, interface_name, ts, sequence_number,
  CASE WHEN network_out_bytes <> 0 THEN CAST(network_in_bytes AS DOUBLE) / network_out_bytes END AS ratio,
  CASE WHEN network_out_bytes = 0 THEN network_in_bytes > 0 ELSE CAST(network_in_bytes AS DOUBLE) / network_out_bytes > 0.6 END AS is_skewed
FROM (SELECT DISTINCT * FROM net_samples)"""

LATEST_N_SQL = """
SELECT run_id, hostname, CAST(rk AS INTEGER) AS rank, ts, sequence_number, network_in_bytes, network_out_bytes FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, hostname ORDER BY ts DESC, sequence_number DESC) AS rk
  FROM (SELECT DISTINCT * FROM net_samples WHERE interface_name = 'eth1')
) WHERE rk <= 5"""

LATEST_N_GLOBAL_SQL = """
SELECT CAST(rk AS INTEGER) AS rank, run_id, ts, sequence_number, network_in_bytes, network_out_bytes FROM (
  SELECT *, row_number() OVER (ORDER BY ts DESC, sequence_number DESC) AS rk
  FROM (SELECT DISTINCT * FROM net_samples WHERE hostname = 'node-00001' AND interface_name = 'eth1')
) WHERE rk <= 10000"""

CONTAINER_LIFETIMES_SQL = """
SELECT run_id, hostname, container_name, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_samples
FROM (SELECT DISTINCT * FROM container_stats) GROUP BY ALL"""

NET_SAMPLES_INGEST_SQL = f"SELECT DISTINCT {SAMPLE_COLUMNS} FROM net_samples WHERE interface_name IS NOT NULL"

CONTAINER_STATS_INGEST_SQL = f"SELECT DISTINCT {STATS_COLUMNS} FROM container_stats"

CSV_EXPORT_SQL = """
SELECT CAST(run_id AS VARCHAR) AS run_id, strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS ts,
  CAST(sequence_number AS VARCHAR) AS sequence_number, hostname, interface_name,
  CAST(network_in_bytes AS VARCHAR) AS network_in_bytes, CAST(network_out_bytes AS VARCHAR) AS network_out_bytes
FROM net_samples WHERE hostname = 'node-00001'"""

ACTION_SINK_SQL = f"""
WITH dd AS ({SCALING_DECISIONS_SQL})
SELECT dd.run_id, dd.hostname, dd.ts, dd.sequence_number, dd.action,
  CASE WHEN dd.action = 'mitigate' THEN 'flood' ELSE r.standby_host END AS target,
  CASE WHEN dd.action = 'scale_up' THEN json_object('id', 'dns-' || r.standby_host, 'dockerimage', 'dns', 'mem', '250',
       'sla', 'singleton', 'nodename', r.standby_host, 'networkmode', 'host')::VARCHAR END AS payload
FROM dd LEFT JOIN runs r ON r.run_id = dd.run_id
WHERE dd.action <> 'none'"""

SELECTION_EXPORT_SQL = """
SELECT strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS ts, CAST(sequence_number AS VARCHAR) AS sequence_number,
  CAST(network_in_bytes AS VARCHAR) AS network_in_bytes, CAST(network_out_bytes AS VARCHAR) AS network_out_bytes
FROM net_samples WHERE interface_name = 'eth1' AND hostname = 'node-00001'"""

TRAFFIC_ROLLUP_SQL = """
SELECT run_id, hostname, interface_name, date_trunc('minute', ts) AS minute, count(*) AS n_samples,
  avg(network_in_bytes) AS avg_in, max(network_in_bytes) AS max_in, avg(network_out_bytes) AS avg_out, max(network_out_bytes) AS max_out
FROM (SELECT DISTINCT * FROM net_samples WHERE interface_name IS NOT NULL) GROUP BY ALL"""
