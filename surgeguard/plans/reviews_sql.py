"""Reviews of runs stated as plain SQL (DuckDB dialect) over the landed tables."""

from surgeguard.plans.detect_sql import SAMPLE_GAPS_SQL, SCALING_DECISIONS_SQL, SERVING_CTE, _controller_ctes, _counts_cte
from surgeguard.plans.labels_sql import ACTIVE_USERS_SQL, ATTACK_EPISODES_SQL, GOOD_LINES_CTES, KILL_MATCHES_SQL, LABEL_METRICS_SQL, STATS_TRAINING_SET_SQL, TRAINING_SET_SQL

LOAD_CAPACITY_SQL = f"""
WITH m AS ({LABEL_METRICS_SQL})
SELECT users, count(*) AS n_samples, percentile_disc(0.5) WITHIN GROUP (ORDER BY network_in_bytes) AS median_in,
  avg(CASE WHEN network_in_bytes > 30000 THEN 1.0 ELSE 0 END) AS share_high, avg(CASE WHEN network_in_bytes < 17000 THEN 1.0 ELSE 0 END) AS share_low
FROM m JOIN runs r ON r.run_id = m.run_id AND r.primary_host = m.hostname AND r.servers = 1
WHERE interface_name = 'eth1' AND ddos = 0 AND users IS NOT NULL AND network_in_bytes IS NOT NULL GROUP BY users"""

_MEDIAN = "(SELECT percentile_disc(0.5) WITHIN GROUP (ORDER BY network_in_bytes) FROM s WHERE s.run_id = e.run_id AND s.hostname = e.hostname AND s.network_in_bytes IS NOT NULL AND {})"

ATTACK_RECOVERY_SQL = f"""
WITH e AS ({ATTACK_EPISODES_SQL}), {SERVING_CTE}
SELECT run_id, hostname, start_seq, start_ts, end_ts,
  {_MEDIAN.format("s.ts >= e.start_ts - INTERVAL 60 SECOND AND s.ts < e.start_ts")} AS before_in,
  {_MEDIAN.format("s.ts >= e.start_ts AND (e.end_ts IS NULL OR s.ts < e.end_ts)")} AS during_in,
  {_MEDIAN.format("s.ts >= e.end_ts AND s.ts < e.end_ts + INTERVAL 60 SECOND")} AS after_in
FROM e"""


def _flapping(low: int, high: int) -> str:
    return f"""
SELECT * FROM (
  WITH {SERVING_CTE}, {_counts_cte("s", str(high), str(low), "10000", "0.6", 5)}, {_controller_ctes("2")}
  SELECT CAST({low} AS BIGINT) AS low_in, CAST({high} AS BIGINT) AS high_in, run_id, hostname,
    sequence_number AS first_sequence_number, ts AS first_ts, action AS first_action,
    lead(sequence_number) OVER k AS second_sequence_number, lead(ts) OVER k AS second_ts,
    (epoch_us(lead(ts) OVER k) - epoch_us(ts)) / 1e6 AS gap_s
  FROM d WHERE action IN ('scale_up', 'scale_down')
  WINDOW k AS (PARTITION BY run_id, hostname ORDER BY ts, sequence_number)
) WHERE gap_s < 60"""


DECISION_FLAPPING_SQL = "\nUNION ALL".join(_flapping(low, high) for low in (14000, 17000, 20000, 23000, 26000) for high in (26000, 30000, 34000))

CONTAINER_LOAD_SHARE_SQL = """
WITH c AS (SELECT DISTINCT * FROM container_stats WHERE regexp_matches(container_name, 'dns-sl*')),
h AS (SELECT run_id, hostname, sum(CASE WHEN NOT isnan(cpu_usage) THEN cpu_usage END) AS cpu, CAST(sum(rx_bytes) AS BIGINT) AS rx FROM c GROUP BY ALL),
w AS (
  SELECT r.run_id, r.primary_host, r.standby_host, coalesce(p.cpu, 0) AS primary_cpu, coalesce(b.cpu, 0) AS standby_cpu,
    coalesce(p.rx, 0) AS primary_rx, coalesce(b.rx, 0) AS standby_rx
  FROM runs r LEFT JOIN h p ON p.run_id = r.run_id AND p.hostname = r.primary_host
  LEFT JOIN h b ON b.run_id = r.run_id AND b.hostname = r.standby_host WHERE r.servers = 2
)
SELECT *, standby_cpu / nullif(primary_cpu + standby_cpu, 0) AS cpu_share, standby_rx / nullif(primary_rx + standby_rx, 0) AS rx_share FROM w"""

OVERLOAD_RESPONSE_SQL = f"""
WITH u AS (
  SELECT a.*, r.primary_host, users >= 500 AS busy, coalesce(lag(users >= 500) OVER (PARTITION BY a.run_id ORDER BY seq), false) AS was
  FROM ({ACTIVE_USERS_SQL}) a JOIN runs r ON r.run_id = a.run_id AND r.servers = 1
),
g AS (
  SELECT run_id, primary_host, busy, seq AS start_seq, ts AS start_ts, lead(seq) OVER k AS end_seq, lead(ts) OVER k AS end_ts, lead(ts, 2) OVER k AS next_ts
  FROM u WHERE busy <> was WINDOW k AS (PARTITION BY run_id ORDER BY seq)
),
e AS (SELECT * FROM g WHERE busy),
dd AS MATERIALIZED ({SCALING_DECISIONS_SQL}),
o AS (
  SELECT run_id, start_seq, start_ts, end_seq, end_ts,
    coalesce((SELECT arg_max(scaled_out, (ts, sequence_number)) FROM dd WHERE dd.run_id = e.run_id AND dd.hostname = e.primary_host AND ts < start_ts), false) AS already_up,
    (SELECT min(ts) FROM dd WHERE dd.run_id = e.run_id AND dd.hostname = e.primary_host AND action = 'scale_up' AND ts >= start_ts AND (end_ts IS NULL OR ts < end_ts)) AS up_ts,
    (SELECT min(ts) FROM dd WHERE dd.run_id = e.run_id AND dd.hostname = e.primary_host AND action = 'scale_down' AND ts >= end_ts AND (next_ts IS NULL OR ts < next_ts)) AS down_ts
  FROM e
)
SELECT *, (epoch_us(up_ts) - epoch_us(start_ts)) / 1e6 AS up_s, (epoch_us(down_ts) - epoch_us(end_ts)) / 1e6 AS down_s FROM o"""

TASK_RUN_CHECK_SQL = f"""
WITH c AS (SELECT DISTINCT ON (run_id, seq) * FROM task_log), km AS ({KILL_MATCHES_SQL}),
t AS (
  SELECT c.run_id, c.seq, c.task, c.ts AS start_ts, k.ts AS end_ts,
    (SELECT arg_min(a.ts, a.seq) FROM c a WHERE a.run_id = c.run_id AND a.task = c.task AND a.op = 'start' AND a.seq > km.kill_seq) AS again_ts
  FROM c LEFT JOIN km ON km.run_id = c.run_id AND km.start_seq = c.seq LEFT JOIN c k ON k.run_id = c.run_id AND k.seq = km.kill_seq
  WHERE c.op = 'start'
),
s AS (SELECT DISTINCT * FROM container_stats),
n AS (
  SELECT t.run_id, t.seq, t.task, t.start_ts, t.end_ts,
    count(*) FILTER (s.ts >= start_ts AND (end_ts IS NULL OR s.ts < end_ts)) AS n_live,
    min(s.ts) FILTER (s.ts >= start_ts AND (end_ts IS NULL OR s.ts < end_ts)) AS first_seen_ts,
    count(*) FILTER (s.ts >= end_ts AND (again_ts IS NULL OR s.ts < again_ts)) AS n_after_kill
  FROM t LEFT JOIN s ON s.run_id = t.run_id AND s.container_name = t.task GROUP BY ALL
)
SELECT *, (epoch_us(first_seen_ts) - epoch_us(start_ts)) / 1e6 AS delay_s FROM n"""

TRAINING_LABEL_AUDIT_SQL = f"""
WITH tr AS MATERIALIZED ({TRAINING_SET_SQL}), lm AS MATERIALIZED ({LABEL_METRICS_SQL}), gaps AS ({SAMPLE_GAPS_SQL}),
x AS (
  SELECT tr.run_id, tr.ts, tr.users, (tr.users IS DISTINCT FROM lm.users OR tr.ddos IS DISTINCT FROM lm.ddos) AS disputed
  FROM tr JOIN lm ON lm.sequence_number = tr.sequence_number
),
q AS (
  WITH {GOOD_LINES_CTES}
  SELECT run_id, count(*) AS n FROM f WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.run_id = f.run_id AND g.line_no = f.line_no) GROUP BY run_id
)
SELECT r.run_id,
  (SELECT count(*) FROM x WHERE x.run_id = r.run_id) AS n_training,
  (SELECT count(*) FROM x WHERE x.run_id = r.run_id AND users IS NULL) AS n_unlabelled,
  (SELECT count(*) FROM x WHERE x.run_id = r.run_id AND disputed) AS n_disputed,
  (SELECT min(ts) FROM x WHERE x.run_id = r.run_id AND disputed) AS first_disputed_ts,
  (SELECT max(ts) FROM x WHERE x.run_id = r.run_id AND disputed) AS last_disputed_ts,
  coalesce((SELECT n FROM q WHERE q.run_id = r.run_id), 0) AS n_rejected_lines,
  coalesce((SELECT CAST(sum(missing) AS BIGINT) FROM gaps WHERE gaps.run_id = r.run_id AND interface_name = 'eth1'
    AND (hostname = r.primary_host OR (r.servers = 2 AND hostname = r.standby_host))), 0) AS n_missing
FROM runs r"""

METRIC_RANKING_SQL = f"""
WITH lm AS MATERIALIZED ({LABEL_METRICS_SQL}), st AS MATERIALIZED ({STATS_TRAINING_SET_SQL}),
net AS (SELECT lm.* FROM lm JOIN runs r ON r.run_id = lm.run_id AND r.primary_host = lm.hostname WHERE interface_name = 'eth1' AND users IS NOT NULL),
con AS (SELECT st.* FROM st JOIN runs r ON r.run_id = st.run_id AND r.primary_host = st.hostname WHERE users IS NOT NULL),
v AS (
  SELECT 'network_in_bytes' AS metric, CAST(network_in_bytes AS DOUBLE) AS value, users, ddos FROM net
  UNION ALL SELECT 'network_out_bytes', network_out_bytes, users, ddos FROM net
  UNION ALL SELECT 'inout_ratio', CAST(network_in_bytes AS DOUBLE) / nullif(CAST(network_out_bytes AS DOUBLE), 0), users, ddos FROM net
  UNION ALL SELECT 'cpu_usage', cpu_usage, users, ddos FROM con
  UNION ALL SELECT 'memory_usage', memory_usage, users, ddos FROM con
  UNION ALL SELECT 'rx_bytes', rx_bytes, users, ddos FROM con
  UNION ALL SELECT 'tx_bytes', tx_bytes, users, ddos FROM con
),
k AS (
  SELECT metric, ddos,
    rank() OVER (PARTITION BY metric ORDER BY value) + (count(*) OVER (PARTITION BY metric, value) - 1) / 2.0 AS rv,
    rank() OVER (PARTITION BY metric ORDER BY users) + (count(*) OVER (PARTITION BY metric, users) - 1) / 2.0 AS ru
  FROM v WHERE value IS NOT NULL AND NOT isnan(value)
),
a AS (
  SELECT metric, count(*) AS n, CASE WHEN min(rv) < max(rv) AND min(ru) < max(ru) THEN corr(rv, ru) END AS c,
    count(*) FILTER (WHERE ddos = 1) AS hits, coalesce(sum(rv) FILTER (WHERE ddos = 1), 0) AS s
  FROM k GROUP BY metric
)
SELECT m.metric, coalesce(n, 0) AS n_samples, c AS users_corr,
  CAST(s - hits * (hits + 1) / 2.0 AS DOUBLE) / nullif(CAST(hits AS DOUBLE) * (n - hits), 0) AS attack_auc
FROM (SELECT unnest(['network_in_bytes', 'network_out_bytes', 'inout_ratio', 'cpu_usage', 'memory_usage', 'rx_bytes', 'tx_bytes']) AS metric) m
LEFT JOIN a ON a.metric = m.metric"""
