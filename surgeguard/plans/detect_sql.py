"""Detection queries stated as plain SQL (DuckDB dialect) over the landed
tables, registered as views under their table names.

They state what each job in :mod:`surgeguard.plans.detect` returns, written
independently of the chunked Spark plans, and serve as test oracles.  The
controller is written in its closed form: running toggle count ``tg`` and
the last ``v + tg`` of rows that set or reset the state.
"""

# Distinct serving-interface samples.
SERVING_CTE = """
s AS (
  SELECT DISTINCT run_id, ts, sequence_number, hostname, interface_name, network_in_bytes, network_out_bytes
  FROM net_samples WHERE interface_name = 'eth1'
)"""


def _counts_cte(source: str, high: str, low: str, base: str, ratio: str, window: int) -> str:
    skewed = f"CASE WHEN network_out_bytes = 0 THEN network_in_bytes > 0 ELSE CAST(network_in_bytes AS DOUBLE) / network_out_bytes > {ratio} END"
    return f"""
w AS (
  SELECT *,
    CAST(count(*) OVER win AS INTEGER) AS n_samples,
    CAST(sum(CASE WHEN network_in_bytes > {high} THEN 1 ELSE 0 END) OVER win AS INTEGER) AS n_high,
    CAST(sum(CASE WHEN network_in_bytes < {low} THEN 1 ELSE 0 END) OVER win AS INTEGER) AS n_low,
    CAST(sum(CASE WHEN network_in_bytes < {base} THEN 1 ELSE 0 END) OVER win AS INTEGER) AS n_idle,
    CAST(sum(CASE WHEN {skewed} THEN 1 ELSE 0 END) OVER win AS INTEGER) AS n_skewed
  FROM {source}
  WINDOW win AS (PARTITION BY run_id, hostname ORDER BY ts, sequence_number ROWS BETWEEN {window - 1} PRECEDING AND CURRENT ROW)
)"""


def _controller_ctes(tol: str) -> str:
    return f"""
v AS (
  SELECT *, n_high > {tol} AS hv, n_low > {tol} AS lv, n_idle > {tol} AS iv, (n_high > {tol} AND n_skewed > {tol}) AS fv FROM w
),
c AS (SELECT *, (hv AND NOT fv AND NOT iv) AS st, (lv AND NOT fv) AS rs FROM v),
t AS (
  SELECT *, sum(CASE WHEN st AND rs THEN 1 ELSE 0 END) OVER k AS tg FROM c
  WINDOW k AS (PARTITION BY run_id, hostname ORDER BY ts, sequence_number ROWS UNBOUNDED PRECEDING)
),
a AS (
  SELECT *, last_value(CASE WHEN st AND NOT rs THEN 1 + tg WHEN rs AND NOT st THEN tg END IGNORE NULLS) OVER k AS av FROM t
  WINDOW k AS (PARTITION BY run_id, hostname ORDER BY ts, sequence_number ROWS UNBOUNDED PRECEDING)
),
z AS (SELECT *, (tg + coalesce(av, 0)) % 2 = 1 AS scaled_out FROM a),
y AS (
  SELECT *, coalesce(lag(scaled_out) OVER (PARTITION BY run_id, hostname ORDER BY ts, sequence_number), false) AS before FROM z
),
d AS (
  SELECT *, CASE WHEN iv AND NOT before THEN 'none' WHEN fv THEN 'mitigate' WHEN hv AND NOT before THEN 'scale_up'
                 WHEN lv AND before THEN 'scale_down' ELSE 'none' END AS action
  FROM y
)"""


DECISIONS_CTES = "WITH " + SERVING_CTE + "," + _counts_cte("s", "30000", "17000", "10000", "0.6", 5) + "," + _controller_ctes("2")

DECISION_COLUMNS = "run_id, hostname, ts, sequence_number, n_samples, n_high, n_low, n_idle, n_skewed, action, scaled_out"

SCALING_DECISIONS_SQL = DECISIONS_CTES + f"\nSELECT {DECISION_COLUMNS} FROM d"

SCALE_UP_VOTE_SQL = DECISIONS_CTES + "\nSELECT run_id, hostname, ts, sequence_number, n_high, hv AS vote FROM d"
SCALE_DOWN_VOTE_SQL = DECISIONS_CTES + "\nSELECT run_id, hostname, ts, sequence_number, n_low, lv AS vote FROM d"
BASELINE_VOTE_SQL = DECISIONS_CTES + "\nSELECT run_id, hostname, ts, sequence_number, n_idle, iv AS vote FROM d"
DDOS_VOTE_SQL = DECISIONS_CTES + "\nSELECT run_id, hostname, ts, sequence_number, n_high, n_skewed, fv AS vote FROM d"

ACTION_COUNTS_SQL = (
    DECISIONS_CTES
    + """
SELECT run_id, hostname, count(*) AS n_samples,
  count(*) FILTER (WHERE action = 'mitigate') AS n_mitigate,
  count(*) FILTER (WHERE action = 'scale_up') AS n_scale_up,
  count(*) FILTER (WHERE action = 'scale_down') AS n_scale_down,
  count(*) FILTER (WHERE action = 'none') AS n_none
FROM d GROUP BY run_id, hostname"""
)

POLICY_THRESHOLDS_SQL = (
    """WITH """
    + SERVING_CTE
    + """,
p AS (
  SELECT s.*, coalesce(h.low_in, 17000) AS low_in, coalesce(h.high_in, 30000) AS high_in, coalesce(h.baseline, 10000) AS baseline,
         coalesce(h.ratio_inout, 0.6) AS ratio_inout, coalesce(h.tolerance, 2) AS tolerance
  FROM s LEFT JOIN host_policies h ON s.hostname = h.hostname
),"""
    + _counts_cte("p", "high_in", "low_in", "baseline", "ratio_inout", 5)
    + ","
    + _controller_ctes("tolerance")
    + f"\nSELECT {DECISION_COLUMNS}, low_in, high_in, baseline, ratio_inout, tolerance FROM d"
)

POLICY_DECISION_DIFF_SQL = f"""
WITH dflt AS ({SCALING_DECISIONS_SQL}),
pol AS ({POLICY_THRESHOLDS_SQL})
SELECT dflt.run_id, dflt.hostname, dflt.sequence_number, dflt.ts, dflt.action AS default_action, pol.action AS policy_action
FROM dflt JOIN pol USING (run_id, hostname, sequence_number)
WHERE dflt.action <> pol.action"""

WINDOW_TRACE_SQL = (
    "WITH "
    + SERVING_CTE
    + """,
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, hostname ORDER BY ts, sequence_number) AS rn FROM s)
SELECT a.run_id, a.hostname, a.sequence_number AS window_sequence_number, CAST(a.rn - b.rn + 1 AS INTEGER) AS position,
       b.ts AS member_ts, b.sequence_number AS member_sequence_number, b.network_in_bytes, b.network_out_bytes
FROM r a JOIN r b ON a.run_id = b.run_id AND a.hostname = b.hostname AND b.rn BETWEEN a.rn - 4 AND a.rn"""
)

SCALE_OUT_INTERVALS_SQL = f"""
WITH dd AS ({SCALING_DECISIONS_SQL}),
e AS (SELECT * FROM dd WHERE action IN ('scale_up', 'scale_down')),
n AS (
  SELECT *, lead(action) OVER k AS next_action, lead(ts) OVER k AS next_ts, lead(sequence_number) OVER k AS next_seq FROM e
  WINDOW k AS (PARTITION BY run_id, hostname ORDER BY ts, sequence_number)
)
SELECT run_id, hostname, sequence_number AS up_sequence_number, ts AS up_ts,
  CASE WHEN next_action = 'scale_down' THEN next_ts END AS down_ts,
  CASE WHEN next_action = 'scale_down' THEN next_seq END AS down_sequence_number,
  CASE WHEN next_action = 'scale_down' THEN (epoch_us(next_ts) - epoch_us(ts)) / 1e6 END AS duration_s
FROM n WHERE action = 'scale_up'"""

MITIGATION_BURSTS_SQL = f"""
WITH dd AS ({SCALING_DECISIONS_SQL}),
g AS (
  SELECT *, row_number() OVER k - row_number() OVER (PARTITION BY run_id, hostname, action ORDER BY ts, sequence_number) AS grp
  FROM dd WINDOW k AS (PARTITION BY run_id, hostname ORDER BY ts, sequence_number)
)
SELECT run_id, hostname, arg_min(sequence_number, ts) AS first_sequence_number, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) AS n_decisions
FROM g WHERE action = 'mitigate' GROUP BY run_id, hostname, grp"""

CONTROLLER_STATE_TABLE_SQL = f"""
WITH dd AS ({SCALING_DECISIONS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, hostname ORDER BY ts DESC, sequence_number DESC) AS rk FROM dd),
la AS (
  SELECT run_id, hostname, action AS last_action, ts AS last_action_ts,
         row_number() OVER (PARTITION BY run_id, hostname ORDER BY ts DESC, sequence_number DESC) AS ak
  FROM dd WHERE action <> 'none'
)
SELECT r.run_id, r.hostname,
  max(r.ts) FILTER (WHERE rk = 1) AS last_ts,
  max(r.sequence_number) FILTER (WHERE rk = 1) AS last_sequence_number,
  bool_or(r.scaled_out) FILTER (WHERE rk = 1) AS scaled_out,
  count(*) AS n_decisions,
  any_value(la.last_action) AS last_action,
  any_value(la.last_action_ts) AS last_action_ts,
  list(r.sequence_number ORDER BY r.ts, r.sequence_number) FILTER (WHERE rk <= 4) AS recent_sequence_numbers
FROM r LEFT JOIN (SELECT * FROM la WHERE ak = 1) la ON r.run_id = la.run_id AND r.hostname = la.hostname
GROUP BY r.run_id, r.hostname"""

SAMPLE_GAPS_SQL = """
WITH s AS (SELECT DISTINCT * FROM net_samples WHERE interface_name IS NOT NULL),
l AS (
  SELECT *, lag(ts) OVER (PARTITION BY run_id, hostname, interface_name ORDER BY ts, sequence_number) AS prev_ts FROM s
)
SELECT run_id, hostname, interface_name, prev_ts AS gap_start_ts, ts AS gap_end_ts,
       (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 AS gap_s,
       CAST(round((epoch_us(ts) - epoch_us(prev_ts)) / 1e6 / 5.0) AS BIGINT) - 1 AS missing
FROM l WHERE (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 > 10"""

WINDOW_COUNT_SQL = (
    "WITH "
    + SERVING_CTE
    + """
SELECT run_id, hostname, make_timestamp(CAST(floor(epoch_us(ts) / 5000000) AS BIGINT) * 5000000) AS interval_start, count(*) AS n_samples
FROM s GROUP BY ALL"""
)

SERVER_LOAD_SHARE_SQL = (
    "WITH "
    + SERVING_CTE
    + """,
h AS (SELECT run_id, hostname, sum(network_in_bytes) AS total FROM s WHERE network_in_bytes IS NOT NULL GROUP BY ALL)
SELECT r.run_id, r.primary_host, r.standby_host,
  CAST(coalesce(p.total, 0) AS BIGINT) AS primary_in, CAST(coalesce(b.total, 0) AS BIGINT) AS standby_in,
  CASE WHEN coalesce(p.total, 0) + coalesce(b.total, 0) <> 0
       THEN coalesce(b.total, 0) / (coalesce(p.total, 0) + coalesce(b.total, 0)) END AS standby_share
FROM runs r LEFT JOIN h p ON p.run_id = r.run_id AND p.hostname = r.primary_host
LEFT JOIN h b ON b.run_id = r.run_id AND b.hostname = r.standby_host
WHERE r.servers = 2"""
)

POLL_WINDOWS_SQL = (
    "WITH "
    + SERVING_CTE
    + """,
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, hostname ORDER BY ts, sequence_number) AS rn FROM s),
b AS (
  SELECT run_id, hostname, CAST(ceil(epoch_us(min(ts)) / 5000000.0) AS BIGINT) AS t0, CAST(ceil(epoch_us(max(ts)) / 5000000.0) AS BIGINT) AS t1
  FROM s GROUP BY ALL
),
ticks AS (SELECT run_id, hostname, unnest(range(t0, t1 + 1)) * 5000000 AS tick_us FROM b),
newest AS (
  SELECT t.run_id, t.hostname, t.tick_us, max(r.rn) AS rn
  FROM ticks t JOIN r ON r.run_id = t.run_id AND r.hostname = t.hostname AND epoch_us(r.ts) <= t.tick_us
  GROUP BY ALL
)
SELECT n.run_id, n.hostname, make_timestamp(n.tick_us) AS tick, CAST(least(n.rn, 5) AS INTEGER) AS n_samples,
  f.sequence_number AS first_sequence_number, l.sequence_number AS last_sequence_number, l.ts AS last_ts
FROM newest n
JOIN r l ON l.run_id = n.run_id AND l.hostname = n.hostname AND l.rn = n.rn
JOIN r f ON f.run_id = n.run_id AND f.hostname = n.hostname AND f.rn = greatest(n.rn - 4, 1)"""
)

IN_BYTES_QUANTILES_EXACT_SQL = (
    "WITH "
    + SERVING_CTE
    + """
SELECT hostname, count(*) AS n,
  quantile_disc(network_in_bytes, 0.5) AS p50, quantile_disc(network_in_bytes, 0.9) AS p90, quantile_disc(network_in_bytes, 0.99) AS p99
FROM s WHERE network_in_bytes IS NOT NULL GROUP BY hostname"""
)

SCALE_OUT_SHARE_SQL = f"""
WITH dd AS ({SCALING_DECISIONS_SQL}),
n AS (SELECT *, lead(ts) OVER (PARTITION BY run_id, hostname ORDER BY ts, sequence_number) AS next_ts FROM dd),
g AS (
  SELECT run_id, hostname, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS span_s,
    coalesce(sum(CASE WHEN scaled_out THEN (epoch_us(next_ts) - epoch_us(ts)) / 1e6 END), 0.0) AS scaled_out_s
  FROM n GROUP BY run_id, hostname
)
SELECT run_id, hostname, span_s, scaled_out_s, CASE WHEN span_s > 0 THEN scaled_out_s / span_s END AS share FROM g"""
