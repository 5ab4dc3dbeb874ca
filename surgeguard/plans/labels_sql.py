"""Ground-truth queries stated as plain SQL (DuckDB dialect) over the landed
tables, as test oracles for :mod:`surgeguard.plans.labels`.

The as-of lookups are written as correlated "latest row at or before"
subqueries: quadratic in a run's commands, which is fine for checking.
"""

from surgeguard.plans.detect_sql import SCALING_DECISIONS_SQL

COMMANDS_CTES = """
c AS (SELECT DISTINCT ON (run_id, seq) * FROM task_log),
starts AS (SELECT run_id, seq AS start_seq, task, CAST(coalesce(users, 0) AS BIGINT) AS users, target FROM c WHERE op = 'start'),
kills AS (SELECT run_id, seq AS kill_seq, task AS prefix FROM c WHERE op = 'kill'),
ends AS (
  SELECT s.run_id, s.start_seq, min(k.kill_seq) AS kill_seq
  FROM starts s JOIN kills k ON s.run_id = k.run_id AND k.kill_seq > s.start_seq AND starts_with(s.task, k.prefix)
  GROUP BY ALL
),
km AS (SELECT e.run_id, e.kill_seq, e.start_seq, s.task, s.users, s.target FROM ends e JOIN starts s USING (run_id, start_seq)),
au AS (
  SELECT c.run_id, c.seq, c.ts, c.op, c.task,
    CAST(CASE WHEN c.op = 'start' THEN coalesce(c.users, 0)
              ELSE -coalesce((SELECT sum(users) FROM km WHERE km.run_id = c.run_id AND km.kill_seq = c.seq), 0) END AS BIGINT) AS delta
  FROM c
),
users AS (SELECT *, CAST(sum(delta) OVER (PARTITION BY run_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS users FROM au),
hosts AS (
  SELECT run_id, primary_host AS hostname FROM runs WHERE primary_host IS NOT NULL
  UNION SELECT run_id, standby_host FROM runs WHERE standby_host IS NOT NULL
  UNION SELECT run_id, target FROM c WHERE op = 'start' AND target IS NOT NULL
),
flags AS (
  SELECT c.run_id, c.seq, c.ts, h.hostname,
    CAST(CASE WHEN EXISTS (
      SELECT 1 FROM starts f
      WHERE f.run_id = c.run_id AND f.target = h.hostname AND f.start_seq <= c.seq
        AND NOT EXISTS (SELECT 1 FROM km WHERE km.run_id = f.run_id AND km.start_seq = f.start_seq AND km.kill_seq <= c.seq)
    ) THEN 1 ELSE 0 END AS INTEGER) AS ddos
  FROM c JOIN hosts h ON h.run_id = c.run_id
)"""

KILL_MATCHES_SQL = "WITH " + COMMANDS_CTES + "\nSELECT run_id, kill_seq, start_seq, task, users, target FROM km"

ACTIVE_USERS_SQL = "WITH " + COMMANDS_CTES + "\nSELECT run_id, seq, ts, op, task, delta, users FROM users"

ATTACK_FLAGS_SQL = "WITH " + COMMANDS_CTES + "\nSELECT run_id, seq, ts, hostname, ddos FROM flags"

ATTACK_EPISODES_SQL = (
    "WITH "
    + COMMANDS_CTES
    + """,
f AS (SELECT *, lag(ddos) OVER (PARTITION BY run_id, hostname ORDER BY seq) AS prev FROM flags),
st AS (SELECT * FROM f WHERE ddos = 1 AND (prev IS NULL OR prev = 0))
SELECT st.run_id, st.hostname, st.seq AS start_seq, st.ts AS start_ts,
  (SELECT min(seq) FROM flags x WHERE x.run_id = st.run_id AND x.hostname = st.hostname AND x.seq > st.seq AND x.ddos = 0) AS end_seq,
  (SELECT arg_min(ts, seq) FROM flags x WHERE x.run_id = st.run_id AND x.hostname = st.hostname AND x.seq > st.seq AND x.ddos = 0) AS end_ts,
  (epoch_us((SELECT arg_min(ts, seq) FROM flags x WHERE x.run_id = st.run_id AND x.hostname = st.hostname AND x.seq > st.seq AND x.ddos = 0))
    - epoch_us(st.ts)) / 1e6 AS duration_s
FROM st"""
)


def _labelled(rows: str, time_expr: str = "x.ts") -> str:
    """``rows`` (aliased ``x``) with the truth in force at ``time_expr``."""
    return f"""
lab AS (
  SELECT x.*,
    (SELECT arg_max(u.seq, (u.ts, u.seq)) FROM users u WHERE u.run_id = x.run_id AND u.ts <= {time_expr}) AS label_seq
  FROM {rows} x
),
lab2 AS (
  SELECT lab.*, u.users AS users,
    CAST(CASE WHEN lab.label_seq IS NOT NULL THEN coalesce(f.ddos, 0) END AS INTEGER) AS ddos
  FROM lab LEFT JOIN users u ON u.run_id = lab.run_id AND u.seq = lab.label_seq
  LEFT JOIN flags f ON f.run_id = lab.run_id AND f.seq = lab.label_seq AND f.hostname = lab.hostname
)"""


LABEL_METRICS_SQL = (
    "WITH "
    + COMMANDS_CTES
    + ",\nsamples AS (SELECT DISTINCT * FROM net_samples),"
    + _labelled("samples")
    + """
SELECT run_id, ts, sequence_number, hostname, interface_name, network_in_bytes, network_out_bytes, label_seq, users, ddos FROM lab2"""
)

STATS_TRAINING_SET_SQL = (
    "WITH "
    + COMMANDS_CTES
    + ",\nst AS (SELECT DISTINCT * FROM container_stats WHERE regexp_matches(container_name, 'dns-sl*')),"
    + _labelled("st")
    + """
SELECT run_id, hostname, container_name, ts, sequence_number, cpu_usage, memory_usage, rx_bytes, tx_bytes, label_seq, users, ddos FROM lab2"""
)

DECISION_LABELS_SQL = (
    "WITH "
    + COMMANDS_CTES
    + f",\ndec AS (SELECT * FROM ({SCALING_DECISIONS_SQL}) WHERE action <> 'none'),"
    + _labelled("dec")
    + "\nSELECT run_id, hostname, ts, sequence_number, action, label_seq, users, ddos FROM lab2"
)

DECISION_LABEL_AGREEMENT_SQL = (
    "WITH "
    + COMMANDS_CTES
    + f",\ndec AS ({SCALING_DECISIONS_SQL}),"
    + _labelled("dec")
    + """
SELECT run_id, hostname,
  count(*) FILTER (WHERE action = 'mitigate' AND ddos = 1) AS tp,
  count(*) FILTER (WHERE action = 'mitigate' AND coalesce(ddos, 0) <> 1) AS fp,
  count(*) FILTER (WHERE action <> 'mitigate' AND ddos = 1) AS fn,
  count(*) FILTER (WHERE action <> 'mitigate' AND coalesce(ddos, 0) <> 1) AS tn
FROM lab2 GROUP BY run_id, hostname"""
)

DETECTION_LATENCY_SQL = f"""
WITH ep AS ({ATTACK_EPISODES_SQL}),
dd AS ({SCALING_DECISIONS_SQL})
SELECT ep.run_id, ep.hostname, ep.start_seq, ep.start_ts,
  (SELECT min(dd.ts) FROM dd WHERE dd.run_id = ep.run_id AND dd.hostname = ep.hostname AND dd.action = 'mitigate'
     AND dd.ts >= ep.start_ts AND (ep.end_ts IS NULL OR dd.ts < ep.end_ts)) AS first_mitigate_ts,
  (epoch_us((SELECT min(dd.ts) FROM dd WHERE dd.run_id = ep.run_id AND dd.hostname = ep.hostname AND dd.action = 'mitigate'
     AND dd.ts >= ep.start_ts AND (ep.end_ts IS NULL OR dd.ts < ep.end_ts))) - epoch_us(ep.start_ts)) / 1e6 AS latency_s
FROM ep"""

RUN_SUMMARY_SQL = (
    "WITH "
    + COMMANDS_CTES
    + f""",
dd AS ({SCALING_DECISIONS_SQL}),
ns AS (SELECT DISTINCT * FROM net_samples)
SELECT r.run_id, r.scenario,
  (SELECT count(DISTINCT hostname) FROM ns WHERE ns.run_id = r.run_id) AS n_hosts,
  (SELECT count(*) FROM ns WHERE ns.run_id = r.run_id) AS n_samples,
  (SELECT count(*) FROM c WHERE c.run_id = r.run_id) AS n_commands,
  (SELECT count(*) FROM c WHERE c.run_id = r.run_id AND c.op = 'start' AND c.target IS NOT NULL) AS n_flood_starts,
  (SELECT max(users) FROM users WHERE users.run_id = r.run_id) AS max_users,
  (SELECT count(*) FROM dd WHERE dd.run_id = r.run_id AND action = 'mitigate') AS n_mitigate,
  (SELECT count(*) FROM dd WHERE dd.run_id = r.run_id AND action = 'scale_up') AS n_scale_up,
  (SELECT count(*) FROM dd WHERE dd.run_id = r.run_id AND action = 'scale_down') AS n_scale_down
FROM runs r"""
)

GOOD_LINES_CTES = """
t AS (SELECT run_id, line_no, line, trim(regexp_replace(line, '\\r$', '')) AS tl FROM label_lines),
f AS (SELECT *, list_transform(string_split(tl, ','), lambda x: trim(x)) AS fs FROM t WHERE tl <> ''),
g AS (
  SELECT run_id, line_no, CAST(fs[1] AS BIGINT) AS epoch_s, CAST(fs[2] AS BIGINT) AS users,
         CAST(fs[3] AS INTEGER) AS ddos_a, CASE WHEN len(fs) = 4 THEN CAST(fs[4] AS INTEGER) END AS ddos_b
  FROM f
  WHERE len(fs) IN (3, 4) AND regexp_full_match(fs[1], '[0-9]+') AND regexp_full_match(fs[2], '[0-9]+')
    AND regexp_full_match(fs[3], '[01]') AND (len(fs) = 3 OR regexp_full_match(fs[4], '[01]'))
)"""

LABEL_LOG_READ_SQL = "WITH " + GOOD_LINES_CTES + "\nSELECT run_id, line_no, epoch_s, make_timestamp(epoch_s * 1000000) AS ts, users, ddos_a, ddos_b FROM g"

TRAINING_SET_SQL = (
    "WITH "
    + GOOD_LINES_CTES
    + """,
hosts AS (
  SELECT run_id, primary_host AS hostname, 'a' AS role FROM runs WHERE run_id IN (SELECT run_id FROM g)
  UNION ALL SELECT run_id, standby_host, 'b' FROM runs WHERE servers = 2 AND run_id IN (SELECT run_id FROM g)
),
s AS (
  SELECT DISTINCT n.run_id, n.hostname, n.ts, n.sequence_number, n.network_in_bytes, n.network_out_bytes, h.role
  FROM net_samples n JOIN hosts h ON n.run_id = h.run_id AND n.hostname = h.hostname WHERE n.interface_name = 'eth1'
),
m AS (
  SELECT s.*, (SELECT arg_max(g.line_no, (g.epoch_s, g.line_no)) FROM g WHERE g.run_id = s.run_id AND g.epoch_s * 1000000 <= epoch_us(s.ts)) AS label_line_no
  FROM s
)
SELECT m.run_id, m.hostname, m.ts, m.sequence_number, m.network_in_bytes, m.network_out_bytes, m.label_line_no, g.users,
  CAST(CASE WHEN m.role = 'a' THEN g.ddos_a ELSE g.ddos_b END AS INTEGER) AS ddos
FROM m LEFT JOIN g ON g.run_id = m.run_id AND g.line_no = m.label_line_no"""
)

LABEL_LOG_RECONCILE_SQL = (
    "WITH "
    + COMMANDS_CTES
    + ","
    + GOOD_LINES_CTES
    + """,
m AS (
  SELECT g.*, (SELECT arg_max(u.seq, (u.ts, u.seq)) FROM users u WHERE u.run_id = g.run_id AND epoch_us(u.ts) < (g.epoch_s + 1) * 1000000) AS cseq
  FROM g
)
SELECT m.run_id, m.line_no, m.epoch_s, m.users AS log_users, u.users AS task_users, m.ddos_a AS log_ddos_a, fa.ddos AS task_ddos_a,
  m.ddos_b AS log_ddos_b, CASE WHEN m.ddos_b IS NOT NULL THEN fb.ddos END AS task_ddos_b,
  coalesce(m.cseq IS NOT NULL AND m.users = u.users AND m.ddos_a = fa.ddos AND (m.ddos_b IS NULL OR m.ddos_b = fb.ddos), false) AS agrees
FROM m LEFT JOIN runs r ON r.run_id = m.run_id
LEFT JOIN users u ON u.run_id = m.run_id AND u.seq = m.cseq
LEFT JOIN flags fa ON fa.run_id = m.run_id AND fa.seq = m.cseq AND fa.hostname = r.primary_host
LEFT JOIN flags fb ON fb.run_id = m.run_id AND fb.seq = m.cseq AND fb.hostname = r.standby_host"""
)

LABEL_LOG_WRITE_SQL = (
    "WITH "
    + COMMANDS_CTES
    + """
SELECT u.run_id, strftime(r.started_at AT TIME ZONE 'UTC', '%Y%m%d%H%M') || '-logfile.csv' AS file_name,
  CAST(row_number() OVER (PARTITION BY u.run_id ORDER BY u.seq) AS INTEGER) AS line_no,
  CASE WHEN r.servers = 2
       THEN concat_ws(',', CAST(floor(epoch_us(u.ts) / 1000000) AS BIGINT), u.users, coalesce(fa.ddos, 0), coalesce(fb.ddos, 0))
       ELSE concat_ws(',', CAST(floor(epoch_us(u.ts) / 1000000) AS BIGINT), u.users, coalesce(fa.ddos, 0)) END AS line
FROM users u JOIN runs r ON r.run_id = u.run_id
LEFT JOIN flags fa ON fa.run_id = u.run_id AND fa.seq = u.seq AND fa.hostname = r.primary_host
LEFT JOIN flags fb ON fb.run_id = u.run_id AND fb.seq = u.seq AND fb.hostname = r.standby_host"""
)

LABEL_LOG_IO_SQL = f"""
WITH w AS ({LABEL_LOG_WRITE_SQL}),
f AS (SELECT run_id, line_no, string_split(line, ',') AS fs FROM w)
SELECT run_id, line_no, CAST(fs[1] AS BIGINT) AS epoch_s, make_timestamp(CAST(fs[1] AS BIGINT) * 1000000) AS ts,
  CAST(fs[2] AS BIGINT) AS users, CAST(fs[3] AS INTEGER) AS ddos_a, CASE WHEN len(fs) = 4 THEN CAST(fs[4] AS INTEGER) END AS ddos_b
FROM f"""
