"""Detection jobs: replay the controller over landed samples and analyse it.

Every job reads the tables it needs from ``data_dir`` and returns a
DataFrame; nothing is collected.  Window work runs per ``(run_id, hostname)``
and splits a key into time chunks only when it is too big for one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeguard.functions import flags as fl
from surgeguard.operators import actions as act
from surgeguard.operators import controller as ctl
from surgeguard.operators import decisions as dec
from surgeguard.operators import select as sel
from surgeguard.operators import windows as win
from surgeguard.policy import DEFAULT_POLICY, POLL_SECONDS, Policy, with_host_policy
from surgeguard.session import work_dir
from surgeguard.sinks.files import append_once, write_table
from surgeguard.sources.tables import read_table

KEY = list(dec.KEY)
ORDER = list(dec.ORDER)


def serving(spark: SparkSession, data_dir: str) -> DataFrame:
    return sel.serving_samples(read_table(spark, data_dir, "net_samples"))


def _prepared(spark: SparkSession, data_dir: str, chunk_seconds="auto"):
    s = serving(spark, data_dir)
    return dec.prepare(s, keys=KEY, chunk_seconds=dec.choose_chunking(s, KEY, chunk_seconds))


def scaling_decisions(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY, chunk_seconds="auto") -> DataFrame:
    """One controller decision per distinct serving-interface sample."""
    prepared, chunk = _prepared(spark, data_dir, chunk_seconds)
    return dec.decide(prepared, policy, keys=KEY, chunk=chunk).select(*dec.DECISION_COLUMNS)


def decisions_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """:func:`scaling_decisions`, written as a new table at ``path`` (by default
    in the cluster's shared folder) and read from there."""
    return write_table(scaling_decisions(spark, data_dir), path or work_dir(spark, "decisions"))


def _votes(spark: SparkSession, data_dir: str, chunk_seconds="auto") -> DataFrame:
    prepared, chunk = _prepared(spark, data_dir, chunk_seconds)
    return dec.window_votes(prepared, DEFAULT_POLICY, keys=KEY, chunk=chunk)


def scale_up_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-inbound count over each trailing window and the scale-up vote."""
    v = _votes(spark, data_dir)
    return v.select(*KEY, "ts", "sequence_number", "n_high", F.col("high_vote").alias("vote"))


def scale_down_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-inbound count over each trailing window and the scale-down vote."""
    v = _votes(spark, data_dir)
    return v.select(*KEY, "ts", "sequence_number", "n_low", F.col("low_vote").alias("vote"))


def baseline_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idle count over each trailing window and the below-baseline vote."""
    v = _votes(spark, data_dir)
    return v.select(*KEY, "ts", "sequence_number", "n_idle", F.col("idle_vote").alias("vote"))


def ddos_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """High and skewed counts, counted independently, and the flood vote."""
    v = _votes(spark, data_dir)
    return v.select(*KEY, "ts", "sequence_number", "n_high", "n_skewed", (F.col("high_vote") & F.col("skewed_vote")).alias("vote"))


MEMBER_COLUMNS = ["ts", "sequence_number", "network_in_bytes", "network_out_bytes"]


def window_trace(spark: SparkSession, data_dir: str, window: int = DEFAULT_POLICY.window) -> DataFrame:
    """The samples behind every controller window, newest first (position 1)."""
    prepared, chunk = _prepared(spark, data_dir)
    m = win.trailing_members(prepared, KEY, ORDER, MEMBER_COLUMNS, window, chunk=chunk)
    m = m.select(*KEY, F.col("sequence_number").alias("window_sequence_number"), F.posexplode(F.reverse("members")).alias("_p", "_m"))
    return m.select(
        *KEY,
        "window_sequence_number",
        (F.col("_p") + 1).cast("int").alias("position"),
        F.col("_m.ts").alias("member_ts"),
        F.col("_m.sequence_number").alias("member_sequence_number"),
        F.col("_m.network_in_bytes").alias("network_in_bytes"),
        F.col("_m.network_out_bytes").alias("network_out_bytes"),
    )


# --- the polling cadence: one detector poll every 5 seconds ------------------


def _tick_micros(us):
    """First whole multiple of the poll period at or after ``us``."""
    p = POLL_SECONDS * 1_000_000
    return (F.floor((us + F.lit(p - 1)) / F.lit(p)) * F.lit(p)).cast("long")


def _poll_ticks(prepared: DataFrame, chunk, policy: Policy) -> DataFrame:
    """Explode every sample into the poll ticks at which it is the newest
    sample: ticks in ``[ts, next ts)``, and for a key's last sample the first
    tick at or after it.  Each tick row carries the sample's window."""
    p = POLL_SECONDS * 1_000_000
    cols = ["sequence_number", "network_in_bytes", "network_out_bytes"]
    m = win.trailing_members(prepared, KEY, ORDER, cols, policy.window, chunk=chunk)
    m = win.neighbour(m, KEY, ORDER, ["ts"], prefix="next_", direction=1, chunk=chunk)
    first = _tick_micros(F.unix_micros("ts"))
    last = F.when(F.col("next_ts").isNull(), first).otherwise(_tick_micros(F.unix_micros("next_ts")) - F.lit(p))
    m = m.withColumns({"_first": first, "_last": last})
    m = m.where(F.col("_first") <= F.col("_last"))
    m = m.withColumn("_tick", F.explode(F.sequence(F.col("_first"), F.col("_last"), F.lit(p).cast("long"))))
    return m.withColumn("tick", F.timestamp_micros("_tick"))


def _member_counts(policy: Policy) -> dict:
    def count(pred):
        return F.aggregate(F.col("members"), F.lit(0), lambda acc, x: acc + F.when(pred(x), 1).otherwise(0)).cast("int")

    return {
        "n_samples": F.size("members").cast("int"),
        "n_high": count(lambda x: fl.is_high(x["network_in_bytes"], policy.high_in)),
        "n_low": count(lambda x: fl.is_low(x["network_in_bytes"], policy.low_in)),
        "n_idle": count(lambda x: fl.is_idle(x["network_in_bytes"], policy.baseline)),
        "n_skewed": count(lambda x: fl.is_skewed(x["network_in_bytes"], x["network_out_bytes"], policy.ratio_inout)),
    }


def poll_windows(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """At every 5-second tick, the newest samples of each key seen so far."""
    prepared, chunk = _prepared(spark, data_dir)
    t = _poll_ticks(prepared, chunk, policy)
    return t.select(
        *KEY,
        "tick",
        F.size("members").cast("int").alias("n_samples"),
        F.col("members")[0]["sequence_number"].alias("first_sequence_number"),
        F.col("sequence_number").alias("last_sequence_number"),
        F.col("ts").alias("last_ts"),
    )


def poll_cadence_decisions(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The controller applied at every tick to the tick's window, as the
    polling detector does; a repeated window decides again."""
    prepared, chunk = _prepared(spark, data_dir)
    t = _poll_ticks(prepared, chunk, policy).withColumns(_member_counts(policy))
    order = ["tick"]
    if chunk is not None:
        # Ticks are re-chunked by their own time.
        t = win.co_partition(win.add_chunk(t.drop(chunk), "tick"), KEY)
    tol = policy.tolerance
    high, low, idle, skew = (F.col(c) > tol for c in ("n_high", "n_low", "n_idle", "n_skewed"))
    out = ctl.run_controller(t, KEY, order, high=high, low=low, idle=idle, flood=high & skew, chunk=chunk)
    return out.select(*KEY, "tick", "n_samples", "n_high", "n_low", "n_idle", "n_skewed", "action", "scaled_out")


# --- policies -------------------------------------------------------------------


def policy_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The controller with each host's own thresholds from ``host_policies``;
    nulls and unlisted hosts take the defaults."""
    s = serving(spark, data_dir)
    s = with_host_policy(s, read_table(spark, data_dir, "host_policies"))
    prepared, chunk = dec.prepare(s, keys=KEY, chunk_seconds=dec.choose_chunking(s, KEY))
    out = dec.decide(prepared, None, keys=KEY, chunk=chunk)
    return out.select(*dec.DECISION_COLUMNS, *dec.THRESHOLD_COLUMNS)


def policy_decision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample whose action changes under the per-host policies."""
    d = scaling_decisions(spark, data_dir).select(*KEY, "sequence_number", "ts", F.col("action").alias("default_action"))
    p = policy_thresholds(spark, data_dir).select(*KEY, "sequence_number", F.col("action").alias("policy_action"))
    j = d.join(p, on=[*KEY, "sequence_number"], how="inner")
    return j.where(F.col("default_action") != F.col("policy_action")).select(*KEY, "sequence_number", "ts", "default_action", "policy_action")


# A small what-if grid: the default policy, then stricter and looser variants.
DEFAULT_GRID: tuple[tuple[int, Policy], ...] = (
    (1, DEFAULT_POLICY),
    (2, Policy(high_in=35000)),
    (3, Policy(high_in=25000, low_in=15000)),
    (4, Policy(ratio_inout=0.8)),
    (5, Policy(tolerance=3, window=7)),
    (6, Policy(tolerance=1, window=3)),
)


def policy_grid_replay(spark: SparkSession, data_dir: str, grid: Sequence[tuple[int, Policy]] = DEFAULT_GRID) -> DataFrame:
    """Replay every policy of ``grid`` and count actions per policy and key.

    Policies that share a window size are replayed together: each sample is
    repeated once per policy (a generator over a literal array, not a join),
    and ``policy_id`` joins the key.
    """
    s = serving(spark, data_dir)
    keys = ["policy_id", *KEY]
    by_window: dict[int, list[tuple[int, Policy]]] = {}
    for pid, pol in grid:
        by_window.setdefault(pol.window, []).append((pid, pol))
    parts = []
    for size, pols in sorted(by_window.items()):
        lits = F.array(
            *[
                F.struct(
                    F.lit(pid).cast("long").alias("policy_id"),
                    *[v.alias(k) for k, v in pol.as_columns().items()],
                )
                for pid, pol in pols
            ]
        )
        rows = s.withColumn("_pol", F.explode(lits)).select(*s.columns, "_pol.*")
        prepared, chunk = dec.prepare(rows, keys=keys, chunk_seconds=dec.choose_chunking(rows, keys))
        parts.append(dec.decide(prepared, None, keys=keys, window=size, chunk=chunk))
    d = parts[0]
    for p in parts[1:]:
        d = d.unionByName(p)
    return d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_samples"),
        *[F.count_if(F.col("action") == a).alias(f"n_{a}") for a in ("mitigate", "scale_up", "scale_down", "none")],
        F.max_by("scaled_out", F.struct("ts", "sequence_number")).alias("ended_scaled_out"),
    )


def action_sink(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Scheduler commands for every replayed decision other than ``none``,
    appended once to the commands table at ``path`` (re-running adds
    nothing); returns the commands.  A job that may be restarted passes the
    same ``path`` each time."""
    commands = act.to_commands(scaling_decisions(spark, data_dir), read_table(spark, data_dir, "runs"))
    path = path or work_dir(spark, "actions")
    append_once(commands, path, ["run_id", "hostname", "sequence_number"])
    return spark.read.schema(commands.schema).parquet(path)


# --- analyses of the decisions -------------------------------------------------------


def action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions of the replayed controller per run and host."""
    d = scaling_decisions(spark, data_dir)
    return d.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_samples"),
        *[F.count_if(F.col("action") == a).alias(f"n_{a}") for a in ("mitigate", "scale_up", "scale_down", "none")],
    )


def _chunked_as_samples(spark: SparkSession, data_dir: str, decisions: DataFrame):
    """Decisions cut into the chunks that were chosen for their samples."""
    cs = dec.choose_chunking(serving(spark, data_dir), KEY)
    if cs is None:
        return decisions, None
    return win.co_partition(win.add_chunk(decisions, "ts", cs), KEY), win.CHUNK


def scale_out_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods with the second server up: each scale-up to the next scale-down.

    Scale-ups and scale-downs alternate within a key, so the next scaling
    action after a scale-up is its scale-down.
    """
    d = scaling_decisions(spark, data_dir).where(F.col("action").isin(ctl.SCALE_UP, ctl.SCALE_DOWN))
    d = d.select(*KEY, "ts", "sequence_number", "action")
    d, chunk = _chunked_as_samples(spark, data_dir, d)
    n = win.neighbour(d, KEY, ORDER, ["ts", "sequence_number", "action"], prefix="next_", direction=1, chunk=chunk)
    n = n.where(F.col("action") == ctl.SCALE_UP)
    down = F.col("next_action") == ctl.SCALE_DOWN
    return n.select(
        *KEY,
        F.col("sequence_number").alias("up_sequence_number"),
        F.col("ts").alias("up_ts"),
        F.when(down, F.col("next_ts")).alias("down_ts"),
        F.when(down, F.col("next_sequence_number")).alias("down_sequence_number"),
        F.when(down, (F.unix_micros("next_ts") - F.unix_micros("ts")) / F.lit(1e6)).alias("duration_s"),
    )


def mitigation_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of consecutive mitigate decisions, per run and host."""
    d = scaling_decisions(spark, data_dir).select(*KEY, "ts", "sequence_number", "action")
    d, chunk = _chunked_as_samples(spark, data_dir, d)
    d = win.neighbour(d, KEY, ORDER, ["action"], prefix="prev_", direction=-1, chunk=chunk)
    is_mit = F.col("action") == ctl.MITIGATE
    start = is_mit & (F.col("prev_action").isNull() | (F.col("prev_action") != ctl.MITIGATE))
    d = win.running_last(d, KEY, ORDER, F.when(start, F.struct("ts", "sequence_number")), "_burst", chunk=chunk)
    return (
        d.where(is_mit)
        .groupBy(*KEY, F.col("_burst.sequence_number").alias("first_sequence_number"))
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n_decisions"))
    )


def controller_state(decisions: DataFrame, recent: int = DEFAULT_POLICY.window - 1) -> DataFrame:
    """One row per key with what a resumed controller needs.

    The latest ``recent`` sequence numbers come from a per-key top-N, which
    is limited inside each task before the shuffle, so no key is collected
    whole.
    """
    order = F.struct("ts", "sequence_number")
    acted = F.col("action") != ctl.NONE
    main = decisions.groupBy(*KEY).agg(
        F.max(order).alias("_last"),
        F.max_by("scaled_out", order).alias("scaled_out"),
        F.count(F.lit(1)).alias("n_decisions"),
        F.max_by(F.when(acted, F.col("action")), F.when(acted, order)).alias("last_action"),
        F.max(F.when(acted, order)).alias("_last_act"),
    )
    tail = sel.latest_n(decisions.select(*KEY, "ts", "sequence_number"), recent, KEY, ORDER, "_r")
    tail = tail.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("ts", "sequence_number"))).alias("_recent"))
    out = main.join(tail, on=KEY, how="left")
    return out.select(
        *KEY,
        F.col("_last.ts").alias("last_ts"),
        F.col("_last.sequence_number").alias("last_sequence_number"),
        "scaled_out",
        "n_decisions",
        "last_action",
        F.col("_last_act.ts").alias("last_action_ts"),
        F.transform("_recent", lambda x: x["sequence_number"]).alias("recent_sequence_numbers"),
    )


def controller_state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The controller's carry-over state per run and host after all samples."""
    return controller_state(scaling_decisions(spark, data_dir))


def sample_gaps(spark: SparkSession, data_dir: str, threshold_s: float = 10.0) -> DataFrame:
    """Gaps longer than ``threshold_s`` between consecutive samples of a run,
    host and interface, with the number of missed 5-second samples."""
    net = read_table(spark, data_dir, "net_samples").where(F.col("interface_name").isNotNull())
    keys = ["run_id", "hostname", "interface_name"]
    cs = dec.choose_chunking(net, keys)
    prepared, chunk = dec.prepare(net, keys=keys, chunk_seconds=cs)
    n = win.neighbour(prepared, keys, ORDER, ["ts"], prefix="prev_", direction=-1, chunk=chunk)
    gap = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / F.lit(1e6)
    n = n.withColumn("gap_s", gap).where(F.col("gap_s") > threshold_s)
    return n.select(
        *keys,
        F.col("prev_ts").alias("gap_start_ts"),
        F.col("ts").alias("gap_end_ts"),
        "gap_s",
        (F.round(F.col("gap_s") / F.lit(float(POLL_SECONDS))) - 1).cast("long").alias("missing"),
    )


def in_bytes_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of inbound bytes per host.

    ``percentile_approx`` merges per-task sketches, so a host holding a large
    share of the rows costs no single task more than its own input; with
    ``accuracy`` 10000 the rank error is at most n/10000.
    """
    s = serving(spark, data_dir).where(F.col("network_in_bytes").isNotNull()).distinct()
    q = F.percentile_approx("network_in_bytes", [0.5, 0.9, 0.99], accuracy)
    out = s.groupBy("hostname").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("hostname", "n", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving samples per run, host and epoch-aligned 5-second interval."""
    s = serving(spark, data_dir).distinct()
    p = POLL_SECONDS * 1_000_000
    start = F.timestamp_micros((F.floor(F.unix_micros("ts") / F.lit(p)) * F.lit(p)).cast("long"))
    return s.groupBy(*KEY, start.alias("interval_start")).agg(F.count(F.lit(1)).alias("n_samples"))


def server_load_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound bytes of primary and standby per two-server run."""
    runs = read_table(spark, data_dir, "runs").where(F.col("servers") == 2).select("run_id", "primary_host", "standby_host")
    s = serving(spark, data_dir).where(F.col("network_in_bytes").isNotNull()).distinct()
    per_host = s.groupBy("run_id", "hostname").agg(F.sum("network_in_bytes").alias("_in"))
    p = per_host.select("run_id", F.col("hostname").alias("primary_host"), F.col("_in").alias("primary_in"))
    b = per_host.select("run_id", F.col("hostname").alias("standby_host"), F.col("_in").alias("standby_in"))
    out = runs.join(p, on=["run_id", "primary_host"], how="left").join(b, on=["run_id", "standby_host"], how="left")
    pi, si = F.coalesce("primary_in", F.lit(0)), F.coalesce("standby_in", F.lit(0))
    return out.select(
        "run_id",
        "primary_host",
        "standby_host",
        pi.alias("primary_in"),
        si.alias("standby_in"),
        F.when(pi + si != 0, si.cast("double") / (pi + si).cast("double")).alias("standby_share"),
    )


# --- a custom policy on another metric ------------------------------------------------

# CPU cores used by a DNS-server container: above BUSY_CPU the server is
# loaded, below CALM_CPU it is lightly used, below IDLE_CPU it is idle; a
# container receiving more than FLOOD_RX_TX times the bytes it sends looks
# flooded.
BUSY_CPU = 0.75
CALM_CPU = 0.25
IDLE_CPU = 0.05
FLOOD_RX_TX = 4.0


def dns_cpu_policy(window: int = DEFAULT_POLICY.window, tolerance: int = DEFAULT_POLICY.tolerance, interval_seconds: int | None = None):
    """A custom policy over container stats: CPU load for scaling, the
    received/sent byte ratio for floods."""
    from surgeguard.operators.custom import CustomPolicy

    cpu, rx, tx = F.col("cpu_usage"), F.col("rx_bytes"), F.col("tx_bytes")
    flags = {
        "n_busy": cpu > BUSY_CPU,
        "n_calm": cpu < CALM_CPU,
        "n_idle": cpu < IDLE_CPU,
        "n_flooded": F.when(tx == 0, rx > 0).otherwise(rx.cast("double") / tx.cast("double") > FLOOD_RX_TX),
    }

    def votes(c):
        busy = c["n_busy"] > tolerance
        return busy, c["n_calm"] > tolerance, c["n_idle"] > tolerance, busy & (c["n_flooded"] > tolerance)

    return CustomPolicy(flags=flags, votes=votes, window=window, interval_seconds=interval_seconds)


def custom_policy(spark: SparkSession, data_dir: str, interval_seconds: int | None = None) -> DataFrame:
    """The controller on DNS-server containers with the CPU policy of
    :func:`dns_cpu_policy`, one decision per container sample, or per
    interval of ``interval_seconds``."""
    from surgeguard.operators.custom import replay

    stats = sel.dns_containers(read_table(spark, data_dir, "container_stats"))
    keys = ["run_id", "hostname", "container_name"]
    out = replay(stats, keys, dns_cpu_policy(interval_seconds=interval_seconds))
    return out.select(*keys, "ts", "sequence_number", "cpu_usage", "rx_bytes", "tx_bytes", "n_samples", "n_busy", "n_calm", "n_idle", "n_flooded", "action", "scaled_out")


def scale_out_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each run and host's sampled time during which the replayed
    controller kept a second server up: the time from every sample whose
    state after it is scaled out to the next sample, over the time from the
    first to the last sample.  A measure of what a policy costs."""
    d = scaling_decisions(spark, data_dir).select(*KEY, "ts", "sequence_number", "scaled_out")
    d, chunk = _chunked_as_samples(spark, data_dir, d)
    n = win.neighbour(d, KEY, ORDER, ["ts"], prefix="next_", direction=1, chunk=chunk)
    step = (F.unix_micros("next_ts") - F.unix_micros("ts")) / F.lit(1e6)
    out = n.groupBy(*KEY).agg(
        ((F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))) / F.lit(1e6)).alias("span_s"),
        F.coalesce(F.sum(F.when(F.col("scaled_out"), step)), F.lit(0.0)).alias("scaled_out_s"),
    )
    return out.withColumn("share", F.when(F.col("span_s") > 0, F.col("scaled_out_s") / F.col("span_s")))
