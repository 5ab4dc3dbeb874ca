"""Ground-truth jobs: labels from the command log and the label log, and the
training and scoring tables built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeguard.operators import asof
from surgeguard.operators import controller as ctl
from surgeguard.operators import labels as lb
from surgeguard.operators import select as sel
from surgeguard.plans import detect
from surgeguard.session import work_dir
from surgeguard.sinks.files import write_table
from surgeguard.sources import label_log
from surgeguard.sources.tables import read_table

KEY = ["run_id", "hostname"]


def _cmds(spark: SparkSession, data_dir: str) -> DataFrame:
    return lb.commands(read_table(spark, data_dir, "task_log"))


def kill_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every task each kill command ends."""
    return lb.kill_matches(_cmds(spark, data_dir))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running user count per run after every command."""
    return lb.active_users(_cmds(spark, data_dir))


def attack_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack on/off per run, command and tracked host."""
    return lb.attack_flags(_cmds(spark, data_dir), read_table(spark, data_dir, "runs"))


def attack_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each attack on each host, from the command that started it to the one
    that ended it."""
    return lb.attack_episodes(attack_flags(spark, data_dir))


def truth_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state after every command: ``(run_id, ts, label_seq, users,
    flags)``, ``flags`` mapping each tracked host of the run to 0 or 1.

    One row per command, tiny next to the samples: it is written once to the
    shared checkpoint folder, which cuts its many small stages out of every
    plan that joins it and lets its size be checked cheaply.
    """
    from surgeguard.session import shared_dir

    shared_dir(spark)
    cmds = _cmds(spark, data_dir).checkpoint(eager=True)
    users, flags = lb.label_states(cmds, read_table(spark, data_dir, "runs"))
    per_cmd = flags.groupBy("run_id", "seq").agg(F.map_from_entries(F.collect_list(F.struct("hostname", "ddos"))).alias("flags"))
    truth = users.join(per_cmd, ["run_id", "seq"], "left")
    return truth.select("run_id", "ts", F.col("seq").alias("label_seq"), "users", "flags").checkpoint(eager=True)


def with_truth(spark: SparkSession, data_dir: str, rows: DataFrame, time_col: str = "ts") -> DataFrame:
    """Add ``label_seq``, ``users`` and ``ddos`` in force at each row's time.

    ``rows`` needs ``run_id`` and ``hostname``.  The state is that after the
    latest command of the run at or before the time (the highest ``seq`` among
    equal times); all three are null before the first command, and ``ddos``
    is 0 for a host the run has no flag for.
    """
    truth = truth_table(spark, data_dir).select("run_id", "ts", "label_seq", F.col("users").alias("_users"), F.col("flags").alias("_flags"))
    small = asof.interval_rows_bound(truth, "ts", ["run_id"]) <= asof.MAX_BROADCAST_ROWS
    j = asof.asof_join(rows, truth, ["run_id"], F.col(time_col), "ts", ["label_seq"], ["label_seq", "_users", "_flags"], broadcast=small)
    ddos = F.when(F.col("label_seq").isNotNull(), F.coalesce(F.try_element_at(F.col("_flags"), F.col("hostname")), F.lit(0))).cast("int")
    return j.withColumns({"users": F.col("_users").cast("long"), "ddos": ddos}).drop("_users", "_flags")


def label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct network sample with the truth in force at its time."""
    net = read_table(spark, data_dir, "net_samples").distinct()
    return with_truth(spark, data_dir, net).select(*sel.SAMPLE_COLUMNS, "label_seq", "users", "ddos")


def stats_training_set(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """DNS-server container stats with the truth in force at their time,
    written as a new table at ``path`` (by default in the shared folder)."""
    stats = sel.dns_containers(read_table(spark, data_dir, "container_stats")).distinct()
    out = with_truth(spark, data_dir, stats).select(
        "run_id", "hostname", "container_name", "ts", "sequence_number", "cpu_usage", "memory_usage", "rx_bytes", "tx_bytes", "label_seq", "users", "ddos"
    )
    return write_table(out, path or work_dir(spark, "stats-training"))


def decision_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The truth next to every action the replayed controller took."""
    d = detect.scaling_decisions(spark, data_dir).where(F.col("action") != ctl.NONE)
    out = with_truth(spark, data_dir, d.select(*KEY, "ts", "sequence_number", "action"))
    return out.select(*KEY, "ts", "sequence_number", "action", "label_seq", "users", "ddos")


def decision_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flood detection against the truth: hits, false alarms, misses and
    correct passes per run and host."""
    d = detect.scaling_decisions(spark, data_dir).select(*KEY, "ts", "sequence_number", "action")
    d = with_truth(spark, data_dir, d)
    mit = F.col("action") == ctl.MITIGATE
    atk = F.col("ddos") == 1
    atk0 = F.coalesce(atk, F.lit(False))
    return d.groupBy(*KEY).agg(
        F.count_if(mit & atk0).alias("tp"),
        F.count_if(mit & ~atk0).alias("fp"),
        F.count_if(~mit & atk0).alias("fn"),
        F.count_if(~mit & ~atk0).alias("tn"),
    )


def detection_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from each attack's start to the first mitigate decision of the
    attacked host inside the attack, or null when there was none."""
    # Episodes are one row per attack: broadcast when a count proves them
    # small, so the mitigate decisions are matched without a shuffle.
    ep = asof.small_side(attack_episodes(spark, data_dir))
    mit = detect.scaling_decisions(spark, data_dir).where(F.col("action") == ctl.MITIGATE).select(
        F.col("run_id").alias("_m_run"), F.col("hostname").alias("_m_host"), F.col("ts").alias("_m_ts")
    )
    cond = [
        ep["run_id"] == mit["_m_run"],
        ep["hostname"] == mit["_m_host"],
        mit["_m_ts"] >= ep["start_ts"],
        ep["end_ts"].isNull() | (mit["_m_ts"] < ep["end_ts"]),
    ]
    first = ep.join(mit, on=cond, how="inner").groupBy("run_id", "hostname", "start_seq").agg(F.min("_m_ts").alias("first_mitigate_ts"))
    out = ep.join(first, on=["run_id", "hostname", "start_seq"], how="left")
    return out.select(
        "run_id",
        "hostname",
        "start_seq",
        "start_ts",
        "first_mitigate_ts",
        ((F.unix_micros("first_mitigate_ts") - F.unix_micros("start_ts")) / F.lit(1e6)).alias("latency_s"),
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per run: size, load and attack script, controller actions."""
    runs = read_table(spark, data_dir, "runs").select("run_id", "scenario")
    net = read_table(spark, data_dir, "net_samples").distinct()
    sizes = net.groupBy("run_id").agg(F.count_distinct("hostname").alias("n_hosts"), F.count(F.lit(1)).alias("n_samples"))
    cmds = _cmds(spark, data_dir)
    script = cmds.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_commands"),
        F.count_if((F.col("op") == lb.START) & F.col("target").isNotNull()).alias("n_flood_starts"),
    )
    peak = lb.active_users(cmds).groupBy("run_id").agg(F.max("users").alias("max_users"))
    acts = (
        detect.scaling_decisions(spark, data_dir)
        .groupBy("run_id")
        .agg(*[F.count_if(F.col("action") == a).alias(f"n_{a}") for a in (ctl.MITIGATE, ctl.SCALE_UP, ctl.SCALE_DOWN)])
    )
    out = runs.join(sizes, "run_id", "left").join(script, "run_id", "left").join(peak, "run_id", "left").join(acts, "run_id", "left")
    zero = ["n_hosts", "n_samples", "n_commands", "n_flood_starts", "n_mitigate", "n_scale_up", "n_scale_down"]
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in zero})
    return out.select("run_id", "scenario", "n_hosts", "n_samples", "n_commands", "n_flood_starts", "max_users", "n_mitigate", "n_scale_up", "n_scale_down")


# --- the label log ----------------------------------------------------------------


def label_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label log each scripted run writes: one line per command with the
    state after it, ``epoch_s,users,ddos`` or, with two servers,
    ``epoch_s,users,ddos_a,ddos_b`` (primary, standby)."""
    runs = read_table(spark, data_dir, "runs")
    cmds = _cmds(spark, data_dir)
    users, flags = lb.label_states(cmds, runs)
    r = runs.select("run_id", "started_at", "primary_host", "standby_host", "servers")
    u = users.join(r, on="run_id", how="inner")
    fa = flags.select("run_id", "seq", F.col("hostname").alias("primary_host"), F.col("ddos").alias("_a"))
    fb = flags.select("run_id", "seq", F.col("hostname").alias("standby_host"), F.col("ddos").alias("_b"))
    u = u.join(fa, on=["run_id", "seq", "primary_host"], how="left").join(fb, on=["run_id", "seq", "standby_host"], how="left")
    a, b = F.coalesce(F.col("_a"), F.lit(0)), F.coalesce(F.col("_b"), F.lit(0))
    epoch = F.floor(F.unix_micros("ts") / F.lit(1_000_000)).cast("long")
    two = F.col("servers") == 2
    line = F.when(two, F.concat_ws(",", epoch, F.col("users"), a, b)).otherwise(F.concat_ws(",", epoch, F.col("users"), a))
    return label_log.numbered_lines(u.withColumn("line", line), "started_at")


def label_log_read(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed labels from the raw label-log lines.  Bad lines are written as a
    new table to ``quarantine`` (by default in the shared folder); see
    :func:`surgeguard.sources.label_log.parse`."""
    good, bad = label_log.parse(read_table(spark, data_dir, "label_lines"))
    write_table(bad, quarantine or work_dir(spark, "label-quarantine"))
    return good


def training_set(spark: SparkSession, data_dir: str, path: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Serving samples of a labelled run's logged servers, joined as-of with
    the run's label log, as the documented workflow builds training data.

    Written as a new table at ``path``, and label lines that do not parse at
    ``quarantine``; both are in the shared folder by default."""
    good = label_log_read(spark, data_dir, quarantine)
    runs = read_table(spark, data_dir, "runs")
    labelled = good.select("run_id").distinct().join(runs, "run_id")
    hosts = labelled.select("run_id", F.col("primary_host").alias("hostname"), F.lit("a").alias("_role")).unionByName(
        labelled.where(F.col("servers") == 2).select("run_id", F.col("standby_host").alias("hostname"), F.lit("b").alias("_role"))
    )
    s = detect.serving(spark, data_dir).distinct().join(hosts, on=["run_id", "hostname"], how="inner")
    lines = good.select("run_id", "ts", F.col("line_no").alias("label_line_no"), F.col("users").alias("_users"), "ddos_a", "ddos_b")
    j = asof.asof_join(s, lines, ["run_id"], F.col("ts"), "ts", ["label_line_no"], ["label_line_no", "_users", "ddos_a", "ddos_b"])
    out = j.select(
        "run_id",
        "hostname",
        "ts",
        "sequence_number",
        "network_in_bytes",
        "network_out_bytes",
        "label_line_no",
        F.col("_users").alias("users"),
        F.when(F.col("_role") == "a", F.col("ddos_a")).otherwise(F.col("ddos_b")).cast("int").alias("ddos"),
    )
    return write_table(out, path or work_dir(spark, "training"))


def label_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each good label-log line next to the state the command log implies at
    that second; ``agrees`` when users and the present flags match."""
    good, _ = label_log.parse(read_table(spark, data_dir, "label_lines"))
    runs = read_table(spark, data_dir, "runs").select("run_id", "primary_host", "standby_host")
    users, flags = lb.label_states(_cmds(spark, data_dir), read_table(spark, data_dir, "runs"))
    users = users.select("run_id", "ts", F.col("seq").alias("_seq"), F.col("users").alias("task_users"))
    # Commands up to the end of the logged second: ts < epoch_s + 1 s.
    until = F.timestamp_micros((F.col("epoch_s") + 1) * F.lit(1_000_000) - 1)
    g = good.select("run_id", "line_no", "epoch_s", F.col("users").alias("log_users"), F.col("ddos_a").alias("log_ddos_a"), F.col("ddos_b").alias("log_ddos_b"))
    j = asof.asof_join(g, users, ["run_id"], until, "ts", ["_seq"], ["_seq", "task_users"])
    j = j.join(runs, "run_id", "left")
    fa = flags.select("run_id", F.col("seq").alias("_seq"), F.col("hostname").alias("primary_host"), F.col("ddos").alias("task_ddos_a"))
    fb = flags.select("run_id", F.col("seq").alias("_seq"), F.col("hostname").alias("standby_host"), F.col("ddos").alias("_tb"))
    j = j.join(fa, on=["run_id", "_seq", "primary_host"], how="left").join(fb, on=["run_id", "_seq", "standby_host"], how="left")
    j = j.withColumn("task_ddos_b", F.when(F.col("log_ddos_b").isNotNull(), F.col("_tb")).cast("int"))
    same_b = F.col("log_ddos_b").isNull() | (F.col("log_ddos_b") == F.col("task_ddos_b"))
    agrees = F.col("_seq").isNotNull() & (F.col("log_users") == F.col("task_users")) & (F.col("log_ddos_a") == F.col("task_ddos_a")) & same_b
    return j.select(
        "run_id",
        "line_no",
        "epoch_s",
        "log_users",
        "task_users",
        "log_ddos_a",
        F.col("task_ddos_a").cast("int"),
        "log_ddos_b",
        "task_ddos_b",
        F.coalesce(agrees, F.lit(False)).alias("agrees"),
    )
