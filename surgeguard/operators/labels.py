"""Ground truth from the command log: live tasks, user counts, attack flags.

A run's load script starts load and flood tasks and kills them by id prefix.
The truth at any time is the state after the latest command: how many users
the live load tasks add, and which hosts a live flood aims at.  A run's
commands number in the tens to thousands, so every window here is per run;
samples, which are many, only meet the per-command states through
:mod:`surgeguard.operators.asof`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START = "start"
KILL = "kill"


def commands(task_log: DataFrame) -> DataFrame:
    """One row per ``(run_id, seq)``: a command logged twice counts once.

    Commands are hash-partitioned by run once; the de-duplication, the
    per-run windows, aggregates and joins below all reuse that partitioning.
    """
    return task_log.repartition("run_id").dropDuplicates(["run_id", "seq"])


def kill_matches(cmds: DataFrame) -> DataFrame:
    """Which live tasks each kill ends.

    A kill ends every task of its run started before it, whose id starts with
    the kill's text, and not already ended.  So a start is ended by the first
    later kill that matches its id.  Kills are matched against the distinct
    started ids of their run (a per-run join with a prefix condition), then
    each start takes the earliest matching kill after it.
    """
    starts = cmds.where(F.col("op") == START).select(
        "run_id", F.col("seq").alias("start_seq"), "task", F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users"), "target"
    )
    kills = cmds.where(F.col("op") == KILL).select("run_id", F.col("seq").alias("kill_seq"), F.col("task").alias("prefix"))
    ids = starts.select(F.col("run_id").alias("_run"), F.col("task").alias("_id")).distinct()
    matched = kills.join(ids, on=[kills["run_id"] == ids["_run"], F.startswith(ids["_id"], kills["prefix"])]).select(
        F.col("_run"), "kill_seq", "_id"
    )
    pairs = starts.join(matched, on=[starts["run_id"] == matched["_run"], starts["task"] == matched["_id"], matched["kill_seq"] > starts["start_seq"]])
    ending = pairs.groupBy("run_id", "start_seq").agg(F.min("kill_seq").alias("kill_seq"))
    out = ending.join(starts, on=["run_id", "start_seq"])
    return out.select("run_id", "kill_seq", "start_seq", "task", "users", "target")


def active_users(cmds: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """Users of live load tasks after every command of a run.

    ``delta`` is a start's users, or minus the users a kill ends; ``users`` is
    its running sum in ``seq`` order.
    """
    matches = kill_matches(cmds) if matches is None else matches
    removed = matches.groupBy("run_id", F.col("kill_seq").alias("seq")).agg(F.sum("users").alias("_removed"))
    c = cmds.select("run_id", "seq", "ts", "op", "task", "users").join(removed, on=["run_id", "seq"], how="left")
    delta = F.when(F.col("op") == START, F.coalesce(F.col("users"), F.lit(0))).otherwise(-F.coalesce(F.col("_removed"), F.lit(0)))
    w = Window.partitionBy("run_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    c = c.withColumn("delta", delta.cast("long"))
    return c.select("run_id", "seq", "ts", "op", "task", "delta", F.sum("delta").over(w).cast("long").alias("users"))


def run_hosts(cmds: DataFrame, runs: DataFrame) -> DataFrame:
    """The hosts whose attack state a run tracks: its primary and standby
    servers and every host a flood of the run aims at."""
    known = runs.select("run_id", F.explode(F.array("primary_host", "standby_host")).alias("hostname"))
    targets = cmds.where((F.col("op") == START) & F.col("target").isNotNull()).select("run_id", F.col("target").alias("hostname"))
    return known.unionByName(targets).where(F.col("hostname").isNotNull()).distinct()


def attack_flags(cmds: DataFrame, runs: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """1 when at least one live flood aims at the host after the command.

    Floods are starts with a target: +1 for their host at the start, -1 at
    the kill that ends them; a running sum per run and host gives the live
    count after each command.
    """
    matches = kill_matches(cmds) if matches is None else matches
    ups = cmds.where((F.col("op") == START) & F.col("target").isNotNull()).select(
        "run_id", "seq", F.col("target").alias("hostname"), F.lit(1).alias("d")
    )
    downs = matches.where(F.col("target").isNotNull()).select("run_id", F.col("kill_seq").alias("seq"), F.col("target").alias("hostname"), F.lit(-1).alias("d"))
    deltas = ups.unionByName(downs).groupBy("run_id", "seq", "hostname").agg(F.sum("d").alias("d"))
    grid = cmds.select("run_id", "seq", "ts").join(run_hosts(cmds, runs), on="run_id")
    g = grid.join(deltas, on=["run_id", "seq", "hostname"], how="left")
    w = Window.partitionBy("run_id", "hostname").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    live = F.sum(F.coalesce(F.col("d"), F.lit(0))).over(w)
    return g.select("run_id", "seq", "ts", "hostname", F.when(live > 0, 1).otherwise(0).cast("int").alias("ddos"))


def attack_episodes(flags: DataFrame) -> DataFrame:
    """Maximal stretches of commands with the flag up, per run and host, from
    the command that raised it to the command that cleared it."""
    w = Window.partitionBy("run_id", "hostname").orderBy("seq")
    f = flags.withColumn("_prev", F.lag("ddos").over(w))
    f = f.withColumn("_start", (F.col("ddos") == 1) & (F.col("_prev").isNull() | (F.col("_prev") == 0)))
    f = f.withColumn("_end", (F.col("ddos") == 0) & (F.col("_prev") == 1))
    edges = f.where(F.col("_start") | F.col("_end"))
    ew = Window.partitionBy("run_id", "hostname").orderBy("seq")
    edges = edges.withColumns({"_next_seq": F.lead("seq").over(ew), "_next_ts": F.lead("ts").over(ew)})
    ep = edges.where(F.col("_start"))
    return ep.select(
        "run_id",
        "hostname",
        F.col("seq").alias("start_seq"),
        F.col("ts").alias("start_ts"),
        F.col("_next_seq").alias("end_seq"),
        F.col("_next_ts").alias("end_ts"),
        ((F.unix_micros("_next_ts") - F.unix_micros("ts")) / F.lit(1e6)).alias("duration_s"),
    )


def label_states(cmds: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-command truth: ``(run_id, seq, ts, users)`` and the per-host flags
    ``(run_id, seq, hostname, ddos)``.

    The kill matches feed both; they are written once to the shared
    checkpoint folder (``spark.checkpoint.dir``) instead of being recomputed.
    """
    from surgeguard.session import shared_dir

    shared_dir(cmds.sparkSession)
    matches = kill_matches(cmds).checkpoint(eager=True)
    users = active_users(cmds, matches).select("run_id", "seq", "ts", "users")
    flags = attack_flags(cmds, runs, matches).select("run_id", "seq", "hostname", "ddos")
    return users, flags
