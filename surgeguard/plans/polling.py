"""Choosing how often the detector polls.

A poll decides on the newest samples at its time, so between two samples every
poll sees the same window.  The replay keeps one row per sample with the number
of polls it answers, and works out what they do from the first and the last of
them.  Long pauses between samples cost no more than short ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeguard.operators import controller as ctl
from surgeguard.operators import decisions as dec
from surgeguard.operators import windows as win
from surgeguard.plans import labels
from surgeguard.plans.detect import KEY, ORDER, serving
from surgeguard.policy import DEFAULT_POLICY, Policy
from surgeguard.session import work_dir
from surgeguard.sinks.files import write_table

INTERVALS = (5, 10, 15, 30, 60)


def next_tick(time: Column, interval_s: Column) -> Column:
    """The first whole multiple of the interval at or after ``time``, in microseconds."""
    step = interval_s.cast("long") * 1_000_000
    return (F.ceil(F.unix_micros(time) / step) * step).cast("long")


def polled_windows(spark: SparkSession, data_dir: str, intervals: Sequence[int], policy: Policy) -> DataFrame:
    """For each interval, every sample that some poll finds newest, with the
    ``first_tick`` and ``last_tick`` that do, and how the controller acts on them."""
    s = serving(spark, data_dir)
    prepared, chunk = dec.prepare(s, keys=KEY, chunk_seconds=dec.choose_chunking(s, KEY))
    votes = dec.window_votes(prepared, policy, keys=KEY, chunk=chunk)
    votes = win.neighbour(votes, KEY, ORDER, ["ts"], prefix="next_", direction=1, chunk=chunk)
    interval = F.col("interval_s")
    rows = votes.withColumn("interval_s", F.explode(F.array(*map(F.lit, intervals))))
    rows = rows.withColumn("first_tick", next_tick(F.col("ts"), interval))
    after = next_tick(F.col("next_ts"), interval) - interval.cast("long") * 1_000_000
    rows = rows.withColumn("last_tick", F.when(F.col("next_ts").isNull(), F.col("first_tick")).otherwise(after)).where("first_tick <= last_tick")
    rows = rows.withColumn("n_ticks", F.expr("(last_tick - first_tick) div (interval_s * 1000000L) + 1"))
    keys = ["interval_s", *KEY]
    v = {"high": F.col("high_vote"), "low": F.col("low_vote"), "idle": F.col("idle_vote"), "flood": F.col("high_vote") & F.col("skewed_vote")}
    decided = ctl.run_controller(win.co_partition(rows, keys, chunk), keys, ORDER, **v, times=F.col("n_ticks"), before_col="before", chunk=chunk)
    actions = ctl.repeated_actions(F.col("before"), **v, times=F.col("n_ticks"))
    return decided.select(*keys, "first_tick", "last_tick", "n_ticks", *[c.cast("long").alias(f"n_{a}") for a, c in actions.items()])


def caught_attacks(windows: DataFrame, episodes: DataFrame) -> DataFrame:
    """For each interval and attack, the microseconds until the first poll that mitigates it."""
    e = episodes.select(*KEY, "start_seq", F.unix_micros("start_ts").alias("start"), F.unix_micros("end_ts").alias("end"))
    w = windows.where(f"n_{ctl.MITIGATE} > 0").join(e, KEY)
    tick = F.greatest("first_tick", next_tick(F.timestamp_micros("start"), F.col("interval_s")))
    hit = w.withColumn("tick", tick).where("tick <= last_tick AND (end IS NULL OR tick < end)")
    return hit.groupBy("interval_s", *KEY, "start_seq").agg(F.min(F.col("tick") - F.col("start")).alias("waited"))


def poll_interval_sweep(spark: SparkSession, data_dir: str, intervals: Sequence[int] = INTERVALS, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per polling interval, run and host: how many polls there are, what they
    command, and how many attacks they catch how soon."""
    keys = ["interval_s", *KEY]
    windows = write_table(polled_windows(spark, data_dir, intervals, policy), work_dir(spark, "polled-windows"))
    totals = windows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("n_ticks", "n_mitigate", "n_scale_up", "n_scale_down")])
    episodes = labels.attack_episodes(spark, data_dir)
    attacks = episodes.groupBy(*KEY).agg(F.count("*").alias("n_attacks"))
    caught = caught_attacks(windows, episodes).groupBy(*keys).agg(F.count("*").alias("n_caught"), (F.avg("waited") / 1e6).alias("mean_latency_s"))
    found = totals.join(attacks, KEY, "left").join(caught, keys, "left")
    return found.select(*totals.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_attacks", "n_caught")], "mean_latency_s")
