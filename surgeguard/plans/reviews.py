"""Reviews of runs: what load a server carries, how it recovers from attacks,
whether the controller reacts in time or flaps, and which labels to trust."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgeguard.functions import flags as fl
from surgeguard.operators import asof
from surgeguard.operators import controller as ctl
from surgeguard.operators import decisions as dec
from surgeguard.operators import labels as lb
from surgeguard.operators import ranks
from surgeguard.operators import select as sel
from surgeguard.plans import detect, labels
from surgeguard.policy import DEFAULT_POLICY, Policy
from surgeguard.session import ship_package, work_dir
from surgeguard.sinks.files import write_table
from surgeguard.sources import label_log
from surgeguard.sources.tables import read_table

KEY = ["run_id", "hostname"]


def seconds(start: str, end: str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)


def middle_value(rows: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """The value at position ceil(n / 2) in ascending order, per key.

    Equal values are counted first, so a key costs as many rows as it has
    different values."""
    counts = rows.groupBy(*keys, value).agg(F.count("*").alias("_n"))
    w = Window.partitionBy(*keys)
    upto = F.sum("_n").over(w.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    counts = counts.withColumns({"_upto": upto, "_all": F.sum("_n").over(w)})
    return counts.where("2 * _upto >= _all AND 2 * (_upto - _n) < _all").select(*keys, F.col(value).alias(out))


def load_capacity(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Traffic of single primary servers per number of active users, and how
    often it lies above and below the scaling thresholds."""
    runs = read_table(spark, data_dir, "runs").where("servers = 1").select("run_id", F.col("primary_host").alias("hostname"))
    samples = detect.serving(spark, data_dir).where("network_in_bytes IS NOT NULL").join(runs, KEY, "left_semi").distinct()
    rows = labels.with_truth(spark, data_dir, samples).where("ddos = 0 AND users IS NOT NULL").select("users", "network_in_bytes")
    in_bytes = F.col("network_in_bytes")
    shares = rows.groupBy("users").agg(
        F.count("*").alias("n_samples"),
        F.avg(fl.is_high(in_bytes, policy.high_in).cast("double")).alias("share_high"),
        F.avg(fl.is_low(in_bytes, policy.low_in).cast("double")).alias("share_low"),
    )
    return shares.join(middle_value(rows, ["users"], "network_in_bytes", "median_in"), "users").select("users", "n_samples", "median_in", "share_high", "share_low")


def attack_recovery(spark: SparkSession, data_dir: str, margin_s: int = 60) -> DataFrame:
    """Median inbound bytes of the attacked server in the minute before each
    attack, during it and in the minute after."""
    attacks = asof.small_side(labels.attack_episodes(spark, data_dir).select(*KEY, "start_seq", "start_ts", "end_ts"))
    samples = detect.serving(spark, data_dir).where("network_in_bytes IS NOT NULL").distinct().select(*KEY, "ts", "network_in_bytes")
    margin = F.make_dt_interval(secs=F.lit(margin_s))
    near = samples.join(attacks, KEY).where((F.col("ts") >= F.col("start_ts") - margin) & (F.col("end_ts").isNull() | (F.col("ts") < F.col("end_ts") + margin)))
    phase = F.when(F.col("ts") < F.col("start_ts"), "before_in").when(F.col("end_ts").isNull() | (F.col("ts") < F.col("end_ts")), "during_in").otherwise("after_in")
    medians = middle_value(near.withColumn("phase", phase), [*KEY, "start_seq", "phase"], "network_in_bytes", "median")
    wide = medians.groupBy(*KEY, "start_seq").pivot("phase", ["before_in", "during_in", "after_in"]).agg(F.first("median"))
    return attacks.join(wide, [*KEY, "start_seq"], "left").select(*attacks.columns, "before_in", "during_in", "after_in")


FLAPPING_GRID = [(low, high) for low in (14000, 17000, 20000, 23000, 26000) for high in (26000, 30000, 34000)]


def decision_flapping(spark: SparkSession, data_dir: str, thresholds: Sequence[tuple[int, int]] = FLAPPING_GRID, limit_s: float = 60) -> DataFrame:
    """Scaling decisions that are followed by the opposite one within
    ``limit_s`` seconds, for each pair of scaling thresholds."""
    keys = ["low_in", "high_in", *KEY]
    policies = F.array(*[F.struct(*[v.alias(c) for c, v in Policy(low_in=low, high_in=high).as_columns().items()]) for low, high in thresholds])
    samples = detect.serving(spark, data_dir).distinct()
    rows = samples.withColumn("_policy", F.explode(policies)).select(*samples.columns, "_policy.*")
    prepared, chunk = dec.prepare(rows, keys=keys, chunk_seconds=dec.choose_chunking(rows, keys), dedupe=False)
    scaled = dec.decide(prepared, None, keys=keys, chunk=chunk).where(F.col("action").isin(ctl.SCALE_UP, ctl.SCALE_DOWN))
    w = Window.partitionBy(*keys).orderBy("ts", "sequence_number")
    pairs = scaled.withColumns({"second_sequence_number": F.lead("sequence_number").over(w), "second_ts": F.lead("ts").over(w)})
    pairs = pairs.withColumn("gap_s", seconds("ts", "second_ts")).where(F.col("gap_s") < limit_s)
    first = [F.col(c).alias(f"first_{c}") for c in ("sequence_number", "ts", "action")]
    return pairs.select(*keys, *first, "second_sequence_number", "second_ts", "gap_s")


def container_load_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU and received bytes of the DNS containers on both servers of each
    two-server run, and the standby's share of them."""
    runs = read_table(spark, data_dir, "runs").where("servers = 2").select("run_id", "primary_host", "standby_host")
    stats = sel.filter_regex(read_table(spark, data_dir, "container_stats"), "container_name", sel.DNS_CONTAINER_PATTERN).distinct()
    cpu = F.when(~F.isnan("cpu_usage"), F.col("cpu_usage"))
    sums = stats.groupBy(*KEY).agg(F.sum(cpu).alias("cpu"), F.sum("rx_bytes").alias("rx"))
    found = runs
    for role in ("primary", "standby"):
        own = sums.select("run_id", F.col("hostname").alias(f"{role}_host"), *[F.col(c).alias(f"{role}_{c}") for c in ("cpu", "rx")])
        found = found.join(own, ["run_id", f"{role}_host"], "left")
    found = found.fillna(0, [f"{role}_{c}" for role in ("primary", "standby") for c in ("cpu", "rx")])
    shares = [F.try_divide(F.col(f"standby_{c}").cast("double"), (F.col(f"primary_{c}") + F.col(f"standby_{c}")).cast("double")).alias(f"{c}_share") for c in ("cpu", "rx")]
    return found.select("run_id", "primary_host", "standby_host", "primary_cpu", "standby_cpu", shares[0], "primary_rx", "standby_rx", shares[1])


def overload_response(spark: SparkSession, data_dir: str, users: int = 500) -> DataFrame:
    """Each stretch of ``users`` or more active users of a single-server run:
    whether the second server was up already, when it was started, and when
    it was stopped after the load had gone."""
    runs = read_table(spark, data_dir, "runs").where("servers = 1").select("run_id", F.col("primary_host").alias("hostname"))
    load = labels.active_users(spark, data_dir).join(runs, "run_id")
    over = lb.attack_episodes(load.select(*KEY, "seq", "ts", (F.col("users") >= users).cast("int").alias("ddos")))
    over = over.withColumn("next_start", F.lead("start_ts").over(Window.partitionBy("run_id").orderBy("start_seq")))
    scaled = detect.scaling_decisions(spark, data_dir).where(F.col("action").isin(ctl.SCALE_UP, ctl.SCALE_DOWN)).select(*KEY, "ts", "sequence_number", "action")
    up, ts = F.col("action") == ctl.SCALE_UP, F.col("ts")
    after_start = (ts >= F.col("start_ts")) & (F.col("end_ts").isNull() | (ts < F.col("end_ts")))
    after_end = (ts >= F.col("end_ts")) & (F.col("next_start").isNull() | (ts < F.col("next_start")))
    stretch = ["run_id", "start_seq", "start_ts", "end_seq", "end_ts"]
    found = over.join(scaled, KEY, "left").groupBy(*stretch).agg(
        F.coalesce(F.max_by(up, F.when(ts < F.col("start_ts"), F.struct("ts", "sequence_number"))), F.lit(False)).alias("already_up"),
        F.min(F.when(up & after_start, ts)).alias("up_ts"),
        F.min(F.when(~up & after_end, ts)).alias("down_ts"),
    )
    return found.select(*stretch, "already_up", "up_ts", seconds("start_ts", "up_ts").alias("up_s"), "down_ts", seconds("end_ts", "down_ts").alias("down_s"))


def task_run_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every started task with the container samples seen while it should have
    run, and those seen after it had been killed and before it was started again."""
    cmds = lb.commands(read_table(spark, data_dir, "task_log"))
    starts = cmds.where(F.col("op") == lb.START).select("run_id", "seq", "task", F.col("ts").alias("start_ts"))
    kills = lb.kill_matches(cmds).select("run_id", F.col("start_seq").alias("seq"), "kill_seq")
    kills = kills.join(cmds.select("run_id", F.col("seq").alias("kill_seq"), F.col("ts").alias("end_ts")), ["run_id", "kill_seq"])
    tasks = starts.join(kills, ["run_id", "seq"], "left")
    later = starts.select("run_id", "task", F.struct("seq", "start_ts").alias("_later"))
    again = tasks.join(later, ["run_id", "task"]).where("_later.seq > kill_seq").groupBy("run_id", "seq").agg(F.min("_later")["start_ts"].alias("again_ts"))
    tasks = asof.small_side(tasks.join(again, ["run_id", "seq"], "left"))

    stats = read_table(spark, data_dir, "container_stats").distinct().select("run_id", F.col("container_name").alias("task"), "ts")
    ts, killed = F.col("ts"), F.col("end_ts").isNotNull()
    live = (ts >= F.col("start_ts")) & (~killed | (ts < F.col("end_ts")))
    late = killed & (ts >= F.col("end_ts")) & (F.col("again_ts").isNull() | (ts < F.col("again_ts")))
    seen = stats.join(tasks, ["run_id", "task"]).groupBy("run_id", "seq").agg(F.count_if(live).alias("n_live"), F.min(F.when(live, ts)).alias("first_seen_ts"), F.count_if(late).alias("n_after_kill"))
    found = tasks.join(seen, ["run_id", "seq"], "left").fillna(0, ["n_live", "n_after_kill"])
    return found.select("run_id", "seq", "task", "start_ts", "end_ts", "n_live", "first_seen_ts", seconds("start_ts", "first_seen_ts").alias("delay_s"), "n_after_kill")


def training_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, training rows whose recorded labels differ from the command
    log's or are missing, label lines that don't parse, and missed samples."""
    runs = read_table(spark, data_dir, "runs")
    rows = labels.training_set(spark, data_dir)
    truth = labels.with_truth(spark, data_dir, rows.select(*KEY, "ts", "sequence_number", F.col("users").alias("log_users"), F.col("ddos").alias("log_ddos")))
    disputed = ~(F.col("log_users").eqNullSafe(F.col("users")) & F.col("log_ddos").eqNullSafe(F.col("ddos")))
    trained = truth.groupBy("run_id").agg(
        F.count("*").alias("n_training"),
        F.count_if(F.col("log_users").isNull()).alias("n_unlabelled"),
        F.count_if(disputed).alias("n_disputed"),
        F.min(F.when(disputed, F.col("ts"))).alias("first_disputed_ts"),
        F.max(F.when(disputed, F.col("ts"))).alias("last_disputed_ts"),
    )
    _, bad = label_log.parse(read_table(spark, data_dir, "label_lines"))
    rejected = bad.groupBy("run_id").agg(F.count("*").alias("n_rejected_lines"))
    servers = F.array_distinct(F.when(F.col("servers") == 2, F.array("primary_host", "standby_host")).otherwise(F.array("primary_host")))
    hosts = runs.select("run_id", F.explode(servers).alias("hostname"))
    gaps = detect.sample_gaps(spark, data_dir).where(F.col("interface_name") == sel.SERVING_INTERFACE).join(hosts, KEY, "left_semi")
    missing = gaps.groupBy("run_id").agg(F.sum("missing").alias("n_missing"))
    found = runs.select("run_id").join(trained, "run_id", "left").join(rejected, "run_id", "left").join(missing, "run_id", "left")
    counts = ["n_training", "n_unlabelled", "n_disputed", "n_rejected_lines", "n_missing"]
    return found.fillna(0, counts).select("run_id", *counts[:3], "first_disputed_ts", "last_disputed_ts", *counts[3:])


CLOSED_LOOP = "run_id long, hostname string, ts timestamp, sequence_number long, halved boolean, n_high int, n_low int, n_idle int, n_skewed int, action string, scaled_out boolean"


def with_feedback(policy: Policy):
    """The controller over samples sorted by run and time, where the second
    server takes half of the load that follows its start.

    Each decision depends on the one before, so samples are taken one by one;
    only the last window is kept from batch to batch."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run_id, recent, up = None, deque(maxlen=policy.window), False
        for frame in frames:
            decided = []
            for run, into, out, ddos in zip(*(frame[c] for c in ("run_id", "network_in_bytes", "network_out_bytes", "ddos"))):
                if run != run_id:
                    run_id, up = run, False
                    recent.clear()
                halved = up and ddos != 1
                load = into / 2 if halved else into  # a missing value compares as false
                skewed = into > 0 if out == 0 else into / out > policy.ratio_inout
                recent.append((load > policy.high_in, load < policy.low_in, load < policy.baseline, skewed))
                counts = [sum(flags) for flags in zip(*recent)]
                high, low, idle, skew = (n > policy.tolerance for n in counts)
                action, up = ctl.controller_loop([(high, low, idle, high and skew)], up)[0]
                decided.append((halved, *counts, action, up))
            made = pd.DataFrame(decided, columns=["halved", "n_high", "n_low", "n_idle", "n_skewed", "action", "scaled_out"])
            yield pd.concat([frame[["run_id", "hostname", "ts", "sequence_number"]].reset_index(drop=True), made], axis=1)

    return run


def closed_loop_replay(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The controller on single primary servers, replayed as if its second
    server had really taken half the load; floods are not shared."""
    ship_package(spark)
    runs = read_table(spark, data_dir, "runs").where("servers = 1").select("run_id", F.col("primary_host").alias("hostname"))
    samples = labels.with_truth(spark, data_dir, detect.serving(spark, data_dir).join(runs, KEY, "left_semi").distinct())
    rows = samples.select(*KEY, "ts", "sequence_number", *[F.col(c).cast("double") for c in ("network_in_bytes", "network_out_bytes", "ddos")])
    return rows.repartition("run_id").sortWithinPartitions("run_id", "ts", "sequence_number").mapInPandas(with_feedback(policy), CLOSED_LOOP)


METRICS = {
    "network": ["network_in_bytes", "network_out_bytes", "inout_ratio"],
    "container": ["cpu_usage", "memory_usage", "rx_bytes", "tx_bytes"],
}


def metric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """``metric``, ``value``, ``users`` and ``ddos`` of every sample of the primary servers."""
    primary = read_table(spark, data_dir, "runs").select("run_id", F.col("primary_host").alias("hostname"))
    ratio = F.expr("CAST(network_in_bytes AS DOUBLE) / nullif(CAST(network_out_bytes AS DOUBLE), 0)")
    network = labels.label_metrics(spark, data_dir).where("interface_name = 'eth1'").withColumn("inout_ratio", ratio)

    def long(rows: DataFrame, names: list[str]) -> DataFrame:
        each = F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in names]))
        known = rows.where("users IS NOT NULL").join(primary, KEY, "left_semi").select("users", "ddos", each.alias("m"))
        return known.select("m.*", "users", "ddos").where("value IS NOT NULL AND NOT isnan(value)")

    return long(network, METRICS["network"]).union(long(labels.stats_training_set(spark, data_dir), METRICS["container"]))


def rank_metrics(values: DataFrame, names: Sequence[str]) -> DataFrame:
    """How well each metric follows the number of users (correlation of ranks)
    and tells attacks apart (share of pairs in the right order).

    Equal rows are counted first.  A value's distance from the middle rank is
    half the difference of the rows below and above it, so that both measures
    are sums over the counts."""
    spark = values.sparkSession
    counts = values.groupBy("metric", "value", "users").agg(F.count("*").alias("n"), F.count_if(F.col("ddos") == 1).alias("hit"), F.count_if(F.col("ddos") == 0).alias("calm"))
    counts = write_table(counts, work_dir(spark, "metric-counts"))
    total = counts.groupBy("metric").agg(F.sum("n").alias("n_samples"), F.sum("hit").alias("hits"), F.sum("calm").alias("calms"))
    by_value = ranks.totals_below(counts.groupBy("metric", "value").agg(*[F.sum(c).alias(c) for c in ("n", "hit", "calm")]), "metric", "value", ["n", "calm"])
    by_users = ranks.totals_below(counts.groupBy("metric", "users").agg(F.sum("n").alias("n")), "metric", "users", ["n"])
    off_middle = F.col("n_below") - (F.col("n_samples") - F.col("n")) / 2
    all_of = F.broadcast(total)  # one row per metric
    by_value = by_value.join(all_of, "metric").withColumn("v", off_middle)
    by_users = by_users.join(all_of, "metric").withColumn("u", off_middle)
    together = counts.select("metric", "value", "users", "n").join(by_value.select("metric", "value", "v"), ["metric", "value"]).join(by_users.select("metric", "users", "u"), ["metric", "users"])
    spread_v = by_value.groupBy("metric").agg(F.sum(F.col("n") * F.col("v") * F.col("v")).alias("vv"), F.sum(F.col("hit") * (F.col("calm_below") + F.col("calm") / 2)).alias("right"))
    spread_u = by_users.groupBy("metric").agg(F.sum(F.col("n") * F.col("u") * F.col("u")).alias("uu"))
    both = together.groupBy("metric").agg(F.sum(F.col("n") * F.col("v") * F.col("u")).alias("vu"))
    found = total.join(spread_v, "metric").join(spread_u, "metric").join(both, "metric")
    every = spark.createDataFrame([(name,) for name in names], "metric string").join(found, "metric", "left")
    return every.select(
        "metric",
        F.coalesce("n_samples", F.lit(0)).alias("n_samples"),
        F.expr("vu / nullif(sqrt(vv) * sqrt(uu), 0)").alias("users_corr"),
        F.expr("right / nullif(CAST(hits AS DOUBLE) * calms, 0)").alias("attack_auc"),
    )


def metric_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which traffic and container metrics suit an own scaling or flood policy."""
    return rank_metrics(metric_values(spark, data_dir), [name for names in METRICS.values() for name in names])
