"""Polling intervals, traffic per minute, archives and merged decisions against plain calculations."""

from __future__ import annotations

import math
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_rows, rows_of, spark_rows
from conftest import data_dir
from plain_models import _num, rule_table, skewed
from surgeguard.plans import archive, detect, export, export_sql, incremental, labels, polling, rollup
from surgeguard.policy import Policy
from surgeguard.sources.tables import read_table


def _polls(samples, interval, p):
    """Every poll of every key, one by one: (run, host) -> [(tick, action)]."""
    samples = samples.drop_duplicates().sort_values(["run_id", "hostname", "ts", "sequence_number"])
    for key, g in samples.groupby(["run_id", "hostname"], sort=False):
        rows = list(zip(g["ts"].astype("datetime64[us]").astype("int64"), g["network_in_bytes"].map(_num), g["network_out_bytes"].map(_num)))
        step = interval * 1_000_000
        ticks = range(-(-rows[0][0] // step) * step, -(-rows[-1][0] // step) * step + 1, step)
        votes, seen = [], 0
        for tick in ticks:
            while seen < len(rows) and rows[seen][0] <= tick:
                seen += 1
            window = rows[max(0, seen - p.window) : seen]
            ins = [i for _, i, _ in window if i is not None]
            high, low, idle = (sum(map(f, ins)) > p.tolerance for f in (lambda i: i > p.high_in, lambda i: i < p.low_in, lambda i: i < p.baseline))
            votes.append((high, low, idle, high and sum(skewed(i, o, p.ratio_inout) for _, i, o in window) > p.tolerance))
        yield key, list(zip(ticks, [a for a, _ in rule_table(votes)]))


@pytest.mark.parametrize("policy", [Policy(), Policy(low_in=40000, high_in=15000, baseline=5000, ratio_inout=3.0, tolerance=1)])
def test_interval_sweep_equals_polling_one_by_one(spark, policy):
    src = data_dir("odd")
    samples = detect.serving(spark, src).toPandas()
    attacks = labels.attack_episodes(spark, src).toPandas()
    want = []
    for interval in (5, 60, 7):
        for (run, host), polls in _polls(samples, interval, policy):
            count = {a: sum(x == a for _, x in polls) for a in ("mitigate", "scale_up", "scale_down")}
            own, waits = attacks[(attacks["run_id"] == run) & (attacks["hostname"] == host)], []
            for a in own.itertuples():
                start, end = (math.inf if pd.isna(t) else t.value // 1000 for t in (a.start_ts, a.end_ts))
                waits += [t - start for t, x in polls if x == "mitigate" and start <= t < end][:1]
            want.append((interval, run, host, len(polls), *count.values(), len(own), len(waits), round(sum(waits) / len(waits) / 1e6, 9) if waits else None))
    got = polling.poll_interval_sweep(spark, src, (5, 60, 7), policy)
    assert_same_rows(spark_rows(got), want, got.columns)
    assert sum(r[5] for r in want) > 0 and sum(r[8] for r in want) >= (policy == Policy())


def test_five_second_polls_are_those_of_the_cadence_replay(spark):
    src = data_dir("sf0.001")
    cadence = detect.poll_cadence_decisions(spark, src).groupBy("run_id", "hostname").agg(F.count("*").alias("n_ticks"), *[F.count_if(F.col("action") == a).alias(f"n_{a}") for a in ("mitigate", "scale_up", "scale_down")])
    got = polling.poll_interval_sweep(spark, src).where("interval_s = 5").select(cadence.columns)
    assert_same_rows(spark_rows(got), spark_rows(cadence), got.columns)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_minutes_are_the_same_after_late_and_repeated_samples(spark, duck_views, dataset):
    path = tempfile.mkdtemp(dir="/tmp") + "/minutes"
    net = read_table(spark, data_dir(dataset), "net_samples")
    late = F.pmod(F.xxhash64("sequence_number"), F.lit(5)) == 0
    for part in (net.where(~late), net.where(late), net.where(late), net.limit(0), net):
        rollup.add_samples(spark, path, part)
    got = rollup.per_minute(spark, path)
    want = duck_rows(duck_views(dataset), export_sql.TRAFFIC_ROLLUP_SQL, got.columns)
    assert_same_rows(spark_rows(got), want, got.columns)
    assert_same_rows(spark_rows(rollup.traffic_rollup(spark, data_dir(dataset))), want, got.columns)


def test_archive_keeps_runs_and_ignores_saves_that_broke_off(spark, monkeypatch):
    src, small, place = (tempfile.mkdtemp(dir="/tmp") for _ in range(3))
    for t in (*archive.SOURCES, "task_log"):
        read_table(spark, data_dir("odd"), t).write.parquet(f"{src}/{t}.parquet")
    # A line cut off midway and one of an unknown run, made up for the test.
    cut_off = spark.createDataFrame([(77, "f", 1, "17000"), (77, "f", 2, "1700000000,5,0")], "run_id long, file_name string, line_no int, line string")
    cut_off.write.mode("append").parquet(f"{src}/label_lines.parquet")
    first = archive.save_runs(spark, src, place)
    report = rows_of(first.toPandas(), first.columns)
    tables = {t: sorted(map(repr, archive.read_archive(spark, place, t).collect())) for t in archive.COUNTED}
    assert [len(rows) for rows in tables.values()] == [sum(r[i + 1] for r in report) for i in range(5)]
    assert len(tables["net_samples"]) == export.net_samples_ingest(spark, src).count()
    assert len(tables["labels"]) == labels.label_log_read(spark, src).count()
    assert (77, 0, 0, 1, 1, 0) in report
    assert {r[0] for r in report} >= {r[0] for r in read_table(spark, src, "runs").select("run_id").collect()}

    # After a reset only one run is left in the store; its save breaks off once and is then repeated.
    kept = next(r[0] for r in report if all(r[i] for i in (1, 2, 3, 5)))
    for t in (*archive.SOURCES, "task_log"):
        read_table(spark, src, t).where(F.col("run_id") == kept).write.parquet(f"{small}/{t}.parquet")
    with monkeypatch.context() as broken:
        broken.setattr(labels, "training_set", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            archive.save_runs(spark, small, place)
    for _ in range(2):
        again = archive.save_runs(spark, small, place)
        assert rows_of(again.toPandas(), again.columns) == [r for r in report if r[0] == kept]
        assert tables == {t: sorted(map(repr, archive.read_archive(spark, place, t).collect())) for t in archive.COUNTED}


def test_merging_needs_only_the_state_and_new_samples(spark):
    src, base = data_dir("odd"), tempfile.mkdtemp(dir="/tmp")
    net = read_table(spark, src, "net_samples")
    cuts = [net.agg(F.expr(f"percentile_approx(unix_micros(ts), {q})")).first()[0] for q in (0.3, 0.6)]
    at = F.unix_micros("ts")
    incremental.initialise(spark, net.where(at < cuts[0]), f"{base}/d", f"{base}/s")
    for part in (net.where(at.between(cuts[0], cuts[1] - 1)), net.where(at >= cuts[1]), net.where(at >= cuts[1]), net.limit(0)):
        got = incremental.merge_into_tables(spark, f"{base}/d", f"{base}/s", part)
    want = detect.scaling_decisions(spark, src)
    assert_same_rows(spark_rows(got), spark_rows(want, got.columns), got.columns)
    state = incremental.read_state(spark, f"{base}/s")
    plain = detect.controller_state_table(spark, src)
    assert_same_rows(spark_rows(state, plain.columns), spark_rows(plain), plain.columns)
