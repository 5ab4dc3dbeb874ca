"""Policies, quantiles and the state table against plain Python calculations."""

from __future__ import annotations

import math

import pandas as pd
import plain_models
import pytest
from conftest import data_dir

from surgeguard.operators import select as sel
from surgeguard.plans import detect, incremental
from surgeguard.sources.tables import read_table


@pytest.fixture(scope="module")
def serving(spark):
    return detect.serving(spark, data_dir("odd")).toPandas()


def test_policy_grid_counts_equal_a_plain_replay(spark, serving):
    got = {(r["policy_id"], r["run_id"], r["hostname"]): tuple(r)[3:] for r in detect.policy_grid_replay(spark, data_dir("odd")).collect()}
    want = {}
    for number, p in detect.DEFAULT_GRID:
        decided = plain_models.decisions(serving, p.low_in, p.high_in, p.baseline, p.ratio_inout, p.tolerance, p.window)
        for (run, host), rows in decided.groupby(["run_id", "hostname"]):
            times = [int((rows["action"] == a).sum()) for a in ("mitigate", "scale_up", "scale_down", "none")]
            want[number, run, host] = (len(rows), *times, bool(rows["scaled_out"].iloc[-1]))
    assert got == want


def test_quantiles_have_the_right_ranks(spark, serving):
    rows = serving.drop_duplicates().dropna(subset=["network_in_bytes"])
    values = {host: sorted(g["network_in_bytes"].astype("int64")) for host, g in rows.groupby("hostname")}
    got = detect.in_bytes_quantiles(spark, data_dir("odd")).where("hostname is not null").collect()
    assert {r["hostname"]: r["n"] for r in got} == {h: len(v) for h, v in values.items()}
    for r in got:
        v = values[r["hostname"]]
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            near, off = math.ceil(q * len(v)), max(1, math.ceil(len(v) / 100))
            assert r[name] in v[max(0, near - 1 - off) : near + off]


@pytest.mark.parametrize("interval", [None, 17])
def test_custom_policy_equals_a_plain_loop(spark, interval):
    keys = ["run_id", "hostname", "container_name"]
    stats = sel.dns_containers(read_table(spark, data_dir("odd"), "container_stats")).toPandas().drop_duplicates()
    want = {}
    for key, rows in stats.sort_values(["ts", "sequence_number"]).groupby(keys):
        samples, kept, votes = list(rows.itertuples(index=False)), [], []
        slot = [int(s.ts.timestamp() // interval) if interval else i for i, s in enumerate(samples)]
        for i, s in enumerate(samples):
            if i + 1 < len(samples) and slot[i + 1] == slot[i]:
                continue
            window = samples[max(0, i - 4) : i + 1]
            cpu = [w.cpu_usage for w in window]
            busy, calm, idle = sum(c > 0.75 for c in cpu), sum(c < 0.25 for c in cpu), sum(c < 0.05 for c in cpu)
            flooded = sum(plain_models.skewed(w.rx_bytes, w.tx_bytes, 4.0) for w in window)
            kept.append(s.sequence_number)
            votes.append((busy > 2, calm > 2, idle > 2, busy > 2 and flooded > 2))
        for number, decided in zip(kept, plain_models.rule_table(votes)):
            want[(*key, number)] = decided
    got = detect.custom_policy(spark, data_dir("odd"), interval_seconds=interval).dropna(subset=keys)
    assert {(*(r[k] for k in keys), r["sequence_number"]): (r["action"], r["scaled_out"]) for r in got.collect()} == want


def test_state_is_replaced_only_by_newer_state(spark, tmp_path):
    path = str(tmp_path / "state")
    state = detect.controller_state_table(spark, data_dir("odd"))
    first = incremental.upsert_state(spark, state, path).toPandas()
    older = state.selectExpr("run_id", "hostname", "last_ts - interval 1 hour as last_ts", *[c for c in state.columns[3:]])
    again = incremental.upsert_state(spark, older.limit(3), path)
    other = state.limit(1).selectExpr("run_id", "'new-host' as hostname", *state.columns[2:])
    more = incremental.upsert_state(spark, other, path)
    order = ["run_id", "hostname"]
    pd.testing.assert_frame_equal(*(f.sort_values(order).reset_index(drop=True) for f in (first, again.toPandas())))
    assert more.count() == len(first) + 1


def test_state_table_is_written_and_upserted(spark, tmp_path):
    path = str(tmp_path / "state")
    want = detect.controller_state_table(spark, data_dir("odd")).toPandas()
    for _ in range(2):
        got = incremental.controller_state_table(spark, data_dir("odd"), path).toPandas()
        order = ["run_id", "hostname"]
        pd.testing.assert_frame_equal(*(f.sort_values(order).reset_index(drop=True) for f in (got, want)))
