"""The controller's rule table, case by case and against a plain loop."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import plain_models
from surgeguard import schemas
from surgeguard.operators import controller as ctl
from surgeguard.operators import decisions as dec
from surgeguard.operators.controller import controller_loop
from surgeguard.policy import Policy

T0 = datetime(2026, 3, 2, 12, 0, 0)


def _samples(spark, counters, run=1, host="h1", start=0, step_s=5):
    rows = [
        (run, T0 + timedelta(seconds=start + step_s * i), start + i + 1, host, "eth1", cin, cout)
        for i, (cin, cout) in enumerate(counters)
    ]
    return spark.createDataFrame(rows, schemas.NET_SAMPLES)


def _expand(spec):
    out = []
    for n, pair in spec:
        out += [pair] * n
    return out


# (name, samples, scaled out before, action, scaled out after, window)
CASES = [
    ("heavy load", [(3, (40000, 100000)), (2, (20000, 100000))], False, "scale_up", True, 5),
    ("already scaled", [(5, (40000, 100000))], True, "none", True, 5),
    ("two spikes tolerated", [(2, (40000, 100000)), (3, (20000, 100000))], False, "none", False, 5),
    ("exactly high_in", [(5, (30000, 100000))], False, "none", False, 5),
    ("exactly low_in", [(5, (17000, 100000))], True, "none", True, 5),
    ("exactly the ratio", [(5, (60000, 100000))], False, "scale_up", True, 5),
    ("load falls", [(3, (15000, 100000)), (2, (20000, 100000))], True, "scale_down", False, 5),
    ("idle, one server", [(5, (5000, 100000))], False, "none", False, 5),
    ("idle, two servers", [(5, (5000, 100000))], True, "scale_down", False, 5),
    ("flood", [(5, (50000, 20000))], False, "mitigate", False, 5),
    ("flood, two servers", [(5, (50000, 20000))], True, "mitigate", True, 5),
    ("skewed but not high", [(5, (20000, 10000))], False, "none", False, 5),
    ("independent counts", [(2, (40000, 100000)), (1, (40000, 10000)), (2, (20000, 10000))], False, "mitigate", False, 5),
    ("nothing sent", [(3, (40000, 0))], False, "mitigate", False, 5),
    ("zero over zero", [(2, (40000, 10000)), (1, (40000, 100000)), (2, (0, 0))], False, "scale_up", True, 5),
    ("too few samples", [(2, (50000, 20000))], False, "none", False, 5),
    ("baseline gate", [(3, (50000, 20000)), (3, (5000, 100000))], False, "none", False, 6),
    ("toggle on", [(3, (40000, 100000)), (3, (15000, 100000))], False, "scale_up", True, 6),
    ("toggle off", [(3, (40000, 100000)), (3, (15000, 100000))], True, "scale_down", False, 6),
]


def _last_decision(spark, counters, before, window):
    """Decide one window, ``counters``, from the state ``before``."""
    df = _samples(spark, list(counters))
    prepared, chunk = dec.prepare(df, chunk_seconds=None)
    votes = dec.window_votes(prepared, Policy(window=window), chunk=chunk)
    last = votes.where(F.col("sequence_number") == len(counters))
    out = ctl.run_controller(
        last,
        ["run_id", "hostname"],
        ["ts", "sequence_number"],
        high=F.col("high_vote"),
        low=F.col("low_vote"),
        idle=F.col("idle_vote"),
        flood=F.col("high_vote") & F.col("skewed_vote"),
        chunk=None,
        initial=F.lit(before),
    ).collect()
    assert len(out) == 1 and out[0]["n_samples"] == min(window, len(counters))
    return out[0]


@pytest.mark.parametrize("name,spec,before,action,after,window", CASES, ids=[c[0] for c in CASES])
def test_rule_table_cases(spark, name, spec, before, action, after, window):
    last = _last_decision(spark, _expand(spec), before, window)
    assert (last["action"], last["scaled_out"]) == (action, after)


def test_null_counters_vote_nothing(spark):
    df = _samples(spark, [(None, 100000), (40000, None), (None, None), (40000, 100000), (40000, 100000)])
    prepared, chunk = dec.prepare(df, chunk_seconds=None)
    last = dec.decide(prepared, chunk=chunk).orderBy("ts").collect()[-1]
    assert (last["n_samples"], last["n_high"], last["n_skewed"], last["action"]) == (5, 3, 0, "scale_up")


def test_repeats_count_once_and_arrival_order_is_ignored(spark):
    df = _samples(spark, [(40000, 100000)] * 3 + [(20000, 100000)] * 2)
    shuffled = df.unionByName(df.limit(2)).orderBy(F.rand(3))
    prepared, chunk = dec.prepare(shuffled, chunk_seconds=None)
    out = dec.decide(prepared, chunk=chunk).orderBy("ts").collect()
    assert len(out) == 5
    assert [r["action"] for r in out] == ["none", "none", "scale_up", "none", "none"]


counters = st.tuples(
    st.one_of(st.none(), st.sampled_from([0, 4000, 9999, 10000, 12000, 16999, 17000, 25000, 30000, 30001, 45000, 90000])),
    st.one_of(st.none(), st.sampled_from([0, 1000, 20000, 50000, 75000, 100000])),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    series=st.lists(st.lists(counters, min_size=1, max_size=40), min_size=1, max_size=3),
    window=st.integers(min_value=1, max_value=9),
    tolerance=st.integers(min_value=0, max_value=3),
    overlap=st.booleans(),
    chunk_seconds=st.sampled_from([None, 7, 30, 3600]),
)
def test_batch_controller_equals_plain_loop(spark, series, window, tolerance, overlap, chunk_seconds):
    pol = Policy(low_in=36000 if overlap else 17000, high_in=20000 if overlap else 30000, tolerance=tolerance, window=window)
    frames = [_samples(spark, s, host=f"h{k}", start=1000 * k) for k, s in enumerate(series)]
    df = frames[0]
    for f in frames[1:]:
        df = df.unionByName(f)
    prepared, chunk = dec.prepare(df, chunk_seconds=chunk_seconds)
    got = dec.decide(prepared, pol, chunk=chunk).select(*dec.DECISION_COLUMNS).toPandas()
    want = plain_models.decisions(df.toPandas(), low=pol.low_in, high=pol.high_in, tol=tolerance, window=window)
    cols = ["hostname", "sequence_number", "n_samples", "n_high", "n_low", "n_idle", "n_skewed", "action", "scaled_out"]
    g = sorted(map(tuple, got[cols].astype(str).values.tolist()))
    w = sorted(map(tuple, want[cols].astype(str).values.tolist()))
    assert g == w


def test_loop_toggles_with_overlapping_votes():
    # high and low at once (overlapping thresholds) flips the state each time
    votes = [(True, True, False, False)] * 3
    assert controller_loop(votes) == [("scale_up", True), ("scale_down", False), ("scale_up", True)]
