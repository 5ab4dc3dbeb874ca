"""Reviews of runs against SQL, and the replay with feedback against a plain loop."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_rows, spark_rows
from conftest import data_dir
from plain_models import _num, rule_table, skewed
from surgeguard.plans import labels, reviews, reviews_sql
from surgeguard.sources.tables import read_table

NAMES = ["load_capacity", "attack_recovery", "decision_flapping", "container_load_share", "overload_response", "task_run_check", "training_label_audit", "metric_ranking"]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_review_equals_sql(spark, duck_views, name, dataset):
    got = getattr(reviews, name)(spark, data_dir(dataset))
    want = duck_rows(duck_views(dataset), getattr(reviews_sql, f"{name.upper()}_SQL"), got.columns)
    assert want
    assert_same_rows(spark_rows(got), want, got.columns)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_replay_with_feedback_equals_a_plain_loop(spark, dataset):
    src = data_dir(dataset)
    runs = {r["run_id"]: r["primary_host"] for r in read_table(spark, src, "runs").where("servers = 1").collect()}
    samples = labels.label_metrics(spark, src).where("interface_name = 'eth1'").toPandas().sort_values(["ts", "sequence_number"])
    want = []
    for run, host in runs.items():
        loads, votes, up = [], [], False
        for r in samples[(samples["run_id"] == run) & (samples["hostname"] == host)].itertuples():
            halved = up and r.ddos != 1
            i, o = (None if _num(v) is None else v / (2 if halved else 1) for v in (r.network_in_bytes, r.network_out_bytes))
            loads.append((i, o))
            ins = [x for x, _ in loads[-5:] if x is not None]
            counts = [sum(x > 30000 for x in ins), sum(x < 17000 for x in ins), sum(x < 10000 for x in ins), sum(skewed(x, y, 0.6) for x, y in loads[-5:])]
            high, low, idle, skew = (n > 2 for n in counts)
            votes.append((high, low, idle, high and skew))
            action, up = rule_table(votes)[-1] if len(votes) < 2 else _next(votes[-1], up)
            want.append((run, host, r.ts.value // 1000, r.sequence_number, halved, *counts, action, up))
    got = reviews.closed_loop_replay(spark, src)
    assert any(w[4] for w in want)
    assert_same_rows(spark_rows(got), want, got.columns)


def _next(vote, up):
    """One step of the rule table from a given state: a first window that starts the second server sets it."""
    start = [(True, False, False, False)] if up else []
    return rule_table([*start, vote])[-1]


def test_metrics_are_ranked_over_many_ranges(spark):
    import itertools

    # Samples made up for the test: ties, one constant metric, one without attacks, one without rows.
    rows = [("a", float(i % 37), i % 5, int(i % 37 > 20)) for i in range(400)] + [("b", 1.0, i % 5, i % 2) for i in range(9)] + [("c", float(i), -i, 0) for i in range(9)]
    got = {r["metric"]: r[1:] for r in reviews.rank_metrics(spark.createDataFrame(rows, "metric string, value double, users long, ddos int").repartition(7), "abcd").collect()}
    values = [(v, d) for m, v, _, d in rows if m == "a"]
    pairs = [(x > y) + (x == y) / 2 for (x, d), (y, e) in itertools.product(values, values) if d > e]
    assert got["a"][0] == 400 and got["a"][2] == pytest.approx(sum(pairs) / len(pairs)) and abs(got["a"][1]) < 0.2
    assert got["b"] == (9, None, 0.5) and got["c"] == (9, pytest.approx(-1), None) and got["d"] == (0, None, None)
