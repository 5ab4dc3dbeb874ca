"""Queries without a SQL statement, checked against brute-force Python over
the whole test tables: JSON decoding with the standard library, and the
polling detector simulated tick by tick."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict

import pandas as pd
import pytest

import plain_models
from conftest import data_dir
from surgeguard.plans import detect, export
from surgeguard.sources.tables import read_table

QUERY = re.compile(r"^select network_in_bytes,network_out_bytes from network where interface_name='eth1' AND hostname='([^']*)' limit 5$")


def _series(body):
    """The series of a body, or None when it does not decode."""
    if body is None or not body.strip():
        return None
    try:
        doc = json.loads(body, parse_float=str, parse_int=str)
    except ValueError:
        return None
    if not isinstance(doc, list) or not all(isinstance(s, dict) for s in doc):
        return None
    return doc


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def _int(v):
    return int(v) if v is not None and re.fullmatch(r"[+-]?[0-9]+", v) else None


def _decoded(pdf):
    out = []
    for r in pdf.itertuples(index=False):
        doc = _series(r.body)
        if not doc:
            continue
        for si, s in enumerate(doc):
            cols = s.get("columns") or []
            for pi, p in enumerate(s.get("points") or []):
                cells = {}
                for i, c in enumerate(cols):
                    if c is not None and c not in cells:
                        cells[c] = _text(p[i]) if i < len(p) else None
                out.append((r.response_id, si, s.get("name"), pi, cells))
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_decode_matches_standard_library(spark, dataset):
    pdf = read_table(spark, data_dir(dataset), "series_responses").toPandas()
    want = {(a, b, d): (c, e) for a, b, c, d, e in _decoded(pdf)}
    got = {(r["response_id"], r["series_index"], r["point_index"]): (r["series_name"], dict(r["cells"])) for r in export.series_json_decode(spark, data_dir(dataset)).collect()}
    assert set(got) == set(want)
    mismatched = [k for k in want if got[k] != want[k]]
    # Number literals are compared by value: the parser may print 1.50 as 1.5.
    for k in mismatched:
        (gn, gc), (wn, wc) = got[k], want[k]
        assert gn == wn and gc.keys() == wc.keys()
        for c in gc:
            if gc[c] != wc[c]:
                assert float(gc[c]) == float(wc[c])


def _counts(points):
    ins = [_int(p.get("network_in_bytes")) for p in points]
    outs = [_int(p.get("network_out_bytes")) for p in points]
    n_high = sum(1 for v in ins if v is not None and v > 30000)
    n_low = sum(1 for v in ins if v is not None and v < 17000)
    n_idle = sum(1 for v in ins if v is not None and v < 10000)
    n_skew = sum(1 for i, o in zip(ins, outs) if plain_models.skewed(i, o, 0.6))
    return len(points), n_high, n_low, n_idle, n_skew


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_response_decisions_match_a_polling_loop(spark, dataset):
    pdf = read_table(spark, data_dir(dataset), "series_responses").toPandas().sort_values(["fetched_at", "response_id"])
    per_key = defaultdict(list)
    for r in pdf.itertuples(index=False):
        m = QUERY.match(r.query or "")
        doc = _series(r.body) if m else None
        if not doc:
            continue
        cols = doc[0].get("columns") or []
        pts = [{c: (_text(p[i]) if i < len(p) else None) for i, c in enumerate(cols)} for p in (doc[0].get("points") or [])]
        if pts:
            per_key[(r.run_id, m.group(1))].append((r.response_id, _counts(pts)))
    want = set()
    for key, items in per_key.items():
        votes = [(h > 2, lo > 2, i > 2, h > 2 and k > 2) for _, (n, h, lo, i, k) in items]
        for (rid, c), (a, s) in zip(items, plain_models.rule_table(votes)):
            want.add((rid, *c, a, s))
    got = {(r["response_id"], r["n_samples"], r["n_high"], r["n_low"], r["n_idle"], r["n_skewed"], r["action"], r["scaled_out"]) for r in export.response_decisions(spark, data_dir(dataset)).collect()}
    assert got == want


def test_poll_cadence_matches_a_polling_loop(spark):
    src = data_dir("sf0.001")
    net = read_table(spark, src, "net_samples").where("interface_name = 'eth1'").toPandas().drop_duplicates()
    net["us"] = net["ts"].astype("datetime64[us]").astype("int64")
    p = 5_000_000
    want = set()
    for (run, host), g in net.sort_values(["us", "sequence_number"]).groupby(["run_id", "hostname"]):
        recs = list(g.itertuples(index=False))
        first, last = math.ceil(recs[0].us / p) * p, math.ceil(recs[-1].us / p) * p
        votes, ticks, j = [], [], 0
        for tick in range(first, last + 1, p):
            while j < len(recs) and recs[j].us <= tick:
                j += 1
            win = recs[max(0, j - 5) : j]
            c = _counts([{"network_in_bytes": None if pd.isna(r.network_in_bytes) else str(int(r.network_in_bytes)), "network_out_bytes": None if pd.isna(r.network_out_bytes) else str(int(r.network_out_bytes))} for r in win])
            votes.append((c[1] > 2, c[2] > 2, c[3] > 2, c[1] > 2 and c[4] > 2))
            ticks.append((tick, c))
        for (tick, c), (a, s) in zip(ticks, plain_models.rule_table(votes)):
            want.add((run, host, tick, *c, a, s))
    rows = detect.poll_cadence_decisions(spark, src).toPandas()
    rows["tick"] = rows["tick"].astype("datetime64[us]").astype("int64")
    got = {(r.run_id, r.hostname, r.tick, r.n_samples, r.n_high, r.n_low, r.n_idle, r.n_skewed, r.action, r.scaled_out) for r in rows.itertuples(index=False)}
    assert got == want
