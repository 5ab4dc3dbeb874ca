"""Plain Python models of the rules, used as brute-force checks in tests.

They read whole tables into pandas and loop row by row, which is only
reasonable on the small test inputs.
"""

from __future__ import annotations

import math

import pandas as pd


def rule_table(votes):
    """Action and state after each window of ``(high, low, idle, flood)`` votes."""
    second_server, out = False, []
    for high, low, idle, flood in votes:
        action = "none"
        if not second_server and idle:
            pass
        elif flood:
            action = "mitigate"
        elif second_server and low:
            action, second_server = "scale_down", False
        elif not second_server and high:
            action, second_server = "scale_up", True
        out.append((action, second_server))
    return out


def _flag(v) -> bool:
    return v is not None and not (isinstance(v, float) and math.isnan(v))


def _num(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return v


def skewed(i, o, ratio) -> bool:
    i, o = _num(i), _num(o)
    if i is None or o is None:
        return False
    if o == 0:
        return i > 0
    return float(i) / float(o) > ratio


def decisions(samples: pd.DataFrame, low=17000, high=30000, baseline=10000, ratio=0.6, tol=2, window=5) -> pd.DataFrame:
    """Per-sample decisions over serving samples (already filtered to eth1)."""
    df = samples.drop_duplicates().sort_values(["run_id", "hostname", "ts", "sequence_number"])
    rows = []
    for (run, host), g in df.groupby(["run_id", "hostname"], sort=False):
        recs = list(g.itertuples(index=False))
        votes = []
        counts = []
        for k in range(len(recs)):
            win = recs[max(0, k - window + 1) : k + 1]
            ins = [_num(r.network_in_bytes) for r in win]
            nh = sum(1 for v in ins if v is not None and v > high)
            nl = sum(1 for v in ins if v is not None and v < low)
            ni = sum(1 for v in ins if v is not None and v < baseline)
            ns = sum(1 for r in win if skewed(r.network_in_bytes, r.network_out_bytes, ratio))
            counts.append((len(win), nh, nl, ni, ns))
            votes.append((nh > tol, nl > tol, ni > tol, nh > tol and ns > tol))
        for r, c, (a, s) in zip(recs, counts, rule_table(votes)):
            rows.append((run, host, r.ts, r.sequence_number, *c, a, s))
    return pd.DataFrame(
        rows,
        columns=["run_id", "hostname", "ts", "sequence_number", "n_samples", "n_high", "n_low", "n_idle", "n_skewed", "action", "scaled_out"],
    )
