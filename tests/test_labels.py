"""Label bookkeeping on a scripted timeline built here: starts, prefix kills
and flood flags, as a 30-minute script drives them."""

from __future__ import annotations

from datetime import datetime, timedelta

from surgeguard import schemas
from surgeguard.operators import labels as lb

T0 = datetime(2026, 3, 2, 12, 0, 0)

# A one-server script: offset seconds, command, task, users, flood target.
SCRIPT = [
    (0, "start", "load-u30", 30, None),
    (180, "start", "load-u100", 100, None),
    (360, "start", "load-u100", 100, None),
    (480, "start", "flood-r500", 0, "h1"),
    (540, "start", "load-u200", 200, None),
    (600, "kill", "flood", None, None),
    (720, "kill", "load-u200", None, None),
    (720, "start", "load-u100", 100, None),
    (780, "start", "flood-r500", 0, "h1"),
    (900, "kill", "flood", None, None),
    (900, "kill", "load-u100", None, None),
    (1020, "start", "flood-r500", 0, "h1"),
    (1140, "kill", "flood", None, None),
    (1260, "start", "load-u100", 100, None),
    (1440, "start", "load-u100", 100, None),
    (1560, "start", "flood-r500", 0, "h1"),
    (1620, "start", "load-u200", 200, None),
    (1680, "kill", "flood", None, None),
    (1800, "kill", "load", None, None),
]
EXPECTED = [(30, 0), (130, 0), (230, 0), (230, 1), (430, 1), (430, 0), (230, 0), (330, 0), (330, 1), (330, 0), (30, 0), (30, 1), (30, 0), (130, 0), (230, 0), (230, 1), (430, 1), (430, 0), (0, 0)]


def _cmds(spark, script, logged_twice=()):
    rows = [(1, T0 + timedelta(seconds=o), i + 1, op, task, users, target) for i, (o, op, task, users, target) in enumerate(script)]
    rows += [rows[i] for i in logged_twice]
    return spark.createDataFrame(rows, schemas.TASK_LOG)


def _runs(spark):
    rows = [(1, "script_30min", T0, None, "h1", "h2", 1, None)]
    return spark.createDataFrame(rows, schemas.RUNS)


def test_scripted_timeline(spark):
    cmds = lb.commands(_cmds(spark, SCRIPT, logged_twice=(3, 10)))
    users = {r["seq"]: r["users"] for r in lb.active_users(cmds).collect()}
    flags = {r["seq"]: r["ddos"] for r in lb.attack_flags(cmds, _runs(spark)).where("hostname = 'h1'").collect()}
    got = [(users[s], flags[s]) for s in range(1, len(SCRIPT) + 1)]
    assert got == EXPECTED


def test_prefix_kills(spark):
    script = [(0, "start", "load-u100", 100, None), (1, "start", "load-u30", 30, None), (2, "kill", "load-u10", None, None), (3, "kill", "nothing", None, None), (4, "kill", "load", None, None)]
    cmds = lb.commands(_cmds(spark, script))
    m = sorted((r["kill_seq"], r["task"]) for r in lb.kill_matches(cmds).collect())
    assert m == [(3, "load-u100"), (5, "load-u30")]
    users = [r["users"] for r in lb.active_users(cmds).orderBy("seq").collect()]
    assert users == [100, 130, 30, 30, 0]
