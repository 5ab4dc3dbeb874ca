"""Votes and decisions over each sample's trailing window.

``window_votes`` counts flagged samples over every sample's trailing window;
``decide`` adds the controller on top.  Thresholds come either from one
:class:`~surgeguard.policy.Policy` or, per row, from the columns ``low_in``,
``high_in``, ``baseline``, ``ratio_inout`` and ``tolerance`` of the input
(see :func:`surgeguard.policy.with_host_policy`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgeguard.functions import flags as fl
from surgeguard.operators import controller as ctl
from surgeguard.operators import windows as win
from surgeguard.policy import DEFAULT_POLICY, Policy

KEY = ("run_id", "hostname")
ORDER = ("ts", "sequence_number")
COUNT_COLUMNS = ("n_samples", "n_high", "n_low", "n_idle", "n_skewed")
THRESHOLD_COLUMNS = ("low_in", "high_in", "baseline", "ratio_inout", "tolerance")


def _thresholds(df: DataFrame, policy: Policy | None):
    if policy is not None:
        return policy.as_columns()
    missing = [c for c in THRESHOLD_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"per-row thresholds need columns {missing}")
    return {c: F.col(c) for c in THRESHOLD_COLUMNS}


def prepare(
    samples: DataFrame,
    keys: Sequence[str] = KEY,
    chunk_seconds: int | None = win.DEFAULT_CHUNK_SECONDS,
    dedupe: bool = True,
    ts_col: str = "ts",
    order: Sequence[str] = ORDER,
) -> tuple[DataFrame, str | None]:
    """Chunk, co-partition and de-duplicate samples for window operators.

    Returns the rows and the chunk column (``None`` when keys are not split).
    After this one exchange every later window, chunk join and aggregate on
    ``key + chunk`` runs without another shuffle of the samples.
    """
    chunk = None if chunk_seconds is None else win.CHUNK
    df = samples if chunk is None else win.add_chunk(samples, ts_col, chunk_seconds)
    df = win.co_partition(df, keys, chunk)
    if dedupe:
        compare = [c for c in samples.columns if c not in keys]
        df = win.drop_adjacent_repeats(df, keys, list(order) + [c for c in compare if c not in order], compare, chunk)
    return df, chunk


CHUNK_CONF = "surgeguard.chunk.seconds"


def choose_chunking(samples: DataFrame, keys: Sequence[str] = KEY, chunk_seconds: int | str | None = "auto") -> int | None:
    """Resolve ``"auto"``: split keys into chunks only when one is too big to
    sort in one task (see :func:`surgeguard.operators.windows.needs_chunks`).

    A session that knows its data sets ``surgeguard.chunk.seconds`` instead:
    ``0`` never splits keys, a positive number always splits them into
    chunks of that many seconds; either way the size check is skipped.
    """
    if chunk_seconds != "auto":
        return chunk_seconds
    configured = samples.sparkSession.conf.get(CHUNK_CONF, None)
    if configured not in (None, ""):
        seconds = int(configured)
        return seconds if seconds > 0 else None
    return win.DEFAULT_CHUNK_SECONDS if win.needs_chunks(samples, keys) else None


def window_votes(
    prepared: DataFrame,
    policy: Policy | None = DEFAULT_POLICY,
    keys: Sequence[str] = KEY,
    order: Sequence[str] = ORDER,
    window: int | None = None,
    chunk: str | None = win.CHUNK,
) -> DataFrame:
    """Counts of high, low, idle and skewed samples over each trailing window,
    and the four votes (count above tolerance)."""
    th = _thresholds(prepared, policy)
    size = window if window is not None else (policy.window if policy is not None else DEFAULT_POLICY.window)
    i, o = F.col("network_in_bytes"), F.col("network_out_bytes")
    df = prepared.withColumns(
        {
            "_f_high": fl.as_count(fl.is_high(i, th["high_in"])),
            "_f_low": fl.as_count(fl.is_low(i, th["low_in"])),
            "_f_idle": fl.as_count(fl.is_idle(i, th["baseline"])),
            "_f_skewed": fl.as_count(fl.is_skewed(i, o, th["ratio_inout"])),
        }
    )
    df = win.trailing_counts(
        df,
        keys,
        order,
        {"n_high": "_f_high", "n_low": "_f_low", "n_idle": "_f_idle", "n_skewed": "_f_skewed"},
        size,
        chunk,
    )
    tol = th["tolerance"]
    df = df.withColumns(
        {
            "high_vote": F.col("n_high") > tol,
            "low_vote": F.col("n_low") > tol,
            "idle_vote": F.col("n_idle") > tol,
            "skewed_vote": F.col("n_skewed") > tol,
        }
    )
    return df.drop("_f_high", "_f_low", "_f_idle", "_f_skewed")


def decide(
    prepared: DataFrame,
    policy: Policy | None = DEFAULT_POLICY,
    keys: Sequence[str] = KEY,
    order: Sequence[str] = ORDER,
    window: int | None = None,
    chunk: str | None = win.CHUNK,
) -> DataFrame:
    """Replay the controller: votes per trailing window, then the state scan.

    Keeps the vote columns (``high_vote`` ... ``flood_vote``) for callers
    that inspect them.
    """
    votes = window_votes(prepared, policy, keys, order, window, chunk)
    votes = votes.withColumn("flood_vote", F.col("high_vote") & F.col("skewed_vote"))
    return ctl.run_controller(
        votes,
        keys,
        order,
        high=F.col("high_vote"),
        low=F.col("low_vote"),
        idle=F.col("idle_vote"),
        flood=F.col("flood_vote"),
        chunk=chunk,
    )


DECISION_COLUMNS = ["run_id", "hostname", "ts", "sequence_number", *COUNT_COLUMNS, "action", "scaled_out"]


def decisions_from_samples(
    serving: DataFrame,
    policy: Policy | None = DEFAULT_POLICY,
    chunk_seconds: int | str | None = "auto",
    keys: Sequence[str] = KEY,
) -> DataFrame:
    """Serving-interface samples in, one decision per distinct sample out."""
    prepared, chunk = prepare(serving, keys=keys, chunk_seconds=choose_chunking(serving, keys, chunk_seconds))
    return decide(prepared, policy, keys=keys, chunk=chunk)
