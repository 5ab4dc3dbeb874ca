"""The controller with caller-supplied votes.

A :class:`CustomPolicy` swaps the built-in threshold votes for the caller's:
per-sample flags as ``Column`` expressions (any metric of the input), a
window length, and a function from the windows' flag counts to the four
votes.  Everything stays JVM-side and runs through the same chunked window
and controller scan as the built-in policy.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgeguard.functions import flags as fl
from surgeguard.operators import controller as ctl
from surgeguard.operators import decisions as dec
from surgeguard.operators import windows as win

Votes = tuple[Column, Column, Column, Column]


@dataclass(frozen=True)
class CustomPolicy:
    """Caller-supplied flags, window and votes.

    ``flags`` maps a count name to a boolean per-sample ``Column``; ``votes``
    receives ``{count name: Column}`` and returns the high, low, idle and
    flood votes as boolean ``Column`` s.  With ``interval_seconds`` the
    controller decides once per interval of that length (counted from the
    epoch) that has samples, on the window of the interval's last sample;
    without it, at every sample.
    """

    flags: dict[str, Column]
    votes: Callable[[dict[str, Column]], Votes]
    window: int = 5
    order: Sequence[str] = field(default=("ts", "sequence_number"))
    interval_seconds: int | None = None


def replay(samples: DataFrame, keys: Sequence[str], policy: CustomPolicy, chunk_seconds="auto") -> DataFrame:
    """One decision per distinct sample, or per interval, under a custom policy."""
    prepared, chunk = dec.prepare(samples, keys=keys, chunk_seconds=dec.choose_chunking(samples, keys, chunk_seconds), order=policy.order)
    flags = {f"_f_{n}": fl.as_count(c) for n, c in policy.flags.items()}
    counted = win.trailing_counts(prepared.withColumns(flags), keys, policy.order, {n: f"_f_{n}" for n in policy.flags}, policy.window, chunk=chunk)
    if policy.interval_seconds is not None:
        counted = _last_of_intervals(counted, keys, policy, chunk)
    high, low, idle, flood = policy.votes({n: F.col(n) for n in policy.flags})
    out = ctl.run_controller(counted, keys, policy.order, high=high, low=low, idle=idle, flood=flood, chunk=chunk)
    return out.drop(*flags)


def _last_of_intervals(counted: DataFrame, keys: Sequence[str], policy: CustomPolicy, chunk: str | None) -> DataFrame:
    """The rows whose successor in the key lies in a later interval, or that have none."""
    if policy.interval_seconds <= 0:
        raise ValueError("interval_seconds must be positive")
    ts, length = policy.order[0], F.lit(policy.interval_seconds * 1_000_000)
    rows = win.neighbour(counted, keys, policy.order, [ts], prefix="_next_", direction=1, chunk=chunk)
    later = F.floor(F.unix_micros(f"_next_{ts}") / length) > F.floor(F.unix_micros(ts) / length)
    return rows.where(F.col(f"_next_{ts}").isNull() | later).drop(f"_next_{ts}")
