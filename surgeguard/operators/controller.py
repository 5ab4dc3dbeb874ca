"""The two-state scaling controller, replayed without a per-row loop.

Rule table, first match wins, with ``scaled_out`` the state before the window:

=========================================  ============  ==========
condition                                  action        next state
=========================================  ============  ==========
idle vote and not scaled_out               none          unchanged
flood vote (high and skewed)               mitigate      unchanged
high vote and not scaled_out               scale_up      true
low vote and scaled_out                    scale_down    false
otherwise                                  none          unchanged
=========================================  ============  ==========

Seen from the state, every window applies one of four functions to one bit:
``set`` (high, no flood, not idle), ``reset`` (low, no flood), both at once
(a toggle, possible with overlapping thresholds or long windows), or neither
(keep).  Such functions compose into the same family, so the state after a
row is a prefix scan: with ``t`` the running number of toggles and ``a`` the
last ``v + t`` over rows that set (``v = 1``) or reset (``v = 0``), the state is
``(t + coalesce(a, s0)) % 2`` for a start state ``s0``.  Each chunk of a key is
scanned in parallel from an unknown start; one row per chunk summarises it,
the chunk summaries are scanned per key, and the start state of each chunk is
joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgeguard.operators.windows import CHUNK, chunk_window

NONE = "none"
MITIGATE = "mitigate"
SCALE_UP = "scale_up"
SCALE_DOWN = "scale_down"
ACTIONS = (NONE, MITIGATE, SCALE_UP, SCALE_DOWN)


def action_for(before: Column, high: Column, low: Column, idle: Column, flood: Column) -> Column:
    """The rule table: the action taken in a window, given the state before."""
    return (
        F.when(idle & ~before, F.lit(NONE))
        .when(flood, F.lit(MITIGATE))
        .when(high & ~before, F.lit(SCALE_UP))
        .when(low & before, F.lit(SCALE_DOWN))
        .otherwise(F.lit(NONE))
    )


def repeated_actions(before: Column, high: Column, low: Column, idle: Column, flood: Column, times: Column) -> dict[str, Column]:
    """How often each action is taken when one window is decided ``times`` times in a row.

    A flood is mitigated every time.  Scaling changes the state, so it happens
    once, unless the window asks for both directions: then they alternate.
    """
    up, down = high & ~idle, low
    first, second = F.ceil(times / 2).cast("long"), F.floor(times / 2).cast("long")
    scales = ~flood & F.when(before, down).otherwise(up)
    leading = F.when(scales, F.when(up & down, first).otherwise(1)).otherwise(0)
    trailing = F.when(scales & up & down, second).otherwise(0)
    return {
        MITIGATE: F.when(flood & (before | ~idle), times).otherwise(0),
        SCALE_UP: F.when(before, trailing).otherwise(leading),
        SCALE_DOWN: F.when(before, leading).otherwise(trailing),
    }


def run_controller(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    high: Column,
    low: Column,
    idle: Column,
    flood: Column,
    chunk: str | None = CHUNK,
    action_col: str = "action",
    state_col: str = "scaled_out",
    initial: Column | None = None,
    times: Column | None = None,
    before_col: str | None = None,
) -> DataFrame:
    """Add the action and the state after each row, per key in ``order``.

    The vote columns must be non-null booleans.  ``df`` carries a ``chunk``
    column; rows are expected partitioned by ``key + chunk``.  The state starts
    false for every key, or at ``initial`` (a boolean column, constant within
    a key, null meaning false) when a key resumes.

    With ``times``, a row's window is decided that many times in a row: the
    action is that of the first time, the state that after the last.
    ``before_col`` adds the state before the row.
    """
    init = F.lit(0) if initial is None else F.coalesce(initial.cast("int"), F.lit(0))
    sets = high & ~flood & ~idle
    resets = low & ~flood
    w = chunk_window(keys, order, chunk)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)

    step = df.withColumns(
        {
            "_hv": high,
            "_lv": low,
            "_iv": idle,
            "_fv": flood,
            "_init": init,
            "_toggle": F.when(sets & resets, 1 if times is None else times % 2).otherwise(0),
            "_assign": F.when(sets & ~resets, 1).when(resets & ~sets, 0),
        }
    )
    step = step.withColumn("_t", F.sum("_toggle").over(upto))
    step = step.withColumn("_a_val", F.when(F.col("_assign").isNotNull(), F.col("_assign") + F.col("_t")))
    step = step.withColumns(
        {
            "_a": F.last("_a_val", ignorenulls=True).over(upto),
            "_a_prev": F.last("_a_val", ignorenulls=True).over(before),
            "_is_last": F.lead(F.lit(1)).over(w).isNull(),
        }
    )
    if chunk is None:
        res = step.withColumn("_s0", F.col("_init"))
        return _finish(res, action_col, state_col, before_col)
    # One row per chunk: the composed function of the whole chunk.
    kw = Window.partitionBy(*keys).orderBy(F.col(chunk))
    summary = step.where(F.col("_is_last")).select(
        *keys,
        chunk,
        "_init",
        F.when(F.col("_a").isNull(), F.col("_t")).otherwise(F.lit(0)).alias("_ct"),
        F.when(F.col("_a").isNotNull(), (F.col("_a") + F.col("_t")) % 2).alias("_cv"),
    )
    summary = summary.withColumn("_T", F.sum("_ct").over(kw.rowsBetween(Window.unboundedPreceding, 0)))
    summary = summary.withColumn(
        "_A", F.last(F.when(F.col("_cv").isNotNull(), F.col("_cv") + F.col("_T")), ignorenulls=True).over(kw.rowsBetween(Window.unboundedPreceding, 0))
    )
    summary = summary.withColumn("_after", ((F.col("_T") + F.coalesce(F.col("_A"), F.col("_init"))) % 2).cast("int"))
    starts = summary.select(*keys, chunk, F.coalesce(F.lag("_after").over(kw), F.col("_init")).alias("_s0"))

    res = step.join(starts, on=[*keys, chunk], how="left")
    return _finish(res, action_col, state_col, before_col)


def _finish(res: DataFrame, action_col: str, state_col: str, before_col: str | None) -> DataFrame:
    s0 = F.col("_s0")
    t_prev = F.col("_t") - F.col("_toggle")
    state_before = ((t_prev + F.coalesce(F.col("_a_prev"), s0)) % 2) == 1
    state_after = ((F.col("_t") + F.coalesce(F.col("_a"), s0)) % 2) == 1
    if before_col:
        res = res.withColumn(before_col, state_before)
    res = res.withColumns(
        {
            action_col: action_for(state_before, F.col("_hv"), F.col("_lv"), F.col("_iv"), F.col("_fv")),
            state_col: state_after,
        }
    )
    return res.drop("_init", "_hv", "_lv", "_iv", "_fv", "_toggle", "_assign", "_t", "_a_val", "_a", "_a_prev", "_is_last", "_s0")


def controller_loop(votes: list[tuple[bool, bool, bool, bool]], scaled_out: bool = False) -> list[tuple[str, bool]]:
    """Plain sequential form of the rule table over ``(high, low, idle, flood)``
    votes; the state machine that streaming state and tests step through."""
    out = []
    for high, low, idle, flood in votes:
        if idle and not scaled_out:
            action = NONE
        elif flood:
            action = MITIGATE
        elif high and not scaled_out:
            action, scaled_out = SCALE_UP, True
        elif low and scaled_out:
            action, scaled_out = SCALE_DOWN, False
        else:
            action = NONE
        out.append((action, scaled_out))
    return out
