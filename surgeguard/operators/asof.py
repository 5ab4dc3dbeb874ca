"""Backward as-of join: give each row the latest right-side row at or before it.

The right side (commands, label lines) is a short change log per group.  It is
turned into validity intervals ``[from, to)`` -- ``to`` is the next change's
time, so of several changes at one instant only the last keeps a non-empty
interval -- and the left rows find their interval by an equi-join on the
group and a time bucket plus a range condition.  Intervals are cut into
buckets so each left row meets only the few intervals of its bucket, never
all intervals of its group.  The open-ended last interval of each group is
joined separately on the group alone.

The interval tables are broadcast when a bound on their rows proves them small,
and the left rows then stay where they are.  Beyond that bound, both sides are
cut into pieces of time and merged by sorting each piece; the last change of
earlier pieces is carried over.  So no task ever gets all rows of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgeguard.operators import windows as win

DEFAULT_BUCKET_SECONDS = 3600
# Length of the pieces that are sorted together when neither side is broadcast.
PIECE_SECONDS = 600

# Right-side tables up to this many rows are broadcast: at a few hundred
# bytes per row they stay well within an executor's broadcast budget.
MAX_BROADCAST_ROWS = 500_000


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when a count proves it small, else as is
    (the planner then shuffles both sides of the join)."""
    return F.broadcast(df) if df.count() <= max_rows else df


def _bucket(us: Column, bucket_us: int) -> Column:
    return F.floor(us / F.lit(bucket_us)).cast("long")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: Column,
    right_time: str,
    right_order: Sequence[str],
    right_cols: Sequence[str],
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    broadcast: bool | None = None,
) -> DataFrame:
    """Left rows with ``right_cols`` of the latest right row of the same ``by``
    group whose ``right_time <= left_time``; ties in time go to the last row
    by ``right_order``.  Null when there is none.

    ``broadcast`` says whether the interval tables are small enough to send
    to every task; ``None`` bounds their size to decide.  A stream cannot be
    sorted, so it is always joined with the intervals.
    """
    if broadcast is None:
        broadcast = interval_rows_bound(right, right_time, by, bucket_seconds) <= MAX_BROADCAST_ROWS
    if not broadcast and not left.isStreaming:
        return merge_join(left, right, by, left_time, right_time, right_order, right_cols)
    bucket_us = bucket_seconds * 1_000_000
    rw = Window.partitionBy(*by).orderBy(F.col("_from"), *[F.col(c) for c in right_order])
    carried = list(dict.fromkeys([*right_order, *right_cols]))
    r = right.select(*by, F.unix_micros(F.col(right_time)).alias("_from"), *carried)
    r = r.withColumn("_to", F.lead("_from").over(rw))
    payload = F.struct(*[F.col(c) for c in right_cols]).alias("_lbl")

    bounded = r.where(F.col("_to").isNotNull() & (F.col("_to") > F.col("_from")))
    bounded = bounded.select(
        *[F.col(c).alias("_b_" + c) for c in by],
        F.explode(F.sequence(_bucket(F.col("_from"), bucket_us), _bucket(F.col("_to") - 1, bucket_us))).alias("_b_bucket"),
        F.col("_from").alias("_b_from"),
        F.col("_to").alias("_b_to"),
        payload.alias("_b_lbl"),
    )
    opened = r.where(F.col("_to").isNull()).select(
        *[F.col(c).alias("_o_" + c) for c in by],
        F.col("_from").alias("_o_from"),
        payload.alias("_o_lbl"),
    )

    if broadcast:
        bounded, opened = F.broadcast(bounded), F.broadcast(opened)
    lt = left.withColumn("_lt_us", F.unix_micros(left_time))
    lt = lt.withColumn("_lt_bucket", _bucket(F.col("_lt_us"), bucket_us))
    cond = [lt[c] == bounded["_b_" + c] for c in by]
    cond += [lt["_lt_bucket"] == bounded["_b_bucket"], lt["_lt_us"] >= bounded["_b_from"], lt["_lt_us"] < bounded["_b_to"]]
    j = lt.join(bounded, on=cond, how="left")
    cond2 = [j[c] == opened["_o_" + c] for c in by] + [j["_lt_us"] >= opened["_o_from"]]
    j = j.join(opened, on=cond2, how="left")
    j = j.withColumn("_lbl", F.coalesce(F.col("_b_lbl"), F.col("_o_lbl")))
    drop = ["_lt_us", "_lt_bucket", "_b_bucket", "_b_from", "_b_to", "_b_lbl", "_o_from", "_o_lbl", *["_b_" + c for c in by], *["_o_" + c for c in by]]
    j = j.drop(*drop)
    return j.select(*[F.col(c) for c in left.columns], *[F.col("_lbl")[c].alias(c) for c in right_cols])


def merge_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: Column,
    right_time: str,
    right_order: Sequence[str],
    right_cols: Sequence[str],
    piece_seconds: int = PIECE_SECONDS,
) -> DataFrame:
    """The same join, made by sorting both sides together, piece of time by piece.

    At equal times the right rows come first.  A left row takes the last right
    row before it in its piece or, without one, the last of earlier pieces.
    """
    rows = left.select(*by, F.unix_micros(left_time).alias("_at"), F.lit(1).alias("_side"), F.struct(*left.columns).alias("_row"))
    changes = right.dropna(subset=[*by, right_time]).select(
        *by, F.unix_micros(right_time).alias("_at"), F.lit(0).alias("_side"), F.struct(*right_order).alias("_order"), F.struct(*right_cols).alias("_change")
    )
    both = rows.unionByName(changes, allowMissingColumns=True)
    both = both.withColumn(win.CHUNK, F.floor(F.col("_at") / F.lit(piece_seconds * 1_000_000)).cast("long"))
    found = win.running_last(win.co_partition(both, by), by, ["_at", "_side", "_order"], F.col("_change"), "_last").where(F.col("_side") == 1)
    known = F.col("_at").isNotNull()
    for c in by:
        known = known & F.col(c).isNotNull()
    return found.select("_row.*", *[F.when(known, F.col("_last")[c]).alias(c) for c in right_cols])


def interval_rows_bound(right: DataFrame, right_time: str, by: Sequence[str], bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> int:
    """An upper bound on the rows of the bucketed interval table built from
    ``right``: the intervals of a group follow each other, so they have one row
    each and one more for every bucket boundary in the group's time range.  One aggregate over the (small) right side."""
    span = right.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        (F.floor(F.unix_micros(F.max(right_time)) / F.lit(bucket_seconds * 1_000_000)) - F.floor(F.unix_micros(F.min(right_time)) / F.lit(bucket_seconds * 1_000_000)) + 1).alias("b"),
    )
    r = span.agg(F.sum(F.col("n") + F.col("b")).alias("rows")).first()
    return int(r["rows"] or 0)
