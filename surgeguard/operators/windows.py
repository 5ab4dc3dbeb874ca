"""Row windows over long, possibly skewed time series.

A series key such as ``(run_id, hostname)`` can hold a very large share of all
rows, so no operator here sorts a whole key in one task.  Each key is cut into
time chunks (``chunk`` column, whole multiples of ``chunk_seconds`` since the
epoch) and rows are partitioned by ``key + chunk``.  What crosses a chunk
boundary -- the last few rows of earlier chunks, a running value, a neighbour
-- is computed on a small per-chunk table (a handful of rows per chunk) and
joined back on ``key + chunk``.  The big side keeps its partitioning, so only
the small table is shuffled for those joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"

# Default chunk length: one hour holds about 720 samples of a 5 s collector.
DEFAULT_CHUNK_SECONDS = 3600


def add_chunk(df: DataFrame, ts_col: str = "ts", chunk_seconds: int = DEFAULT_CHUNK_SECONDS, name: str = CHUNK) -> DataFrame:
    """Number each row's time chunk: ``floor(epoch_us / chunk_us)``."""
    if chunk_seconds <= 0:
        raise ValueError("chunk_seconds must be positive")
    return df.withColumn(name, F.floor(F.unix_micros(F.col(ts_col)) / F.lit(chunk_seconds * 1_000_000)).cast("long"))


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def _part(keys: Sequence[str], chunk: str | None) -> list[str]:
    return [*keys] if chunk is None else [*keys, chunk]


def chunk_window(keys: Sequence[str], order: Sequence[str], chunk: str | None = CHUNK) -> Window:
    """Window per ``key + chunk``; with ``chunk=None`` a key is one piece."""
    return Window.partitionBy(*_part(keys, chunk)).orderBy(*_cols(order))


def co_partition(df: DataFrame, keys: Sequence[str], chunk: str | None = CHUNK) -> DataFrame:
    """Hash-partition rows by ``key + chunk`` so later windows, de-duplication
    and chunk joins all reuse this one exchange."""
    return df.repartition(*_cols(_part(keys, chunk)))


# Largest number of rows of one key that a single task sorts and scans; keys
# beyond it are split into time chunks.
MAX_ROWS_PER_KEY = 4_000_000


def needs_chunks(df: DataFrame, keys: Sequence[str], max_rows_per_key: int | None = None) -> bool:
    """Whether some key holds more rows than one task should sort.

    A grouped count with map-side combining over the key columns only: one
    small job that reads two columns and shuffles one row per key and task.
    """
    limit = MAX_ROWS_PER_KEY if max_rows_per_key is None else max_rows_per_key
    # Both plans give the same rows, so a decision may be reused for the same
    # input plan within a session; it only affects speed.
    memo_key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), tuple(keys), limit)
    if memo_key not in _KEY_SIZE_MEMO:
        biggest = df.groupBy(*keys).count().agg(F.max("count").alias("m")).first()
        _KEY_SIZE_MEMO[memo_key] = biggest is not None and biggest["m"] is not None and biggest["m"] > limit
    return _KEY_SIZE_MEMO[memo_key]


_KEY_SIZE_MEMO: dict = {}


def drop_adjacent_repeats(df: DataFrame, keys: Sequence[str], order: Sequence[str], compare: Sequence[str], chunk: str | None = CHUNK) -> DataFrame:
    """Keep one row of each group of exact repeats.

    Repeats share every column, hence their chunk and sort position, so after
    sorting by ``order`` (which must end in columns that separate distinct
    rows) a repeat follows its original directly.  A row is dropped when it
    equals its predecessor in every ``compare`` column, nulls compared as
    equal.  This rides on the window sort instead of a separate hash
    aggregate over all columns.
    """
    w = chunk_window(keys, order, chunk)
    same = F.lit(True)
    for c in compare:
        prev = F.lag(F.col(c)).over(w)
        same = same & F.col(c).eqNullSafe(prev)
    first = F.row_number().over(w) == 1
    return df.withColumn("_is_repeat", (~first) & same).where(~F.col("_is_repeat")).drop("_is_repeat")


def trailing_counts(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    flags: dict[str, str],
    window: int,
    chunk: str | None = CHUNK,
    count_name: str = "n_samples",
) -> DataFrame:
    """Count flagged rows over each row's trailing window of ``window`` rows.

    ``flags`` maps an output count column to an integer 0/1 column of ``df``.
    Every row closes a window made of itself and up to ``window - 1``
    preceding rows of its key, which may lie in earlier chunks.  ``df`` must
    already be partitioned by ``key + chunk`` (see :func:`co_partition`).

    Rows of a chunk beyond its first ``window - 1`` are counted inside the
    chunk.  The first ones also need the last ``window - 1`` rows before the
    chunk; those are the tails of earlier chunks, gathered on a small table of
    at most ``window - 1`` rows per chunk and joined back per chunk.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    w = chunk_window(keys, order, chunk)
    frame = w.rowsBetween(-(window - 1), 0)
    out = df.withColumn("_pos", F.row_number().over(w))
    out = out.withColumn(count_name, F.count(F.lit(1)).over(frame).cast("int"))
    for name, flag in flags.items():
        out = out.withColumn(name, F.sum(F.col(flag)).over(frame).cast("int"))
    if window == 1 or chunk is None:
        return out.drop("_pos")
    # A row is among the last window-1 rows of its chunk when fewer than
    # window-1 rows follow it.
    following = F.count(F.lit(1)).over(w.rowsBetween(1, window - 1))
    out = out.withColumn("_is_tail", following < window - 1)

    flag_cols = list(flags.values())
    tails = out.where(F.col("_is_tail")).select(*keys, chunk, *order, *flag_cols)
    kw = Window.partitionBy(*keys).orderBy(*_cols(order))
    carry = (
        tails.withColumn("_carry", F.collect_list(F.struct(*_cols(flag_cols))).over(kw.rowsBetween(-(window - 1), -1)))
        .withColumn("_prev_chunk", F.lag(F.col(chunk)).over(kw))
        .where(F.col("_prev_chunk").isNull() | (F.col("_prev_chunk") != F.col(chunk)))
        .select(*keys, chunk, "_carry")
    )
    joined = out.join(carry, on=[*keys, chunk], how="left")
    # Row at position p < window borrows the last (window - p) carried rows.
    need = F.lit(window) - F.col("_pos")
    carried = F.coalesce(F.col("_carry"), F.array().cast("array<struct<%s>>" % ",".join(f"`{c}`:int" for c in flag_cols)))
    borrowed = F.slice(carried, F.greatest(F.size(carried) - need + 1, F.lit(1)), F.greatest(need, F.lit(1)))
    head = F.col("_pos") < window
    cols = {count_name: F.when(head, F.col(count_name) + F.size(borrowed)).otherwise(F.col(count_name)).cast("int")}
    for name, flag in flags.items():
        extra = F.aggregate(borrowed, F.lit(0), _adder(flag))
        cols[name] = F.when(head, F.coalesce(F.col(name), F.lit(0)) + extra).otherwise(F.col(name)).cast("int")
    joined = joined.withColumns(cols)
    return joined.drop("_pos", "_is_tail", "_carry")


def _adder(field: str):
    def add(acc: Column, x: Column) -> Column:
        return acc + F.coalesce(x[field], F.lit(0))

    return add


def _chunk_edges(step: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: str, last: bool) -> DataFrame:
    """One row per chunk: its last (or first) row, found by a filter on the
    window output instead of an aggregate."""
    w = chunk_window(keys, order, chunk)
    edge = (F.lead if last else F.lag)(F.lit(1)).over(w).isNull()
    return step.withColumn("_edge", edge).where(F.col("_edge")).drop("_edge")


def running_last(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, out: str, chunk: str | None = CHUNK, inclusive: bool = True) -> DataFrame:
    """The last non-null ``value`` at or before (``inclusive``) or strictly
    before each row of its key, across chunks.

    Inside a chunk it is a running ``last``; the value carried into a chunk is
    the last non-null chunk result of the earlier chunks, computed on a table
    of one row per chunk.
    """
    w = chunk_window(keys, order, chunk)
    frame = w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    step = df.withColumn("_v", value)
    step = step.withColumn("_in_chunk", F.last(F.col("_v"), ignorenulls=True).over(frame))
    if chunk is None:
        return step.withColumnRenamed("_in_chunk", out).drop("_v")
    step = step.withColumn("_chunk_last", F.last(F.col("_v"), ignorenulls=True).over(whole))
    per_chunk = _chunk_edges(step, keys, order, chunk, last=True).select(*keys, chunk, "_chunk_last")
    kw = Window.partitionBy(*keys).orderBy(F.col(chunk))
    carry = per_chunk.select(
        *keys, chunk, F.last(F.col("_chunk_last"), ignorenulls=True).over(kw.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry")
    )
    res = step.join(carry, on=[*keys, chunk], how="left")
    return res.withColumn(out, F.coalesce(F.col("_in_chunk"), F.col("_carry"))).drop("_v", "_in_chunk", "_chunk_last", "_carry")


def neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str], prefix: str, direction: int = -1, chunk: str | None = CHUNK) -> DataFrame:
    """Attach the previous (``direction=-1``) or next (``+1``) row's ``cols``
    within the key, across chunks, as ``prefix + col`` (null at the ends)."""
    if direction not in (-1, 1):
        raise ValueError("direction must be -1 or 1")
    w = chunk_window(keys, order, chunk)
    fn = F.lag if direction == -1 else F.lead
    step = df.withColumn("_nb_in_chunk", fn(F.lit(True)).over(w))
    step = step.withColumns({prefix + c: fn(F.col(c)).over(w) for c in cols})
    if chunk is None:
        return step.drop("_nb_in_chunk")
    # The previous chunk's last row, or the next chunk's first row.
    edges = _chunk_edges(step, keys, order, chunk, last=(direction == -1)).select(*keys, chunk, *[F.col(c).alias("_e_" + c) for c in cols])
    kw = Window.partitionBy(*keys).orderBy(F.col(chunk))
    edges = edges.select(*keys, chunk, *[fn(F.col("_e_" + c)).over(kw).alias("_o_" + c) for c in cols])
    res = step.join(edges, on=[*keys, chunk], how="left")
    res = res.withColumns({prefix + c: F.when(F.col("_nb_in_chunk").isNull(), F.col("_o_" + c)).otherwise(F.col(prefix + c)) for c in cols})
    return res.drop("_nb_in_chunk", *["_o_" + c for c in cols])


def trailing_members(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    window: int,
    out: str = "members",
    chunk: str | None = CHUNK,
) -> DataFrame:
    """Each row's trailing window as an array of ``struct(cols)``, oldest
    first and the row itself last; at most ``window`` elements.

    Like :func:`trailing_counts`, rows near the start of a chunk take the
    missing members from the tails of earlier chunks.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    w = chunk_window(keys, order, chunk)
    member = F.struct(*_cols(cols))
    res = df.withColumn(out, F.collect_list(member).over(w.rowsBetween(-(window - 1), 0)))
    if window == 1 or chunk is None:
        return res
    res = res.withColumn("_pos", F.row_number().over(w))
    res = res.withColumn("_is_tail", F.count(F.lit(1)).over(w.rowsBetween(1, window - 1)) < window - 1)
    tails = res.where(F.col("_is_tail")).select(*keys, chunk, *order, member.alias("_m"))
    kw = Window.partitionBy(*keys).orderBy(*_cols(order))
    carry = (
        tails.withColumn("_carry", F.collect_list(F.col("_m")).over(kw.rowsBetween(-(window - 1), -1)))
        .withColumn("_prev_chunk", F.lag(F.col(chunk)).over(kw))
        .where(F.col("_prev_chunk").isNull() | (F.col("_prev_chunk") != F.col(chunk)))
        .select(*keys, chunk, "_carry")
    )
    res = res.join(carry, on=[*keys, chunk], how="left")
    need = F.lit(window) - F.col("_pos")
    carried = F.coalesce(F.col("_carry"), F.slice(F.col(out), 1, 0))
    borrowed = F.slice(carried, F.greatest(F.size(carried) - need + 1, F.lit(1)), F.greatest(need, F.lit(1)))
    res = res.withColumn(out, F.when(F.col("_pos") < window, F.concat(borrowed, F.col(out))).otherwise(F.col(out)))
    return res.drop("_pos", "_is_tail", "_carry")


def row_position(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str = "position", chunk: str | None = CHUNK) -> DataFrame:
    """1-based position of each row within its key by ``order``, across
    chunks: the row number inside the chunk plus the sizes of the key's
    earlier chunks (a prefix sum over one row per chunk)."""
    w = chunk_window(keys, order, chunk)
    res = df.withColumn(out, F.row_number().over(w).cast("long"))
    if chunk is None:
        return res
    sizes = res.groupBy(*keys, chunk).agg(F.count(F.lit(1)).alias("_size"))
    kw = Window.partitionBy(*keys).orderBy(F.col(chunk)).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, chunk, F.coalesce(F.sum("_size").over(kw), F.lit(0)).alias("_offset"))
    res = res.join(offsets, on=[*keys, chunk], how="left")
    return res.withColumn(out, F.col(out) + F.col("_offset")).drop("_offset")
