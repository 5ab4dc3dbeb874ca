"""Extending stored decisions with newly landed samples.

Each key resumes from its stored state: the last decided ``(ts,
sequence_number)``, ``scaled_out`` and its last ``window - 1`` samples with
their counters.  Those samples enter the first windows of the new rows but are
not decided again, so a merge reads the state and the new samples, and no
history.  Newer samples at or before a key's last decided one, and exact
repeats, add nothing, so merging the same newer set twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeguard import schemas
from surgeguard.operators import controller as ctl
from surgeguard.operators import decisions as dec
from surgeguard.operators import select as sel
from surgeguard.plans.detect import controller_state, scaling_decisions
from surgeguard.policy import DEFAULT_POLICY, Policy
from surgeguard.session import work_dir
from surgeguard.sinks.files import append_once, write_table

KEY = ["run_id", "hostname"]
SAMPLE = ["ts", "sequence_number", "network_in_bytes", "network_out_bytes"]
STATE_COLUMNS = ["run_id", "hostname", "last_ts", "last_sequence_number", "scaled_out", "n_decisions", "last_action", "last_action_ts", "recent_sequence_numbers", "recent_samples"]


def resumable_state(decisions: DataFrame, samples: DataFrame, recent: int) -> DataFrame:
    """The controller's state per key with the latest ``recent`` of the
    decided serving ``samples``, oldest first."""
    newest = sel.latest_distinct_n(samples.select(*KEY, *SAMPLE), recent, KEY, list(dec.ORDER))
    newest = newest.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct(*SAMPLE))).alias("recent_samples"))
    return controller_state(decisions, recent).join(newest, KEY, "left").select(*STATE_COLUMNS)


def extend(state: DataFrame, newer_samples: DataFrame, policy: Policy = DEFAULT_POLICY) -> tuple[DataFrame, DataFrame]:
    """The decisions of the newer samples, and those samples themselves."""
    st = state.select(
        *KEY,
        F.col("last_ts").alias("_last_ts"),
        F.col("last_sequence_number").alias("_last_seq"),
        F.col("scaled_out").alias("_scaled_out"),
        F.col("recent_samples").alias("_recent"),
    )
    fresh = sel.serving_samples(newer_samples).select(*KEY, *SAMPLE).join(st.select(*KEY, "_last_ts", "_last_seq"), on=KEY, how="left")
    later = F.col("_last_ts").isNull() | (F.col("ts") > F.col("_last_ts")) | ((F.col("ts") == F.col("_last_ts")) & (F.col("sequence_number") > F.col("_last_seq")))
    fresh = fresh.where(later).drop("_last_ts", "_last_seq")

    carry = st.select(*KEY, F.inline("_recent")).withColumn("_carried", F.lit(True))
    rows = carry.unionByName(fresh.withColumn("_carried", F.lit(False)))
    prepared, chunk = dec.prepare(rows, keys=KEY, chunk_seconds=dec.choose_chunking(rows, KEY))
    votes = dec.window_votes(prepared, policy, keys=KEY, chunk=chunk).where(~F.col("_carried"))
    votes = votes.join(st.select(*KEY, "_scaled_out"), on=KEY, how="left")
    new = ctl.run_controller(
        votes,
        KEY,
        list(dec.ORDER),
        high=F.col("high_vote"),
        low=F.col("low_vote"),
        idle=F.col("idle_vote"),
        flood=F.col("high_vote") & F.col("skewed_vote"),
        chunk=chunk,
        initial=F.col("_scaled_out"),
    )
    return new.select(*dec.DECISION_COLUMNS), fresh


def merge_state(old: DataFrame, new: DataFrame, keep: int) -> DataFrame:
    """Combine stored state with the state of newly decided rows per key."""
    o = old.select(*[F.col(c).alias("o_" + c) if c not in KEY else F.col(c) for c in STATE_COLUMNS])
    n = new.select(*[F.col(c).alias("n_" + c) if c not in KEY else F.col(c) for c in STATE_COLUMNS])
    j = o.join(n, on=KEY, how="full")
    has_new = F.col("n_last_ts").isNotNull()

    def pick(c):
        return F.when(has_new, F.col("n_" + c)).otherwise(F.col("o_" + c)).alias(c)

    def newest(c):
        both = F.concat(F.coalesce("o_" + c, F.slice("n_" + c, 1, 0)), F.coalesce("n_" + c, F.slice("o_" + c, 1, 0)))
        return F.when(has_new, F.slice(both, F.greatest(F.size(both) - keep + 1, F.lit(1)), keep)).otherwise(F.col("o_" + c)).alias(c)

    return j.select(
        *KEY,
        pick("last_ts"),
        pick("last_sequence_number"),
        pick("scaled_out"),
        (F.coalesce(F.col("o_n_decisions"), F.lit(0)) + F.coalesce(F.col("n_n_decisions"), F.lit(0))).alias("n_decisions"),
        F.coalesce(F.col("n_last_action"), F.col("o_last_action")).alias("last_action"),
        F.when(F.col("n_last_action").isNotNull(), F.col("n_last_action_ts")).otherwise(F.col("o_last_action_ts")).alias("last_action_ts"),
        newest("recent_sequence_numbers"),
        newest("recent_samples"),
    )


def merge_into_tables(spark: SparkSession, decisions_path: str, state_path: str, newer_samples: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Append the newer samples' decisions to the decisions table and upsert
    the state table; returns the decisions table.

    The new state is written to a fresh version folder before it replaces the
    current one, so the state being read is never overwritten mid-job.  After a
    failure between the two writes, a repeated merge finds its decisions by
    looking only at stored ones as late as the first new one.
    """
    state, keep = read_state(spark, state_path), policy.window - 1
    new, fresh = extend(state, newer_samples, policy)
    new = write_table(new, work_dir(spark, "new-decisions"))
    first = new.agg(F.min("ts")).first()[0]
    if first is not None:
        append_once(new, decisions_path, [*KEY, "sequence_number"], among=F.col("ts") >= F.lit(first))
        write_state(spark, merge_state(state, resumable_state(new, fresh, keep), keep), state_path)
    return spark.read.schema(schemas.DECISIONS).parquet(decisions_path)


def _versions(spark: SparkSession, state_path: str) -> list[int]:
    from surgeguard.sinks.files import _FS

    fs = _FS(spark, state_path)
    if not fs.exists(state_path):
        return []
    names = [st.getPath().getName() for st in fs.fs.listStatus(fs.path(state_path))]
    return sorted(int(n[2:]) for n in names if n.startswith("v=") and n[2:].isdigit() and fs.exists(f"{state_path}/{n}/_SUCCESS"))


def read_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The latest complete version of the state table."""
    v = _versions(spark, state_path)
    if not v:
        raise FileNotFoundError(f"no controller state at {state_path}")
    return spark.read.parquet(f"{state_path}/v={v[-1]}")


def write_state(spark: SparkSession, state: DataFrame, state_path: str) -> None:
    """Write ``state`` as the next version of the state table."""
    v = _versions(spark, state_path)
    state.write.parquet(f"{state_path}/v={(v[-1] + 1) if v else 0}")


def initialise(spark: SparkSession, samples: DataFrame, decisions_path: str, state_path: str, policy: Policy = DEFAULT_POLICY) -> None:
    """Decide ``samples`` from scratch and write both tables."""
    prepared, chunk = dec.prepare(sel.serving_samples(samples), keys=KEY, chunk_seconds=dec.choose_chunking(samples, KEY))
    d = dec.decide(prepared, policy, keys=KEY, chunk=chunk).select(*dec.DECISION_COLUMNS)
    d.write.mode("overwrite").parquet(decisions_path)
    written = spark.read.schema(schemas.DECISIONS).parquet(decisions_path)
    write_state(spark, resumable_state(written, sel.serving_samples(samples), policy.window - 1), state_path)


def upsert_state(spark: SparkSession, state: DataFrame, state_path: str) -> DataFrame:
    """Merge ``state`` into the state table at ``state_path`` and return the table.

    A key keeps one row, the one with the latest sample, so repeating an upsert
    or bringing an older state changes nothing.
    """
    if _versions(spark, state_path):
        state = read_state(spark, state_path).select(*state.columns).union(state)
        newest = F.max_by(F.struct(*state.columns), F.struct("last_ts", "last_sequence_number", "n_decisions"))
        state = state.groupBy(*KEY).agg(newest.alias("_s")).select("_s.*")
    write_state(spark, state, state_path)
    return read_state(spark, state_path)


def controller_state_table(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """The controller's carry-over state after all samples, upserted into the
    state table at ``state_path`` (by default a new one in the shared folder)."""
    state = controller_state(scaling_decisions(spark, data_dir))
    return upsert_state(spark, state, state_path or work_dir(spark, "controller-state"))
