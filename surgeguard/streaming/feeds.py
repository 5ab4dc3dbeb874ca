"""Live feeds: raw samples, labelled samples, per-interval counts and the
running user count."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from surgeguard import schemas
from surgeguard.operators import select as sel
from surgeguard.plans import labels as truth
from surgeguard.policy import POLL_SECONDS
from surgeguard.session import ship_package
from surgeguard.streaming.runner import TRIGGER, SinkPaths, drain, start_parquet, stream_table

# --- raw samples ---------------------------------------------------------------


#: Files in one micro-batch of rows that don't depend on each other, so that
#: the first batch of a large landed table stays small.
FILES_PER_BATCH = 1000


def metric_stream(spark: SparkSession, data_dir: str, paths: SinkPaths | None = None, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Feed ``net_samples`` through a checkpointed stream in 5-second
    micro-batches and return what it delivered: every row once, repeats
    included, values unchanged."""
    paths = paths or SinkPaths.fresh(spark, "metric-stream")
    drain(start_parquet(stream_table(spark, data_dir, "net_samples", max_files_per_trigger), paths))
    return spark.read.schema(schemas.NET_SAMPLES).parquet(paths.output)


# --- labelled samples -------------------------------------------------------------

LABELLED = T.StructType(
    list(schemas.NET_SAMPLES.fields)
    + [T.StructField("label_seq", T.LongType()), T.StructField("users", T.LongType()), T.StructField("ddos", T.IntegerType())]
)


def start_label_stream(spark: SparkSession, data_dir: str, paths: SinkPaths, max_files_per_trigger: int | None = FILES_PER_BATCH):
    """Label samples as they arrive with the truth from the command log.

    Repeats of an emitted sample are dropped by streaming de-duplication on
    the whole row; the truth is a static table joined to each micro-batch.
    """
    samples = stream_table(spark, data_dir, "net_samples", max_files_per_trigger).dropDuplicates(sel.SAMPLE_COLUMNS)
    labelled = truth.with_truth(spark, data_dir, samples).select(*sel.SAMPLE_COLUMNS, "label_seq", "users", "ddos")
    return start_parquet(labelled, paths)


def label_metrics_stream(spark: SparkSession, data_dir: str, paths: SinkPaths | None = None) -> DataFrame:
    """Run the live labelling over everything landed now and return its table."""
    paths = paths or SinkPaths.fresh(spark, "label-stream")
    drain(start_label_stream(spark, data_dir, paths))
    return spark.read.schema(LABELLED).parquet(paths.output)


# --- live interval counts ----------------------------------------------------------

WATERMARK = "20 minutes"


def interval_counts(samples: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Serving samples per run, host and 5-second interval, with a watermark on
    ``ts``: repeats are dropped while their interval is open, and rows
    further behind than the watermark may be dropped."""
    s = sel.serving_samples(samples).withWatermark("ts", watermark).dropDuplicates(sel.SAMPLE_COLUMNS)
    return s.groupBy("run_id", "hostname", F.window("ts", f"{POLL_SECONDS} seconds").alias("_w")).agg(F.count(F.lit(1)).alias("n_samples"))


def start_count_stream(spark: SparkSession, data_dir: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """Keep live interval counts in ``output``.

    The query runs in update mode: every micro-batch writes the counts it
    changed into its own ``batch_id`` folder, replacing that folder if the
    batch is re-run after a failure, so delivery is idempotent.  The current
    count of an interval is its row of the highest batch.
    """
    counts = interval_counts(stream_table(spark, data_dir, "net_samples", max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("run_id", "hostname", F.col("_w.start").alias("interval_start"), "n_samples")
        rows.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=TRIGGER)
        .foreachBatch(write)
        .start()
    )


def current_counts(spark: SparkSession, output: str) -> DataFrame:
    """The latest count of every interval kept by :func:`start_count_stream`."""
    rows = spark.read.parquet(output)
    return rows.groupBy("run_id", "hostname", "interval_start").agg(F.max_by("n_samples", "batch_id").alias("n_samples"))


def window_count_stream(spark: SparkSession, data_dir: str, paths: SinkPaths | None = None) -> DataFrame:
    """Run the live interval counts over everything landed now."""
    paths = paths or SinkPaths.fresh(spark, "count-stream")
    drain(start_count_stream(spark, data_dir, paths.output, paths.checkpoint))
    return current_counts(spark, paths.output)


# --- live user count ----------------------------------------------------------------

USERS_OUT = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("op", T.StringType()),
        T.StructField("task", T.StringType()),
        T.StructField("delta", T.LongType()),
        T.StructField("users", T.LongType()),
    ]
)
USERS_STATE = T.StructType([T.StructField("last_seq", T.LongType()), T.StructField("live", T.StringType())])


def _apply_commands(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Apply a run's new commands in ``seq`` order to its live tasks.

    The state is the last applied ``seq`` and the live tasks as JSON
    ``[task, users, target]`` triples: a run script's live tasks, a short list.
    """
    pdf = pd.concat(list(batches), ignore_index=True).drop_duplicates(subset=["seq"]).sort_values("seq")
    last_seq, live = (state.get[0], json.loads(state.get[1])) if state.exists else (None, [])
    if last_seq is not None:
        pdf = pdf[pdf["seq"] > last_seq]
    if pdf.empty:
        return
    rows = []
    users = sum(t[1] for t in live)
    for r in pdf.itertuples(index=False):
        if r.op == "start":
            n = 0 if pd.isna(r.users) else int(r.users)
            live.append([r.task, n, None if pd.isna(r.target) else r.target])
            delta = n
        else:
            prefix = "" if pd.isna(r.task) else r.task
            ended = [t for t in live if t[0] is not None and t[0].startswith(prefix)]
            live = [t for t in live if not (t[0] is not None and t[0].startswith(prefix))]
            delta = -sum(t[1] for t in ended)
        users += delta
        rows.append((r.run_id, r.seq, r.ts, r.op, r.task, delta, users))
    state.update((int(pdf["seq"].iloc[-1]), json.dumps(live)))
    yield pd.DataFrame(rows, columns=[f.name for f in USERS_OUT.fields])


def start_users_stream(spark: SparkSession, data_dir: str, paths: SinkPaths, max_files_per_trigger: int | None = None):
    """Keep the running user count of every run live from ``task_log``."""
    ship_package(spark)
    cmds = stream_table(spark, data_dir, "task_log", max_files_per_trigger)
    out = cmds.groupBy("run_id").applyInPandasWithState(_apply_commands, USERS_OUT, USERS_STATE, "append", GroupStateTimeout.NoTimeout)
    return start_parquet(out, paths)


def active_users_stream(spark: SparkSession, data_dir: str, paths: SinkPaths | None = None) -> DataFrame:
    """Run the live user count over every command landed now."""
    paths = paths or SinkPaths.fresh(spark, "users-stream")
    drain(start_users_stream(spark, data_dir, paths))
    return spark.read.schema(USERS_OUT).parquet(paths.output)
