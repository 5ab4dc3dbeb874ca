"""Saving all runs before the metric store is reset.

An archive folder holds one part per save for every table, and a list of saves.
A save writes its tables first and then adds one file to the list; until that
file is there, readers don't see any of it.  Each run is read from the latest
save that has it, so a repeated save changes nothing, one that broke off
changes nothing either, and runs saved before a reset stay.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeguard.plans import labels
from surgeguard.plans.export import clean_net_samples, export_dir
from surgeguard.sinks.files import write_table
from surgeguard.sources import label_log
from surgeguard.sources.tables import read_table

SOURCES = ["runs", "net_samples", "container_stats", "label_lines"]
#: The saved tables, and the columns of the report that count their rows.
COUNTED = {"net_samples": "n_network", "container_stats": "n_stats", "labels": "n_labels", "label_quarantine": "n_rejected", "training": "n_training"}


def save_runs(spark: SparkSession, data_dir: str, archive: str) -> DataFrame:
    """Save every run of ``data_dir`` to the folder ``archive``.

    Saves clean network samples (those without an interface apart), clean
    container stats, typed labels, label lines that don't parse and training
    rows.  Returns one row per run with the number of rows saved."""
    archive = archive.rstrip("/")
    save = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"

    def place(table: str) -> str:
        return f"{archive}/{table}/save={save}"

    clean, without_interface = clean_net_samples(read_table(spark, data_dir, "net_samples"))
    good, _ = label_log.parse(read_table(spark, data_dir, "label_lines"))
    saved = {
        "net_samples": write_table(clean, place("net_samples")),
        "container_stats": write_table(read_table(spark, data_dir, "container_stats").distinct(), place("container_stats")),
        "labels": write_table(good, place("labels")),
        "training": labels.training_set(spark, data_dir, place("training"), place("label_quarantine")),
        "label_quarantine": spark.read.parquet(place("label_quarantine")),
    }
    write_table(without_interface, place("net_samples_quarantine"))

    ids = [read_table(spark, data_dir, t).select("run_id") for t in SOURCES]
    counts = [saved[t].groupBy("run_id").agg(F.count("*").alias(n)) for t, n in COUNTED.items()]
    report = reduce(lambda a, b: a.join(b, "run_id", "left"), counts, reduce(DataFrame.union, ids).distinct())
    report = report.select("run_id", *[F.coalesce(n, F.lit(0)).alias(n) for n in COUNTED.values()])
    report.withColumn("save", F.lit(save)).coalesce(1).write.mode("append").parquet(f"{archive}/saves")
    return spark.read.parquet(f"{archive}/saves").where(F.col("save") == save).drop("save")


def read_archive(spark: SparkSession, archive: str, table: str) -> DataFrame:
    """A saved table with every run as its latest complete save has it."""
    latest = spark.read.parquet(f"{archive}/saves").groupBy("run_id").agg(F.max("save").alias("save"))
    rows = spark.read.option("basePath", f"{archive}/{table}").parquet(f"{archive}/{table}")
    return rows.join(latest, ["run_id", "save"], "left_semi").drop("save")


def run_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every run to a new export folder and report what was saved."""
    return save_runs(spark, data_dir, export_dir(spark, "archive"))
