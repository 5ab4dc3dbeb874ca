"""Traffic per minute, kept as sums that can be added to.

The table holds partial rows: what one load of samples adds to a minute, with
the sequence numbers that it counted.  Late samples add a partial row; samples
that come again are recognised by their numbers and add nothing.  Only minutes
that new samples fall into are looked at, and nothing is counted anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgeguard.session import work_dir
from surgeguard.sinks.files import write_table
from surgeguard.sources.tables import exists, read_table

MINUTE = ["run_id", "hostname", "interface_name", "minute"]
COUNTERS = {"in": "network_in_bytes", "out": "network_out_bytes"}
PARTIAL = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("hostname", T.StringType()),
        T.StructField("interface_name", T.StringType()),
        T.StructField("minute", T.TimestampType()),
        T.StructField("counted", T.ArrayType(T.LongType())),
        *[T.StructField(f"{what}_{c}", T.LongType()) for c in COUNTERS for what in ("n", "sum", "max")],
    ]
)


def add_samples(spark: SparkSession, path: str, samples: DataFrame) -> None:
    """Add network samples to the table at ``path``, which may not exist yet.
    Samples without an interface are left out."""
    rows = samples.where(F.col("interface_name").isNotNull()).distinct()
    rows = rows.withColumn("minute", F.date_trunc("minute", "ts"))
    if exists(spark, path):
        rows = write_table(rows, work_dir(spark, "rollup-samples"))
        since, until = rows.agg(F.min("minute"), F.max("minute")).first()
        if since is None:
            return
        held = spark.read.schema(PARTIAL).parquet(path).where(F.col("minute").between(since, until))
        rows = rows.join(held.select(*MINUTE, F.explode("counted").alias("sequence_number")), [*MINUTE, "sequence_number"], "left_anti")
    sums = [f(column).alias(f"{what}_{c}") for c, column in COUNTERS.items() for what, f in (("n", F.count), ("sum", F.sum), ("max", F.max))]
    partial = rows.groupBy(*MINUTE).agg(F.collect_list("sequence_number").alias("counted"), *sums)
    partial.select(*PARTIAL.names).write.mode("append").parquet(path)


def per_minute(spark: SparkSession, path: str) -> DataFrame:
    """One row per run, host, interface and minute of the table at ``path``."""
    sums = [F.sum(F.size("counted")).alias("n_samples")]
    for c in COUNTERS:
        sums += [F.try_divide(F.sum(f"sum_{c}").cast("double"), F.sum(f"n_{c}").cast("double")).alias(f"avg_{c}"), F.max(f"max_{c}").alias(f"max_{c}")]
    return spark.read.schema(PARTIAL).parquet(path).groupBy(*MINUTE).agg(*sums)


def traffic_rollup(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Network samples condensed to minutes: added to the table at ``path``
    (by default a new one in the shared folder), and its rows."""
    path = path or work_dir(spark, "traffic-minutes")
    add_samples(spark, path, read_table(spark, data_dir, "net_samples"))
    return per_minute(spark, path)
