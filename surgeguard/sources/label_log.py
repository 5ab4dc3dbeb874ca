"""The ground-truth label log: headerless CSV lines written by the run scripts.

One line per command: ``epoch_s,users,ddos`` for one-server runs and
``epoch_s,users,ddos_a,ddos_b`` (primary, standby) for two-server runs.  The
files are small and carry no sequence column, so line order is kept as
``line_no``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgeguard.functions.text import strip
from surgeguard.functions.timefmt import file_stamp

LOG_SUFFIX = "-logfile.csv"

# The last second that a timestamp can hold.
LAST_SECOND = (2**63 - 1) // 1_000_000


def parse(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw ``(run_id, line_no, line)`` rows into typed labels and a
    quarantine of non-empty lines that do not parse.

    A trailing carriage return and white space around fields are dropped;
    lines then empty are skipped.  A good line has 3 or 4 comma-separated
    fields: non-negative integers ``epoch_s`` and ``users``, and 0/1 flags.
    """
    text = F.regexp_replace(F.col("line"), r"\r$", "")
    df = lines.select("run_id", "line_no", "line", strip(text).alias("_t"))
    df = df.where(F.length("_t") > 0)
    df = df.withColumn("_f", F.transform(F.split(F.col("_t"), ","), strip))
    n = F.size("_f")
    num = r"^[0-9]+$"
    flag = r"^[01]$"
    f = F.col("_f")
    ok = (
        ((n == 3) | (n == 4))
        & F.get(f, 0).rlike(num)
        & F.get(f, 1).rlike(num)
        & F.get(f, 2).rlike(flag)
        & ((n == 3) | F.coalesce(F.get(f, 3), F.lit("")).rlike(flag))
    )
    df = df.withColumn("_ok", ok)
    epoch = F.get(f, 0).try_cast("long")
    epoch = F.when(epoch <= LAST_SECOND, epoch)
    users = F.get(f, 1).try_cast("long")
    fine = F.coalesce(F.col("_ok") & epoch.isNotNull() & users.isNotNull(), F.lit(False))
    good = df.where(fine).select(
        "run_id",
        "line_no",
        epoch.alias("epoch_s"),
        F.timestamp_seconds(epoch).alias("ts"),
        users.alias("users"),
        F.get(f, 2).cast("int").alias("ddos_a"),
        F.when(n == 4, F.get(f, 3).cast("int")).alias("ddos_b"),
    )
    bad = df.where(~fine).select(
        "run_id", "line_no", F.col("line").alias("text")
    )
    return good, bad


def numbered_lines(df: DataFrame, started_col: str = "started_at") -> DataFrame:
    """Number each run's lines in command order and name its file after the
    run start (UTC ``yyyyMMddHHmm-logfile.csv``)."""
    w = Window.partitionBy("run_id").orderBy("seq")
    return df.select(
        "run_id",
        F.concat(file_stamp(F.col(started_col)), F.lit(LOG_SUFFIX)).alias("file_name"),
        F.row_number().over(w).cast("int").alias("line_no"),
        "line",
    )
