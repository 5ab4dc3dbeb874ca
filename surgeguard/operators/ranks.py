"""Totals of all smaller values, for ranks over tables of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgeguard.session import work_dir
from surgeguard.sinks.files import write_table


def totals_below(rows: DataFrame, key: str, value: str, sums: Sequence[str]) -> DataFrame:
    """Add ``<name>_below``, the total of each column over the key's smaller values.

    ``rows`` has one row per key and value.  Values are dealt to tasks by range,
    so a key may fill many of them; the totals of whole ranges, one row per task
    and key, are added up apart and joined back.
    """
    dealt = rows.repartitionByRange(key, value).withColumn("_range", F.spark_partition_id())
    dealt = write_table(dealt, work_dir(rows.sparkSession, "ranges"))
    in_range = Window.partitionBy(key, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranges = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    lower = dealt.groupBy(key, "_range").agg(*[F.sum(c).alias(c) for c in sums])
    lower = lower.select(key, "_range", *[F.coalesce(F.sum(c).over(ranges), F.lit(0)).alias(f"_{c}_lower") for c in sums])
    own = dealt.withColumns({f"{c}_below": F.coalesce(F.sum(c).over(in_range), F.lit(0)) for c in sums}).join(lower, [key, "_range"])
    return own.select(*rows.columns, *[(F.col(f"{c}_below") + F.col(f"_{c}_lower")).alias(f"{c}_below") for c in sums])
