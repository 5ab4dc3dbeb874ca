"""Projections, tag and pattern filters, and newest-N selections.

These are the store queries the detector and the exporter send, expressed as
DataFrame operations so that Catalyst pushes equality filters and column
pruning into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERVING_INTERFACE = "eth1"

SAMPLE_COLUMNS = ["run_id", "ts", "sequence_number", "hostname", "interface_name", "network_in_bytes", "network_out_bytes"]
STATS_COLUMNS = ["run_id", "ts", "sequence_number", "hostname", "container_name", "cpu_usage", "memory_usage", "rx_bytes", "tx_bytes"]

# The DNS-server container pattern of the stats export.  It is a regular
# expression, not a glob: "l*" may be empty, so it matches any name holding
# "dns-s" (dns-sl2, dns-sl3.1, old-dns-s2) but not dnsperf-sl3.
DNS_CONTAINER_PATTERN = "dns-sl*"


def project_counters(df: DataFrame) -> DataFrame:
    """Tags, time, sequence number and both counters, typed as 64-bit integers."""
    return df.select(
        F.col("run_id").cast("long"),
        F.col("hostname"),
        F.col("interface_name"),
        F.col("ts"),
        F.col("sequence_number").cast("long"),
        F.col("network_in_bytes").cast("long"),
        F.col("network_out_bytes").cast("long"),
    )


def filter_tags(df: DataFrame, **tags: str) -> DataFrame:
    """Rows whose tags equal the given texts exactly, all joined by AND.

    A null tag never matches.  Equality filters push down to the scan.
    """
    if not tags:
        raise ValueError("at least one tag is required")
    cond: Column | None = None
    for name, value in tags.items():
        c = F.col(name) == F.lit(value)
        cond = c if cond is None else cond & c
    return df.where(cond)


def filter_regex(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose ``column`` contains a match of ``pattern`` anywhere.

    Java regular expressions, case-sensitive, unanchored; null never matches.
    """
    return df.where(F.col(column).rlike(pattern))


def dns_containers(stats: DataFrame, hostname: str | None = None) -> DataFrame:
    """DNS-server containers of the stats series, optionally of one host."""
    out = stats if hostname is None else filter_tags(stats, hostname=hostname)
    return filter_regex(out, "container_name", DNS_CONTAINER_PATTERN)


def serving_samples(net: DataFrame) -> DataFrame:
    """Samples of the serving interface; repeats are removed later, where the
    rows are sorted anyway."""
    return filter_tags(net.select(*SAMPLE_COLUMNS), interface_name=SERVING_INTERFACE)


def latest_n(df: DataFrame, n: int, keys: Sequence[str], order: Sequence[str], rank_col: str = "rank") -> DataFrame:
    """The ``n`` newest rows of each key by ``order`` descending, ranked from 1.

    ``row_number() <= n`` plans as a per-partition group limit before the
    shuffle, so only ``n`` rows per key and map task cross the network.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def latest_distinct_n(df: DataFrame, n: int, keys: Sequence[str], order: Sequence[str], rank_col: str = "rank") -> DataFrame:
    """:func:`latest_n` of a table in which rows may be repeated exactly.

    Repeats share their place in the order, so the newest ``n`` places are
    selected first, inside each map task, and only those few rows are compared.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    newest = df.withColumn(rank_col, F.dense_rank().over(w)).where(F.col(rank_col) <= n).drop(rank_col)
    return latest_n(newest.distinct(), n, keys, order, rank_col)


def latest_n_global(df: DataFrame, n: int, order: Sequence[str], rank_col: str = "rank") -> DataFrame:
    """The ``n`` newest rows overall, ranked from 1.

    ``orderBy().limit()`` plans as a top-``n`` in every task followed by one
    merge of at most ``n`` rows per task; ranking the ``n`` survivors in a
    single partition is bounded by ``n``.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    top = df.orderBy(*[F.col(c).desc() for c in order]).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*[F.col(c).desc() for c in order])))
