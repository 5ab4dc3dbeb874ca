"""Landed tables, read with their declared schemas.

A table lives at ``<data_dir>/<name>.parquet`` (a file or a directory of
parts).  Reading never infers a schema, and a missing table raises instead of
yielding an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from surgeguard import schemas


class MissingSourceError(FileNotFoundError):
    """A requested table or series has no data at its location."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at any path that Hadoop can open."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isFile()


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    Parquet stores the types itself; the declared schema is still passed so
    that a drifted column type fails the read rather than being coerced.
    """
    if not data_dir:
        raise ValueError("data_dir is required")
    schema = schema or schemas.TABLES.get(name)
    if schema is None:
        raise KeyError(f"no declared schema for table {name!r}")
    path = table_path(data_dir, name)
    if not exists(spark, path):
        raise MissingSourceError(f"table {name!r} not found at {path}")
    return spark.read.schema(schema).parquet(path)


# Series names of the metric store and the tables they are landed as.
SERIES_TABLES = {"network": "net_samples", "stats": "container_stats"}


def series_scan(spark: SparkSession, data_dir: str, series: str) -> DataFrame:
    """All columns of a named series, as landed, with its declared schema."""
    if series not in SERIES_TABLES:
        raise MissingSourceError(f"unknown series {series!r}")
    return read_table(spark, data_dir, SERIES_TABLES[series])


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster when a scan yields fewer partitions than
    there are cores (a small file with one row group of large values), so
    heavy per-row work such as JSON parsing runs in parallel.  Large inputs
    already scan in many partitions and are left alone."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
