"""Stored series, found by database and series name.

A database is a folder of the store, with each series in one of the forms
``<store>/<database>/<series>.parquet``, ``.csv`` (with a header, written as the
CSV exports are) or ``.json`` (one object per line), as a file or a folder of
parts; or it is a database of the session's catalog, with the series as a table.
The caller names the series and not its form, and always gets the declared
columns and types.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgeguard import schemas
from surgeguard.sinks.files import CSV_OPTIONS
from surgeguard.sources.tables import MissingSourceError, exists

SCHEMAS = {"network": schemas.NET_SAMPLES, "stats": schemas.CONTAINER_STATS}


def _parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Columns by the header's names.  Files of one folder must agree on their
    order; one that doesn't fails the read instead of mixing columns up."""
    reader = spark.read.options(**CSV_OPTIONS, multiLine="true", enforceSchema="false")
    names = reader.csv(path).columns
    return reader.schema(T.StructType([T.StructField(n, T.StringType()) for n in names])).csv(path)


def _json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


FORMS = {"parquet": _parquet, "csv": _csv, "json": _json}


def read_series(spark: SparkSession, store: str, database: str, series: str) -> DataFrame:
    """All rows of ``series`` in ``database``, with its declared columns and types.

    An unknown database or series raises, and so does one that is stored twice
    or lacks a declared column.
    """
    if series not in SCHEMAS:
        raise MissingSourceError(f"unknown series {series!r}")
    if not re.fullmatch(r"[\w-]+", database or ""):
        raise ValueError(f"not a database name: {database!r}")
    schema = SCHEMAS[series]
    paths = {form: f"{store.rstrip('/')}/{database}/{series}.{form}" for form in FORMS}
    found = [form for form, path in paths.items() if exists(spark, path)]
    table = f"`{database}`.`{series}`"
    if spark.catalog.tableExists(table):
        found.append("table")
    if not found:
        raise MissingSourceError(f"no series {series!r} in database {database!r}")
    if len(found) > 1:
        raise ValueError(f"series {series!r} of database {database!r} is stored as {' and '.join(found)}")
    rows = spark.table(table) if found == ["table"] else FORMS[found[0]](spark, paths[found[0]], schema)
    missing = [n for n in schema.names if n not in rows.columns]
    if missing:
        raise ValueError(f"series {series!r} of database {database!r} lacks {', '.join(missing)}")
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
