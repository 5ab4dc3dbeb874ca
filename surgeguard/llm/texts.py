"""Running Python over text columns in bounded pieces.

Map-only operators share this: Spark partitions the rows, each task walks its
Arrow batches in slices of about a megabyte of text, and the columns to keep are
passed through untouched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from surgeguard.session import work_dir

SLICE_CHARS = 1_000_000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``data_dir``, by any path that Spark can open."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows, written once to the cluster's shared folder and read from there.

    What is built on them is neither computed again nor lost with an executor.
    """
    path = work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def hash_place(id_col: str) -> Column:
    """A number from 0 to 1 that follows from a row's id alone."""
    return F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1 << 30)) / F.lit(1 << 30)


def slices(texts: list[str | None], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into runs of at most ``limit`` characters, one text at least."""
    start = size = 0
    for i, t in enumerate(texts):
        n = len(t) if t else 0
        if i > start and size + n > limit:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def map_texts(
    rows: DataFrame,
    text_col: str,
    keep: list[str],
    make: Callable[[], Callable[[list[str]], list]],
    added: StructType,
    beside: str | None = None,
) -> DataFrame:
    """Columns ``keep`` of every row, followed by the ``added`` columns.

    ``make()`` runs once per task and returns a function from a list of texts
    to one list (or Arrow array) per added column.  A null text is passed as
    the empty string.  With ``beside``, one of the kept columns, the function
    gets that column's values as its second argument.
    """
    picked = rows.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text_col}`").cast("string").alias("__text"))
    schema = StructType([*picked.schema.fields[:-1], *added.fields])
    names, k = [f.name for f in schema.fields], len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        work, types = make(), [f.type for f in to_arrow_schema(added)]
        for batch in batches:
            texts = batch.column(k).to_pylist()
            for a, b in slices(texts):
                given = [[t or "" for t in texts[a:b]]]
                if beside is not None:
                    given.append(batch.column(keep.index(beside)).slice(a, b - a).to_pylist())
                made = work(*given)
                made = [m if isinstance(m, (pa.Array, pa.ChunkedArray)) else pa.array(m, t) for m, t in zip(made, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*[batch.column(i).slice(a, b - a) for i in range(k)], *made], names)

    return picked.mapInArrow(run, schema)
