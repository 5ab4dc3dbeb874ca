"""Exact search for the highest inner products, with cover trees on both sides.

Vectors are cut to integers.  Equal vectors are searched for and found as one:
a query wants only the smallest ids of each, so groups of copies of any size
cost little.  The different vectors are dealt to shards of bounded size.  A task
reads a shard, builds its tree, and then takes the queries batch by batch, each
batch with a tree of its own.

Vectors that are null or hold nulls or non-finite numbers, and rows without an
id, take no part.  Only vectors of equal length are compared.  Equal rows count
once.  Scores must fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgeguard.llm.cover_tree import CoverTree, highest_products
from surgeguard.llm.texts import read, stored

TOP = 5
#: Different vectors per shard, on average.
SHARD = 8192


def matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def first_by(key: str, order: list[Column], most: int, rows: DataFrame) -> DataFrame:
    """The first ``most`` rows of each ``key``."""
    return rows.withColumn("__place", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("__place") <= most).drop("__place")


def search_shards(most: int):
    """A function over rows sorted by shard, each shard's vectors before its queries."""

    def answers(index: CoverTree, points: np.ndarray, ids: pa.ListArray, asked: np.ndarray, askers: np.ndarray) -> pa.RecordBatch:
        first, flat = ids.offsets.to_numpy() - ids.offsets[0].as_py(), ids.flatten().to_numpy()
        found = []
        for q, near in highest_products(index, CoverTree(asked.astype(np.float64)), most):
            score = (points[near] * asked[q]).sum(1)
            n = first[near + 1] - first[near]
            own = np.concatenate([flat[first[i] : first[i + 1]] for i in near])
            score = np.repeat(score, n)
            top = np.lexsort((own, -score))[:most]
            found.append((np.full(len(top), askers[q]), own[top], score[top]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["asker", "id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, index = None, [], None
        for batch in batches:
            width, number, asks = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            ends = np.flatnonzero((np.diff(width) != 0) | (np.diff(number) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for a, b in zip([0, *ends], [*ends, len(batch)]):
                if a == b:
                    continue
                if shard != (width[a], number[a]):
                    shard, held, index = (width[a], number[a]), [], None
                part = batch.slice(a, b - a)
                if not asks[a]:
                    held.append(part)
                    continue
                if index is None and held:
                    ids = pa.concat_arrays([p.column(4) for p in held])
                    points = np.concatenate([matrix(p.column(3)) for p in held])
                    index = CoverTree(points.astype(np.float64))
                    held = []
                if index is not None:
                    yield answers(index, points, ids, matrix(part.column(3)), part.column(4).flatten().to_numpy())

    return run


def highest_scoring(vectors: DataFrame, is_query: Column, most: int = TOP, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """For each row for which ``is_query`` holds: ``query_id``, ``rank``, id and ``score`` of the ``most`` best other rows.

    Components count as floor(scale * x).  Of equal scores the smaller id comes first.
    """
    odd = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & F.coalesce(~odd & (F.size(vector_col) > 0), F.lit(False)))
    whole = F.transform(vector_col, lambda x: F.floor(scale * x.cast("double")).cast("long"))
    rows = stored(usable.select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query")).distinct(), "whole-vectors")

    known = first_by("vector", [F.col("id")], most + 1, rows.select("id", "vector").distinct())
    known = known.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("width", F.size("vector"))
    asking = rows.where("query").groupBy("vector").agg(F.min("id").alias("asker"))
    shards = rows.groupBy(F.size("vector").alias("width")).agg(F.ceil(F.count_distinct("vector") / SHARD).cast("int").alias("shards"))
    dealt = known.join(shards, "width").select("width", F.pmod(F.xxhash64("vector"), F.col("shards")).cast("int").alias("shard"), F.lit(False).alias("asks"), "vector", "ids")
    asked = asking.withColumn("width", F.size("vector")).join(shards, "width")
    asked = asked.select("width", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"), F.lit(True).alias("asks"), "vector", F.array("asker").alias("ids"))
    tasks = 2 * (shards.agg(F.sum("shards")).first()[0] or 1)
    met = dealt.union(asked).repartition(tasks, "width", "shard").sortWithinPartitions("width", "shard", "asks")
    found = stored(met.mapInArrow(search_shards(most + 1), "asker long, id long, score long"), "best-by-shard")

    best = first_by("asker", [F.desc("score"), F.col("id")], most + 1, found)
    queries = rows.where("query").select(F.col("id").alias("query_id"), "vector").join(asking, "vector").select("query_id", "asker")
    others = queries.join(best, "asker").where("query_id <> id")
    order = Window.partitionBy("query_id", "asker").orderBy(F.desc("score"), "id")
    ranked = others.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest-scoring other embeddings of every fiftieth one."""
    return highest_scoring(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
