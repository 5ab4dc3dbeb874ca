"""Near-duplicate embeddings by searching small-world graphs, shard by shard.

Equal vectors of a label are one class.  The classes of each label are dealt to
shards of bounded size, each with a graph of its own, and every class is looked
up in every shard of its label.  On a sample of its lookups each search is
audited against a full comparison, by the nearest classes where the sample has
no links; the beam doubles until the audit passes.  Where the widest beam fails
too, the two shards are compared in full.
Cosines are verified in double precision, and linked classes are united.

Vectors that are null, empty or zero, or hold nulls or non-finite numbers, and
vectors without a label are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeguard.llm.components import components
from surgeguard.llm.small_world import SLICE, SmallWorld
from surgeguard.llm.texts import read, stored

COSINE = 0.93
#: Vectors per shard, on average.
SHARD = 8192
#: Lookups audited per pair of shards, and the share of their links that must be found.
AUDITED, RECALL = 64, 0.99
#: The widest beam; a full comparison costs less than a wider one.
WIDEST = 256


def packed_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """A shard's classes and its graph in one row."""
    import pickle

    rows = rows.sort_values("node")
    vectors = np.array(rows["vector"].tolist(), dtype=np.float64)
    unit = vectors / np.sqrt((vectors / np.abs(vectors).max(1, keepdims=True)) ** 2 @ np.ones(vectors.shape[1]))[:, None] / np.abs(vectors).max(1, keepdims=True)
    graph = SmallWorld(unit)
    payload = pickle.dumps((graph.layers, graph.top))
    return pd.DataFrame({"space": rows["space"].iloc[:1], "shard": rows["shard"].iloc[:1], "width": [unit.shape[1]], "nodes": [rows["node"].to_numpy(np.int64).tobytes()], "copies": [rows["copies"].to_numpy(np.int64).tobytes()], "vectors": [unit.tobytes()], "graph": [payload]})


def passing_beam(graph: SmallWorld, near: np.ndarray, asked: np.ndarray, least: float) -> tuple[int, float] | None:
    """The first beam and slack that find what ``near``, the true similarities of ``asked``, has to be found."""
    truth, nearest = near >= least, near.max(1)
    beam, slack = 64, 0.02
    while beam <= min(WIDEST, near.shape[1]):
        if truth.any():
            recall = sum(int(t[f].sum()) for t, f in zip(truth, graph.within(asked, least, beam, slack))) / truth.sum()
        else:
            recall = np.mean([n[f[f >= 0]].max(initial=-2) >= best - 1e-6 for n, f, best in zip(near, graph.nearest(asked.astype(np.float32), beam)[0], nearest)])
        if recall >= RECALL:
            return beam, slack
        beam, slack = 2 * beam, slack + 0.02
    return None


def compared(unit: np.ndarray, asked: np.ndarray, least: float) -> Iterator[np.ndarray]:
    """For each asked vector, all nodes with similarity ``least`` or so, block by block."""
    for a in range(0, len(asked), SLICE):
        yield from map(np.flatnonzero, asked[a : a + SLICE] @ unit.T >= least - 1e-9)


def looked_up(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links of one shard's classes in another shard: their number, and edges that join the same classes."""
    import pickle

    row = rows.iloc[0]
    graph = SmallWorld.__new__(SmallWorld)
    unit, asked = (np.frombuffer(row[c]).reshape(-1, row["width"]) for c in ("vectors", "asked"))
    graph.vectors = unit.astype(np.float32)
    graph.layers, graph.top = pickle.loads(row["graph"])
    nodes, copies, own = (np.frombuffer(row[c], np.int64) for c in ("nodes", "copies", "asking"))
    sample = np.unique(np.linspace(0, len(asked) - 1, min(AUDITED, len(asked))).astype(int))
    near = asked[sample] @ unit.T
    near[own[sample][:, None] == nodes] = -2  # a class always finds itself
    passing = passing_beam(graph, near, asked[sample], least)
    candidates = graph.within(asked, least, *passing) if passing else compared(unit, asked, least)
    n_links, edges, joined = np.zeros(len(own), np.int64), [], np.arange(len(nodes))
    for i, found in enumerate(candidates):
        found = found[(unit[found] @ asked[i] >= least) & (nodes[found] != own[i])]
        if len(found):
            n_links[i] = copies[found].sum()
            groups = np.unique(joined[found])  # one edge to each group that is not yet joined
            edges += [(own[i], nodes[g]) for g in groups]
            for g in groups[1:]:
                joined[joined == g] = groups[0]
    linked = np.flatnonzero(n_links)
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pd.DataFrame({"a": np.concatenate([own[linked], a]), "b": np.concatenate([own[linked], b]), "n": np.concatenate([n_links[linked], np.zeros(len(a), np.int64)])})


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", least: float = COSINE) -> DataFrame:
    """Id, ``n_links`` (other vectors at ``least`` or nearer) and ``component_id`` of each row."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & ~odd & F.exists("vector", lambda x: x != 0), F.lit(False))
    keyed = rows.withColumn("usable", usable).withColumn("space", F.when(F.col("usable"), F.xxhash64("label", F.size("vector"))))
    classes = keyed.where("usable").groupBy("space", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    classes = stored(classes, "vector-classes")
    shards = classes.groupBy("space").agg(F.ceil(F.count("*") / SHARD).alias("shards"))
    dealt = classes.join(shards, "space").withColumn("shard", F.pmod(F.xxhash64("node"), F.col("shards")))
    schema = "space long, shard long, width long, nodes binary, copies binary, vectors binary, graph binary"
    graphs = stored(dealt.groupBy("space", "shard").applyInPandas(packed_shard, schema), "vector-graphs")
    asking = graphs.select("space", F.col("shard").alias("from"), F.col("nodes").alias("asking"), F.col("vectors").alias("asked"))
    found = graphs.join(asking, "space").groupBy("space", "shard", "from").applyInPandas(lambda pair: looked_up(pair, least), "a long, b long, n long")
    found = stored(found, "vector-links")
    near = found.where("n > 0").groupBy("a").agg(F.sum("n").alias("n"))
    group = components(found.where("n = 0").select("a", "b"))
    placed = classes.join(near.withColumnRenamed("a", "node"), "node", "left").join(group, "node", "left")
    placed = placed.select("space", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "node").alias("component"))
    result = keyed.join(placed, ["space", "vector"], "left")
    return result.select(F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component_id"))


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding; the smallest id of a group is kept."""
    found = near_vectors(read(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
