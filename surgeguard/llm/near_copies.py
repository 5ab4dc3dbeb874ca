"""Near copies of texts by an exact Jaccard join of their word n-grams.

The global order of n-grams is cut into fragments.  A fragment sees all texts'
n-grams of its range, so it knows which ones several texts share; its partial
counts are summed per text.  A text that shares less than the threshold of its
n-grams with all others together can have no partner and goes no further.
For the few that remain, candidate pairs come from each text's rarest shared
n-grams, overlaps are counted fragment by fragment and summed per pair.

Texts with the same set of n-grams are one class and are compared once.  In a
block of candidates every class is compared with the block's most typical one
first; only classes still apart are then compared with each other.

A text without words has an empty set and is linked with nothing.  Each row
stands for itself, also where ids repeat; a row without an id never names a
component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from surgeguard.llm.components import components
from surgeguard.llm.texts import map_texts, read, slices, stored
from surgeguard.llm.words import joined, mixed, shingles, words

WORDS = 5
#: Two sets are linked from 80 hundredths of their union on.
PERCENT = 80
#: Into so many parts the n-grams of a pair are cut when their overlap is counted.
PARTS = 4
#: N-grams of a fragment, about, so that it fits a task; small inputs are cut finer, to keep all tasks busy.
FRAGMENT, FEWEST = 8_000_000, 64
#: N-grams that a task gathers before it deals them out to fragments.
GATHERED = 4_000_000


def sets_of(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-gram hashes, their text numbers, and each text's set size and set key."""
    hashes, text = shingles(words(*joined(texts)), size)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    count = np.bincount(text, minlength=len(texts))
    key = np.zeros(len(texts), np.uint64)
    some = count > 0
    if len(hashes):
        key[some] = mixed(np.add.reduceat(mixed(hashes), (np.cumsum(count) - count)[some]) + count[some].astype(np.uint64))
    return hashes, text, count, key.view(np.int64)


def set_keys(docs: DataFrame, keep: list[str], text_col: str, size: int = WORDS) -> DataFrame:
    """Columns ``keep``, the size of each text's n-gram set and a key that equal sets share."""

    def make():
        return lambda texts: [x.astype(np.int64) for x in sets_of(texts, size)[2:]]

    return map_texts(docs, text_col, keep, make, StructType([StructField("n_shingles", LongType()), StructField("set_key", LongType())]))


def dealt(docs: DataFrame, text_col: str, fragments: int, size: int) -> DataFrame:
    """The n-grams of distinct sets, packed by fragment: one row per fragment and task or so."""

    def packed(parts: list[tuple]) -> pa.RecordBatch:
        keys = np.concatenate([p[3] for p in parts])
        counts = np.concatenate([p[2] for p in parts])
        first = np.cumsum([0, *(len(p[2]) for p in parts[:-1])])
        grams, owner = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] + f for p, f in zip(parts, first)])
        once = np.zeros(len(keys), bool)
        once[np.unique(keys, return_index=True)[1]] = True
        grams, owner = grams[once[owner]], owner[once[owner]]
        fragment = ((grams >> np.uint64(20)) % np.uint64(fragments)).astype(np.int32)
        order = np.argsort(fragment, kind="stable")
        grams, owner, fragment = grams[order], owner[order], fragment[order]
        rows = []
        edges = np.flatnonzero(np.diff(fragment, prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:]):
            own, place = np.unique(owner[a:b], return_inverse=True)
            rows.append((int(fragment[a]), grams[a:b].tobytes(), place.astype(np.int32).tobytes(), keys[own].tobytes(), counts[own].astype(np.int32).tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 4))], ["fragment", "grams", "place", "sets", "sizes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for a, b in slices(texts):
                made = sets_of([t or "" for t in texts[a:b]], size)
                if len(made[0]):
                    parts.append(made)
                    held += len(made[0])
                if held >= GATHERED:
                    yield packed(parts)
                    parts, held = [], 0
        if parts:
            yield packed(parts)

    return docs.select(F.col(text_col).cast("string")).mapInArrow(run, "fragment int, grams binary, place binary, sets binary, sizes binary")


def shared_grams(rows: pd.DataFrame) -> pd.DataFrame:
    """The n-grams of one fragment that another set of a similar size has too, by set.

    Sets can only link if the smaller one has the threshold's share of the larger
    one's size, so n-grams shared with others by chance count for nothing.  An n-gram is written as its frequency followed by its hash, so that numeric
    order is the global order, rare ones first.
    """
    sets, sizes = np.frombuffer(b"".join(rows["sets"]), np.int64), np.frombuffer(b"".join(rows["sizes"]), np.int32)
    first = np.cumsum([0, *(len(s) // 8 for s in rows["sets"])])
    owner = np.concatenate([np.frombuffer(p, np.int32) + f for p, f in zip(rows["place"], first)])
    grams = np.frombuffer(b"".join(rows["grams"]), np.uint64)
    once = np.zeros(len(sets), bool)  # a set that several tasks have met counts once
    once[np.unique(sets, return_index=True)[1]] = True
    grams, owner = grams[once[owner]], owner[once[owner]]
    by_size = np.argsort(sizes[owner], kind="stable")
    order = by_size[np.argsort(grams[by_size], kind="stable")]
    grams, owner = grams[order], owner[order]
    begin = np.flatnonzero(np.diff(grams, prepend=~grams[:1]))
    times = np.diff(begin, append=len(grams))
    often = np.repeat(times, times)
    size = sizes[owner].astype(np.int64)
    next_fits = (grams[1:] == grams[:-1]) & (100 * size[:-1] >= PERCENT * size[1:])
    fits = np.append(next_fits, False) | np.insert(next_fits, 0, False)
    grams, owner, often = grams[fits], owner[fits], often[fits]
    codes = (np.minimum(often, 32767).astype(np.int64) << 48) | (grams & np.uint64((1 << 48) - 1)).astype(np.int64)
    order = np.argsort(owner, kind="stable")
    codes, owner = codes[order], owner[order]
    cut = np.flatnonzero(np.diff(owner, prepend=-1))
    return pd.DataFrame({"set_key": sets[owner[cut]], "n": sizes[owner[cut]], "grams": pd.Series(np.split(codes, cut[1:]) if len(cut) else [], dtype=object)})


def least_overlap(n: Column) -> Column:
    """The fewest n-grams that a set of ``n`` must have in common with a partner."""
    return F.ceil(n * PERCENT / 100)


def may_link(n: Column, shared: Column, other_n: Column, other_shared: Column) -> Column:
    """Whether two sets have enough shared n-grams for the overlap that their sizes ask for."""
    return F.least(shared, other_shared) * (100 + PERCENT) >= PERCENT * (n + other_n)


def linked(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """The ``a``-``b`` pairs whose overlap, counted part by part and summed, reaches the threshold."""
    left = parts.select(F.col("set_key").alias("a"), F.col("n").alias("na"), "part", F.col("grams").alias("ga"))
    right = parts.select(F.col("set_key").alias("b"), F.col("n").alias("nb"), "part", F.col("grams").alias("gb"))
    counted = pairs.join(left, "a").join(right, ["b", "part"]).select("a", "b", "na", "nb", F.size(F.array_intersect("ga", "gb")).alias("common"))
    common = F.col("common")
    return counted.groupBy("a", "b", "na", "nb").agg(F.sum("common").alias("common")).where(100 * common >= PERCENT * (F.col("na") + F.col("nb") - common)).select("a", "b")


def similar_sets(docs: DataFrame, text_col: str, n_grams: int, size: int = WORDS) -> DataFrame:
    """``node`` and ``component`` of all sets that have a partner; both are set keys.

    ``n_grams``, their number in all texts, says how finely the global order is cut.
    """
    fragments = max(FEWEST, n_grams // FRAGMENT)
    shared = dealt(docs, text_col, fragments, size).groupBy("fragment").applyInPandas(shared_grams, "set_key long, n int, grams array<long>")
    whole = shared.groupBy("set_key", "n").agg(F.array_sort(F.flatten(F.collect_list("grams"))).alias("grams"))
    near = stored(whole.where(F.size("grams") >= least_overlap(F.col("n"))), "near-sets")
    part = F.explode(F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: F.struct(i.alias("part"), F.filter("grams", lambda g: g % PARTS == i).alias("grams"))))
    parts = near.select("set_key", "n", part.alias("p")).select("set_key", "n", "p.part", "p.grams")

    rarest = F.slice("grams", 1, F.size("grams") - least_overlap(F.col("n")).cast("int") + 1)
    blocks = near.select("set_key", "n", F.size("grams").alias("all"), F.posexplode(rarest).alias("place", "block"))
    # What two sets share begins at one of their blocks, and only later n-grams can follow.
    blocks = blocks.withColumn("shared", F.col("all") - F.col("place"))
    typical = F.struct((F.col("all") / F.col("n")).alias("share"), "set_key", "n", "shared")
    middle = blocks.groupBy("block").agg(F.max(typical).alias("m"), F.count("*").alias("k")).where("k > 1")
    star = blocks.join(middle, "block").where(may_link(F.col("n"), F.col("shared"), F.col("m.n"), F.col("m.shared")))
    star = star.select(F.col("set_key").alias("a"), F.col("m.set_key").alias("b")).where("a <> b").distinct()
    links = stored(linked(star, parts), "links")
    group = components(links)

    # Classes of one block that are still apart, each pair once.
    grouped = blocks.join(group.withColumnRenamed("node", "set_key"), "set_key", "left").select("block", "set_key", "n", "shared", F.coalesce("component", "set_key").alias("of"))
    mixed_blocks = grouped.groupBy("block").agg(F.min("of").alias("least"), F.max("of").alias("most")).where("least < most").select("block")
    open_ones = grouped.join(mixed_blocks, "block")
    x, y = (open_ones.select("block", *[F.col(c).alias(c + s) for c in ("set_key", "n", "shared", "of")]) for s in "xy")
    close = may_link(F.col("nx"), F.col("sharedx"), F.col("ny"), F.col("sharedy"))
    rest = x.join(y, "block").where((F.col("ofx") < F.col("ofy")) & close).select(F.least("set_keyx", "set_keyy").alias("a"), F.greatest("set_keyx", "set_keyy").alias("b")).distinct()
    more = stored(linked(rest, parts), "links")
    return components(links.union(more)) if more.take(1) else group


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WORDS) -> DataFrame:
    """Id, ``n_shingles`` and ``component_id`` (the smallest linked id) of each row."""
    members = stored(set_keys(docs, [id_col], text_col, size), "set-keys").withColumnRenamed(id_col, "__id")
    n_grams = members.agg(F.sum("n_shingles")).first()[0] or 0
    groups = similar_sets(docs, text_col, n_grams, size).select(F.col("node").alias("set_key"), "component")
    member = F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_key"))
    placed = members.join(groups, "set_key", "left").select("__id", "n_shingles", member.alias("group"))
    least = placed.where(F.col("group").isNotNull()).groupBy("group").agg(F.min("__id").alias("least"))
    return placed.join(least, "group", "left").select(F.col("__id").alias(id_col), "n_shingles", F.coalesce("least", "__id").alias("component_id"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near copies, the one with the smallest id, and all rows without a partner.

    Rows are told apart by id and text: different texts under one id, or without
    an id, are judged each for itself, and of rows equal in both one stays.  A
    row without an id stands for its group only if no copy has one.
    """
    row = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    keyed = docs.withColumn("__row", row)
    found = near_copies(keyed, "__row", text_col)
    first = found.where(F.col("__row") == F.col("component_id")).select("__row").distinct()
    return keyed.join(first, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")


def corpus_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set size and near-copy group of every document."""
    return near_copies(read(spark, data_dir, "documents"))
