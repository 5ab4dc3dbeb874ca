"""Passages that occur more than once in a corpus, removed byte by byte.

Two equal strings of ``LENGTH`` bytes have their smallest gram hash at the same
place, so they share that hash.  Neighbouring strings with one smallest gram
form a stretch, and stretches are dealt to shards by that gram: all occurrences
of a string meet in one shard.  There the stretches' suffixes are sorted by
induced sorting in memory, and strings whose common prefix with a neighbour in
order is ``LENGTH`` bytes long are repeated.  Stretches with equal bytes are
sorted once and carry their number.

Strings never cross texts, and are judged on the texts as given.  A null or
empty text has no bytes.  Bytes are those of UTF-8.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from surgeguard.llm.suffix_order import common_prefix, suffix_order
from surgeguard.llm.texts import map_texts, read, stored
from surgeguard.llm.words import _BY_BYTE, joined, mixed

LENGTH, GRAM = 400, 128
#: Bytes of stretches sorted together, on average.
SHARD_BYTES = 2_000_000

_PLACE = np.uint64(31)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@lru_cache(maxsize=1)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base to the powers 0 to n, and its inverse."""
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, b)])) for b in (_BASE, _INVERSE))


def range_hash(values: np.ndarray):
    """A function giving the hashes of any ranges of ``values``, wherever they lie."""
    up, down = powers(1 << int(len(values)).bit_length())
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * up[: len(values)])])
    return lambda a, b: mixed((sums[b] - sums[a]) * down[a])


def smallest_in_window(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` neighbours, by minima running from both ends of blocks."""
    n = len(values)
    padded = np.full(-(-n // size) * size, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, size)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[: n - size + 1], left[size - 1 : n])


def stretches(texts: list[str], length: int) -> tuple[np.ndarray, ...]:
    """Text number, start, number of strings, gram and content hash of every stretch."""
    data, begins = joined(texts)
    if len(data) < length:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    gram_size = min(GRAM, length // 3)  # long grams are seldom shared by chance or by stock phrases
    at = np.arange(len(data) - gram_size + 1)
    grams = range_hash(_BY_BYTE[data])(at, at + gram_size)
    # The upper bits of a gram's hash decide, then its place; 31 bits hold any place in a value.
    low = smallest_in_window(grams >> _PLACE << _PLACE | at.astype(np.uint64), length - gram_size + 1)
    sizes = np.diff(begins) - 1
    strings = np.maximum(sizes - length + 1, 0)
    start = np.repeat(begins[:-1] - np.cumsum(strings) + strings, strings) + np.arange(strings.sum())
    text = np.repeat(np.arange(len(texts)), strings)
    low = low[start]
    new = np.ones(len(start), bool)
    new[1:] = (low[1:] != low[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    count = np.diff(first, append=len(start))
    begin = start[first]
    content = range_hash(grams)(begin, begin + count + length - gram_size)
    gram = grams[(low[first] & ((np.uint64(1) << _PLACE) - np.uint64(1))).astype(np.int64)]
    return text[first], begin - begins[text[first]], count, gram.view(np.int64), content.view(np.int64)


_FIELDS = ["start", "count", "gram", "content"]


def repeated_strings(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Which strings of a shard's stretches are repeated, as ranges within each stretch."""
    text = np.frombuffer(b"".join(rows["bytes"]), np.uint8)
    count, size = rows["count"].to_numpy(np.int64), np.array([len(b) for b in rows["bytes"]])
    begin = np.cumsum(size) - size
    owner = np.repeat(np.arange(len(rows)), size)
    own = np.arange(len(text)) - begin[owner] < count[owner]  # the rest of a stretch's bytes only end its strings
    order = suffix_order(text, length)
    order = order[own[order]]
    new = np.ones(len(order), bool)
    new[1:] = common_prefix(text, order[:-1], order[1:], length) < length
    group = np.cumsum(new) - 1
    times = np.bincount(group, weights=rows["times"].to_numpy(float)[owner[order]])
    found = np.zeros(len(text) + 1, bool)
    found[order[times[group] > 1]] = True
    first = np.zeros(len(text) + 1, bool)
    first[begin], first[-1] = True, True
    low = np.flatnonzero(found[:-1] & (first[:-1] | ~np.concatenate([[False], found[:-2]])))
    high = np.flatnonzero(found[:-1] & (first[1:] | ~found[1:]))
    at = owner[low]
    return pd.DataFrame({"gram": rows["gram"].to_numpy()[at], "content": rows["content"].to_numpy()[at], "low": low - begin[at], "high": high - begin[at] + length})


def covered_ranges(docs: DataFrame, text_col: str, length: int) -> DataFrame:
    """``key`` (of the text) and the byte ``ranges`` that repeated strings cover."""
    texts = docs.select(F.col(text_col).cast("string").alias("text")).where(F.octet_length("text") >= length).withColumn("key", F.xxhash64("text"))

    def find():
        def work(some: list[str]) -> list:
            text, *columns = stretches(some, length)
            ends = np.searchsorted(text, np.arange(len(some) + 1)).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], _FIELDS))]

        return work

    found = map_texts(texts, "text", ["key"], find, StructType([StructField("s", ArrayType(StructType([StructField(f, LongType()) for f in _FIELDS])))]))
    all_stretches = stored(found.select("key", F.inline("s")), "stretches")
    alike = all_stretches.groupBy("gram", "content").agg(F.count("*").alias("times"), F.min(F.struct("key", "start", "count")).alias("at"))
    often = alike.groupBy("gram").agg(F.sum("times").alias("all")).where("all > 1").select("gram")
    wanted = stored(alike.join(often, "gram").select("gram", "content", "times", "at.*"), "stretches-to-sort")
    total = wanted.agg(F.sum(F.col("count") + length)).first()[0] or 0
    shards = 1 + total // SHARD_BYTES

    per_text = wanted.groupBy("key").agg(F.collect_list(F.struct("gram", "content", "times", "start", "count")).alias("cuts"))
    raw = texts.join(per_text, "key").dropDuplicates(["key"]).select(F.encode("text", "UTF-8").alias("raw"), F.explode("cuts").alias("c"))
    pieces = raw.select("c.gram", "c.content", "c.times", "c.count", F.expr(f"substring(raw, int(c.start + 1), int(c.count + {length - 1}))").alias("bytes"))
    sort = pieces.groupBy(F.pmod(F.xxhash64("gram"), F.lit(shards)).alias("shard"))
    repeated = stored(sort.applyInPandas(lambda rows: repeated_strings(rows, length), "gram long, content long, low long, high long"), "repeated")
    covered = all_stretches.join(repeated, ["gram", "content"]).select("key", F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high")).alias("r"))
    return covered.groupBy("key").agg(F.collect_set("r").alias("ranges"))


def without(text: str, ranges: list[dict]) -> tuple[bytes, list[dict]]:
    """The bytes outside all ranges, and the ranges with touching ones joined."""
    raw, gone = text.encode(), []
    for low, high in sorted((r["low"], r["high"]) for r in ranges):
        if gone and low <= gone[-1]["high"]:
            gone[-1]["high"] = max(gone[-1]["high"], high)
        else:
            gone.append({"low": low, "high": high})
    edges = [0, *(x for r in gone for x in (r["low"], r["high"])), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])), gone


def remove_repeats(docs: DataFrame, keep: list[str], text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Columns ``keep``, the bytes ``kept`` of each text, and the byte ranges ``removed``."""
    covered = covered_ranges(docs, text_col, length).withColumnRenamed("key", "__key")
    rows = docs.select(*keep, F.col(f"`{text_col}`").cast("string").alias("__text")).withColumn("__key", F.xxhash64("__text"))
    met = rows.join(covered, "__key", "left")

    def make():
        def work(texts: list[str], ranges: list) -> list:
            return list(zip(*(without(t, r or []) for t, r in zip(texts, ranges)))) or [[], []]

        return work

    removed = ArrayType(StructType([StructField("low", LongType()), StructField("high", LongType())]))
    done = map_texts(met, "__text", [*keep, "ranges"], make, StructType([StructField("kept", BinaryType()), StructField("removed", removed)]), beside="ranges")
    return done.drop("ranges")


def corpus_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages removed from every document: sizes, spans and a digest of the rest."""
    done = remove_repeats(read(spark, data_dir, "documents"), ["doc_id"])
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["high"] - r["low"])
    return done.select(
        "doc_id",
        (F.octet_length("kept") + gone).alias("n_bytes"),
        gone.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
