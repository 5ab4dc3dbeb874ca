"""Alignment of two tokenizers' tokens over the same text.

Places where a token of both vocabularies ends cut a text into groups, and the
tokens of a group are linked with each other.  A fragment holds the tokens of
some part of a text: an open beginning, closed groups, and an open end.  Joining
two neighbours settles only what was open between them, and the order in which
neighbours are joined doesn't matter.  So very long texts are cut, their parts
encoded in different tasks, and the fragments joined as a tree.

A part ends where a vocabulary can never have a token across, which is not the
same place for both.  A text without such places, such as one endless word, is
one part.  Null and empty texts, and texts that a vocabulary does not give back
byte by byte, have no tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from surgeguard.llm.bpe import PIECES, pair_key, vocabulary, vocabulary_path
from surgeguard.llm.texts import map_texts, read, stored

PIECE_VOCABULARY = "piece_bpe_32k.model"
#: Characters from which a text is encoded in parts, and those of a part.
PART = 1 << 16
#: Neighbouring fragments joined by one task.
FAN = 16
#: Linked id pairs whose counts every task holds; the counts of the others are joined.
COMMON_PAIRS = 1_000_000
#: Room for the ids of a vocabulary.
IDS = 1 << 17

#: What can be asked of a text: its ids, the number of them in each group, the groups as
#: text, the linked id pairs with the times they are linked, and counts.
INTS, LONGS = ArrayType(IntegerType()), ArrayType(LongType())
ASKED = {"a": INTS, "b": INTS, "a_sizes": INTS, "b_sizes": INTS, "groups": StringType(), "pairs": LONGS, "times": LONGS, "n_a": LongType(), "n_b": LongType(), "n_groups": LongType()}
FRAGMENT = "key long, part long, same boolean, a array<int>, a_ends array<long>, b array<int>, b_ends array<long>, cuts array<long>"


class ByteTokens:
    """Byte-level tokens, special strings being plain text."""

    #: A word or a number ends here, and so does its last token.
    ends = regex.compile(r"(?<=\p{L})(?!\p{L})|(?<=\p{N})(?!\p{N})")

    def __init__(self, path: str):
        from tiktoken import Encoding

        known = vocabulary(path)
        if known.made != sorted(known.made):
            raise ValueError("the vocabulary's ids must follow the order of its merges")
        self.bytes = known.strings
        ranks = {s: i for i, s in enumerate(self.bytes) if i not in known.special.values()}
        self.model = Encoding(path, pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.model.encode_ordinary(text), np.int32)

    def cut(self, text: str, at: int) -> int:
        """The first place from ``at`` on where no token goes across."""
        found = self.ends.search(text, at) if at < len(text) else None
        return found.end() if found else len(text)


class PieceTokens:
    """Tokens of a sentence-piece vocabulary, without the space it adds to texts."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        pieces = [self.model.id_to_piece(i).replace("▁", " ") for i in ids]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.encode() for i, p in zip(ids, pieces)]
        #: Characters that stand side by side in some piece; all others are always parted.
        self.beside = {p[i : i + 2] for k, p in zip(ids, pieces) if not self.model.is_byte(k) for i in range(len(p) - 1)}
        self.added = len(self.model.encode("\n"))

    def encode(self, text: str) -> np.ndarray:
        # A line break joins with nothing, so it keeps the added space away from the text.
        return np.array(self.model.encode("\n" + text)[self.added :], np.int32)

    def cut(self, text: str, at: int) -> int:
        while 0 < at < len(text) and text[at - 1 : at + 1] in self.beside:
            at += 1
        return min(at, len(text))


@lru_cache(maxsize=4)
def both(a_path: str, b_path: str) -> tuple[ByteTokens, PieceTokens]:
    return ByteTokens(a_path), PieceTokens(b_path)


@dataclass
class Fragment:
    """Tokens of part of a text with the bytes at which they end, and the ``cuts`` where both vocabularies' tokens end.

    Tokens up to the first cut and after the last are open; between cuts lie closed groups.
    """

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray
    cuts: np.ndarray

    def __add__(self, other: Fragment) -> Fragment:
        """The fragment of both parts; only the open tokens between them are looked at."""
        after = self.cuts[-1] if len(self.cuts) else -1
        before = other.cuts[0] if len(other.cuts) else np.iinfo(np.int64).max

        def open_(mine: np.ndarray, others: np.ndarray) -> np.ndarray:
            return np.concatenate([mine[np.searchsorted(mine, after, "right") :], others[: np.searchsorted(others, before)]])

        new = np.intersect1d(open_(self.a_ends, other.a_ends), open_(self.b_ends, other.b_ends), assume_unique=True)
        pairs = [(getattr(self, c), getattr(other, c)) for c in ("a", "a_ends", "b", "b_ends")]
        return Fragment(*map(np.concatenate, pairs), np.concatenate([self.cuts, new, other.cuts]))


def encoded(tokens: ByteTokens | PieceTokens, text: str, start: int = 0) -> tuple[np.ndarray, np.ndarray] | None:
    """The text's ids and the bytes at which they end, or None if their bytes are not the text's."""
    ids = tokens.encode(text)
    strings = list(map(tokens.bytes.__getitem__, ids.tolist()))
    return (ids, start + np.cumsum(list(map(len, strings)), dtype=np.int64)) if b"".join(strings) == text.encode() else None


def fragment(one: ByteTokens, two: PieceTokens, a_text: str, b_text: str, a_start: int = 0, b_start: int = 0) -> Fragment | None:
    """The fragment of a part of a text, which may begin and end at different places for either vocabulary."""
    a, b = encoded(one, a_text, a_start), encoded(two, b_text, b_start)
    return Fragment(*a, *b, np.intersect1d(a[1], b[1], assume_unique=True)) if a and b else None


@lru_cache(maxsize=1)
def written() -> list[bytes]:
    """Ids as text: those of the first vocabulary, the last of a group, and the same for the second."""
    return [b"%d" % i + after for after in (b",", b"|", b",", b";") for i in range(IDS)]


def answers(whole: Fragment | None, asked: list[str]) -> list:
    """What is ``asked`` of a whole text."""
    if whole is None:
        return ["" if name == "groups" else 0 if name.startswith("n_") else [] for name in asked]
    a_sizes, b_sizes = (np.diff(np.searchsorted(ends, whole.cuts, "right"), prepend=0) for ends in (whole.a_ends, whole.b_ends))
    found = {"a": whole.a, "b": whole.b, "a_sizes": a_sizes, "b_sizes": b_sizes, "n_a": len(whole.a), "n_b": len(whole.b), "n_groups": len(whole.cuts)}
    if "groups" in asked:
        a_last, b_last = np.cumsum(a_sizes), np.cumsum(b_sizes)
        codes, a, b = np.empty(len(whole.a) + len(whole.b), np.int64), whole.a.astype(np.int64), whole.b + np.int64(2 * IDS)
        a[a_last - 1] += IDS
        b[b_last - 1] += IDS
        codes[np.arange(len(a)) + np.repeat(b_last - b_sizes, a_sizes)] = a
        codes[np.arange(len(b)) + np.repeat(a_last, b_sizes)] = b
        found["groups"] = b"".join(map(written().__getitem__, codes.tolist()))[:-1].decode()
    if "pairs" in asked or "times" in asked:
        found["pairs"], found["times"] = links(whole.a, whole.b, a_sizes, b_sizes)
    return [found[name] for name in asked]


def answer_type(asked: list[str]) -> StructType:
    return StructType([StructField(name, ASKED[name]) for name in asked])


def short_texts(docs: DataFrame, keep: list[str], asked: list[str], a_path: str, b_path: str) -> DataFrame:
    """Columns ``keep`` and the answers for texts that are encoded whole."""

    def make():
        vocabularies = both(a_path, b_path)
        return lambda texts: [list(c) for c in zip(*(answers(fragment(*vocabularies, " " + t, " " + t) if t else None, asked) for t in texts))]

    return map_texts(docs, "text", keep, make, answer_type(asked))


def parts_of(text: str, one: ByteTokens, two: PieceTokens, part: int) -> Iterator[tuple[str, str, int, int]]:
    """Neighbouring parts of a text for either vocabulary, and the bytes at which they begin."""
    a = b = a_byte = b_byte = 0
    for at in range(part, len(text) + part, part):
        a_end, b_end = one.cut(text, max(at, a)), two.cut(text, max(at, b))
        yield text[a:a_end], text[b:b_end], a_byte, b_byte
        a_byte, b_byte = a_byte + len(text[a:a_end].encode()), b_byte + len(text[b:b_end].encode())
        a, b = a_end, b_end


def long_texts(docs: DataFrame, keep: list[str], asked: list[str], a_path: str, b_path: str, part: int) -> DataFrame:
    """The same for texts that are encoded in parts of about ``part`` characters."""
    rows = stored(docs.withColumn("key", F.monotonically_increasing_id()), "long-texts")  # written, so keys don't change
    names = list(Fragment.__annotations__)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for key, text in zip(frame["key"], frame["text"]):
                found = [(key, n, *p) for n, p in enumerate(parts_of(" " + text, *both(a_path, b_path), part))]
                yield pd.DataFrame(found, columns=["key", "part", "a_text", "b_text", "a_start", "b_start"])

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nothing = Fragment(*[np.empty(0, np.int64)] * 5)
        for frame in frames:
            for key, n, *texts in frame.itertuples(index=False):
                made = fragment(*both(a_path, b_path), *texts)
                yield pd.DataFrame([{"key": key, "part": n, "same": made is not None, **vars(made or nothing)}])

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        made = [Fragment(*f) for f in frame.sort_values("part")[names].itertuples(index=False)]
        return pd.DataFrame([{"key": frame["key"].iloc[0], "part": frame["part"].min() // FAN, "same": frame["same"].all(), **vars(reduce(Fragment.__add__, made))}])

    def answer(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for key, same, *made in frame[["key", "same", *names]].itertuples(index=False):
                yield pd.DataFrame([dict(zip(["key", *asked], [key, *answers(Fragment(*made) if same else None, asked)]))])

    texts = rows.select("key", "text").mapInPandas(cut, "key long, part long, a_text string, b_text string, a_start long, b_start long")
    fragments = texts.repartition("key", "part").mapInPandas(encode, FRAGMENT)
    longest = rows.agg(F.max(F.length("text"))).first()[0] or 0
    while longest > part:  # one round more than needed at most
        fragments = fragments.groupBy("key", F.expr(f"part div {FAN}").alias("group")).applyInPandas(join, FRAGMENT)
        longest //= FAN
    found = stored(fragments, "text-fragments").mapInPandas(answer, StructType([StructField("key", LongType()), *answer_type(asked)]))
    return rows.select("key", *keep).join(found, "key").select(*keep, *asked)


def aligned_tokens(docs: DataFrame, keep: list[str], asked: list[str], a_path: str, b_path: str, text_col: str = "text", part: int = PART) -> DataFrame:
    """Columns ``keep`` of every row, and those ``asked`` for, by the names in ``ASKED``."""
    rows = docs.select(*keep, F.col(text_col).cast("string").alias("text"))
    is_long = F.coalesce(F.length("text") > part, F.lit(False))
    return short_texts(rows.where(~is_long), keep, asked, a_path, b_path).union(long_texts(rows.where(is_long), keep, asked, a_path, b_path, part))


def links(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different id pairs of a text that are linked, as one number each, and how often.

    Large groups are counted by their different ids, so that their pairs are never listed.
    """
    a, b = pair_key(a.astype(np.int64), 0), b.astype(np.int64)
    products = a_sizes.astype(np.int64) * b_sizes
    large = products > 4096
    n = np.where(large, 0, b_sizes)
    of_a = np.repeat(n, a_sizes)  # partners of each token of a
    first_b = np.cumsum(b_sizes) - b_sizes
    place = np.repeat(np.repeat(first_b, a_sizes) - np.cumsum(of_a) + of_a, of_a) + np.arange(of_a.sum())
    pairs, times = np.unique(np.repeat(a, of_a) | b[place], return_counts=True)
    if not large.any():
        return pairs, times
    found, counts, first_a = [pairs], [times], np.cumsum(a_sizes) - a_sizes
    for g in np.flatnonzero(large):
        (one, m), (two, k) = (np.unique(x[s : s + size], return_counts=True) for x, s, size in ((a, first_a[g], a_sizes[g]), (b, first_b[g], b_sizes[g])))
        found.append((one[:, None] | two).ravel())
        counts.append((m[:, None] * k).ravel())
    pairs, back = np.unique(np.concatenate(found), return_inverse=True)
    return pairs, np.bincount(back, np.concatenate(counts)).astype(np.int64)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Each linked ``pair`` of ids, the documents ``n`` that hold it, and whether it is the ``top`` one of its first id."""
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pair-counts")
    counts = counts.withColumn("a", F.expr("pair >> 20"))
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    return stored(counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("top")), "pair-tops")


def common_pairs(counts: DataFrame, most: int = COMMON_PAIRS) -> pd.DataFrame:
    """The pairs that the most documents hold, no more than ``most`` of them, in order."""
    digits = F.length(F.bin("n"))
    seen, least = 0, 62
    for d, n in counts.groupBy(digits.alias("digits")).count().orderBy(F.desc("digits")).collect():
        seen += n
        if seen > most:
            break
        least = d - 1
    return counts.where(F.col("n") >= 1 << least).orderBy("pair").toPandas()


def link_scores(aligned: DataFrame, row_col: str, most: int = COMMON_PAIRS) -> DataFrame:
    """From ``pairs`` and ``times`` of each row: its ``n_links``, those whose pair is the first id's most usual
    (``n_best``), and the sum of their pairs' counts over all rows (``count_sum``).

    Common pairs are looked up in the tasks.  Each of the others is in few
    documents, so these are joined without a crowded key.
    """
    counts = pair_counts(aligned)
    common = common_pairs(counts, most)
    known, n, top = (np.append(common[c].to_numpy(), last) for c, last in (("pair", -1), ("n", 0), ("top", False)))
    names = ["row", "pair", "n_links", "n_best", "count_sum"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes = batch.column(0), batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            pairs, times = (batch.column(i).flatten().to_numpy() for i in (1, 2))
            place = np.searchsorted(known[:-1], pairs)
            place[known[place] != pairs] = len(known) - 1
            ends = np.cumsum(sizes)
            sums = [np.concatenate([[0], np.cumsum(v)]) for v in (times, times * top[place], times * n[place])]
            yield pa.RecordBatch.from_arrays([rows, pa.nulls(len(batch), pa.int64()), *(pa.array((v[ends] - v[ends - sizes]).astype(np.int64)) for v in sums)], names)
            rare = np.flatnonzero(place == len(known) - 1)
            nothing = pa.nulls(len(rare), pa.int64())
            yield pa.RecordBatch.from_arrays([rows.take(pa.array(np.repeat(np.arange(len(batch)), sizes)[rare])), pa.array(pairs[rare]), pa.array(times[rare]), nothing, nothing], names)

    looked = aligned.select(F.col(row_col).cast("long").alias("row"), "pairs", "times").mapInArrow(run, ", ".join(f"{c} long" for c in names))
    looked = stored(looked, "link-scores")
    rare = looked.where("pair is not null").join(counts, "pair")
    rare = rare.groupBy("row").agg(F.sum(F.when(F.col("top"), F.col("n_links")).otherwise(0)).alias("more_best"), F.sum(F.col("n_links") * F.col("n")).alias("more"))
    plus = [(F.col(c) + F.coalesce(more, F.lit(0))).alias(c) for c, more in (("n_best", "more_best"), ("count_sum", "more"))]
    return looked.where("pair is null").join(rare, "row", "left").select(F.col("row").alias(row_col), "n_links", *plus)


def tokenizer_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a sentence-piece vocabulary cut each document, and how usual its links are in the corpus."""
    paths = vocabulary_path(folder=tokenizer_dir), vocabulary_path(PIECE_VOCABULARY, tokenizer_dir)
    sizes = ["n_a", "n_b", "n_groups"]
    aligned = aligned_tokens(read(spark, data_dir, "documents"), ["doc_id"], [*sizes, "groups", "pairs", "times"], *paths)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = stored(aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", *sizes, digest, "pairs", "times"), "aligned-tokens")
    found = aligned.drop("pairs", "times").join(link_scores(aligned, "row"), "row")
    return found.select("doc_id", *sizes, "n_links", "n_best", "count_sum", "groups_sha256")
