"""Benchmark passages in training texts, found by winnowed fingerprints.

Texts are cut into words, and every run of ``GRAM`` words is hashed.  From each
sliding window of hashes the smallest is kept, the window being just long enough
that two texts sharing ``SPAN`` words in a row keep a hash in common.  Kept
hashes of documents and benchmark items are joined, and each document that
shares one is compared with the item word by word.  Items shorter than ``SPAN``
count as one passage; they are found by their longest word.

Everything here is DataFrame expressions.  Null and empty texts have no words,
so they hold nothing and are held by nothing.  Repeated rows each give a row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeguard.llm.texts import read, stored

#: Words in a row that count as a copied passage, and words per fingerprint.
SPAN, GRAM = 13, 5

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, A-Z as a-z."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)  # then the quick function does the same
    small = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _CAPITALS, _CAPITALS.lower()))
    return F.array_remove(F.split(small, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def runs(values: Column, size: int, join: Callable[[Column, Column], Column]) -> Column:
    """``join`` over every ``size`` neighbouring values; none if there are fewer.

    Runs of half the size are joined pairwise, so each value is touched about
    log(size) times.
    """
    if size == 1:
        return values

    def pairs(first: Column, second: Column, apart: int) -> Column:
        n = F.greatest(F.size(second) - apart, F.lit(0))
        return F.zip_with(F.slice(first, 1, n), F.slice(second, apart + 1, n), lambda a, b: join(a, b))

    half = size // 2

    def doubled(v: Column) -> Column:
        even = let(runs(v, half, join), lambda r: pairs(r, r, half))
        return pairs(even, v, size - 1) if size % 2 else even

    return let(values, doubled)


def hashes_of(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def fingerprints(hashes: Column, span: int = SPAN, gram: int = GRAM) -> Column:
    """The smallest hash of each window of hashed word runs, so that any ``span`` words keep one."""
    return F.array_distinct(runs(runs(hashes, gram, F.xxhash64), span - gram + 1, F.least))


def longest_word(words: Column) -> Column:
    return F.array_max(F.transform(words, lambda w: F.struct(F.length(w).alias("n"), w.alias("w"))))["w"]


def benchmark_passages(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per distinct item text: its ids, words and the length of its passages."""
    worded = items.select(F.col(id_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    distinct = worded.groupBy("words").agg(F.collect_set("item").alias("items"))
    return distinct.select("items", "words", F.xxhash64("words").alias("passage"), F.least(F.size("words"), F.lit(SPAN)).alias("length"))


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """For each document: its id, ``n_words``, ``n_hit`` words inside benchmark passages, and the ``items`` hit.

    ``row_key``, the 64-bit hash of id and text, tells rows apart whose ids repeat or are null.
    """
    passages = benchmark_passages(items, item_id, item_text)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.withColumns({"k1": F.xxhash64("id", "text"), "k2": F.hash("text", "id")})  # stand for the row, null ids too
    short = passages.where(F.col("length") < SPAN)
    lengths = sorted(r["length"] for r in passages.select("length").distinct().collect())  # 13 at most

    def marks(hashes: Column) -> Column:
        return F.array_union(fingerprints(hashes), hashes) if lengths and lengths[0] < SPAN else fingerprints(hashes)

    measured = rows.select("k1", "k2", let(hashes_of(words_of(F.col("text"))), lambda h: F.struct(F.size(h).alias("n"), marks(h).alias("marks"))).alias("m"))
    marked = measured.select("k1", "k2", F.col("m.n").alias("n_words"), F.posexplode_outer("m.marks").alias("place", "mark"))
    wanted = passages.where(F.col("length") == SPAN).select("passage", F.explode(fingerprints(hashes_of(F.col("words")))).alias("mark"))
    wanted = wanted.union(short.select("passage", F.xxhash64(longest_word(F.col("words"))))).distinct()
    met = marked.join(wanted, "mark", "left").where(F.col("passage").isNotNull() | (F.coalesce("place", F.lit(0)) == 0))
    # One row per distinct document, with the passages to compare it with.
    per_doc = stored(met.groupBy("k1", "k2", "n_words").agg(F.collect_set("passage").alias("near")), "passages-near")
    close = per_doc.where(F.size("near") > 0).select("k1", "k2", F.explode("near").alias("passage"))

    compared = rows.select("k1", "k2", "text").join(close.select("k1", "k2").distinct(), ["k1", "k2"], "left_semi").dropDuplicates(["k1", "k2"])
    compared = compared.join(close, ["k1", "k2"]).join(passages.select("passage", "length", "words", "items"), "passage")

    def passages_in(hashes: Column) -> Column:
        """Hashes of all runs of words as long as the row's passages."""
        of_length = F.array().cast("array<bigint>")
        for n in lengths:
            of_length = F.when(F.col("length") == n, runs(hashes, n, F.xxhash64)).otherwise(of_length)
        return of_length

    def covered(wanted: Column) -> Column:
        """Places of the text's words that lie in any of the wanted passages."""
        begins = F.transform(passages_in(hashes_of(words_of(F.col("text")))), lambda h, i: F.when(F.array_contains(wanted, h), i))
        places = F.transform(F.array_compact(begins), lambda i: F.sequence(i, i + F.col("length") - 1))
        return F.array_distinct(F.flatten(places))

    hits = compared.select("k1", "k2", "items", let(passages_in(hashes_of(F.col("words"))), covered).alias("places")).where(F.size("places") > 0)
    hits = hits.groupBy("k1", "k2").agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("found"))
    return (
        rows.select("id", "k1", "k2")
        .join(per_doc.select("k1", "k2", "n_words"), ["k1", "k2"])
        .join(hits, ["k1", "k2"], "left")
        .select(F.col("id").alias(id_col), F.col("k1").alias("row_key"), F.col("n_words").cast("long"), F.coalesce("hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("found", F.array().cast("array<string>")).alias("items"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document; contaminated if they make up a twentieth of its words."""
    found = contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def is_contaminated() -> Column:
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
