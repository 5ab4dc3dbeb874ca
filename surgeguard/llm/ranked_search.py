"""Ranked lexical search by reading postings in order of impact.

Each task holds a bounded run of documents as postings, one list per term,
highest impact first.  For a query it reads its terms' lists step by step and
keeps two scores for each document: what it has gained so far, and the most it
could still gain from lists in which it has not turned up.  Reading stops once
no other document can enter the best ones or tie with them, and the scores of
those are final.  The best of all tasks are then ranked.

Terms are runs of letters, digits and non-ASCII characters, with A-Z as a-z.
Terms, weights and impacts are integers, so equal scores are ties; the smaller
document id comes first, a null id last.  Null texts and texts without terms
match nothing and do not count as documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from surgeguard.llm.bpe import PieceTable
from surgeguard.llm.texts import map_texts, read, stored

TOP = 10
#: Postings that a task holds at a time.
SHARD_POSTINGS = 2_000_000
#: Query terms, about, that are searched for in one pass over the postings.
BLOCK_TERMS = 1_000_000
#: Size of the filter that keeps terms of no query out of the postings; it lets some through.
FILTER_BITS = 1 << 22
#: Postings read from each list before the first look at the scores.
FIRST_READ = 256

#: Bytes of terms, A-Z as a-z; all others as spaces.
TERM_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def terms_in(text: str, at_once: int = 1 << 20) -> Iterator[list[bytes]]:
    """The terms of a text, in lists from about ``at_once`` bytes each."""
    raw = text.encode().translate(TERM_BYTES)
    start = 0
    while start < len(raw):
        end = raw.find(b" ", start + at_once)
        end = len(raw) if end < 0 else end
        yield raw[start:end].split()
        start = end


def lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays) if arrays else [], kind))


def term_counts(rows: DataFrame, keep: list[str], text_col: str = "text", wanted: np.ndarray | None = None) -> DataFrame:
    """Columns ``keep``, ``n_terms`` with repeats, and the 64-bit hashes ``terms`` with their ``counts``.

    With ``wanted``, a filter of hashes, only terms that it lets through are listed.
    """

    def make():
        def hashed(term: bytes) -> int:
            h = xxhash.xxh64_intdigest(term)
            return 0 if wanted is not None and not wanted[h % FILTER_BITS] else (h if h < 1 << 63 else h - (1 << 64)) or 1

        table = PieceTable(hashed)

        def work(texts: list[str]) -> list:
            n, terms, counts = [], [], []
            for text in texts:
                found = Counter()
                for some in terms_in(text):
                    found.update(some)
                h = np.fromiter(map(table.__getitem__, found), np.int64, len(found))
                c = np.fromiter(found.values(), np.int32, len(found))
                n.append(int(c.sum(dtype=np.int64)))
                terms.append(h[h != 0])
                counts.append(c[h != 0])
            return [n, lists(terms, pa.int64()), lists(counts, pa.int32())]

        return work

    added = [StructField("n_terms", LongType()), StructField("terms", ArrayType(LongType())), StructField("counts", ArrayType(IntegerType()))]
    return map_texts(rows, text_col, keep, make, StructType(added))


def term_filter(terms: DataFrame) -> np.ndarray:
    """Which remainders the hashes in ``terms`` have; its size does not depend on their number."""
    found = terms.select(F.explode("terms").alias("t")).select(F.expr(f"t & {FILTER_BITS - 1}").alias("place")).distinct().toPandas()
    wanted = np.zeros(FILTER_BITS, bool)
    wanted[found["place"].to_numpy(np.int64)] = True
    return wanted


def best(postings: list[tuple[np.ndarray, np.ndarray]], n_docs: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents with the ``most`` highest scores, with all that tie for the last place, and all scores.

    ``postings`` has documents and their gains for each term, highest gain first.
    """
    low, depth = np.zeros(n_docs, np.int64), 0
    while True:
        until = 4 * depth or FIRST_READ
        unread, turned_up = 0, np.zeros(n_docs, np.int64)
        for docs, gains in postings:
            low[docs[depth:until]] += gains[depth:until]
            if until < len(docs):  # whoever has not turned up in this list gains no more than the last one read
                unread += gains[until - 1]
                turned_up[docs[:until]] += gains[until - 1]
        high = low + (unread - turned_up)
        worst = max(1, np.partition(low, -most)[-most]) if n_docs > most else 1
        if not ((high >= worst) & (high > low)).any():
            return np.flatnonzero(low >= worst), low
        depth = until


class Postings:
    """Impact-ordered postings of a run of documents."""

    def __init__(self, n_terms: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, n_docs: int, length: int):
        counts = counts.astype(np.int64)
        doc = np.repeat(np.arange(len(sizes)), sizes)
        norm = 25 + 75 * n_terms * n_docs // length
        impact = 10**9 * counts // (1000 * counts + 8 * norm[doc])
        order = np.lexsort((-impact, terms))
        self.n_docs, self.doc, self.impact = len(sizes), doc[order], impact[order]
        self.terms, self.first = np.unique(terms[order], return_index=True)
        self.ends = np.append(self.first[1:], len(terms))

    def search(self, terms: np.ndarray, weights: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """``best`` for a query whose terms have the given weights."""
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[place] == terms
        spans = zip(self.first[place[known]], self.ends[place[known]], weights[known])
        return best([(self.doc[a:b], w * self.impact[a:b]) for a, b, w in spans], self.n_docs, most)


def search_block(postings: DataFrame, queries: list[tuple], n_docs: int, length: int, most: int, schema: StructType) -> DataFrame:
    """The best documents of each run of ``postings`` for a block of queries: (key, id, terms, weights)."""

    def found_in(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        from pyspark.sql.pandas.types import to_arrow_schema

        table = pa.Table.from_batches(batches).combine_chunks()
        ids, n_terms, terms, counts = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in table.columns)
        sizes = terms.value_lengths().to_numpy(zero_copy_only=False)
        index = Postings(n_terms.to_numpy(), sizes, terms.flatten().to_numpy(), counts.flatten().to_numpy(), n_docs, length)
        place = np.empty(len(ids), np.int64)
        place[pc.sort_indices(ids, null_placement="at_end").to_numpy()] = np.arange(len(ids))
        asked, docs, scores = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for k, (_, _, wanted, weights) in enumerate(queries):
            d, score = index.search(wanted, weights, most)
            d = d[np.lexsort((place[d], -score[d]))][:most]
            asked += [k] * len(d)
            docs.append(d)
            scores.append(score[d])
        types = to_arrow_schema(schema)
        columns = [[queries[k][0] for k in asked], [queries[k][1] for k in asked], ids.take(pa.array(np.concatenate(docs))), np.concatenate(scores)]
        return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, types)], schema=types)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column(2).flatten())
            if size >= SHARD_POSTINGS:
                yield found_in(held)
                held, size = [], 0
        if size:
            yield found_in(held)

    return postings.mapInArrow(run, schema)


def ranked_search(docs: DataFrame, queries: DataFrame, most: int = TOP, id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``most`` best documents with a score above 0 for each query: query id, ``rank``, document id and ``score``.

    Equal queries count once; of different texts under one query id, each has a ranking.
    """
    asked = queries.select(F.col(query_id).alias("query"), F.col(query_text).alias("text")).distinct().withColumn("key", F.xxhash64("query", "text"))
    asked = stored(term_counts(asked, ["key", "query"]).where("n_terms > 0"), "query-terms")
    postings = term_counts(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), ["id"], wanted=term_filter(asked))
    postings = stored(postings.where("n_terms > 0"), "postings")
    n_docs, length = postings.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * F.col("df") + 1)))
    df = postings.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    single = asked.select("key", "query", F.explode(F.arrays_zip("terms", "counts")).alias("t")).select("key", "query", F.col("t.terms").alias("term"), F.col("t.counts").alias("times"))
    weighed = single.join(df, "term").withColumn("weight", F.col("times") * weight).where("weight > 0")
    weighed = stored(weighed.groupBy("key", "query").agg(F.collect_list(F.struct("term", "weight")).alias("terms")), "query-weights")

    schema = StructType([weighed.schema["key"], StructField("query", weighed.schema["query"].dataType), StructField("id", postings.schema["id"].dataType), StructField("score", LongType())])
    blocks = 1 + (weighed.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS
    found = None
    for b in range(blocks):
        block = weighed.where(F.pmod("key", F.lit(blocks)) == b).select("key", "query", "terms.term", "terms.weight").collect()
        block = [(key, query, np.array(terms, np.int64), np.array(weights, np.int64)) for key, query, terms, weights in block]
        part = search_block(postings.select("id", "n_terms", "terms", "counts"), block, n_docs, length, most, schema)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("key").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select(F.col("query").alias(query_id), "rank", F.col("id").alias(id_col), "score")


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
