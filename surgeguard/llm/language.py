"""Language identification by piece probabilities, summed over all segmentations.

Each language has a probability for every piece of one fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, found by a
forward pass; the pieces' probabilities are learnt by expectation-maximisation
with the matching backward pass.  A text scores the product of its words.

A text that is null or has no letter is ``und`` with score 0.  Capitals count
as small letters.  Words may have any length.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from surgeguard.llm.bpe import vocabulary_path
from surgeguard.llm.texts import hash_place, map_texts, read

PIECES = "piece_bpe_32k.model"
#: About so many texts are learnt from, chosen by a hash of their id, with an
#: equal share for every language; of rare languages all texts are.
TRAINING_DOCS = 6000
REMEMBERED = 300_000
#: Letters handled at once, padding included, unless one word has more.
LETTERS_AT_ONCE = 125_000
#: Sums are scaled anew after so many letters, before they could vanish.
RESCALED = 16

_WORD = r"\p{L}+"
_WORDS = regex.compile(_WORD)


@lru_cache(maxsize=2)
def letter_pieces(path: str) -> dict[str, int]:
    """Numbers of the vocabulary's pieces of small letters, some with the mark of a word's start."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    kept = [p for p in pieces if p == p.lower() and regex.fullmatch(r"▁?\p{L}*", p)]
    return {p: i for i, p in enumerate(dict.fromkeys(kept))}


class Beginnings(NamedTuple):
    """All beginnings of pieces with the piece's number, -1 if it goes on."""

    numbers: dict[str, int]
    unknown: int
    longest: int


def beginnings(pieces: dict[str, int]) -> Beginnings:
    numbers = {p[:end]: -1 for p in pieces for end in range(1, len(p))} | pieces
    return Beginnings(numbers, len(pieces), max(map(len, pieces), default=1))


def batches(words: list[str]) -> Iterator[list[str]]:
    """Words of like length together; ``words`` must be sorted by length."""
    some: list[str] = []
    for w in words:
        if some and (len(some) + 1) * (len(w) + 2) > LETTERS_AT_ONCE:
            yield some
            some = []
        some.append(w)
    if some:
        yield some


def lattice(words: list[str], known: Beginnings) -> np.ndarray:
    """For each word, end and length, the number of the piece that ends there.

    -1: no such piece.  A letter outside the vocabulary is a piece of its own kind.
    """
    marked = ["▁" + w for w in words]
    width, depth = max(map(len, marked), default=1), known.longest + 1
    found = np.full((len(words), width + 1, depth), -1, np.int32)
    get, places, numbers = known.numbers.get, array("q"), array("i")
    add_place, add_number, step = places.append, numbers.append, depth + 1
    for i, w in enumerate(marked):
        for start in range(len(w)):
            end, at = start + 1, (i * (width + 1) + start) * depth + step
            p = get(w[start])
            if p is None or p < 0:
                add_place(at)
                add_number(known.unknown)
            while p is not None:
                if p >= 0:
                    add_place(at)
                    add_number(p)
                if end == len(w):
                    break
                end += 1
                at += step
                p = get(w[start:end])
    found.reshape(-1)[np.frombuffer(places, np.int64)] = np.frombuffer(numbers, np.int32)
    return found


def forward(found: np.ndarray, prob: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each word's first i letters, over all segmentations.

    ``prob`` has a column per language.  The probabilities are the first result
    times the exponential of the second, so that those of long words don't vanish.
    """
    n, ends, widest = found.shape
    prob = np.concatenate([prob, np.zeros((1, prob.shape[1]))])  # piece -1
    sums, logs = np.zeros((2, ends, n, prob.shape[1]))
    sums[0] = 1
    for end in range(1, ends):
        size = min(end, widest - 1)
        sums[end] = np.einsum("knl,knl->nl", sums[end - size : end], prob[found[:, end, size:0:-1].T])
        logs[end] = logs[end - 1]
        if end % RESCALED == 0:
            scale = np.where(sums[end] > 0, sums[end], 1)
            near = slice(max(0, end - widest + 2), end + 1)
            sums[near] /= scale
            logs[near] += np.log(scale)
    return sums, logs


def expected_pieces(found: np.ndarray, sizes: np.ndarray, counts: np.ndarray, prob: np.ndarray) -> np.ndarray:
    """How often each piece is expected in words that occur ``counts`` times."""
    n, ends, widest = found.shape
    ahead, logs = (x[:, :, 0] for x in forward(found, prob[:, None]))
    back, scaled = np.zeros((ends, n)), np.zeros(n)
    back[sizes, np.arange(n)] = 1
    share, total = counts / ahead[sizes, np.arange(n)], logs[sizes, np.arange(n)]
    expected, padded = np.zeros(len(prob) + 1), np.append(prob, 0)
    for end in range(ends - 1, 0, -1):
        if end % RESCALED == 0:
            scale = np.where((back[end] > 0) & (end < sizes), back[end], 1)
            back[max(0, end - widest + 2) : end + 1] /= scale
            scaled += np.log(scale)
        size = min(end, widest - 1)
        p = found[:, end, size:0:-1].T
        flow, starts = padded[p] * back[end], slice(end - size, end)
        back[starts] += flow
        weight = flow * ahead[starts] * share
        weight *= np.exp(np.where(p < 0, 0, logs[starts] + scaled - total))
        expected += np.bincount(np.where(p < 0, len(prob), p).ravel(), weights=weight.ravel(), minlength=len(prob) + 1)
    return expected[:-1]


def learn_pieces(words: list[str], counts: np.ndarray, pieces: dict[str, int], rounds: int = 6) -> np.ndarray:
    """Piece probabilities of one language by expectation-maximisation over word counts."""
    order = sorted(range(len(words)), key=lambda i: len(words[i]))
    parts, at, known = [], 0, beginnings(pieces)
    for some in batches([words[i] for i in order]):
        parts.append((lattice(some, known), np.array([len(w) + 1 for w in some]), counts[order[at : at + len(some)]]))
        at += len(some)
    prob = np.full(len(pieces) + 1, 1e-3)
    for _ in range(rounds):
        held = sum(expected_pieces(*part, prob) for part in parts) + 0.05
        prob = held / held.sum()
    return prob


class LanguageModel:
    """Piece probabilities and shares of the learnt languages."""

    def __init__(self, path: str, languages: list[str], prob: np.ndarray, share: np.ndarray):
        self.path, self.languages, self.prob, self.share = path, languages, prob, share

    def scorer(self):
        """A function from texts to their best languages and those languages' posteriors."""
        pieces, known = beginnings(letter_pieces(self.path)), {}
        logs = np.zeros((0, len(self.languages)))

        def work(texts: list[str]) -> list:
            nonlocal logs
            split = [_WORDS.findall(t.lower()) for t in texts]
            if len(known) > REMEMBERED:
                known.clear()
                logs = logs[:0]
            fresh = list({w for ws in split for w in ws}.difference(known))
            fresh.sort(key=len)
            made = [logs]
            for some in batches(fresh):
                whole = [len(w) + 1 for w in some], np.arange(len(some))
                sums, scales = forward(lattice(some, pieces), self.prob)
                made.append(np.log(sums[whole]) + scales[whole])
            known.update(zip(fresh, range(len(known), len(known) + len(fresh))))
            logs = np.concatenate(made)
            best, score = [], []
            for ws in split:
                if not ws:
                    best.append("und")
                    score.append(0.0)
                    continue
                total = logs[np.fromiter(map(known.__getitem__, ws), np.int64, len(ws))].sum(0) + np.log(self.share)
                odds = np.exp(total - total.max())
                k = int(odds.argmax())
                best.append(self.languages[k])
                score.append(float(odds[k] / odds.sum()))
            return [best, score]

        return work


def train(labelled: DataFrame, path: str, id_col: str, text_col: str, lang_col: str, most: int = TRAINING_DOCS) -> LanguageModel:
    """Learn from about ``most`` texts with a language; only their word counts reach the driver."""
    pieces, known = letter_pieces(path), labelled.where(F.col(lang_col).isNotNull())
    # One row per language, as the model has one column for each.
    docs = {r[0]: r["count"] for r in known.groupBy(lang_col).count().orderBy(lang_col).collect()}
    if not docs:
        return LanguageModel(path, ["und"], np.full((len(pieces) + 1, 1), 1e-3), np.ones(1))
    share = F.map_from_arrays(F.array(*map(F.lit, docs)), F.array(*[F.lit(most / len(docs) / n) for n in docs.values()]))
    sample = known.where(hash_place(id_col) < F.element_at(share, F.col(lang_col)))
    words = F.explode(F.regexp_extract_all(F.lower(text_col), F.lit(_WORD), F.lit(0)))
    counts = sample.select(F.col(lang_col).alias("lang"), words.alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n")).toPandas()
    columns = []
    for lang in docs:
        own = counts[counts["lang"] == lang].sort_values("word")
        columns.append(learn_pieces(own["word"].tolist(), own["n"].to_numpy(float), pieces))
    frequency = np.array(list(docs.values()), float)
    return LanguageModel(path, list(docs), np.stack(columns, axis=1), frequency / frequency.sum())


def identify(docs: DataFrame, model: LanguageModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """Columns ``keep``, the most likely language of each whole text and its posterior."""
    added = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return map_texts(docs, text_col, keep, model.scorer, added)


def held_out(id_col: str):
    """Documents whose language is never learnt from, to measure a model on."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_language(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Predicted language of every document."""
    docs = read(spark, data_dir, "documents")
    model = train(docs.where(~held_out("doc_id")), vocabulary_path(PIECES, tokenizer_dir), "doc_id", "text", "lang")
    return identify(docs, model, ["doc_id"]).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
