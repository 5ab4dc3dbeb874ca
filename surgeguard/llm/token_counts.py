"""Exact token counts of every prefix of a text, without re-encoding.

A dynamic programme runs over the bytes of each piece of text.  The encoding of
a prefix ends in exactly one token whose left neighbour, the last token of the
shorter prefix before it, would not have been merged with it differently.  So
each prefix takes the count of that shorter prefix plus one.  Counts of pieces
are chained over the text, and the table answers how many tokens a truncated
text has and how much of a text fits a budget.

The count at a character is that of the text's own pieces up to there.  A cut
inside a run of white space or a contraction can split pieces differently; at
the ends of pieces, and so for the whole text, counts equal the encoder's.
"""

from __future__ import annotations

from array import array
from functools import lru_cache
from operator import sub

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from surgeguard.llm.bpe import REMEMBERED, PieceTable, pair_key, vocabulary, vocabulary_path
from surgeguard.llm.texts import map_texts, read


class PrefixCounter:
    """Prefix token counts of pieces and texts for one vocabulary."""

    def __init__(self, path: str):
        v = self.vocab = vocabulary(path)
        self.token_of = {s: i for i, s in enumerate(v.strings) if s and i not in v.special.values()}
        # The longest token by its last two bytes, so that few strings are looked up in vain.
        self.longest: dict[bytes, int] = {}
        for s in self.token_of:
            self.longest[s[-2:]] = max(len(s), self.longest.get(s[-2:], 1))
        self.fits: dict[int, bool] = {}
        self.table = PieceTable(self._piece)

    def stands(self, left: int, right: int) -> bool:
        """Whether ``left`` and ``right`` stay neighbours when their joined bytes are encoded.

        Undo the merges of both from the latest to the earliest.  If at any
        moment the two symbols at the border could have merged before the
        merge just undone took place, the border would not have survived.
        """
        key = pair_key(left, right)
        halves, ranks, never = self.vocab.halves, self.vocab.ranks, (-1, 0, 0)
        limit, of_left = 1 << 60, False
        while True:
            rank = ranks.get(left << 20 | right, limit + 1)
            # Equal ranks go to the leftmost pair: the border lies left of a merge in ``right``.
            if rank < limit or rank == limit and not of_left:
                fits = False
                break
            a, b = halves.get(left, never), halves.get(right, never)
            if a[0] < 0 and b[0] < 0:
                fits = True
                break
            if a[0] > b[0]:
                limit, left, of_left = a[0], a[2], True
            else:
                limit, right, of_left = b[0], b[1], False
        if len(self.fits) >= REMEMBERED:
            self.fits.clear()
        self.fits[key] = fits
        return fits

    def byte_counts(self, piece: bytes) -> list[int]:
        """Tokens of ``piece[:i]`` for each i from 0."""
        token_of, longest, known, stands = self.token_of.get, self.longest.get, self.fits.get, self.stands
        count, last = [0], [-1]
        for end in range(1, len(piece) + 1):
            start = end - longest(piece[end - 2 : end] if end > 1 else b"", 1)
            if start <= 0:
                start = 0
                if (token := token_of(piece[:end])) is not None:
                    count.append(1)
                    last.append(token)
                    continue
                start = 1
            while True:
                if (token := token_of(piece[start:end])) is not None:
                    left = last[start]
                    fits = known(left << 20 | token)
                    if fits or fits is None and stands(left, token):
                        break
                start += 1
            count.append(count[start] + 1)
            last.append(token)
        return count

    def _piece(self, piece: str) -> bytes:
        """Steps of the count from character to character, as 32-bit integers."""
        raw = piece.encode()
        counts = self.byte_counts(raw)
        if len(raw) != len(piece):
            counts = [c for c, b in zip(counts, [*raw, 0]) if b & 0xC0 != 0x80]
        return array("i", map(sub, counts[1:], counts)).tobytes()

    def prefix_counts(self, text: str) -> np.ndarray:
        """Tokens of ``text[:i]`` for i from 1 to its length."""
        steps = []
        for k, part in enumerate(self.vocab.parts(text)):
            if k % 2:
                steps.append(np.array([1] + [0] * (len(part) - 1), dtype=np.int32).tobytes())
            else:
                steps.extend(map(self.table.__getitem__, self.vocab.pieces.findall(part)))
        return np.cumsum(np.frombuffer(b"".join(steps), dtype=np.int32), dtype=np.int32)


@lru_cache(maxsize=4)
def counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def token_budget(docs: DataFrame, path: str, keep: list[str], budget: int, text_col: str = "text") -> DataFrame:
    """Columns ``keep``, each text's token count, and its longest prefix within ``budget`` tokens.

    Both answers are read from the text's prefix table.  Null texts are empty:
    no tokens, no characters.
    """

    def make():
        own = counter(path)

        def work(texts: list[str]) -> list:
            tables = [own.prefix_counts(t) for t in texts]
            within = [int(np.flatnonzero(t <= budget)[-1]) + 1 if len(t) else 0 for t in tables]
            return [[int(t[-1]) if len(t) else 0 for t in tables], within]

        return work

    added = StructType([StructField("n_tokens", LongType()), StructField("fitting_chars", LongType())])
    return map_texts(docs.withColumn("__bytes", F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")), text_col, [*keep, "__bytes"], make, added)


def corpus_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, budget: int = 512) -> DataFrame:
    """Size, token count and fit to a 512-token window of every document."""
    found = token_budget(read(spark, data_dir, "documents"), vocabulary_path(folder=tokenizer_dir), ["doc_id"], budget)
    return found.select("doc_id", F.col("__bytes").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > budget).alias("over_limit"), "fitting_chars")
