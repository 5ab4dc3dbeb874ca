"""Byte-pair encoding and decoding with a public vocabulary.

A text is cut into pieces (words, numbers, symbols, white space).  Each piece
starts as its bytes in a doubly linked list; a priority queue of merge ranks
says which neighbours join next, and entries whose neighbours have changed
since are skipped.  Decoding concatenates the vocabulary's strings.

Null texts count as empty and give no tokens.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from surgeguard.llm.texts import map_texts, read

VOCABULARY = "byte_bpe_50k.json"

# White space by its Unicode property; the split pattern of byte-level vocabularies.
SPACE = r"\t-\r \x85\xa0  -     　"
PIECES = rf"'(?:s|t|re|ve|m|ll|d)| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"

# Pieces kept in a worker's memory; beyond this the memory starts anew.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 64


def vocabulary_path(name: str = VOCABULARY, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def printable_bytes() -> dict[str, int]:
    """The characters that byte-level vocabularies write for the 256 bytes:
    printable Latin-1 bytes stand for themselves, the rest follow from U+0100."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Token strings as bytes, merge ranks and special strings of one file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        to_byte = printable_bytes()
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings: list[bytes] = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            self.strings[i] = token.encode() if token in self.special else bytes(to_byte[c] for c in token)
        for token, i in self.special.items():
            self.strings[i] = token.encode()
        self.of_byte = [ids[c] for c, _ in sorted(to_byte.items(), key=lambda x: x[1])]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"]]
        self.ranks = {pair_key(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.made = [ids[a + b] for a, b in pairs]
        self.halves = {ids[a + b]: (rank, ids[a], ids[b]) for rank, (a, b) in enumerate(pairs)}
        self.pieces = regex.compile(PIECES)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def parts(self, text: str) -> list[str]:
        """Ordinary text at even places, special strings at odd ones."""
        if self.split_special is None or not any(s in text for s in self.special):
            return [text]
        return self.split_special.split(text)


@lru_cache(maxsize=4)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def pair_key(left: int, right: int) -> int:
    """Two token ids, below a million each, as one number."""
    return left << 20 | right


def merge_symbols(symbols: list[int], ranks: dict[int, int], made: list[int]) -> list[int]:
    """Join neighbouring symbols by lowest merge rank, leftmost first, until none joins.

    ``ranks`` has the merge rank of a pair under ``pair_key``, ``made`` the
    symbol that each rank makes.  A queue entry is ``rank * n + place``.
    """
    n = len(symbols)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    rank_at = [ranks.get(a << 20 | b, -1) for a, b in zip(symbols, symbols[1:])]
    queue = [r * n + i for i, r in enumerate(rank_at) if r >= 0]
    rank_at.append(-1)
    heapify(queue)
    while queue:
        rank, i = divmod(heappop(queue), n)
        if rank_at[i] != rank:
            continue  # one of the two has been merged since
        j = after[i]
        symbols[i] = new = made[rank]
        symbols[j] = rank_at[j] = -1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            rank_at[i] = r = ranks.get(new << 20 | symbols[k], -1)
            if r >= 0:
                heappush(queue, r * n + i)
        else:
            rank_at[i] = -1
        h = before[i]
        if h >= 0:
            rank_at[h] = r = ranks.get(symbols[h] << 20 | new, -1)
            if r >= 0:
                heappush(queue, r * n + h)
    return [s for s in symbols if s >= 0]


class PieceTable(dict):
    """Remembers the result for each short piece, up to ``REMEMBERED`` of them."""

    def __init__(self, work):
        super().__init__()
        self.work = work

    def __missing__(self, piece: str):
        found = self.work(piece)
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = found
        return found


class Codec:
    """Encodes texts to token ids and decodes ids to text."""

    def __init__(self, path: str):
        self.vocab = vocabulary(path)
        self.table = PieceTable(self._encode_piece)

    def _encode_piece(self, piece: str) -> bytes:
        v = self.vocab
        return array("i", merge_symbols([v.of_byte[b] for b in piece.encode()], v.ranks, v.made)).tobytes()

    def encode(self, text: str) -> np.ndarray:
        found = []
        for k, part in enumerate(self.vocab.parts(text)):
            if k % 2:
                found.append(np.int32(self.vocab.special[part]).tobytes())
            else:
                found.extend(map(self.table.__getitem__, self.vocab.pieces.findall(part)))
        return np.frombuffer(b"".join(found), dtype=np.int32)

    def decode(self, ids) -> str:
        return b"".join(map(self.vocab.strings.__getitem__, ids)).decode("utf-8", errors="replace")


@lru_cache(maxsize=4)
def codec(path: str) -> Codec:
    """One codec for all tasks of a Python worker."""
    return Codec(path)


def id_lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    flat = np.concatenate(arrays) if arrays else np.empty(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.astype(np.int32, copy=False)))


def encode_decode(docs: DataFrame, path: str, keep: list[str], text_col: str = "text") -> DataFrame:
    """Columns ``keep``, the token ids of each text, and the text that they decode to.

    Repeated rows and ids each give a row of their own; an empty table gives
    an empty result.
    """

    def make():
        own = codec(path)

        def work(texts: list[str]) -> list:
            ids = [own.encode(t) for t in texts]
            return [id_lists(ids), [own.decode(x.tolist()) for x in ids]]

        return work

    added = StructType([StructField("token_ids", ArrayType(IntegerType(), True)), StructField("decoded", StringType())])
    return map_texts(docs, text_col, keep, make, added)


def corpus_encoding(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    coded = encode_decode(read(spark, data_dir, "documents"), vocabulary_path(folder=tokenizer_dir), ["doc_id"])
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
