"""Ranked search, vector search and token alignment against plain loops.

All rows are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest

from surgeguard.llm import alignment, ranked_search, vector_search
from surgeguard.llm.bpe import vocabulary_path

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_ranking(docs, items, most):
    terms = [[re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")] for _, text in docs]
    full = [t for t in terms if t]
    n_docs, length = len(full), sum(map(len, full))
    df = collections.Counter(t for d in full for t in set(d))
    out = set()
    for item, text in set(items):
        scores = []
        for (doc, _), d in zip(docs, terms):
            tf, score = collections.Counter(d), 0
            for t in TERM.findall(text or ""):
                t = re.sub("[A-Z]", lambda m: m[0].lower(), t)
                if tf[t]:
                    m = 25 + 75 * len(d) * n_docs // length
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m))
            if score:
                scores.append((-score, doc is None, doc))
        out |= {(item, k + 1, doc, -score) for k, (score, _, doc) in enumerate(sorted(scores)[:most])}
    return out


@pytest.mark.parametrize("shard, block", [(2_000_000, 1_000_000), (40, 7)])
def test_ranking_equals_a_plain_loop(spark, monkeypatch, shard, block):
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", shard)
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block)
    monkeypatch.setattr(ranked_search, "FIRST_READ", 2)
    rng = random.Random(2)
    words = ["the", "The", "of", "Éa", "éa", "x1", "漢字", "a_b", *("".join(rng.choices("abcde", k=2)) for _ in range(30))]
    docs = [(i, " ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.randint(0, 40)))) for i in range(150)]
    docs += [(1000 + i, docs[7][1]) for i in range(20)] + [(None, docs[7][1]), (2000, None), (2001, " .\x00 "), (2002, "the " * 5000)]
    items = [(k, " ".join(rng.choices(words, k=rng.randint(1, 9)))) for k in range(12)]
    items += [(50, docs[7][1]), (50, docs[7][1]), (51, None), (52, "nowhere"), (53, ""), (None, "of x1")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = [tuple(r) for r in ranked_search.ranked_search(frame, asked).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_ranking(docs, items, 10)
    assert ranked_search.ranked_search(frame.limit(0), asked).count() == ranked_search.ranked_search(frame, asked.limit(0)).count() == 0


@pytest.mark.parametrize("shard", [8192, 60])
def test_highest_products_equal_a_plain_loop(spark, monkeypatch, shard):
    monkeypatch.setattr(vector_search, "SHARD", shard)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 8))
    x = np.concatenate([centres[rng.integers(6, size=300)] + 0.05 * rng.normal(size=(300, 8)), np.repeat(centres[:1], 40, 0)]).astype(np.float32)
    rows = [(int(i), v.tolist()) for i, v in enumerate(x)]
    odd = [(500, None), (510, [1.0, None] * 4), (520, [float("nan")] * 8), (530, [float("inf")] * 8), (None, x[0].tolist()), (540, []), (550, [1.0, 2.0]), (560, [1.0, 1.0]), (10, x[10].tolist())]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    whole = {i: [math.floor(256 * c) for c in v] for i, v in rows + odd[6:8]}
    want = set()
    for q in whole:
        if q % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
            want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:5])}
    got = [tuple(r) for r in vector_search.highest_scoring(frame, frame["vec_id"] % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert vector_search.highest_scoring(frame.limit(0), frame["vec_id"] % 10 == 0).count() == 0


def plain_alignment(docs):
    """Groups of each text by the two libraries, and from them the links and their counts."""
    import os

    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    one = Tokenizer.from_file(vocabulary_path())
    one.encode_special_tokens = True
    two = SentencePieceProcessor(model_file=os.path.join(os.path.dirname(vocabulary_path()), alignment.PIECE_VOCABULARY))
    strings = alignment.ByteTokens(vocabulary_path()).bytes
    groups = []
    for _, text in docs:
        a = one.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = two.encode(text) if text else []
        pieces = [bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(pieces) != (" " + text).encode():
            groups.append([])
            continue
        ends = [np.cumsum([len(s) for s in found]).tolist() for found in ([strings[i] for i in a], pieces)]
        common = sorted(set(ends[0]) & set(ends[1]))
        groups.append([([i for i, e in zip(a, ends[0]) if s < e <= c], [i for i, e in zip(b, ends[1]) if s < e <= c]) for s, c in zip([0, *common], common)])
    pairs = [collections.Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    count = collections.Counter(p for found in pairs for p in found)
    most = collections.defaultdict(int)
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    for (doc, _), g, found in zip(docs, groups, pairs):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        yield (doc, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(found.values()), sum(k for p, k in found.items() if count[p] == most[p[0]]), sum(k * count[p] for p, k in found.items()), hashlib.sha256(text.encode()).hexdigest() if g else "")


@pytest.mark.parametrize("part, common", [(1 << 16, 10**6), (7, 20), (3, 0)])
def test_alignment_equals_the_libraries(spark, monkeypatch, tmp_path, part, common):
    monkeypatch.setattr(alignment.aligned_tokens, "__defaults__", ("text", part))
    monkeypatch.setattr(alignment.link_scores, "__defaults__", (common,))
    monkeypatch.setattr(alignment, "FAN", 3)
    rng = random.Random(5)
    texts = ["", None, " ", "  a  b ", "x▁y", "<s> <|endoftext|> <0x41>", "it's 'tis 漢字。漢字 🙂é\r\n\n\tend", "a" * 300, "=" * 150, "\x00 ½", "the cat sat on the mat " * 20]
    texts += ["".join(rng.choices("abst  \n.,'漢é🙂12=", k=rng.randint(1, 90))) for _ in range(60)]
    docs = [(i, t) for i, t in enumerate(texts)] + [(5, texts[6]), (None, texts[10]), (5, texts[6])]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = collections.Counter(tuple(r) for r in alignment.tokenizer_alignment(spark, str(tmp_path)).collect())
    assert got == collections.Counter(plain_alignment(docs))


def test_fragments_join_in_any_order():
    rng = random.Random(6)
    one, two = alignment.both(vocabulary_path(), vocabulary_path(alignment.PIECE_VOCABULARY))
    text = " " + "".join(rng.choices("abcdefgh ,.漢", k=400))
    made = [alignment.fragment(one, two, *p) for p in alignment.parts_of(text, one, two, 20)]
    left = made[0]
    for f in made[1:]:
        left = left + f
    right = made[-1]
    for f in made[-2::-1]:
        right = f + right
    whole = alignment.fragment(one, two, text, text)
    for name in ("a", "a_ends", "b", "b_ends", "cuts"):
        assert getattr(left, name).tolist() == getattr(right, name).tolist() == getattr(whole, name).tolist()
