"""Near copies, repeated passages, near vectors and benchmark passages against plain loops.

All rows are made up for the tests.
"""

from __future__ import annotations

import collections
import pickle
import random
import re

import numpy as np
import pandas as pd
import pytest

from surgeguard.llm import decontamination, near_copies, near_vectors, repeated_passages
from surgeguard.llm.small_world import SmallWorld
from surgeguard.llm.suffix_order import suffix_order


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _edited(seed=5):
    """Groups of copies with a few words changed, more in each."""
    rng, rows = random.Random(seed), []
    for _ in range(6):
        words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(rng.randint(40, 160))]
        for k in range(12):
            copy = list(words)
            for _ in range(k // 2):
                copy[rng.randrange(len(copy))] = "".join(rng.choices("xyz", k=5))
            rows.append((len(rows) + 1, " ".join(copy)))
    return rows + [(900, None), (901, " \n"), (902, "a b"), (7, "A\tb"), (903, "é"), (5, rows[40][1])]


def test_near_copies_equal_a_plain_join(spark):
    rows = _edited()
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for _ in rows:  # spread the smallest place until nothing can change
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[g] == g for g in group):
            break
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in set(group)}
    want = collections.Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert collections.Counter(map(tuple, near_copies.near_copies(docs).collect())) == want
    assert near_copies.near_copies(docs.limit(0)).count() == 0


def test_copies_are_linked_whatever_stands_before_them(spark):
    text = "one two three four five six"
    parts = [[(1, None), (2, text)], [(3, " \n" + text)], [(4, ""), (5, " "), (6, text)], [(7, "other"), (8, text)]]
    frames = [spark.createDataFrame(p, "doc_id long, text string").coalesce(1) for p in parts]
    docs = frames[0].union(frames[1]).union(frames[2]).union(frames[3])
    got = {tuple(r) for r in near_copies.near_copies(docs).collect()}
    assert got == {(i, 2, 2) for i in (2, 3, 6, 8)} | {(1, 0, 1), (4, 0, 4), (5, 0, 5), (7, 1, 7)}


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c = "one two three four five six", "red green blue white black", "north east south west"
    rows = [(1, a), (1, b), (1, b), (2, a.upper()), (None, a), (None, c), (None, c + " "), (3, None), (4, ""), (5, " ")]
    kept = near_copies.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = collections.Counter((r["doc_id"], r["text"] and r["text"].rstrip()) for r in kept)
    assert got == collections.Counter([(1, a), (1, b), (None, c), (3, None), (4, ""), (5, "")])


@pytest.mark.parametrize("length", [40, 400])
def test_repeated_passages_equal_a_plain_count(spark, length):
    rng = random.Random(4)
    base = "".join(rng.choices("abcdé ", k=3000))
    rows = [(1, base[:700]), (2, "x" + base[100:650] + "yy"), (3, base[:700]), (4, None), (5, ""), (None, "ha " * 400), (8, base[1200:2500] + base[1000:1900]), (8, "short")]
    seen = collections.Counter(t[k : k + length] for _, x in rows for t in [(x or "").encode()] for k in range(len(t) - length + 1))
    want = collections.Counter()
    for i, text in rows:
        raw = (text or "").encode()
        gone = {k + j for k in range(len(raw) - length + 1) if seen[raw[k : k + length]] > 1 for j in range(length)}
        want[i, bytes(b for k, b in enumerate(raw) if k not in gone)] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = repeated_passages.remove_repeats(docs, ["doc_id"], length=length).collect()
    assert collections.Counter((r["doc_id"], bytes(r["kept"])) for r in got) == want


def test_suffixes_are_in_order():
    rng = random.Random(3)
    for k in range(200):
        text = bytes(rng.choices(b"ab" if k % 2 else b"abc\xff\x00", k=rng.randint(1, 60))) * rng.randint(1, 3)
        assert suffix_order(np.frombuffer(text, np.uint8), 10**6).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_odd_vectors_are_linked_with_nothing(spark):
    nan = float("nan")
    rows = [(4, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, [1.0, 0.1], 1), (9, [1.0, 0.0], 2), (8, [0.0, 0.0], 1), (7, None, 1), (6, [1.0, None], 1), (5, [1.0, 0.0], None), (1, [nan, 1.0], 1)]
    got = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {tuple(r) for r in got} == {(4, 2, 2), (2, 2, 2), (3, 2, 2)} | {(i, 0, i) for i in (9, 8, 7, 6, 5, 1)}


def test_the_graph_finds_nearly_all_links():
    rng = np.random.default_rng(2)
    x = np.concatenate([rng.normal(size=(1500, 24)), rng.normal(size=24) + 0.1 * rng.normal(size=(500, 24))])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    truth = x @ x.T >= 0.93
    found = SmallWorld(x).within(x, 0.93, 64, 0.02)
    assert sum(truth[i][f].sum() for i, f in enumerate(found)) >= 0.99 * truth.sum()


def test_a_rare_link_is_found_where_the_graph_fails():
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(2, 600, 16))
    y[5] = x[7]  # the only link, and not among the audited lookups
    one, other = (near_vectors.packed_shard(pd.DataFrame({"space": 1, "shard": k, "node": np.arange(600) + 1000 * k, "copies": 1, "vector": list(v)})) for k, v in enumerate((x, y)))
    layers, top = pickle.loads(one["graph"][0])
    one["graph"] = [pickle.dumps(([np.full_like(links, -1) for links in layers], top[top != 7]))]
    got = near_vectors.looked_up(one.assign(asking=other["nodes"], asked=other["vectors"]), 0.93)
    assert {tuple(r) for r in got.to_numpy().tolist()} == {(1005, 1005, 1), (1005, 7, 0)}


def test_benchmark_passages_equal_a_plain_search(spark):
    docs = [(1, "a b c d e f g h i j k l m n o"), (1, "a b c d e f g h i j k l m n o"), (None, "x The Cat sat. y cat SAT"), (2, None), (3, ""), (4, "b c"), (5, "É b c d e f g h i j k l m z cat"), (6, "word " * 4000)]
    items = [("p", "a b c d e f g h i j k l m"), ("q", "cat sat"), ("q2", "Cat-Sat"), ("r", None), ("s", ""), ("t", "word " * 20), ("u", "É")]
    found = decontamination.contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"))
    got = collections.Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in found.collect())
    assert got == {(1, 15, 13, ("p",)): 2, (None, 7, 4, ("q", "q2")): 1, (2, 0, 0, ()): 1, (3, 0, 0, ()): 1, (4, 2, 0, ()): 1, (5, 15, 1, ("u",)): 1, (6, 4000, 4000, ("t",)): 1}
