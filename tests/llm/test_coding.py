"""BPE coding and prefix counts against the tokenizers library."""

from __future__ import annotations

import random

from surgeguard.llm import bpe, token_counts

ODD = ["", "<|endoftext|>", "a<|endoftext|> b", "a" * 500, " " * 300, "\n" * 99, "it's 'tis 're", "Größe  漢字 🙂\t\x1c\x85 1²½", "x\x00y"]


def _texts():
    rng = random.Random(1)
    letters = "abcdefghij  \n\t'''sdmtlrveÀéß漢🙂123_"
    return ODD + ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(2000)]


def test_ids_counts_and_decoding_equal_the_library():
    from tokenizers import Tokenizer

    path = bpe.vocabulary_path()
    library, codec, counter = Tokenizer.from_file(path), bpe.Codec(path), token_counts.PrefixCounter(path)
    for text in _texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text).tolist() == ids
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False) == text
        counts = counter.prefix_counts(text)
        assert len(counts) == len(text) and (counts[-1] if len(counts) else 0) == len(ids)


def test_every_prefix_of_a_word():
    from tokenizers import Tokenizer

    path = bpe.vocabulary_path()
    library, counter = Tokenizer.from_file(path), token_counts.PrefixCounter(path)
    for word in ("internationalisation", "thereafter", "unbelievable", "größenwahn"):
        assert counter.prefix_counts(word).tolist() == [len(library.encode(word[:i]).ids) for i in range(1, len(word) + 1)]


def test_tables_with_nulls_repeats_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "id long, text string")
    done = bpe.encode_decode(rows, bpe.vocabulary_path(), ["id"]).collect()
    assert sorted((r["id"] or 0, r["decoded"], len(r["token_ids"])) for r in done) == [(0, "", 0), (1, "a b", 2), (1, "a b", 2)]
    assert token_counts.token_budget(rows.limit(0), bpe.vocabulary_path(), ["id"], 5).count() == 0
    fits = token_counts.token_budget(rows, bpe.vocabulary_path(), ["id"], 1).where("id = 1").first()
    assert (fits["n_tokens"], fits["fitting_chars"]) == (2, 1)
