"""Learnt operators: held-out accuracy on the test tables, and fixed cases made up here."""

from __future__ import annotations

import os
import random
import re
from itertools import product
from math import exp, log

import numpy as np
import pytest

from surgeguard.llm import language, line_quality, page_text, personal_data
from surgeguard.llm.page_examples import labelled_pages
from surgeguard.llm.texts import read

DATA = os.path.join(os.environ.get("TEST_DATA_DIR", ""), "sf0.1")


def test_quality_of_documents_never_learnt_from(spark):
    scored = line_quality.document_quality(spark, DATA).where("held_out").join(read(spark, DATA, "labels"), "doc_id")
    right = scored.selectExpr("avg(cast(predicted = quality as double))", "min(score) >= 0 and max(score) <= 1").first()
    assert right[0] > 0.95 and right[1]


def test_quality_without_labels_and_of_odd_texts(spark):
    # Texts made up for the test.
    texts = ["", "\n\n", "One line.", "word " * 50_000, "line\n" * 5000]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, None])], "doc_id long, text string")
    for labels, good in (([], True), ([1], True), ([0], False)):
        learnt = rows.limit(len(labels)).selectExpr("doc_id", "text", f"{labels[0] if labels else 1} AS quality")
        model = line_quality.train(learnt, "doc_id", "text", "quality")
        scores = [r["score"] for r in line_quality.score_lines(rows, model, ["doc_id"]).collect()]
        assert len(scores) == 7 and all(0 <= s <= 1 and (s >= 0.5) == good for s in scores)
    assert line_quality.score_lines(rows.limit(0), model, ["doc_id"]).count() == 0


def test_language_of_documents_never_learnt_from(spark):
    found = language.document_language(spark, DATA).where("held_out").join(read(spark, DATA, "documents").select("doc_id", "lang"), "doc_id")
    assert found.where("lang is not null").selectExpr("avg(cast(lang = lang_pred as double))").first()[0] > 0.97


def test_chains_of_several_pieces_equal_a_full_enumeration(monkeypatch):
    monkeypatch.setattr(line_quality, "PIECE", 2)
    rng, lines = np.random.default_rng(1), np.array([1, 0, 5, 10, 3])
    node, step = rng.normal(size=(2, lines.sum())), rng.normal(size=(2, 2))
    good, steps, at = [], np.zeros((2, 2)), 0
    for n in lines[lines > 0]:
        weight = {x: exp(sum(node[a][at + k] for k, a in enumerate(x)) + sum(step[a, b] for a, b in zip(x, x[1:]))) for x in product((0, 1), repeat=int(n))}
        good += [sum(w for x, w in weight.items() if x[k]) / sum(weight.values()) for k in range(n)]
        for x, w in weight.items():
            for a, b in zip(x, x[1:]):
                steps[a, b] += w / sum(weight.values())
        at += n
    got, pairs, _ = line_quality.chain_marginals(*node, step, lines)
    assert got == pytest.approx(np.array(good)) and pairs == pytest.approx(steps)


def _log_sum(word, pieces, prob):
    """Log probability of a word over all its segmentations, letter by letter."""
    word, sums = "▁" + word, [0.0]
    for end in range(1, len(word) + 1):
        known = [(start, pieces.get(word[start:end], len(pieces) if start == end - 1 else None)) for start in range(end)]
        terms = [sums[start] + log(prob[p]) for start, p in known if p is not None]
        sums.append(max(terms) + log(sum(exp(t - max(terms)) for t in terms)))
    return sums[-1]


def test_words_of_any_length_count_all_their_segmentations():
    pieces = language.letter_pieces(language.vocabulary_path(language.PIECES, None))
    words = ["łķж", "the", "straße", "internationalisation", "rhabarber" * 40]
    prob = np.random.default_rng(0).random(len(pieces) + 1) * 1e-3
    found, sizes = language.lattice(words, language.beginnings(pieces)), np.array([len(w) + 1 for w in words])
    sums, logs = (x[sizes, np.arange(len(words)), 0] for x in language.forward(found, prob[:, None]))
    assert np.log(sums) + logs == pytest.approx([_log_sum(w, pieces, prob) for w in words])
    expected = language.expected_pieces(found, sizes, np.ones(len(words)), prob)
    for piece in ("the", "▁the", "i", "r", "ar"):  # expectations are slopes of the log probability
        more, less = prob.copy(), prob.copy()
        more[pieces[piece]] *= exp(1e-4)
        less[pieces[piece]] *= exp(-1e-4)
        slope = sum(_log_sum(w, pieces, more) - _log_sum(w, pieces, less) for w in words) / 2e-4
        assert expected[pieces[piece]] == pytest.approx(slope, rel=1e-3, abs=1e-6)


def test_languages_that_are_rare_and_texts_that_are_odd(spark):
    # Texts made up for the test.
    texts = [("en", "the cat and the dog were on the road to the house")] * 300 + [("fi", "kissa ja koira olivat tiellä taloon")]
    texts += [(None, None), (None, ""), (None, "12 34!"), (None, "TIELLÄ TALOON"), (None, "the road " * 50_000), (None, "the" * 5000)]
    docs = spark.createDataFrame([(i, x, t) for i, (x, t) in enumerate(texts)], "doc_id long, lang string, text string")
    path = language.vocabulary_path(language.PIECES, None)
    model = language.train(docs, path, "doc_id", "text", "lang", most=20)
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify(docs, model, ["doc_id"]).collect()}
    assert [got[i] for i in (301, 302, 303)] == [("und", 0.0)] * 3
    assert [got[i][0] for i in (0, 300, 304, 305)] == ["en", "fi", "fi", "en"] and all(0 <= p <= 1 for _, p in got.values())
    assert language.identify(docs.limit(0), model, ["doc_id"]).count() == 0
    unlearnt = language.train(docs.where("lang IS NULL"), path, "doc_id", "text", "lang")
    assert {r["lang_pred"] for r in language.identify(docs, unlearnt, ["doc_id"]).collect()} == {"und"}


def test_patterns_equal_plain_expressions():
    rng = random.Random(2)
    for _ in range(5000):
        text = "".join(rng.choices("a.b@c@..--+1234567890  ()%é0", k=rng.randint(0, 80)))
        want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
        got = personal_data.fixed_spans(text)
        assert [s for s in got if s[0] in ("email", "ip")] == want
    assert personal_data.fixed_spans("4111 1111 1111 1111 or +1 (132) 555-1352") == [("card", 0, 19), ("phone", 23, 40)]


def test_voted_spans_and_redaction(spark):
    rows = [(i, f'x token = "{i:02d}bebab91ab85687d33eeaaf9ac699e1188f9" y 1234567890123456{i:02d}') for i in range(30)] + [(99, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(docs, personal_data.learn_spans(docs)).collect()}
    assert clean[99] is None and all(t.startswith('x token = "<secret>" y ') for i, t in clean.items() if i != 99)


def test_text_of_pages():
    model = page_text.default_model()
    right = 0
    for html in labelled_pages(100, seed=99):
        page, blocks = page_text.parse(html)
        right += model.text(html) == "\n".join(t for n, t in blocks if page.labels[n] == 1)
    assert right >= 90
    page = "<nav><a href=/>Home</a></nav><article><h1>A &amp; b</h1><p>One <b>two</b>\n three<p>Four<div class=ad>Buy</div></article><footer>End</footer>"
    assert model.text(page) == "A & b\nOne two three\nFour" and model.text("") == "" and model.text("plain") == "plain"


def test_odd_pages_keep_their_text():
    # Pages made up for the test, with deliberately odd or missing tags.
    model = page_text.default_model()
    body = "<article><h1>A title</h1><p>One two three.</p></article>"
    want = "A title\nOne two three."
    assert model.text(f"<head><title>T</title></head><body>{body}") == want
    for start in ("<head><title>T</title><body>", "<head><title>T</title>", "<head><noscript><img src=a></noscript><meta charset=utf-8>\n<body>", "<head><title>T<body>"):
        assert model.text(start + body) == want, start
    assert model.text(body.replace("<p>", "<p data-part=intro>")) == want
    for odd in ("<![foo bar]>", "<![ x]>", "<![>", "<![if !IE]><![endif]>", "<![CDATA[ x ]]>"):
        assert model.text(body.replace("<p>", odd + "<p>")) == want, odd
    assert model.text(body.replace("One", f"&#{'0' * 5000}65; &#{'9' * 5000};")) == "A title\nA \ufffd two three."
    assert page_text.parse("<head>\n<title>T</title> Text <b>here</b>")[1] == [(0, "Text here")]


def test_long_text_outweighs_a_name_and_a_list_of_links():
    # Pages made up for the test.
    model = page_text.default_model()
    long = "Long words of an article that go on for a while, so that nobody takes them for a menu or a label, and then a few more follow."
    links = "<ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li></ul>"
    for page in (f"<div><div>{links}</div><div><div>{long}</div><div>{long}</div></div></div>", f"<body><div>{links}<div><div><div>{long}</div><div>{long}</div></div></div></div>"):
        assert model.text(page) == f"{long}\n{long}"
    for part in ("<p class=form-text>{}</p>", "<p class=social-policy>{}</p>", "<div class=header-image>{}</div>"):
        assert model.text(f"<nav>{links}</nav><article><h1>A title</h1><p>{long}</p>{part.format(long)}</article>") == f"A title\n{long}\n{long}", part


def test_silent_elements_do_not_end_a_line():
    model = page_text.default_model()
    for inside in ("<svg/>", "<svg><path/><title>x</title></svg>", "<script>1</script>", "<iframe src=a></iframe>", "<select><option>1<option>2</select>"):
        assert model.text(f"<article><h1>A title</h1><p>One {inside}two.<p>Three.</article>") == "A title\nOne two.\nThree.", inside


def test_pages_without_rows_or_html(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (2, ""), (3, "<p>" + "word " * 100_000)], "page_id long, html string")
    got = page_text.extract_text(rows, page_text.default_model(), ["page_id"])
    assert sorted((r["page_id"], len(r["text"])) for r in got.collect()) == [(1, 0), (1, 0), (2, 0), (3, 499_999)]
    assert page_text.extract_text(rows.limit(0), page_text.default_model(), ["page_id"]).count() == 0


def test_marginals_equal_a_full_enumeration():
    parent, lean, tie = [-1, 0, 0, 1, 1, 3], [0.3, -1.0, 2.0, 0.5, -0.2, 1.5], [[2.0, 0.7], [0.4, 3.0]]
    weight = {}
    for labels in product((0, 1), repeat=6):
        weight[labels] = exp(sum(x for x, on in zip(lean, labels) if on))
        for child in range(1, 6):
            weight[labels] *= tie[labels[parent[child]]][labels[child]]
    want = [sum(w for labels, w in weight.items() if labels[i]) / sum(weight.values()) for i in range(6)]
    assert page_text.marginals(lean, parent, tie) == pytest.approx(want)
