"""Labelled pages to learn text extraction from.

The pages are put together from common layouts of public web sites: every part
is either content or not, and carries that label in a ``data-part`` attribute.
Their words are made up; only structure, names and lengths matter.
"""

from __future__ import annotations

import random

# (label, markup); {s} is a short phrase, {m} a sentence, {l} a paragraph.
BEFORE = [
    (0, '<nav><ul><li><a href="/a">{s}</a></li><li><a href="/b">{s}</a></li></ul></nav>'),
    (0, '<header><a href="/">{s}</a><p>{s}</p></header>'),
    (0, '<header class="site-header"><h1>{s}</h1><div>{m}</div></header>'),
    (0, '<div class="ad">{m}</div>'),
    (0, '<div id="menu"><ul><li><a href="/a">{s}</a></li><li><a href="/b">{s}</a></li></ul></div>'),
    (0, '<div class="cookie-notice"><p>{m}</p><button>{s}</button></div>'),
    (0, '<div role="banner"><div>{s}</div></div>'),
    (0, '<div class="breadcrumbs"><a href="/a">{s}</a> &gt; <a href="/b">{s}</a></div>'),
    (0, '<ul><li><a href="/a">{s}</a></li><li><a href="/b">{s}</a></li><li><a href="/c">{s}</a></li></ul>'),
    (0, '<div><ul><li><a href="/a">{s}</a></li><li><a href="/b">{s}</a></li></ul></div>'),
    (0, '<div class="header-top"><div>{s}</div></div>'),
    (0, '<form action="/search"><label>{s}</label><input name="q"><button>{s}</button></form>'),
]
AFTER = [
    (0, "<footer>{m}</footer>"),
    (0, '<footer><p>{s}</p><ul><li><a href="/a">{s}</a></li></ul></footer>'),
    (0, "<aside><h3>{s}</h3><p>{l}</p></aside>"),
    (0, '<div class="sidebar"><h3>{s}</h3><p>{m}</p><p>{l}</p></div>'),
    (0, '<section class="comments"><h2>{s}</h2><div class="comment"><p>{l}</p></div><div class="comment"><p>{m}</p></div></section>'),
    (0, '<section id="comments"><article class="comment"><p>{l}</p><p>{m}</p></article></section>'),
    (0, '<div class="related"><h3>{s}</h3><ul><li><a href="/a">{m}</a></li></ul></div>'),
    (0, '<div class="newsletter"><p>{m}</p><form><input><button>{s}</button></form></div>'),
    (0, '<div id="footer"><p>{m}</p></div>'),
    (0, '<div class="banner advert"><p>{l}</p></div>'),
]
FRAMES = ["<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", '<div class="post-content">{}</div>', '<div id="content"><div class="article-body">{}</div></div>', '<section class="entry">{}</section>', "<div>{}</div>", "<div><div>{}</div></div>", "<div><div><div>{}</div></div></div>"]
# Names that hold a word of the page's other parts and still stand at content.
MISLEADING = ["form-text", "header-image", "social-policy", "share-price", "menu-item-text", "comment-of-the-day", "search-for-life", "alert-history"]
INSIDE = [
    (1, "<h1>{s}</h1>"), (1, "<h2>{s}</h2>"), (1, "<p>{l}</p>"), (1, "<p>{l}</p>"), (1, "<p>{m}</p>"), (1, "<p>{s}</p>"),
    (1, "<ul><li>{m}</li><li>{s}</li></ul>"), (1, "<blockquote><p>{m}</p></blockquote>"), (1, '<p>{m} <a href="/a">{s}</a> {s}</p>'),
    (1, "<div>{l}</div>"), (1, "<table><tr><td>{s}</td><td>{s}</td></tr></table>"), (1, "<pre>{m}</pre>"), (1, '<section><h3>{s}</h3><p>{l}</p></section>'),
    (1, "<figure><figcaption>{s}</figcaption></figure>"), (1, "<header><h1>{s}</h1></header>"), (1, '<p><a href="/a">{s}</a></p>'),
    (0, '<div class="ad">{m}</div>'), (0, '<div class="share"><a href="/a">{s}</a></div>'), (0, "<aside><p>{m}</p></aside>"),
    (0, '<form><label>{s}</label><input></form>'), (0, '<nav><a href="/a">{s}</a></nav>'), (0, '<div class="notice"><p>{m}</p></div>'),
]
_SYLLABLES = "ba den ko ri mu sta lo ve ne tir sol".split()


def phrase(rng: random.Random, least: int, most: int) -> str:
    words = ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(rng.randint(least, most))]
    return " ".join(words).capitalize() + ("." if most > 6 else "")


def labelled_pages(number: int = 240, seed: int = 7) -> list[str]:
    """``number`` pages whose parts are marked ``data-part="1"`` (content) or ``"0"``."""
    rng = random.Random(seed)

    def part(label: int, markup: str) -> str:
        filled = markup
        for mark, span in (("{s}", (1, 4)), ("{m}", (5, 16)), ("{l}", (20, 70))):
            while mark in filled:
                filled = filled.replace(mark, phrase(rng, *span), 1)
        end = min(i for i in (filled.find(">"), filled.find(" ")) if i > 0)
        return f'{filled[:end]} data-part="{label}"{filled[end:]}'

    pages = []
    for _ in range(number):
        before = "".join(part(*x) for x in rng.sample(BEFORE, rng.randint(1, 4)))
        after = "".join(part(*x) for x in rng.sample(AFTER, rng.randint(1, 4)))
        start = rng.choice([["<h1>{s}</h1>", "<p>{l}</p>"], ["<h1>{s}</h1>", "<p>{l}</p>"], ["<div>{l}</div>", "<div>{l}</div>"], ["<p>{l}</p>", "<p>{l}</p>"]])
        named = f'<{rng.choice(["p", "div"])} class="{rng.choice(MISLEADING)}">{{l}}'
        inside = "".join(part(1, x) for x in start) + "".join(part(*x) for x in rng.choices([*INSIDE, (1, named + f"</{named[1:named.find(' ')]}>")], k=rng.randint(0, 9)))
        frame = part(1, rng.choice(FRAMES).replace("{}", "\0")).replace("\0", inside)
        wrapped = f"{before}{frame}{after}"
        pages.append(f"<html><body>{wrapped if rng.random() < 0.6 else f'<div class=page>{wrapped}</div>'}</body></html>")
    return pages
