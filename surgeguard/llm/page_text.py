"""Main text of web pages from a tree-structured graphical model.

Every block element of a page is a node that is content or not.  Its tag, the
names it was given and its text speak for one or the other, and potentials
between parent and child tie neighbours together.  Sum-product messages, up the
tree and down again, give each node's probability of being content; the text of
nodes at one half or more is kept.  The weights are learnt from labelled pages.

White space inside a block becomes one space, blocks are joined by a line
break.  Null, empty and text-free pages give an empty text.
"""

from __future__ import annotations

import re
from functools import cached_property, lru_cache
from html.parser import HTMLParser
from math import exp, log1p

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from surgeguard.llm.line_quality import Adam
from surgeguard.llm.page_examples import labelled_pages
from surgeguard.llm.texts import map_texts, read

# Elements that stand in a line of text; all others begin and end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as text.
SILENT = set("head script style noscript template title svg math iframe object video audio canvas textarea select datalist".split())
# Those of them that can stand in a line of text without ending it.
QUIET = SILENT - {"head", "title"}
# Elements that can stand in a head; any other one, or text, ends it.
IN_HEAD = set("html head title base basefont bgsound link meta style script noscript noframes template".split())
# Elements that end an open element of the second set, if there is one nearer than a container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDERS = {"ul", "ol", "dl", "table", "tbody", "thead", "tfoot", "menu", "select"}

# Parts of class names, ids and roles that sites commonly give to content and to the rest.
GOOD_NAMES = set("article content post entry story main text body blog".split())
BAD_NAMES = set(
    "ad ads advert advertisement advertising sponsor sponsored promo promotion banner sidebar aside complementary comment comments disqus reply replies"
    " nav navigation navbar menu breadcrumb breadcrumbs footer contentinfo header masthead cookie cookies consent gdpr notice alert popup modal overlay newsletter"
    " subscribe subscription signup login share sharing social related recommended widget toolbar search form pagination pager hidden skip legal copyright".split()
)
TAG_GROUPS = [{"article", "main"}, {"nav", "menu"}, {"header"}, {"footer"}, {"aside"}, {"form", "fieldset", "button", "label", "legend", "dialog"}, {"h1"}, {"h2", "h3", "h4", "h5", "h6"}, {"p", "blockquote", "pre"}, {"li", "td", "th", "dd", "dt"}, {"div"}, {"section"}]
WIDTH = len(TAG_GROUPS) + 11
_NAME = re.compile(r"[a-z]+")
_LONG_NUMBER = re.compile(r"&#([0-9]{9,})")


class Page(HTMLParser):
    """Block elements as nodes (parents first) and runs of text with their nodes."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parent, self.tags, self.names, self.parts = [-1], ["html"], [set()], [None]
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.silent, self.links = 0, 0
        self.runs: list[tuple[int, list[str]]] = []
        self.broken = True
        self.linked = [0]

    @cached_property
    def labels(self) -> list[int | None]:
        """Each node's ``data-part`` or else its parent's; only labelled pages have numbers there."""
        labels: list[int | None] = [None]
        for parent, part in zip(self.parent[1:], self.parts[1:]):
            labels.append(int(part) if part else labels[parent])
        return labels

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections of an unknown kind are comments up to the next ``>``."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i, report)

    def end_head(self, anywhere: bool) -> None:
        """Close a head whose end tag was left out, also around open elements if ``anywhere``."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == "head":
                self.close_from(i)
                self.broken = True
                return
            if not anywhere:
                return

    def handle_starttag(self, tag: str, attrs) -> None:
        if self.silent and tag not in IN_HEAD:
            self.end_head(tag == "body")
        if tag in INLINE:
            if tag == "br":
                self.handle_data(" ")
            elif tag not in VOID:
                self.open.append((tag, self.open[-1][1]))
                self.links += tag == "a"
            return
        if tag in VOID:
            self.broken |= not self.silent
            return
        if tag not in QUIET and not self.silent:
            self.broken = True
            self.close_implied(tag)
        given = dict(attrs)
        names = {tuple(_NAME.findall(re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower())) for k in ("class", "id", "role") for name in (given.get(k) or "").split()}
        if "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in (given.get("style") or "").replace(" ", ""):
            names.add(("hidden",))
        parent = self.open[-1][1]
        self.parent.append(parent)
        self.tags.append(tag)
        self.names.append(names)
        self.parts.append(given.get("data-part"))
        self.linked.append(0)
        self.open.append((tag, len(self.parent) - 1))
        self.silent += tag in SILENT

    def handle_startendtag(self, tag: str, attrs) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math"):  # only these have no end tag when closed at once
            self.handle_endtag(tag)

    def close_implied(self, tag: str) -> None:
        ends = ENDS.get(tag, {"p"})
        for i in range(len(self.open) - 1, 0, -1):
            name = self.open[i][0]
            if name in ends:
                self.close_from(i)
                if tag in ENDS and tag != "tr":
                    return
            elif name in HOLDERS or name not in INLINE and name not in ends and tag not in ENDS:
                return

    def close_from(self, i: int) -> None:
        for name, _ in self.open[i:]:
            self.silent -= name in SILENT
            self.links -= name == "a"
        del self.open[i:]

    def handle_endtag(self, tag: str) -> None:
        inline = tag in INLINE
        self.broken |= not inline and tag not in QUIET and not self.silent
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self.close_from(i)
                return
            if inline and self.open[i][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if self.silent and data.strip():
            self.end_head(False)
        if self.silent:
            return
        node = self.open[-1][1]
        if self.broken or not self.runs or self.runs[-1][0] != node:
            self.runs.append((node, []))
            self.broken = False
        self.runs[-1][1].append(data)
        if self.links:
            self.linked[node] += len(data)


def parse(html: str) -> tuple[Page, list[tuple[int, str]]]:
    """The page's nodes, and its blocks of text with the node of each."""
    page = Page()
    # Python reads no number of thousands of digits; eight are beyond any character.
    page.feed(_LONG_NUMBER.sub(lambda m: "&#" + (m[1].lstrip("0")[:8] or "0"), html))
    page.close()
    blocks = [(node, " ".join("".join(parts).split())) for node, parts in page.runs]
    return page, [(node, text) for node, text in blocks if text]


def node_traits(page: Page, blocks: list[tuple[int, str]]) -> list[list[float]]:
    """What each node says for itself."""
    own = [0] * len(page.parent)
    for node, text in blocks:
        own[node] += len(text)
    below, linked_below = list(own), list(page.linked)
    for i in range(len(own) - 1, 0, -1):
        below[page.parent[i]] += below[i]
        linked_below[page.parent[i]] += linked_below[i]
    rows = []
    for tag, names, size, linked, held, held_linked in zip(page.tags, page.names, own, page.linked, below, linked_below):
        good = any(GOOD_NAMES.issuperset(n) for n in names if n)
        bad = any(BAD_NAMES.issuperset(n) for n in names if n)
        partly = not bad and any(not BAD_NAMES.isdisjoint(n) for n in names)  # such as form-text
        linking = size > 0 and linked > 0.6 * size
        rows.append([*(float(tag in g) for g in TAG_GROUPS), good and not bad, bad, partly, size > 0, size > 80, size > 80 and not linking and not bad, log1p(size) / 5, linking, held > 0 and held_linked > 0.8 * held, ("hidden",) in names, 1.0])
    return rows


def marginals(lean: list[float], parent: list[int], tie: list[list[float]], edges: list[list[float]] | None = None) -> list[float]:
    """Sum-product over a tree whose parents come before their children.

    ``lean`` is each node's log odds of being content, ``tie[a][b]`` the potential
    of parent label a with child label b.  Returns each node's probability of
    being content; the expected numbers of edges of each kind are added to ``edges``.
    """
    n = len(lean)
    potential = [(1.0, exp(max(-30.0, min(30.0, x)))) for x in lean]
    below, message = [list(p) for p in potential], [(1.0, 1.0)] * n
    for i in range(n - 1, 0, -1):
        a, b = below[i]
        up = tie[0][0] * a + tie[0][1] * b, tie[1][0] * a + tie[1][1] * b
        s = up[0] + up[1]
        message[i] = up = up[0] / s, up[1] / s
        at = below[parent[i]]
        at[0] *= up[0]
        at[1] *= up[1]
        s = at[0] + at[1]
        at[0] /= s
        at[1] /= s
    belief: list[tuple[float, float]] = [(0.5, 0.5)] * n
    s = sum(below[0])
    belief[0] = below[0][0] / s, below[0][1] / s
    for i in range(1, n):
        p, m, own = belief[parent[i]], message[i], below[i]
        away = p[0] / max(m[0], 1e-300), p[1] / max(m[1], 1e-300)
        joint = [[away[a] * tie[a][b] * own[b] for b in (0, 1)] for a in (0, 1)]
        s = joint[0][0] + joint[0][1] + joint[1][0] + joint[1][1]
        belief[i] = (joint[0][0] + joint[1][0]) / s, (joint[0][1] + joint[1][1]) / s
        if edges is not None:
            for a in (0, 1):
                for b in (0, 1):
                    edges[a][b] += joint[a][b] / s
    return [b for _, b in belief]


class PageModel:
    """Weights of the nodes' traits and potentials of parent and child."""

    def __init__(self, weights: np.ndarray, tie: np.ndarray):
        self.weights, self.tie = weights, np.exp(tie).tolist()

    def text(self, html: str) -> str:
        page, blocks = parse(html)
        if len(page.parent) == 1:  # no element at all: the text stands for itself
            return "\n".join(text for _, text in blocks)
        lean = (np.array(node_traits(page, blocks)) @ self.weights).tolist()
        good = marginals(lean, page.parent, self.tie)
        return "\n".join(text for node, text in blocks if good[node] >= 0.5)


def fit(pages: list[str], rounds: int = 120) -> PageModel:
    """Maximum likelihood of the labels in the pages' ``data-part`` attributes.

    Elements take their parent's label unless they have one; those above all
    labelled parts count as not content.
    """
    trees, truth, joint = [], [], np.zeros((2, 2))
    for html in pages:
        page, blocks = parse(html)
        labels = [x or 0 for x in page.labels]
        for i in range(1, len(labels)):
            joint[labels[page.parent[i]], labels[i]] += 1
        trees.append((np.array(node_traits(page, blocks)), page.parent))
        truth += labels
    x, y = np.concatenate([t for t, _ in trees]), np.array(truth, float)
    theta, adam = np.zeros(WIDTH + 4), Adam(WIDTH + 4, 0.2)
    for _ in range(rounds):
        tie, edges, found = np.exp(theta[-4:].reshape(2, 2)).tolist(), [[0.0, 0.0], [0.0, 0.0]], []
        for traits, parent in trees:
            found += marginals((traits @ theta[:-4]).tolist(), parent, tie, edges)
        slope = np.concatenate([x.T @ (y - np.array(found)), (joint - np.array(edges)).ravel()]) / len(y)
        theta = theta + adam.step(slope - 1e-4 * theta)
    return PageModel(theta[:-4], theta[-4:].reshape(2, 2))


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    """The model learnt from the library's own labelled pages."""
    return fit(labelled_pages())


def extract_text(pages: DataFrame, model: PageModel, keep: list[str], html_col: str = "html") -> DataFrame:
    """Columns ``keep`` and the main ``text`` of each page."""

    def make():
        return lambda texts: [[model.text(t) for t in texts]]

    return map_texts(pages, html_col, keep, make, StructType([StructField("text", StringType())]))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    found = extract_text(read(spark, data_dir, "pages"), default_model(), ["page_id", "url"])
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
