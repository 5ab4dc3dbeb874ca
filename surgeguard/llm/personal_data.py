"""Personal data found by fixed patterns and by weakly supervised spans.

Well-formed e-mail addresses, IP addresses, card numbers and phone numbers are
always reported.  Other spans (secrets, identity numbers, names) are only
candidates: labelers that look at a span's form, at word lists and at the words
before it vote for or against it or abstain.  Expectation-maximisation over the
counts of vote patterns of the whole corpus estimates how reliable each labeler
is, and its verdicts train the classifier that decides on each candidate.

Offsets are code points, the end exclusive.  Null and empty texts have no spans.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from surgeguard.llm.texts import map_texts, read

#: Kinds found by pattern alone, in the order in which spans are listed.
FIXED = ("email", "ip", "card", "phone")
#: Kinds found by vote.
VOTED = ("secret", "id_number", "person")

Span = tuple[str, int, int]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> list[Span]:
    """Each domain is found by its @, and the mailbox name by walking left from there."""
    found, free = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _MAILBOX:
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            free = m.end()
    return found


def fixed_spans(text: str) -> list[Span]:
    """All well-formed spans, kind by kind, leftmost first and without overlap in a kind."""
    found = emails(text) if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and passes_luhn(digits):
            found.append(("card", m.start(), m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
                found.append(("phone", m.start(), m.end()))
    return found


# Candidates are cheap to find and mostly wrong; the votes sort them out.
_CANDIDATES = {
    "secret": re.compile(r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]{0,24}+[0-9])[A-Za-z0-9_+/-]{16,}+"),
    "id_number": re.compile(r"(?<![0-9.+-])[0-9]{2,4}(?:[-./\x20][0-9]{2,6}){2,3}(?![0-9-])"),
    "person": re.compile(r"(?<!\w)(?:Mrs?|Ms|Dr|Prof|Herr|Frau|Mme|Mlle|Sra?|Señora?)\.?\x20([A-ZÀ-Þ][\w'-]+(?:\x20[A-ZÀ-Þ][\w'-]+){0,2})"),
}

# Words that announce each kind, in English, German, French and Spanish.
CUES = {
    "secret": {"token", "secret", "password", "passwd", "pwd", "key", "apikey", "api_key", "credential", "bearer", "passwort", "clave"},
    "id_number": {"ssn", "social", "security", "passport", "tel", "phone", "call", "mobile", "fax", "ausweis", "telefon", "dni", "teléfono", "téléphone"},
    "person": {"dear", "contact", "signed", "from", "by", "sincerely", "regards", "attn", "von", "querido", "cher"},
}
# Words after which such strings are harmless.
HARMLESS = {"sha256", "sha1", "md5", "commit", "checksum", "version", "isbn", "doi", "date", "page", "section", "chapter", "build", "figure", "article", "integrity"}
# Common given names, to confirm a name.
GIVEN_NAMES = set("james mary john patricia robert jennifer michael linda david elizabeth william maria thomas anna peter laura hans jean pierre marie claude juan carmen carlos luis paul sarah".split())
_WORD = re.compile(r"\w+")


@dataclass
class Candidate:
    """A span with its labelers' votes (1 for, -1 against, 0 none) and its plain traits."""

    kind: str
    start: int
    end: int
    votes: tuple[int, ...]
    traits: tuple[int, ...]


def candidates(text: str, taken: list[Span]) -> list[Candidate]:
    """Candidate spans that no fixed span overlaps, in order of kind and place."""
    found, spans = [], sorted((start, end) for _, start, end in taken)
    starts, reached = [start for start, _ in spans], list(accumulate((end for _, end in spans), max))
    for kind, pattern in _CANDIDATES.items():
        for m in pattern.finditer(text):
            start, end = m.span(m.re.groups)
            earlier = bisect_left(starts, end)
            if earlier and reached[earlier - 1] > start:
                continue
            body, before = text[start:end], _WORD.findall(text[max(0, m.start() - 40) : m.start()].lower())
            near = before[-3:]
            digits, parts = sum(c.isdigit() for c in body), re.split(r"[-./\x20]", body)
            hexadecimal, mixed_case = not body.lower().strip("0123456789abcdef"), body != body.lower() and body != body.upper()
            assigned = bool(re.search(r"[:=]\s*[\"']?$", text[max(0, start - 4) : start]))
            date = kind == "id_number" and sorted(map(len, parts)) in ([2, 2, 2], [2, 2, 4]) and all(int(p) <= 31 for p in parts if len(p) == 2)
            shape = {
                "secret": digits >= 4 and (hexadecimal or mixed_case),
                "id_number": [len(p) for p in parts] in ([3, 2, 4], [3, 3, 4]),
                "person": " " in body,
            }[kind]
            listed = any(w in CUES[kind] for w in near) or kind == "person" and bool(GIVEN_NAMES & set(body.lower().split()))
            harmless = any(w in HARMLESS for w in near)
            votes = (1 if shape else -1, 1 if listed else 0, -1 if harmless or date else 0, 1 if assigned else 0)
            traits = (int(shape), int(listed), int(assigned), int(harmless or date), int(len(body) >= 24), int(2 * digits >= len(body)))
            found.append(Candidate(kind, start, end, votes, traits))
    return found


def estimate_reliability(votes: np.ndarray, weight: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern belongs to a true span (expectation-maximisation).

    Starts from the majority; each round re-estimates how often each labeler
    votes for, against or not at all on true and on false spans.
    """
    truth = 1 / (1 + np.exp(-2.0 * (votes.sum(1) - 0.5)))
    for _ in range(rounds):
        log = np.zeros((len(votes), 2))
        for side, of in enumerate((1 - truth, truth)):
            mass = weight * of
            log[:, side] = np.log((mass.sum() + 1) / (weight.sum() + 2))
            for labeler in votes.T:
                # The prior holds labelers to be right more often than wrong.
                count = np.array([mass[labeler == v].sum() + (2 if v == (1, -1)[1 - side] else 1) for v in (-1, 0, 1)])
                log[:, side] += np.log(count / count.sum())[labeler + 1]
        truth = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -50, 50)))
    return truth


def fit_classifier(traits: np.ndarray, truth: np.ndarray, weight: np.ndarray, rounds: int = 500) -> np.ndarray:
    """Logistic weights of the traits, and a constant, for soft labels ``truth``."""
    x, w = np.concatenate([traits, np.ones((len(traits), 1))], axis=1).astype(float), np.zeros(traits.shape[1] + 1)
    share = weight / weight.sum()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ w))
        w += 2.0 * (x.T @ (share * (truth - p)) - 1e-4 * w)
    return w


@dataclass
class SpanModel:
    """Classifier weights of each voted kind; a kind without candidates has none."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def accepts(self, c: Candidate) -> bool:
        w = self.weights.get(c.kind)
        return w is not None and float(np.dot(w[:-1], c.traits) + w[-1]) > 0

    def spans(self, text: str) -> list[Span]:
        """Fixed spans, then accepted candidates."""
        fixed = fixed_spans(text)
        return fixed + [(c.kind, c.start, c.end) for c in candidates(text, fixed) if self.accepts(c)]


def learn_spans(docs: DataFrame, text_col: str = "text") -> SpanModel:
    """Learn from the vote patterns of all candidates of all texts.

    Only the counts of distinct patterns, a few hundred at most, reach the driver.
    """

    def make():
        def work(texts: list[str]) -> list:
            found = Counter((c.kind, *c.votes, *c.traits) for t in texts for c in candidates(t, fixed_spans(t)))
            listed = [",".join(map(str, k)) + f",{n}" for k, n in found.items()]
            return [[listed, *[[]] * (len(texts) - 1)]]

        return work

    patterns = map_texts(docs, text_col, [], make, StructType([StructField("patterns", ArrayType(StringType()))]))
    counts = patterns.select(F.explode("patterns").alias("p")).select(F.split("p", ",(?=[0-9]+$)").alias("p")).groupBy(F.col("p")[0].alias("pattern")).agg(F.sum(F.col("p")[1].cast("long")).alias("n")).collect()
    model = SpanModel()
    for kind in VOTED:
        rows = sorted((r["pattern"].split(",")[1:], r["n"]) for r in counts if r["pattern"].startswith(kind + ","))
        if rows:
            values, n = np.array([list(map(int, p)) for p, _ in rows]), np.array([n for _, n in rows], dtype=float)
            truth = estimate_reliability(values[:, :4], n)
            model.weights[kind] = fit_classifier(values[:, 4:], truth, n)
    return model


def written(spans: list[Span]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def find_personal_data(docs: DataFrame, model: SpanModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """Columns ``keep``, the number of spans of each fixed kind, and the spans.

    ``fixed`` and ``spans`` list ``kind:start:end`` by kind, then start.
    """

    def make():
        def work(texts: list[str]) -> list:
            found = [model.spans(t) for t in texts]
            fixed = [[s for s in f if s[0] in FIXED] for f in found]
            return [*[[sum(s[0] == k for s in f) for f in fixed] for k in FIXED], [written(f) for f in fixed], [written(f) for f in found]]

        return work

    added = [StructField(f"n_{k}", LongType()) for k in FIXED] + [StructField("fixed", StringType()), StructField("spans", StringType())]
    return map_texts(docs, text_col, keep, make, StructType(added))


def redact(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """All columns, with every span in the text replaced by its kind in angle brackets.

    Of overlapping spans the first, then the longest, is replaced, and the rest
    of the others with it.  A null text stays null.
    """

    def blanked(text: str) -> str:
        out, at = [], 0
        for s, e, kind in sorted(((s, e, k) for k, s, e in model.spans(text)), key=lambda x: (x[0], -x[1])):
            if s >= at:
                out += [text[at:s], f"<{kind}>"]
            at = max(at, e)
        return "".join([*out, text[at:]])

    def make():
        return lambda texts: [[blanked(t) for t in texts]]

    done = map_texts(docs, text_col, docs.columns, make, StructType([StructField("__clean", StringType())]))
    columns = [F.when(F.col(f"`{c}`").isNotNull(), F.col("__clean")).alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns]
    return done.select(*columns)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts, a digest of the fixed spans, and all spans."""
    docs = read(spark, data_dir, "documents")
    found = find_personal_data(docs, learn_spans(docs), ["doc_id"])
    return found.select("doc_id", *[f"n_{k}" for k in FIXED], F.sha2("fixed", 256).alias("base_sha256"), "spans")
