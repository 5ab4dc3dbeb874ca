"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from measures of its own text and of its
neighbours.  Forward-backward gives each line's probability of being good;
their mean, weighted by line length, is the document's quality.  A document
label marks all of its lines in training, and a two-parameter logistic curve
fitted on the same rows turns the mean into a probability.

Null and empty texts are one empty line and get the score of that line.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from surgeguard.llm.texts import hash_place, map_texts, read
from surgeguard.llm.words import joined, mixed, words

#: A model is fitted on about so many labelled documents, chosen by a hash of
#: their id, and on fewer where these have more than about so many lines.
TRAINING_DOCS, TRAINING_LINES = 4000, 500_000
#: Lines that one piece of a chain has at least, unless it is the last.
PIECE = 64
MEASURES = 13


def _byte_kinds() -> np.ndarray:
    """0 other, 1 small or non-ASCII letter, 2 capital, 3 digit, 4 punctuation, 5 symbol, 6 space."""
    kinds = np.zeros(256, np.int64)
    kinds[128:] = kinds[97:123] = 1
    kinds[65:91], kinds[48:58], kinds[32] = 2, 3, 6
    kinds[list(b".,;:?'\"()")] = 4
    kinds[list(b"#$%&*!|<>{}[]=_/\\^~@+")] = 5
    return kinds


_KINDS = _byte_kinds()


def distinct_per_line(hashes: np.ndarray, line: np.ndarray, lines: int) -> np.ndarray:
    own = hashes ^ mixed(line.astype(np.uint64))
    order = np.argsort(own)
    new = np.diff(own[order], prepend=own[order[:1]] + np.uint64(1)) != 0
    return np.bincount(line[order[new]], minlength=lines)


def line_measures(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of each line with its neighbours', line lengths in bytes, lines per text."""
    data, begins = joined(texts)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    text = np.searchsorted(begins, starts, side="right") - 1
    size = ends - starts
    kind = np.bincount(_KINDS[data] + np.repeat(np.arange(len(starts)) * 8, size + 1), minlength=len(starts) * 8).reshape(-1, 8)
    share = (kind[:, 1:7] / np.maximum(size, 1)[:, None]).T
    w = words(data, begins)
    line = np.searchsorted(starts, w.start, side="right") - 1
    count = np.bincount(line, minlength=len(starts))
    at = np.maximum(count, 1)
    same = np.zeros(len(w.hashes))
    same[1:] = (w.hashes[1:] == w.hashes[:-1]) & (line[1:] == line[:-1])
    kinds = distinct_per_line(w.hashes, line, len(starts))
    tail = data[np.maximum(w.end - 1, 0)] if len(line) else np.empty(0, np.uint8)
    odd_tail = np.bincount(line, weights=_KINDS[tail] == 5, minlength=len(starts)) if len(line) else count
    own = np.stack([
        *share, np.log1p(size) / 5, np.bincount(line, weights=same, minlength=len(starts)) / at,
        kinds / at, odd_tail / at, np.minimum(size / at, 30) / 10, (count == 0), np.minimum(count, 8) / 8,
    ], axis=1)
    own = np.concatenate([own, own**2], axis=1)
    first, last = np.diff(text, prepend=-1) > 0, np.diff(text, append=len(texts)) > 0
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[first], after[last] = 0, 0
    rows = np.concatenate([own, before[:, :MEASURES], after[:, :MEASURES], np.ones((len(own), 1)), first[:, None], last[:, None]], axis=1)
    return rows.astype(np.float32), size, np.bincount(text, minlength=len(texts))


def messages(node: np.ndarray, step: np.ndarray, per_chain: np.ndarray) -> np.ndarray:
    """Log sum over all labels of the lines before each line, for both of its own labels.

    All chains advance at once, line by line.  Long ones are cut into pieces that
    advance side by side, once for each label of the line before the piece; the
    sums at their ends then link them, so that nothing is lost at a cut.
    """
    longest = int(per_chain.max(initial=0))
    most = max(PIECE, int(longest**0.5))
    pieces = -(-per_chain // most)
    chain = np.repeat(np.arange(len(pieces)), pieces)
    place = np.arange(len(chain)) - (np.cumsum(pieces) - pieces)[chain]
    size = np.minimum(per_chain[chain] - place * most, most)
    begin = np.cumsum(size) - size
    before = 1 if longest <= most else 2
    sums = np.full((len(node), before, 2), -np.inf)
    sums[begin[place == 0], 0] = node[begin[place == 0]]
    later = begin[place > 0]
    sums[later] = node[later][:, None] + step[:before]
    order = np.argsort(-size, kind="stable")
    active = np.searchsorted(-size[order], -np.arange(min(longest, most)), side="left")  # pieces longer than t
    for t in range(1, len(active)):
        at = begin[order[: active[t]]] + t
        p = sums[at - 1]
        sums[at] = node[at][:, None] + np.logaddexp(p[:, :, :1] + step[0], p[:, :, 1:] + step[1])
    if before == 1:
        return sums[:, 0]
    entry = np.tile([0.0, -np.inf], (len(size), 1))
    for k in range(1, int(pieces.max())):
        at = np.flatnonzero(place == k)
        end, came = sums[begin[at] - 1], entry[at - 1]
        entry[at] = np.logaddexp(came[:, :1] + end[:, 0], came[:, 1:] + end[:, 1])
    came = np.repeat(entry, size, axis=0)
    return np.logaddexp(came[:, :1] + sums[:, 0], came[:, 1:] + sums[:, 1])


def chain_marginals(bad: np.ndarray, good: np.ndarray, step: np.ndarray, per_chain: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``bad`` and ``good`` are the log potentials of the lines, ``step`` the 2 x 2
    log potentials of neighbours.  Returns each line's probability of being
    good, the expected number of each kind of step, and each chain's log sum.
    """
    node = np.stack([bad, good], axis=1).astype(float)
    ahead = messages(node, step, per_chain)
    back = messages(node[::-1], step.T, per_chain[::-1])[::-1]
    total = np.zeros(len(per_chain))
    some = per_chain > 0
    last = (np.cumsum(per_chain) - 1)[some]
    total[some] = np.logaddexp(ahead[last, 0], ahead[last, 1])
    of = np.repeat(total, per_chain)
    inner = np.ones(len(bad), bool)
    inner[last] = False
    i = np.flatnonzero(inner)
    pairs = np.exp(ahead[i][:, :, None] + step[None] + back[i + 1][:, None, :] - of[i][:, None, None]).sum(0) if len(i) else np.zeros((2, 2))
    return np.exp(ahead[:, 1] + back[:, 1] - node[:, 1] - of), pairs, total


@dataclass
class LineModel:
    """Weights of a line's measures, of neighbouring labels, and the final curve."""

    weights: np.ndarray
    step: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def mean_goodness(self, measures: np.ndarray, size: np.ndarray, lines: np.ndarray) -> np.ndarray:
        """Length-weighted mean of the line marginals of each text."""
        p, _, _ = chain_marginals(np.zeros(len(measures)), measures @ self.weights, self.step, lines)
        begin, weight = np.cumsum(lines) - lines, size + 1.0
        return np.add.reduceat(p * weight, begin) / np.add.reduceat(weight, begin)

    def score(self, texts: list[str]) -> np.ndarray:
        mean = self.mean_goodness(*line_measures(texts))
        return 1 / (1 + np.exp(-(self.scale * _logit(mean) + self.shift)))


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


class Adam:
    """Step sizes from running means of gradients."""

    def __init__(self, n: int, rate: float):
        self.m, self.v, self.t, self.rate = np.zeros(n), np.zeros(n), 0, rate

    def step(self, g: np.ndarray) -> np.ndarray:
        self.t += 1
        self.m, self.v = 0.9 * self.m + 0.1 * g, 0.99 * self.v + 0.01 * g * g
        return self.rate * (self.m / (1 - 0.9**self.t)) / (np.sqrt(self.v / (1 - 0.99**self.t)) + 1e-8)


def fit(docs: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rounds: int = 250) -> LineModel:
    """Maximum likelihood of the line labels; ``docs`` has measures and sizes of each document's lines.

    With labels of one kind only, the model gives that label to everything;
    without any, everything counts as good.
    """
    width = line_measures([""])[0].shape[1]
    if len(set(labels.tolist())) < 2:
        always = float(labels[0]) if len(labels) else 1.0
        return LineModel(np.zeros(width), np.zeros((2, 2)), 0.0, 6.0 if always else -6.0)
    x = np.concatenate([m for m, _ in docs]).astype(np.float32)
    lines = np.array([len(m) for m, _ in docs])
    y = np.repeat(labels, lines).astype(float)
    joint = np.diag([(lines - 1)[labels == a].sum() for a in (0, 1)])  # neighbours have their document's label
    theta, adam = np.zeros(width + 4), Adam(width + 4, 0.1)
    for _ in range(rounds):
        step = theta[-4:].reshape(2, 2)
        p, pairs, _ = chain_marginals(np.zeros(len(x)), x @ theta[:-4].astype(np.float32), step, lines)
        slope = np.concatenate([x.T @ (y - p).astype(np.float32), (joint - pairs).ravel()]) / len(x) - 1e-4 * theta
        theta = theta + adam.step(slope)
    model = LineModel(theta[:-4], theta[-4:].reshape(2, 2))
    mean = _logit(model.mean_goodness(x, np.concatenate([s for _, s in docs]), lines))
    curve, adam = np.array([1.0, 0.0]), Adam(2, 0.05)
    for _ in range(400):
        p = 1 / (1 + np.exp(-(curve[0] * mean + curve[1])))
        curve = curve + adam.step(np.array([((labels - p) * mean).mean(), (labels - p).mean()]) - 1e-3 * curve)
    model.scale, model.shift = float(max(curve[0], 1e-3)), float(curve[1])
    return model


def train(labelled: DataFrame, id_col: str, text_col: str, label_col: str, most: int = TRAINING_DOCS, most_lines: int = TRAINING_LINES) -> LineModel:
    """Fit on about ``most`` labelled documents, or on fewer with about
    ``most_lines`` lines; only the measures of their lines reach the driver."""
    known = labelled.where(F.col(label_col).isin(0, 1))
    share = most / max(known.count(), most)
    lines = known.where(hash_place(id_col) < share).agg(F.sum(F.regexp_count(text_col, F.lit("\n")) + 1)).first()[0] or 0
    sample = known.where(hash_place(id_col) < share * most_lines / max(lines, most_lines))

    def make():
        def work(texts: list[str]) -> list:
            rows, size, lines = line_measures(texts)
            cut = np.cumsum(lines)[:-1]
            return [[m.tobytes() for m in np.split(rows, cut)], [s.astype(np.int64).tobytes() for s in np.split(size, cut)]]

        return work

    measured = map_texts(sample, text_col, [id_col, label_col], make, StructType([StructField("m", BinaryType()), StructField("s", BinaryType())]))
    got = sorted(measured.collect(), key=lambda r: str(r[0]))
    sizes = [np.frombuffer(r["s"], dtype=np.int64) for r in got]
    docs = [(np.frombuffer(r["m"], dtype=np.float32).reshape(len(s), -1), s) for r, s in zip(got, sizes)]
    return fit(docs, np.array([int(r[1]) for r in got]))


def score_lines(docs: DataFrame, model: LineModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """Columns ``keep`` and the ``score`` of each whole text, from 0 (poor) to 1 (good)."""

    def make():
        return lambda texts: [model.score(texts).astype(float)]

    return map_texts(docs, text_col, keep, make, StructType([StructField("score", DoubleType())]))


def held_out(id_col: str):
    """Documents whose labels are never learnt from, to measure a model on."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def quality_model(spark: SparkSession, data_dir: str) -> LineModel:
    """The model learnt from the labelled documents that are not held out."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    known = labels.select("doc_id", F.col("quality").cast("int").alias("__label"))
    return train(docs.where(~held_out("doc_id")).join(known, "doc_id"), "doc_id", "text", "__label")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    scored = score_lines(read(spark, data_dir, "documents"), quality_model(spark, data_dir), ["doc_id"])
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
