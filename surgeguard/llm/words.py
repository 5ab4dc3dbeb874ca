"""Words, shingles and their 64-bit hashes over many texts at once.

Texts are joined into one byte array and handled with array operations, so a
task hashes millions of words without a Python step for each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: The bytes that part words in plain text: the space and \t \n \v \f \r.
WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BY_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BY_PLACE = mixed(np.arange(1000, 1000 + 4096, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """Hash, text number and byte range of each word, in order."""

    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    per_text: np.ndarray


def joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts as bytes, each followed by a line break, and where each begins."""
    raw = [t.encode() for t in texts]
    begins = np.cumsum([0, *(len(r) + 1 for r in raw)])
    return np.frombuffer(b"\n".join([*raw, b""]), dtype=np.uint8), begins


def words(data: np.ndarray, begins: np.ndarray, lower: bool = True) -> Words:
    """The white-space separated words of joined texts; A-Z count as a-z if ``lower``."""
    inside = ~WHITE_SPACE[data]
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    start, end = edges[::2], edges[1::2]
    if len(start):
        place = np.arange(len(data)) - np.repeat(start, np.diff([0, *start[1:], len(data)]))
        values = _BY_BYTE[_LOWER[data] if lower else data] * _BY_PLACE[place & 4095]
        values[~inside] = 0
        hashes = mixed(np.add.reduceat(values, start) + (end - start).astype(np.uint64))
    else:
        hashes = np.empty(0, np.uint64)
    text = np.searchsorted(begins, start, side="right") - 1
    return Words(hashes, text, start, end, np.bincount(text, minlength=len(begins) - 1))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and their text numbers.

    A text with some words, but fewer, gives one hash of its whole sequence.
    """
    n, h, text = len(found.hashes), found.hashes, found.text
    total = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size if len(total) else 0):
        total += h[k : k + len(total)] * _BY_PLACE[k]
    whole = text[: len(total)] == text[size - 1 :][: len(total)] if len(total) else np.empty(0, bool)
    short = np.flatnonzero((found.per_text > 0) & (found.per_text < size))
    first = np.concatenate([[0], np.cumsum(found.per_text)])
    few = [np.add.reduce(h[first[t] : first[t + 1]] * _BY_PLACE[: found.per_text[t]]) + np.uint64(found.per_text[t]) for t in short]
    hashes = np.concatenate([mixed(total[whole]), mixed(np.array(few, dtype=np.uint64))])
    return hashes, np.concatenate([text[: len(total)][whole], short])
