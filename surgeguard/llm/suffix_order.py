"""Suffix order of a byte string by induced sorting.

The order of a sparse set of suffixes, those where the text turns from falling
to rising, induces the order of all others in two sweeps over buckets of first
bytes.  The buckets are queues that move to disk when they outgrow memory; the
text and its order stay in memory.  The
sparse suffixes are put in order by naming the strings between them, which one
more induction sorts, and ordering the much shorter string of names.
"""

from __future__ import annotations

import tempfile

import numpy as np

#: Suffixes that the queues of one sort hold in memory.
IN_MEMORY = 32_000_000


class Queues:
    """First-in first-out queues of suffixes by first byte, on disk beyond ``IN_MEMORY``."""

    def __init__(self):
        self.parts: list[list] = [[] for _ in range(256)]
        self.held, self.file = 0, None

    def push(self, suffixes: np.ndarray, first: np.ndarray) -> None:
        """Append each suffix to the queue of its first byte, keeping their order."""
        order = np.argsort(first, kind="stable")
        suffixes, ends = suffixes[order], np.cumsum(np.bincount(first, minlength=256))
        for c in np.flatnonzero(np.diff(ends, prepend=0)):
            part = suffixes[ends[c - 1] if c else 0 : ends[c]]
            if self.held > IN_MEMORY:
                self.file = self.file or tempfile.TemporaryFile()
                self.parts[c].append((self.file.seek(0, 2), len(part)))
                self.file.write(part.tobytes())
            else:
                self.parts[c].append(part)
                self.held += len(part)

    def pop(self, c: int) -> np.ndarray:
        """All suffixes that begin with byte ``c``, in the order in which they came."""
        found = []
        for part in self.parts[c]:
            if isinstance(part, tuple):
                self.file.seek(part[0])
                found.append(np.frombuffer(self.file.read(8 * part[1]), np.int64))
            else:
                found.append(part)
                self.held -= len(part)
        self.parts[c] = []
        return np.concatenate(found) if found else np.empty(0, np.int64)


def induced(text: np.ndarray, rising: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """All suffixes in the order that the ordered ``turns`` induce.

    The first sweep goes up through the bytes and places falling suffixes, the
    second comes down and places rising ones.  Each suffix is placed by the one
    that begins a byte later.
    """
    seeds, up = Queues(), Queues()
    seeds.push(turns, text[turns])
    last = len(text) - 1
    up.push(np.array([last]), text[[last]])
    falling = []
    for c in range(256):
        placed, wave = [], up.pop(c)
        while len(wave):  # a run of one byte places its suffixes one after the other
            placed.append(wave)
            before = wave[wave > 0] - 1
            before = before[~rising[before]]
            same = text[before] == c
            up.push(before[~same], text[before[~same]])
            wave = before[same]
        falling.append(np.concatenate(placed) if placed else np.empty(0, np.int64))
        before = seeds.pop(c)
        before = before[before > 0] - 1
        up.push(before, text[before])
    down, out = Queues(), []
    for c in range(255, -1, -1):
        placed, wave = [], down.pop(c)
        while len(wave):
            placed.append(wave)
            before = wave[wave > 0] - 1
            before = before[rising[before]]
            same = text[before] == c
            down.push(before[~same], text[before[~same]])
            wave = before[same]
        out += placed
        wave = falling[c][::-1]
        out.append(wave)
        before = wave[wave > 0] - 1
        before = before[rising[before]]
        down.push(before, text[before])
    return np.concatenate(out)[::-1]


def named_order(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of a string of names, by their first ``depth`` names at least."""
    rank, reach = names, 1
    while True:
        ahead = np.zeros(len(rank), np.int64)
        ahead[: max(0, len(rank) - reach)] = rank[reach:] + 1
        key = rank * (int(ahead.max(initial=0)) + 1) + ahead
        order = np.argsort(key)
        rank = np.empty(len(key), np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
        reach *= 2
        if reach >= depth or len(rank) and rank[order[-1]] == len(rank) - 1:
            return order


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text``, ordered by their first ``depth`` bytes at least."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    change = np.flatnonzero(text[1:] != text[:-1])
    rising = np.zeros(n, bool)  # smaller than the suffix that begins a byte later
    run_end = np.searchsorted(change, np.arange(n - 1))
    real = run_end < len(change)
    at = change[run_end[real]]
    rising[: n - 1][real] = text[at] < text[at + 1]
    turns = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    if len(turns) < 2:
        return induced(text, rising, turns)
    first_pass = induced(text, rising, turns)
    is_turn = np.zeros(n, bool)
    is_turn[turns] = True
    ordered = first_pass[is_turn[first_pass]]
    # Strings from one turn to the next, both included, compared with their neighbour in order.
    until = np.full(n, n)
    until[turns[:-1]] = turns[1:]
    length = np.minimum(until[ordered], n - 1) - ordered + 1
    new = np.ones(len(ordered), bool)
    new[1:] = (length[1:] != length[:-1]) | (common_prefix(text, ordered[:-1], ordered[1:], int(length.max())) < length[1:])
    names = np.empty(n, np.int64)
    names[ordered] = np.cumsum(new) - 1
    # Turns are two bytes apart at least.
    return induced(text, rising, turns[named_order(names[turns], depth // 2 + 2)])


def common_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """Length of the common prefix, up to ``most``, of the suffixes at ``a`` and ``b``, eight bytes at a time."""
    padded = np.concatenate([text, np.zeros(most + 16, np.uint8)])
    eights = np.lib.stride_tricks.as_strided(padded, (len(padded) - 7, 8), (1, 1))
    same, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(open_):
        x, y = (eights[p[open_] + same[open_]].view(np.uint64)[:, 0] for p in (a, b))
        differ = x ^ y
        low = differ & (~differ + np.uint64(1))  # the lowest bit in which they differ
        equal = np.where(differ == 0, 8, np.log2(np.maximum(low, np.uint64(1)).astype(float)).astype(np.int64) // 8)
        same[open_] += equal
        open_ = open_[(equal == 8) & (same[open_] < most)]
    return np.minimum(same, most)
