"""A hierarchical navigable small-world graph over unit vectors.

Nodes are linked to near but diverse neighbours; the upper layers hold ever
fewer nodes and lead a search to the right region.  Many searches advance
together, one array operation at a time.
"""

from __future__ import annotations

import numpy as np

LINKS, BEAM, SLICE = 16, 48, 512


def best_first(vectors: np.ndarray, links: np.ndarray, asked: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes that a greedy search finds for each asked vector, best first.

    ``start`` has the entry nodes of each search.  Places without a node hold -1.
    """
    n, rows = len(asked), np.arange(len(asked))[:, None]
    seen = np.zeros((n, len(vectors) + 1), bool)
    seen[rows, start] = seen[:, -1] = True
    nodes = np.full((n, beam), -1)
    near = np.full((n, beam), -2.0, np.float32)
    width = min(beam, start.shape[1])
    first = np.einsum("qsd,qd->qs", vectors[start], asked)
    order = np.argsort(-first, axis=1)[:, :width]
    nodes[:, :width], near[:, :width] = np.take_along_axis(start, order, 1), np.take_along_axis(first, order, 1)
    done = nodes < 0
    while True:
        active = np.flatnonzero(~done.all(1))
        if not len(active):
            return nodes, near
        place = np.argmin(done[active], axis=1)  # nodes are sorted: the first open one is the best
        done[active, place] = True
        found = links[nodes[active, place]]
        fresh = ~seen[active[:, None], found]
        seen[active[:, None], found] = True
        sims = np.where(fresh, np.einsum("qsd,qd->qs", vectors[found], asked[active]), -2.0)
        all_near = np.concatenate([near[active], sims], 1)
        order = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
        near[active] = np.take_along_axis(all_near, order, 1)
        merged = np.take_along_axis(np.concatenate([nodes[active], np.where(fresh, found, -1)], 1), order, 1)
        nodes[active] = merged
        done[active] = np.take_along_axis(np.concatenate([done[active], ~fresh], 1), order, 1) | (merged < 0)


def diverse(vectors: np.ndarray, own: np.ndarray, nodes: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Of sorted candidates, those nearer to the node itself than to any taken one; then the nearest others."""
    n, k = nodes.shape
    between = np.einsum("qsd,qtd->qst", vectors[nodes], vectors[nodes])
    taken, usable = np.zeros((n, k), bool), (nodes >= 0) & (nodes != own[:, None])
    for i in range(k):
        crowded = (taken & (between[:, i] > near[:, i, None])).any(1)
        taken[:, i] = usable[:, i] & ~crowded & (taken.sum(1) < most)
    rank = np.where(taken, 0, np.where(usable, 1, 2)) * k + np.arange(k)
    order = np.argsort(rank, axis=1)[:, :most]
    kept = np.where(np.take_along_axis(usable, order, 1), np.take_along_axis(nodes, order, 1), -1)
    return np.pad(kept, ((0, 0), (0, most - kept.shape[1])), constant_values=-1)


def build_layer(vectors: np.ndarray, members: np.ndarray, starts, links_per_node: int) -> np.ndarray:
    """Links of one layer.  Nodes enter in growing batches; ``starts`` gives their entry nodes."""
    links = np.full((len(vectors) + 1, links_per_node), -1)
    inside = 0
    while inside < len(members):
        new = members[inside : inside + max(1, min(SLICE, inside or 32))]
        pool, near = np.tile(new, (len(new), 1)), vectors[new] @ vectors[new].T
        if inside:
            found, sims = best_first(vectors, links, vectors[new], starts(new, members[:inside]), BEAM)
            pool, near = np.concatenate([found, pool], 1), np.concatenate([sims, near], 1)
        order = np.argsort(-near, axis=1, kind="stable")[:, : BEAM + 1]
        chosen = diverse(vectors, new, np.take_along_axis(pool, order, 1), np.take_along_axis(near, order, 1), links_per_node // 2)
        links[new, : chosen.shape[1]] = chosen
        back_to, back_from = chosen.ravel(), np.repeat(new, chosen.shape[1])
        back_to, back_from = back_to[back_to >= 0], back_from[chosen.ravel() >= 0]
        order = np.argsort(back_to, kind="stable")
        back_to, back_from = back_to[order], back_from[order]
        nodes, first, count = np.unique(back_to, return_index=True, return_counts=True)
        for a in range(0, len(nodes), SLICE):
            some, c = nodes[a : a + SLICE], np.minimum(count[a : a + SLICE], 4 * links_per_node)
            extra = np.full((len(some), c.max()), -1)
            extra[np.repeat(np.arange(len(some)), c), np.arange(c.sum()) - np.repeat(np.cumsum(c) - c, c)] = back_from[np.repeat(first[a : a + SLICE] - (np.cumsum(c) - c), c) + np.arange(c.sum())]
            extra[(extra[:, :, None] == links[some][:, None]).any(2)] = -1
            both = np.concatenate([links[some], extra], 1)
            sims = np.where(both >= 0, np.einsum("qsd,qd->qs", vectors[both], vectors[some]), -2.0)
            order = np.argsort(-sims, axis=1, kind="stable")
            links[some] = diverse(vectors, some, np.take_along_axis(both, order, 1), np.take_along_axis(sims, order, 1), links_per_node)
        inside += len(new)
    return links


class SmallWorld:
    """The graph: unit vectors, layers of links from the top, and the top's entry nodes."""

    def __init__(self, vectors: np.ndarray, seed: int = 1):
        n = len(vectors)
        self.vectors = vectors.astype(np.float32)
        order = np.random.default_rng(seed).permutation(n)
        sizes = [n]
        while sizes[-1] > 4 * LINKS:
            sizes.append(sizes[-1] // LINKS)
        self.top = order[: min(sizes[-1], 4 * LINKS)]
        self.layers: list[np.ndarray] = []
        for size in reversed(sizes[:-1] or sizes):
            above = list(self.layers)
            self.layers.append(build_layer(self.vectors, order[:size], lambda new, inside, above=above: self.enter(self.vectors[new], above, inside), 2 * LINKS))

    def enter(self, asked: np.ndarray, layers: list[np.ndarray], inside: np.ndarray | None = None) -> np.ndarray:
        """Entry nodes for the layer below ``layers``."""
        top = self.top if inside is None else self.top[np.isin(self.top, inside)]
        start = np.tile(top if len(top) else inside[:1], (len(asked), 1))
        for links in layers:
            found, _ = best_first(self.vectors, links, asked, start, 4)
            start = np.where(found >= 0, found, found[:, :1])
        if inside is not None and layers:  # what is above has entered, except in the first batches
            entered = np.zeros(len(self.vectors), bool)
            entered[inside] = True
            start = np.where(entered[start], start, inside[0])
        return start

    def nearest(self, asked: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes that the search finds for each asked vector, and their similarities."""
        return best_first(self.vectors, self.layers[-1], asked, self.enter(asked, self.layers[:-1]), beam)

    def within(self, asked: np.ndarray, least: float, beam: int, slack: float) -> list[np.ndarray]:
        """For each asked vector, the nodes found with similarity ``least`` or more.

        From those that the beam finds, the search floods on through all nodes
        that are near enough, or at most ``slack`` farther, however many.
        """
        out = []
        for a in range(0, len(asked), SLICE):
            some = asked[a : a + SLICE].astype(np.float32)
            nodes, near = self.nearest(some, beam)
            for q, found, sims in zip(some, nodes, near):
                hits = np.unique(found[sims >= least - slack])
                if not len(hits):
                    out.append(hits)
                    continue
                seen = np.zeros(len(self.vectors) + 1, bool)
                seen[-1] = True
                seen[found] = True
                kept, edge = [hits], hits
                while len(edge):
                    edge = np.unique(self.layers[-1][edge])
                    edge = edge[~seen[edge]]
                    seen[edge] = True
                    edge = edge[self.vectors[edge] @ q >= least - slack]
                    kept.append(edge)
                out.append(np.concatenate(kept))
        return out
