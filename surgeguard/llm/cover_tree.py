"""Cover trees over vectors, and search for the highest inner products with two of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Points whose distances to each other are computed at once.
BLOCK = 512


def spread(points: np.ndarray, members: np.ndarray, apart: float) -> tuple[list[int], np.ndarray]:
    """Choose members more than ``apart`` from each other so that every member is within ``apart`` of one.

    Returns the chosen ones, the first member among them, and for each member the place of its own.
    """
    squares = np.einsum("ij,ij->i", points, points)

    def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return squares[a][:, None] + squares[b] - 2 * points[a] @ points[b].T

    chosen, owner, open_ = [], np.full(len(members), -1), np.arange(len(members))
    while len(open_):
        some = open_[:BLOCK]
        close, covered, new = near(members[some], members[some]) <= apart**2, np.zeros(len(some), bool), []
        for i in range(len(some)):
            if not covered[i]:
                new.append(i)
                covered |= close[i]
                covered[i] = True
        distance = near(members[open_], members[some[new]])
        mine = distance.argmin(1)
        within = distance[np.arange(len(open_)), mine] <= apart**2
        within[new], mine[new] = True, np.arange(len(new))
        owner[open_[within]] = len(chosen) + mine[within]
        chosen += members[some[new]].tolist()
        open_ = open_[~within]
    return chosen, owner


class CoverTree:
    """A tree of nodes, each with a centre and the radius that covers all points below it.

    The children's centres lie more than half the radius apart and cover the
    node's points within that distance; the node's own centre is one of them.
    Points are different from each other, so every leaf is one point.
    """

    def __init__(self, points: np.ndarray):
        self.points = points
        self.norms = np.sqrt(np.einsum("ij,ij->i", points, points))
        centre, radius, first, last, members = [0], [], [], [], [np.arange(len(points))]
        for node, c in enumerate(centre):  # grows as nodes are split
            held = members[node]
            reach = np.sqrt(((points[held] - points[c]) ** 2).sum(1).max()) if len(held) > 1 else 0.0
            radius.append(reach)
            first.append(len(centre))
            if len(held) > 1:
                chosen, owner = spread(points, np.concatenate([[c], held[held != c]]), reach / 2)
                ordered = np.concatenate([[c], held[held != c]])[np.argsort(owner, kind="stable")]
                members += np.split(ordered, np.cumsum(np.bincount(owner))[:-1])
                centre += chosen
            last.append(len(centre))
            members[node] = None
        self.centre, self.radius, self.first, self.last = map(np.array, (centre, radius, first, last))

    def children(self, nodes: np.ndarray) -> np.ndarray:
        n = self.last[nodes] - self.first[nodes]
        return np.repeat(self.first[nodes] - np.cumsum(n) + n, n) + np.arange(n.sum())


def highest_products(index: CoverTree, asked: CoverTree, most: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each asked point, the points of ``index`` with the ``most`` highest inner products, ties for the last included.

    A group of asked points and a group of indexed ones are compared by their
    centres.  The radii bound every product between the two groups; the pair is
    left out if that bound is below the lowest last place of the asked group.
    """
    slack = 1e-9 * (1 + (asked.norms.max() + asked.radius[0]) * (index.norms.max() + index.radius[0]))
    pairs = [(0, np.array([0]), -np.inf)]
    while pairs:
        group, nodes, worst = pairs.pop()
        point = asked.centre[group]
        v, norm, reach = asked.points[point], asked.norms[point], asked.radius[group]
        while True:
            centres = index.centre[nodes]
            product, off = index.points[centres] @ v, reach * index.norms[centres]
            if len(nodes) >= most:  # the centres are points themselves
                worst = max(worst, np.partition(product - off, -most)[-most])
            nodes = nodes[product + off + index.radius[nodes] * (norm + reach) + slack >= worst]
            split = index.radius[nodes] > (reach / 2 if reach else 0)
            if not split.any():
                break
            nodes = np.concatenate([nodes[~split], index.children(nodes[split])])
        if reach:
            pairs += [(child, nodes, worst) for child in range(asked.first[group], asked.last[group])]
        else:
            yield point, index.centre[nodes]
