"""A multiway tree over vectors that finds those whose inner product with a query lies in a window.

Every node has a few split points; a row belongs to the nearest one. For each split point
the node keeps the range of its distances to every subtree. A window of inner products is
a ring of distances around the query, which asks for a range of distances from every
split point: subtrees out of that range cannot hold an answer and are left out. Leaves
are compared exactly.

One more coordinate makes all rows equally long (``reach``), so that inner products and
distances order rows alike. The results do not depend on the choice of split points.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LEAF, FANOUT, QUERIES = 512, 12, 512


def extended(vectors: np.ndarray, reach: float) -> np.ndarray:
    """The rows with a last coordinate that makes each ``reach`` long."""
    return np.column_stack([vectors, np.sqrt(np.maximum(reach**2 - (vectors**2).sum(axis=1), 0))])


@dataclass
class Split:
    """Split points of a node, and the least and largest distance from each to every subtree."""

    points: np.ndarray
    reach: float
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    @classmethod
    def choose(cls, rows: np.ndarray, reach: float, fanout: int) -> Split:
        """Split points far from each other, each the farthest of some rows from those before."""
        some = rows[np.linspace(0, len(rows) - 1, min(len(rows), 8 * fanout)).astype(int)]
        chosen, nearest = [0], some @ some[0]
        for _ in range(1, min(fanout, len(some))):
            chosen.append(int(nearest.argmin()))
            nearest = np.maximum(nearest, some @ some[chosen[-1]])
        return cls(some[chosen], reach)

    def distances(self, rows: np.ndarray) -> np.ndarray:
        """Distances of extended rows to all split points."""
        return np.sqrt(np.maximum(2 * self.reach**2 - 2 * (rows @ self.points.T), 0))

    def from_queries(self, queries: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Distances of queries, which have no extra coordinate, to all split points."""
        return np.sqrt(np.maximum(sizes[:, None] + self.reach**2 - 2 * (queries @ self.points[:, :-1].T), 0))

    def ring(self, sizes: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest distance from each query to a row whose inner product lies in its window."""
        longest = sizes + self.reach**2
        return np.sqrt(np.maximum(longest - 2 * high, 0)), np.sqrt(np.maximum(longest - 2 * low, 0))

    def may_hold(self, distances: np.ndarray, near: np.ndarray, far: np.ndarray, child: int) -> np.ndarray:
        """Which queries can have an answer between ``near`` and ``far`` in a subtree."""
        slack = 1e-6 * self.reach
        low, high = self.low[:, child], self.high[:, child]
        gap = np.maximum(low - distances, distances - high).max(axis=1)
        return (gap <= far + slack) & ((distances + high).min(axis=1) >= near - slack)


@dataclass
class Node:
    rows: np.ndarray
    split: Split | None = None
    children: list[Node] = field(default_factory=list)


class SplitTree:
    """The tree over one piece of a table: vectors, their ids, labels and row numbers."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, numbers: np.ndarray, reach: float):
        self.vectors, self.ids, self.labels, self.numbers, self.reach = vectors, ids, labels, numbers, reach
        self.compared = 0
        self.root = self._grow(extended(vectors, reach), np.arange(len(vectors)))

    def _grow(self, points: np.ndarray, rows: np.ndarray) -> Node:
        node = Node(rows)
        if len(rows) <= LEAF:
            return node
        split = Split.choose(points[rows], self.reach, FANOUT)
        distances = split.distances(points[rows])
        used, home = np.unique(distances.argmin(axis=1), return_inverse=True)
        if len(used) > 1:
            groups = [np.flatnonzero(home == i) for i in range(len(used))]
            split.points, distances = split.points[used], distances[:, used]
            split.low = np.column_stack([distances[g].min(axis=0) for g in groups])
            split.high = np.column_stack([distances[g].max(axis=0) for g in groups])
            node.split, node.children = split, [self._grow(points, rows[g]) for g in groups]
        return node

    def search(self, queries: np.ndarray, labels: np.ndarray, numbers: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same: bool):
        """The ``k`` largest inner products in each window, ties to the smaller id.

        ``low`` and ``high`` hold the windows of each query (queries x windows), bounds
        included. Only rows of the same label, or only those of others, are looked at, and
        never the query's own. Returns query, window, id and inner product of each found.
        """
        found = [_Search(self, queries[i : i + QUERIES], labels[i : i + QUERIES], numbers[i : i + QUERIES], low[i : i + QUERIES], high[i : i + QUERIES], k, same).run(i)
                 for i in range(0, len(queries), QUERIES)]
        return [np.concatenate(part) for part in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 4


class _Search:
    """The best rows so far of a few hundred queries on their way through a tree."""

    def __init__(self, tree, queries, labels, numbers, low, high, k, same):
        self.tree, self.queries, self.labels, self.numbers, self.k, self.same = tree, queries, labels, numbers, k, same
        self.floor, self.high = low.astype(np.float64), high.astype(np.float64)
        self.sizes = (queries**2).sum(axis=1)
        self.best = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]

    def run(self, first: int):
        self.visit(self.tree.root, np.arange(len(self.queries)))
        windows = self.high.shape[1]
        slot, ids, scores = self.best
        return slot // windows + first, slot % windows, ids, scores.astype(np.int64)

    def visit(self, node: Node, active: np.ndarray) -> None:
        """Search a subtree, each query first where its nearest split point is."""
        if node.split is None:
            for i in range(0, len(node.rows), 2 * LEAF):
                self.compare(node.rows[i : i + 2 * LEAF], active)
            return
        distances = node.split.from_queries(self.queries[active], self.sizes[active])
        nearest = distances.argmin(axis=1)
        for home in (True, False):
            for child, below in enumerate(node.children):
                mine = np.flatnonzero((nearest == child) == home)
                asking = active[mine]
                near, far = node.split.ring(self.sizes[asking], self.floor[asking].min(axis=1), self.high[asking].max(axis=1))
                mine = mine[node.split.may_hold(distances[mine], near, far, child)]
                if len(mine):
                    self.visit(below, active[mine])

    def compare(self, rows: np.ndarray, active: np.ndarray) -> None:
        tree, k, windows = self.tree, self.k, self.high.shape[1]
        tree.compared += len(rows) * len(active)
        scores = self.queries[active] @ tree.vectors[rows].T
        fits = (self.labels[active][:, None] == tree.labels[rows]) == self.same
        fits &= self.numbers[active][:, None] != tree.numbers[rows]
        new = [self.best]
        for w in range(windows):
            inside = fits & (scores >= self.floor[active, w][:, None]) & (scores <= self.high[active, w][:, None])
            if np.count_nonzero(inside) > 2 * k * len(active) and len(rows) > k:
                least = np.partition(np.where(inside, scores, -np.inf), -k, axis=1)[:, -k]
                inside &= scores >= least[:, None]
            q, r = np.nonzero(inside)
            new.append([active[q] * windows + w, tree.ids[rows[r]], scores[q, r]])
        slot, ids, values = (np.concatenate(part) for part in zip(*new, strict=True))
        if len(slot) == len(self.best[0]):
            return
        order = np.lexsort((ids, -values, slot))
        slot, ids, values = slot[order], ids[order], values[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        last = rank == k - 1
        floor = self.floor.reshape(-1)
        floor[slot[last]] = np.maximum(floor[slot[last]], values[last])
        self.best = [part[rank < k] for part in (slot, ids, values)]
