"""Union-find over the links that one task finds, to return a spanning forest instead of all pairs."""

from __future__ import annotations

import numpy as np


class LinkForest:
    """Groups items (by position in ``names``) as batches of links arrive."""

    def __init__(self, names: np.ndarray):
        self.names = names
        self.parent = np.arange(len(names))

    def roots(self, items: np.ndarray) -> np.ndarray:
        found = self.parent[items]
        while True:
            above = self.parent[found]
            if np.array_equal(above, found):
                return found
            found = above

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        if not len(left):
            return
        a, b = self.roots(left), self.roots(right)
        apart = a != b
        if apart.any():
            for x, y in np.unique(np.stack([a[apart], b[apart]], axis=1), axis=0).tolist():
                x, y = self._root(x), self._root(y)
                if x != y:
                    self.parent[max(x, y)] = min(x, y)

    def _root(self, item: int) -> int:
        while self.parent[item] != item:
            self.parent[item] = item = self.parent[self.parent[item]]
        return item

    def edges(self) -> np.ndarray:
        """(name, name of the group's root) for each item that isn't a root."""
        roots = self.roots(np.arange(len(self.parent)))
        moved = np.nonzero(roots != np.arange(len(roots)))[0]
        return np.stack([self.names[moved], self.names[roots[moved]]], axis=1)
