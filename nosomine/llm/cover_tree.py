"""Cover trees over blocks of vectors, and dual-tree maximum inner product search.

The tree follows Beygelzimer, Kakade and Langford (2006); the search follows Curtin and Ram (2014).
"""

from collections.abc import Iterator

import numpy as np

from nosomine.functions.arrays import concat_ranges, run_offsets
from nosomine.llm.vectors import squared_norms

_BASE = 1.3
_LEAF_SIZE = 32

# Relative to the largest possible inner product; well above any floating-point rounding error.
_TOLERANCE = 1e-9


class CoverTree:
    """A tree of nested balls, each centred on one of its points. Node 0 is the root.

    A node's children cover its points with radii smaller by a factor of ``_BASE``. Their centres
    are separated by more than that reduced radius, and the first child shares the parent's centre.

    Attributes:
        points: The points, reordered so that each node's are contiguous, with its centre first.
        order: The input index of each point.
        starts, sizes: Each node's range in ``points``.
        radii: The distance from each node's centre to its farthest point.
        first_children, n_children: Each node's range of child nodes.
    """

    def __init__(self, points: np.ndarray) -> None:
        points = points.astype(np.float64)
        self.order = np.arange(len(points))
        starts = [0]
        sizes = [len(points)]
        radii = []
        first_children = []
        for start, size in zip(starts, sizes):
            members = self.order[start : start + size]
            centred = points[members] - points[members[0]]
            sq_dists = squared_norms(centred)
            radii.append(np.sqrt(sq_dists.max()))
            first_children.append(len(starts))
            if size > _LEAF_SIZE:
                order, offsets = _partition_points(centred, sq_dists)
                members[:] = members[order]
                starts.extend(start + offsets[:-1])
                sizes.extend(np.diff(offsets))
        self.points = points[self.order]
        self.starts = np.array(starts)
        self.sizes = np.array(sizes)
        self.radii = np.array(radii)
        self.first_children = np.array(first_children)
        self.n_children = np.diff(first_children, append=len(starts))
        self.centres = self.points[self.starts]
        self.centre_norms = np.sqrt(squared_norms(self.centres))

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of the given nodes."""
        return concat_ranges(self.first_children[nodes], self.n_children[nodes])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices into ``points`` of all points under the given nodes."""
        return concat_ranges(self.starts[nodes], self.sizes[nodes])

    def top_nodes(self, count: int) -> np.ndarray:
        """Expand nodes, largest radius first, and return up to ``count`` with the most points."""
        nodes = np.array([0])
        while len(nodes) < count and self.n_children[nodes].any():
            widest = np.where(
                self.n_children[nodes] > 0, self.radii[nodes], -1
            ).argmax()
            nodes = np.append(np.delete(nodes, widest), self.children(nodes[[widest]]))
        return nodes[np.argsort(-self.sizes[nodes], kind="stable")[:count]]


def _partition_points(
    points: np.ndarray, sq_norms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Partition centred points by farthest-first traversal. Return the order and child offsets."""
    if not sq_norms.any():
        order = np.arange(len(points))
        return order, run_offsets(order // _LEAF_SIZE)
    sq_radius = sq_norms.max() / _BASE**2
    min_sq_dists = sq_norms.copy()
    centres = np.zeros(len(points), np.int64)
    min_sq_dists[0] = -np.inf
    while min_sq_dists[farthest := min_sq_dists.argmax()] > sq_radius:
        sq_dists = sq_norms + sq_norms[farthest] - 2 * (points @ points[farthest])
        sq_dists[farthest] = -np.inf
        centres[sq_dists < min_sq_dists] = farthest
        np.minimum(min_sq_dists, sq_dists, out=min_sq_dists)
    order = np.lexsort((min_sq_dists, centres))
    return order, run_offsets(centres[order])


class DualTreeSearch:
    """Top-k inner product search that traverses a query tree and a data tree together.

    Each query node tracks a cover set: the data nodes that may still contain a top-``k`` match for
    one of its queries. ``n_products`` counts the inner products computed between leaves.
    """

    def __init__(self, queries: np.ndarray, data: np.ndarray, k: int) -> None:
        # Normalizing a query does not change its top matches, and unit vectors cluster tighter.
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        self._queries = CoverTree(queries / np.where(norms > 0, norms, 1))
        self._data, self._k = CoverTree(data), k
        self._kth_scores = np.full(len(queries), -np.inf)
        self._slack = _TOLERANCE * (self._data.centre_norms[0] + self._data.radii[0])
        self.n_products = 0

    def finalists(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index and top-``k`` data indices, plus ties within the tolerance."""
        stack = [(0, np.array([0]))]
        while stack:
            node, cover = stack.pop()
            group = self._queries.members([node])
            cover, bounds = self._narrow(node, group, cover)
            if self._queries.n_children[node]:
                stack.extend((child, cover) for child in self._queries.children([node]))
            else:
                yield from self._scan(group, cover, bounds)

    def _narrow(
        self, node: int, group: np.ndarray, cover: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Prune the cover set and expand its nodes down to the scale of the query node."""
        queries, data = self._queries, self._data
        radius = queries.radii[node]
        scale = radius if queries.n_children[node] else 0
        while True:
            centre_scores = data.centres[cover] @ queries.centres[node]
            best_nodes = cover[np.argsort(centre_scores)[-2 * self._k :]]
            self._raise_kth(group, queries.points[group] @ data.centres[best_nodes].T)
            bounds = (
                centre_scores
                + radius * data.centre_norms[cover]
                + data.radii[cover] * (queries.centre_norms[node] + radius)
            )
            keep_mask = bounds >= self._worst_kth(group)
            cover = cover[keep_mask]
            bounds = bounds[keep_mask]
            expand_mask = (data.n_children[cover] > 0) & (data.radii[cover] >= scale)
            if not expand_mask.any():
                return cover, bounds
            cover = np.concatenate(
                [cover[~expand_mask], data.children(cover[expand_mask])]
            )

    def _scan(
        self, group: np.ndarray, leaves: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Score leaves in growing batches, highest upper bound first, until the rest are pruned."""
        order = np.argsort(-bounds)
        seen = np.empty(0, np.int64)
        scores = np.empty((len(group), 0))
        batch_size = 8
        while len(order):
            members = self._data.members(leaves[order[:batch_size]])
            seen = np.concatenate([seen, self._data.order[members]])
            scores = np.hstack(
                [scores, self._queries.points[group] @ self._data.points[members].T]
            )
            self._raise_kth(group, scores)
            order = order[batch_size:][
                bounds[order[batch_size:]] >= self._worst_kth(group)
            ]
            batch_size *= 4
        self.n_products += scores.size
        for query, query_scores in zip(group, scores):
            is_candidate = query_scores >= self._kth_scores[query] - self._slack
            yield self._queries.order[query], seen[is_candidate]

    def _raise_kth(self, group: np.ndarray, scores: np.ndarray) -> None:
        """Update each query's k-th best score. The scored data points must be distinct."""
        if scores.shape[1] >= self._k:
            kth = np.partition(scores, -self._k, axis=1)[:, -self._k]
            self._kth_scores[group] = np.maximum(self._kth_scores[group], kth)

    def _worst_kth(self, group: np.ndarray) -> float:
        return self._kth_scores[group].min() - self._slack
