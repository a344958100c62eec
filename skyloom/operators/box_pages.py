"""Task-side box tree search, vectorised over a batch of probes against a single page."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from skyloom.runtime import register_module_by_value

register_module_by_value(__name__)

_FAN_OUT = 4


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert an array of equal-length lists to a matrix with one row per list."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def dot(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", u, v)


def norm(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(dot(vectors, vectors))


class Page:
    """An in-memory bounding box tree in which each node covers a contiguous range of children.

    Depth 0 is the root, and the leaves are the `items`.
    """

    def __init__(self, items: pa.RecordBatch):
        self.items = items = items.take(_kd_tree_order(to_matrix(items["sample"])))
        self.low = self.rolled_up(np.minimum, to_matrix(items["low"]))
        self.high = self.rolled_up(np.maximum, to_matrix(items["high"]))
        self.samples = to_matrix(items["sample"])

    @staticmethod
    def rolled_up(reducer: np.ufunc, values: np.ndarray) -> list[np.ndarray]:
        """Aggregate the items' `values` per node, returning one array per depth, root first."""
        levels = [values]
        while len(levels[0]) > 1:
            levels.insert(
                0, reducer.reduceat(levels[0], range(0, len(levels[0]), _FAN_OUT))
            )
        return levels

    def distances(
        self, depth: int, nodes: np.ndarray, pos: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the minimum and maximum distance from `pos` to each node's bounding box."""
        below = self.low[depth].take(nodes, 0) - pos
        above = pos - self.high[depth].take(nodes, 0)
        return norm(np.maximum(below, above).clip(min=0)), norm(
            np.minimum(below, above)
        )

    def sample_distances(
        self, depth: int, nodes: np.ndarray, pos: np.ndarray
    ) -> np.ndarray:
        """Return the distance from `pos` to each node's sample, which is an actual data point."""
        return norm(
            self.samples.take(nodes * _FAN_OUT ** (len(self.low) - 1 - depth), 0) - pos
        )

    def descend(self, n_probes: int, should_visit: Callable) -> dict[str, np.ndarray]:
        """Traverse the tree and return the `probe` and `item` index pairs that reach a leaf.

        `should_visit(depth, probes, nodes)` returns a mask of the pairs to keep at each depth.
        """
        probes = np.arange(n_probes)
        nodes = np.zeros(n_probes, int)
        for depth, boxes in enumerate(self.low):
            children = (nodes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
            valid_idx = np.flatnonzero(children < len(boxes))
            probes = probes[valid_idx // _FAN_OUT]
            nodes = children[valid_idx]
            visit_idx = np.flatnonzero(should_visit(depth, probes, nodes))
            probes = probes[visit_idx]
            nodes = nodes[visit_idx]
        return {"probe": probes, "item": nodes}

    def cheapest(
        self, query_ids: np.ndarray, bounds_fn: Callable, k: int
    ) -> dict[str, np.ndarray]:
        """Find the items that may contain a query's `k` lowest-cost points, including ties.

        `query_ids` maps each probe to its query. `bounds_fn(depth, probes, nodes)` returns a lower
        bound on the cost of every point in a node and an upper bound on that of at least one.
        """

        def should_visit(
            depth: int, probes: np.ndarray, nodes: np.ndarray
        ) -> np.ndarray:
            lower, upper = bounds_fn(depth, probes, nodes)
            order = np.lexsort((upper, query_ids[probes]))
            start, stop = (
                np.searchsorted(query_ids[probes][order], query_ids, side)
                for side in ("left", "right")
            )
            cutoff = np.append(upper[order], np.inf)[
                np.where(start + k <= stop, start + k - 1, -1)
            ]
            return (lower <= cutoff[probes] * (1 + 1e-12)) & (lower < np.inf)

        return self.descend(len(query_ids), should_visit)


def _kd_tree_order(points: np.ndarray) -> np.ndarray:
    """Return indices in k-d tree order, splitting on the widest axis so nodes do not overlap."""
    order = indices = np.arange(len(points))
    size = 1 << (len(points) - 1).bit_length()
    while size > _FAN_OUT:
        ordered = points[order]
        starts = indices[::size]
        segment = indices // size
        extents = np.maximum.reduceat(ordered, starts) - np.minimum.reduceat(
            ordered, starts
        )
        order = order[
            np.lexsort((ordered[indices, extents.argmax(axis=1)[segment]], segment))
        ]
        size //= 2
    return order
