"""Reorder the points of a stroke to remove self-intersections.

Reversing the segment between two crossing edges removes the crossing (a 2-opt move). Each move
shortens the stroke, which guarantees termination. This gives an initial solution that lacks some
of the original edges. A local search then tries to restore each missing edge: it cuts the stroke
at the few nearest edges and tries every way of reconnecting the segments. It stops when no more
edges can be restored, so its cost grows with the stroke's size and the number of crossings.
"""

from collections import Counter
from itertools import combinations, pairwise

import numpy as np

from skyloom.operators.arcs import COLLINEAR_TOLERANCE
from skyloom.operators.box_pages import norm
from skyloom.runtime import register_module_by_value

register_module_by_value(__name__)

# Edges cut per search step. The search is exhaustive for strokes with at most this many edges.
_N_CUTS = 8


def untangle(
    stars: list, vectors: np.ndarray, n_orders: int = 1
) -> tuple[list[list[int]], int]:
    """Return crossing-free point orders with unchanged endpoints, and their preserved edge count.

    Among the orders found to preserve the most edges, the `n_orders` shortest are returned,
    shortest first. Points without a position (NaN) cause no crossings and get no new edges.
    """
    stroke = _Stroke(stars, vectors)
    best_orders = [two_opt_order(vectors)]
    n_missing = stroke.lost(best_orders[0]).total()
    prev_n_missing = None
    visited = set()
    while n_missing != prev_n_missing:
        prev_n_missing = n_missing
        for edge in pairwise(range(len(stars))):
            if stroke.named(*edge) not in stroke.lost(best_orders[0]):
                continue
            cuts = stroke.cuts_near(best_orders[0], edge)
            if (neighbourhood := hash((*best_orders[0], *cuts))) in visited:
                continue
            visited.add(neighbourhood)
            new_n_missing, orders = stroke.rejoined(best_orders[0], cuts, n_orders)
            candidates = orders if new_n_missing < n_missing else orders + best_orders
            best_orders = sorted(
                map(list, {*map(tuple, candidates)}), key=stroke.rating
            )[:n_orders]
            n_missing = new_n_missing
    return best_orders, len(stars) - 1 - n_missing


def two_opt_order(vectors: np.ndarray) -> list[int]:
    """Return a crossing-free point order using only 2-opt moves."""
    order = np.arange(len(vectors))
    unchecked = np.ones(len(vectors) - 1, bool)
    while unchecked.any():
        edge = unchecked.argmax()
        arcs = vectors[_order_to_edges(order)]
        crossing_edges = np.flatnonzero(_crossing_matrix(arcs[[edge]], arcs))
        if not crossing_edges.size:
            unchecked[edge] = False
            continue
        # Reverse the smallest loop first to minimise changes to the original stroke.
        first, last = sorted(
            (edge, crossing_edges[np.abs(crossing_edges - edge).argmin()])
        )
        order[first + 1 : last + 1] = order[last:first:-1]
        unchecked[first + 1 : last] = unchecked[last - 1 : first : -1]
        unchecked[[first, last]] = True
    return order.tolist()


class _Stroke:
    """The original stroke, used as the baseline for scoring alternative point orders."""

    def __init__(self, stars: list, vectors: np.ndarray):
        self.stars, self.vectors = stars, vectors
        self.drawn = Counter(self.named(*edge) for edge in pairwise(range(len(stars))))

    def named(self, a: int, b: int) -> frozenset:
        """Return an edge key built from its stars, since a stroke may revisit a star."""
        return frozenset((self.stars[a], self.stars[b]))

    def lost(self, *segments: list[int]) -> Counter:
        """Return the original edges that are missing from `segments`."""
        return self.drawn - Counter(
            self.named(*edge) for s in segments for edge in pairwise(s)
        )

    def rating(self, order: list[int]) -> tuple:
        return np.nansum(norm(np.diff(self.vectors[order], axis=0))).round(12), order

    def cuts_near(self, order: list[int], edge: tuple[int, int]) -> list[int]:
        """Return the indices of the edges to cut when trying to restore a missing `edge`.

        Edges incident to its endpoints rank first, then edges that cross it, then nearby edges,
        with a preference for those not in the original stroke.
        """
        edges = _order_to_edges(order)
        target_arc = self.vectors[list(edge)]
        arcs = self.vectors[edges]
        cosine_similarity = np.nan_to_num(arcs @ target_arc.T, nan=-1).max(axis=(1, 2))
        is_original = np.array(
            [self.named(*edge) in self.drawn for edge in pairwise(order)]
        )
        # Cutting an original edge risks losing it, so it must be much closer to be selected.
        distances = (1 - cosine_similarity) * np.where(is_original, 16, 1)
        crosses_target = _crossing_matrix(target_arc[None], arcs)[0]
        ranking = np.lexsort(
            [distances, ~crosses_target, ~np.isin(edges, edge).any(axis=1)]
        )
        return sorted(ranking[:_N_CUTS].tolist())

    def rejoined(
        self, order: list[int], cuts: list[int], n_orders: int
    ) -> tuple[int, list]:
        """Reconnect the segments between `cuts` using a branch-and-bound search.

        Returns the minimum number of missing edges and the shortest orders that achieve it.
        """
        segments = [
            order[a + 1 : b + 1] for a, b in pairwise([-1, *cuts, len(order) - 1])
        ]
        first, *inner, last = segments
        missing, connections = self.lost(*segments), self._joins(order, cuts)
        min_missing, solutions = self.lost(order).total(), []

        def extend_path(
            path: list,
            remaining: list,
            blocked_mask: int,
            n_missing: int,
            length: float,
        ) -> None:
            nonlocal min_missing, solutions
            candidates = [
                (s[::step], s) for s in remaining for step in (1, -1)[: len(s)]
            ] or [(last, last)]
            for oriented, segment in candidates:
                if not (connection := connections.get((path[-1][-1], oriented[0]))):
                    continue
                edge_key, edge_bit, crossing_mask, chord = connection
                is_restored = missing[edge_key] > 0
                if (
                    blocked_mask & edge_bit
                    or not (is_restored or chord)
                    or n_missing - is_restored - len(remaining) > min_missing
                ):
                    continue
                if not remaining:
                    solutions = (
                        solutions if n_missing - is_restored == min_missing else []
                    )
                    min_missing = n_missing - is_restored
                    solutions.append((length + chord, [*path, oriented]))
                    continue
                missing[edge_key] -= is_restored
                rest = [other for other in remaining if other is not segment]
                extend_path(
                    [*path, oriented],
                    rest,
                    blocked_mask | crossing_mask,
                    n_missing - is_restored,
                    length + chord,
                )
                missing[edge_key] += is_restored

        extend_path([first], inner, 0, missing.total(), 0.0)
        return min_missing, [sum(path, []) for _, path in sorted(solutions)[:n_orders]]

    def _joins(self, order: list[int], cuts: list[int]) -> dict[tuple, tuple]:
        """Find the segment endpoint pairs that can be connected without crossing an uncut edge.

        Each pair maps to its edge key, its bit flag, a bitmask of the connections it crosses, and
        its chord length (0 if unknown).
        """
        edges = _order_to_edges(order)
        pairs = np.array(list(combinations(np.unique(edges[cuts]), 2)))
        uncut_arcs = self.vectors[np.delete(edges, cuts, axis=0)]
        pairs = pairs[~_crossing_matrix(self.vectors[pairs], uncut_arcs).any(axis=1)]
        arcs, connections = self.vectors[pairs], {}
        packed_crossings = np.packbits(
            _crossing_matrix(arcs, arcs), axis=1, bitorder="little"
        )
        chords = np.nan_to_num(norm(arcs[:, 1] - arcs[:, 0])).tolist()
        for i, (a, b) in enumerate(pairs.tolist()):
            crossing_mask = int.from_bytes(packed_crossings[i], "little")
            connections[a, b] = connections[b, a] = (
                self.named(a, b),
                1 << i,
                crossing_mask,
                chords[i],
            )
        return connections


def _order_to_edges(order) -> np.ndarray:
    return np.stack([order[:-1], order[1:]], axis=1)


def _crossing_matrix(arcs: np.ndarray, other_arcs: np.ndarray) -> np.ndarray:
    """Return a boolean matrix of which `arcs` cross `other_arcs`, as in `find_crossing_arcs`."""
    tolerance = COLLINEAR_TOLERANCE * np.add.outer(
        *(norm(x[:, 1] - x[:, 0]) for x in (arcs, other_arcs))
    )

    def compute_orientations(lines: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
        normals = np.cross(lines[:, 0], lines[:, 1] - lines[:, 0])
        return np.einsum("lk,epk->ple", normals, endpoints)

    (other_start, other_end), (start, end) = compute_orientations(
        arcs, other_arcs
    ), compute_orientations(other_arcs, arcs).swapaxes(1, 2)
    orientations = np.stack([-other_start, other_end, start, -end])
    return (orientations > tolerance).all(axis=0) | (orientations < -tolerance).all(
        axis=0
    )
