"""Find crossing great-circle arcs using a bounding-box tree instead of pairwise comparison.

Each arc is indexed as a 6D point made of its two endpoints, so a box groups arcs of similar
position, length and direction. A whole box can be pruned when its arcs are far from the probe arc,
run parallel to it, or radiate from one of its endpoints.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyloom.operators.box_pages import Page, dot, to_matrix, norm
from skyloom.operators.box_tree import PAGE_ITEMS, build_box_tree
from skyloom.runtime import register_module_by_value

register_module_by_value(__name__)

# Unit vectors have about 1e-16 of rounding error, so offsets below this count as on the circle.
COLLINEAR_TOLERANCE = 1e-14


def find_crossing_arcs(
    arcs: DataFrame, keys: Sequence[str], arcs_per_page: int = PAGE_ITEMS
) -> DataFrame:
    """Return the pairs `arc` < `other_arc` in each group that cross strictly inside both arcs.

    `arcs` must have an `arc` id that is unique within its group, and unit vectors `start` and `end`
    that are neither equal nor antipodal. Arcs that only touch, share an endpoint or lie on the
    same great circle do not count as crossing.
    """
    tree = build_box_tree(
        arcs.select(*keys, "arc", "start", "end"), ["start", "end"], keys, arcs_per_page
    )
    matches = tree.search(
        tree.points.select(*keys, "arc", "at"), find_crossings, ["arc"]
    )
    return matches.selectExpr(
        *(f"probe.{key}" for key in keys),
        "least(probe.arc, point.arc) as arc",
        "greatest(probe.arc, point.arc) as other_arc",
    )


def find_crossings(page: Page, probes: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Find the items in `page` that may contain an arc crossing a probe from right to left."""
    arcs, groups = np.hsplit(to_matrix(probes["at"]), [6])
    probe_min, probe_max = _arc_bounding_box(arcs, arcs)

    def should_visit(depth: int, probe: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        low = page.low[depth].take(nodes, 0)
        high = page.high[depth].take(nodes, 0)
        mask = ((low[:, 6:] <= groups[probe]) & (groups[probe] <= high[:, 6:])).all(
            axis=1
        )
        probe = probe[mask]
        low = low[mask, :6]
        high = high[mask, :6]
        node_min, node_max = _arc_bounding_box(low, high)
        overlaps = (
            (node_min <= probe_max[probe]) & (probe_min[probe] <= node_max)
        ).all(axis=1)
        mask[mask] = overlaps
        mask[mask] = may_cross_leftwards(
            arcs[probe[overlaps]], low[overlaps], high[overlaps]
        )
        return mask

    return page.descend(len(probes), should_visit)


def may_cross_leftwards(
    arcs: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Test whether an arc with endpoints in [`low`, `high`] may cross each of `arcs` leftwards.

    The candidate must pass from the given arc's right to its left, while the given arc passes from
    the candidate's left to its right. The test is exact if `low` equals `high`.

    Exactly one of two crossing arcs satisfies this, so each pair is reported once. Arcs whose great
    circles meet only on the far side of the sphere fail one half of the test.
    """
    (a, b), (start, end) = np.hsplit(arcs, 2), np.hsplit((low + high) / 2, 2)
    start_half_width, end_half_width = np.hsplit(
        (high - low) / 2 + 1e-15 * (high > low), 2
    )
    start_radius = norm(start_half_width)
    end_radius = norm(end_half_width)
    min_chord = (norm(end - start) - start_radius - end_radius).clip(min=0)
    tolerance = COLLINEAR_TOLERANCE * (norm(b - a) + min_chord)
    # Use `b - a` rather than `b` in the cross product to preserve precision for short arcs.
    normal = np.cross(a, b - a)

    def may_lie_on_side(point: np.ndarray, side: int) -> np.ndarray:
        to_start, to_end = start - point, end - point
        error_bound = start_radius * (norm(to_end) + end_radius) + end_radius * norm(
            to_start
        )
        return side * dot(point, np.cross(to_start, to_end)) + error_bound > tolerance

    return (
        (dot(normal, a - start) + dot(abs(normal), start_half_width) > tolerance)
        & (dot(normal, end - a) + dot(abs(normal), end_half_width) > tolerance)
        & may_lie_on_side(a, 1)
        & may_lie_on_side(b, -1)
    )


def _arc_bounding_box(
    low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 3D bounding box for arcs with endpoints in [`low`, `high`], padded for curvature."""
    box_min = np.minimum(*np.hsplit(low, 2))
    box_max = np.maximum(*np.hsplit(high, 2))
    padding = dot(box_max - box_min, box_max - box_min)[:, None] / 4 + 1e-15
    return box_min - padding, box_max + padding
