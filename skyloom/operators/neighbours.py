"""Exact neighbour searches on the sphere.

Fixed-radius searches bin unit vectors into a three-dimensional grid and equi-join on the grid cell,
which avoids special cases at RA 0 and the poles. Nearest neighbour searches use a box tree. Probes
(query points) store their vector in `position`, and the points being searched store theirs in
`other_position`.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyloom.functions import sphere
from skyloom.functions.sql import named
from skyloom.operators.box_pages import Page, to_matrix
from skyloom.operators.box_tree import PAGE_ITEMS, build_box_tree, coordinates_expr
from skyloom.operators.joins import lookup
from skyloom.operators.ordered import top_k
from skyloom.runtime import register_module_by_value

register_module_by_value(__name__)

# At this cell size a probe visits fewer than five cells on average, which together contain about
# eight times as many points as its search radius does.
_CELL_SIZE_FACTOR = 3


def join_within_distance(
    probes: DataFrame, points: DataFrame, radius: float
) -> DataFrame:
    """Return all probe-point pairs whose Euclidean distance is at most `radius`."""
    cell_size = f"{radius * _CELL_SIZE_FACTOR!r}d"
    cell_coords = ", ".join(
        f"floor(other_position.{axis} / {cell_size})" for axis in sphere.AXES
    )
    binned_points = points.selectExpr("*", f"xxhash64({cell_coords}) as cube")
    for axis in sphere.AXES:
        low, high = (
            f"floor((position.{axis} {sign} {radius!r}d) / {cell_size})"
            for sign in "-+"
        )
        probes = probes.selectExpr("*", f"explode(sequence({low}, {high})) as _{axis}")
    # Size estimates ignore the exploded probe rows, so force a sort-merge join over a broadcast.
    return (
        probes.selectExpr("* except (_x, _y, _z)", "xxhash64(_x, _y, _z) as cube")
        .join(binned_points.hint("merge"), "cube")
        .where(
            f"{sphere.euclidean_distance('position', 'other_position')} <= {radius!r}d"
        )
        .drop("cube")
    )


def join_within_angle(
    probes: DataFrame, points: DataFrame, degrees: float
) -> DataFrame:
    """Return all probe-point pairs at most `degrees` apart, with their separation in `sep_deg`."""
    return (
        join_within_distance(
            probes, points, sphere.angle_to_chord(degrees) * (1 + 1e-9)
        )
        .selectExpr(
            "*", f"{sphere.angular_separation('position', 'other_position')} as sep_deg"
        )
        .where(f"sep_deg <= {degrees!r}d")
    )


def find_k_nearest(
    probes: DataFrame,
    points: DataFrame,
    id_col: str,
    k: int,
    page_size: int = PAGE_ITEMS,
) -> DataFrame:
    """Join each probe to its `k` nearest points, adding `rank`, `id_col` and `sep_deg`.

    There is no distance limit. A box is pruned if it is farther away than `k` known points, so a
    probe next to a dense cluster only searches the cluster's near edge.
    """
    # Among points with identical positions, only the first k by ID can appear in a result.
    points = top_k(points, ["other_position"], [id_col], k, "rank")
    tree = build_box_tree(
        points.select(id_col, "other_position"), ["other_position"], (), page_size
    )
    candidates = tree.search(
        probes.select("position")
        .distinct()
        .selectExpr("*", coordinates_expr("position")),
        partial(find_nearest, k),
        returned=[id_col, "other_position"],
    )
    separation = sphere.angular_separation("probe.position", "point.other_position")
    pairs = candidates.selectExpr(
        "probe.position", f"point.{id_col}", f"{separation} as sep_deg"
    )
    nearest = (
        top_k(pairs, ["position"], ["sep_deg", id_col], k, "rank")
        .groupBy("position")
        .agg(*named(found=f"collect_list(struct(rank, {id_col}, sep_deg))"))
    )
    joined = lookup(probes, nearest, ["position"], "inner")
    return joined.selectExpr("* except (found)", "inline(found)")


def find_nearest(k: int, page: Page, probes: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Return the page items that may contain one of each probe's `k` nearest points."""
    positions = to_matrix(probes["at"])

    def get_bounds(
        depth: int, probe_idx: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pos = positions.take(probe_idx, 0)
        return page.distances(depth, nodes, pos)[0], page.sample_distances(
            depth, nodes, pos
        )

    return page.cheapest(np.arange(len(probes)), get_bounds, k)
