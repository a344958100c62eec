"""Approximate nearest neighbour search in three dimensions using space-filling curves.

Points that are close in space are usually close on a Z-order curve. Sorting by the curve gives each
task an equal-sized, compact partition regardless of skew, and shifted copies of the curve recover
neighbours missed at its discontinuities (Liao, Lopez and Leutenegger, "High dimensional similarity
search with space filling curves", 2001).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyloom.functions.sphere import AXES
from skyloom.functions.sql import named
from skyloom.functions.z_order import z_order
from skyloom.operators.ordered import with_row_index
from skyloom.runtime import materialize, register_module_by_value

register_module_by_value(__name__)

# Shifting by thirds keeps the curves' discontinuities apart at every scale.
_CURVES = 3
_CURVE_BITS = 48
_RUN_POINTS = 64
_RUNS_PER_BLOCK = 64


def find_approximate_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Return `k` approximate nearest neighbours per `id`, as `rank`, `neighbour` and `gap`.

    `points` must have a bigint `id` and a `position`. `gap` is the exact distance; only the choice
    of neighbours is approximate. That choice depends only on the order of the points along the
    curves, not on partitioning.
    """
    points = materialize(points.select("id", "position.*"))
    (extent,) = points.selectExpr("max(greatest(abs(x), abs(y), abs(z)))").first()
    replicas = points.selectExpr("*", f"explode(sequence(0, {_CURVES - 1})) as curve")
    width = 2.001 * (extent or 1.0)
    shifted = [f"({axis} / {width!r}d + 0.5d + curve / {_CURVES}) / 2" for axis in AXES]
    indexed, _ = with_row_index(
        replicas, ["curve", *z_order(shifted, _CURVE_BITS), "id"]
    )
    # Replicate the first and last run of each block to the adjacent block.
    block_ids = (
        f"sequence((run - 1) div {_RUNS_PER_BLOCK}, (run + 1) div {_RUNS_PER_BLOCK})"
    )
    return (
        indexed.selectExpr(
            "curve", "place", "id", *AXES, f"place div {max(_RUN_POINTS, k)} as run"
        )
        .selectExpr("*", f"explode({block_ids}) as block")
        .groupBy("curve", "block")
        .applyInArrow(
            lambda block: _search_block(k, block), "id long, gap double, neighbour long"
        )
        .groupBy("id")
        .agg(
            *named(
                best=f"slice(sort_array(collect_set(struct(gap, neighbour))), 1, {k})"
            )
        )
        .selectExpr("id", "posexplode(best) as (place, found)")
        .selectExpr("id", "place + 1 as rank", "found.neighbour", "found.gap")
    )


def _search_block(k: int, block: pa.Table) -> pa.Table:
    """Find each point's `k` nearest neighbours within its own run and the adjacent runs."""
    block = block.sort_by("place")
    ids = block["id"].to_numpy()
    runs = block["run"].to_numpy()
    xyz = [block[axis].to_numpy() for axis in AXES]
    point_idx = [np.zeros(0, int)]
    neighbour_idx = [np.zeros(0, int)]
    distances = [np.zeros(0)]
    for run in np.unique(runs[runs // _RUNS_PER_BLOCK == block["block"][0].as_py()]):
        start, run_start, run_stop, stop = np.searchsorted(runs, run + np.arange(-1, 3))
        query_idx, n_neighbours = np.arange(run_start, run_stop), min(
            k, stop - start - 1
        )
        sq_distances = sum(
            (axis[query_idx, None] - axis[start:stop]) ** 2 for axis in xyz
        )
        sq_distances[query_idx - run_start, query_idx - start] = np.inf
        nearest = np.argpartition(sq_distances, n_neighbours, axis=1)[:, :n_neighbours]
        point_idx.append(query_idx.repeat(n_neighbours))
        neighbour_idx.append(nearest.ravel() + start)
        distances.append(
            np.sqrt(np.take_along_axis(sq_distances, nearest, axis=1)).ravel()
        )
    point_idx, neighbour_idx, distances = map(
        np.concatenate, (point_idx, neighbour_idx, distances)
    )
    return pa.table(
        {"id": ids[point_idx], "gap": distances, "neighbour": ids[neighbour_idx]}
    )
