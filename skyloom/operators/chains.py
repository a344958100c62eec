"""Friends-of-friends (single-linkage) clustering on the sphere.

Points are binned into cubic grid cells small enough that all points in a cell are linked, which
reduces the problem to linking cells. One close pair is enough to link two cells. Comparing a sample
point from each resolves most cases. The remaining cells are subdivided until a close pair is found
or their bounding boxes rule one out, so the pairs within a dense cluster are never enumerated.
"""

import math

from pyspark.sql import DataFrame

from skyloom.functions import sphere
from skyloom.functions.sql import named, struct
from skyloom.operators.graph import connected_components
from skyloom.operators.joins import lookup, anti_join
from skyloom.operators.neighbours import join_within_distance
from skyloom.runtime import materialize, write_scratch_table, union_all

_CELLS_PER_AXIS = 2**21
_SPLIT_PER_AXIS = 4
# A cell with at most this many points is split directly into individual points.
_SMALL_CELL_POINTS = 16


def cluster_by_distance(points: DataFrame, degrees: float) -> DataFrame:
    """Return the points within `degrees` of another point, with their cluster ID in `chain`.

    `points` must have a unit vector column `position`. Its other columns are preserved.
    """
    linking_length = sphere.angle_to_chord(degrees)
    side = linking_length / math.sqrt(3) * (1 - 1e-9)
    if 2 / side >= _CELLS_PER_AXIS - 2:
        raise ValueError(
            f"a linking length of {degrees} degrees is too small to number its cubes"
        )
    x, y, z = (
        f"(floor(position.{i} / {side!r}d) + {_CELLS_PER_AXIS // 2})"
        for i in sphere.AXES
    )
    points = points.selectExpr(
        "*", f"({x} * {_CELLS_PER_AXIS} + {y}) * {_CELLS_PER_AXIS} + {z} as node"
    )
    members = points.selectExpr("node", "position", "0L as parent", "0L as part")
    cells = materialize(_boxes(members))
    midpoint = struct(
        **{axis: f"(box.low.{axis} + box.high.{axis}) / 2" for axis in sphere.AXES}
    )
    pairs = join_within_distance(
        cells.selectExpr("node as a", "box as box_a", f"{midpoint} as position"),
        cells.selectExpr("node as b", "box as box_b", f"{midpoint} as other_position"),
        2 * linking_length,
    )
    components = connected_components(
        _find_cell_edges(pairs.where("a < b"), members, degrees, side)
    )
    clusters = (
        cells.join(components, "node", "left")
        .where("component is not null or box.n > 1")
        .selectExpr("node", "coalesce(component, node) as chain")
    )
    return lookup(points, clusters, ["node"], "inner").drop("node")


def _find_cell_edges(
    pairs: DataFrame, members: DataFrame, degrees: float, side: float
) -> DataFrame:
    """Return a subset of the edges between cells that is sufficient to preserve connectivity."""
    edge_dfs = []
    while True:
        classified = write_scratch_table(_classify_box_pairs(pairs, degrees))
        edge_dfs.append(classified.where("is_linked").select("a", "b"))
        unresolved = classified.where("not is_linked")
        if unresolved.isEmpty():
            return union_all(edge_dfs)
        if len(edge_dfs) > 1:
            unresolved = anti_join(unresolved, edge_dfs[-1], ["a", "b"])
            members = write_scratch_table(members)
        else:
            unresolved = write_scratch_table(
                _filter_unconnected_pairs(unresolved, edge_dfs[0])
            )
        side /= _SPLIT_PER_AXIS
        members = _subdivide_cells(members, unresolved, side)
        pairs = _expand_subcell_pairs(unresolved, _boxes(members))


def _filter_unconnected_pairs(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Keep the cell pairs that are not already connected through `edges`.

    In dense regions most cells are connected transitively, so a direct edge would be redundant.
    """
    components = connected_components(edges)
    for endpoint in ("a", "b"):
        pairs = pairs.join(
            components.toDF(endpoint, f"chain_{endpoint}"), endpoint, "left"
        )
    return pairs.where("(chain_a = chain_b) is not true")


def _boxes(members: DataFrame) -> DataFrame:
    """Aggregate each subcell into a `box` with its point count, bounds and a sample point."""
    aggregates = {
        "low": "min({})",
        "high": "max({})",
        "sample": "min_by({}, xxhash64(position))",
    }
    vectors = {
        name: struct(
            **{axis: aggregate.format(f"position.{axis}") for axis in sphere.AXES}
        )
        for name, aggregate in aggregates.items()
    }
    box = struct(part="part", n="count(*)", **vectors)
    return members.groupBy("node", "parent", "part").agg(*named(box=box)).drop("part")


def _classify_box_pairs(pairs: DataFrame, degrees: float) -> DataFrame:
    """Drop box pairs that cannot be linked, and set `is_linked` where the samples are in range."""
    gaps = (
        f"greatest(box_a.low.{axis} - box_b.high.{axis}, box_b.low.{axis} - box_a.high.{axis}, 0)"
        for axis in sphere.AXES
    )
    min_distance = f"sqrt({' + '.join(f'pow({gap}, 2)' for gap in gaps)})"
    return (
        pairs.where(
            f"{min_distance} <= {sphere.angle_to_chord(degrees) * (1 + 1e-12)!r}d"
        )
        .selectExpr(
            "a",
            "b",
            "box_a",
            "box_b",
            f"{sphere.angular_separation('box_a.sample', 'box_b.sample')} <= {degrees!r}d as is_linked",
        )
        .where("is_linked or box_a.low != box_a.high or box_b.low != box_b.high")
    )


def _subdivide_cells(
    members: DataFrame, unresolved: DataFrame, side: float
) -> DataFrame:
    """Return the points of the unresolved subcells, reassigned to smaller subcells."""
    subcells = unresolved.selectExpr(
        "stack(2, a, box_a.part, box_a.n, b, box_b.part, box_b.n) as (node, part, n)"
    ).distinct()
    grid_coords = ", ".join(
        f"rint(position.{axis} / {side!r}d)" for axis in sphere.AXES
    )
    return lookup(members, subcells, ["node", "part"], "inner").selectExpr(
        "node",
        "position",
        "part as parent",
        f"if(n <= {_SMALL_CELL_POINTS}, xxhash64(position), xxhash64(part, {grid_coords})) as part",
    )


def _expand_subcell_pairs(unresolved: DataFrame, boxes: DataFrame) -> DataFrame:
    pairs = unresolved.selectExpr(
        "a", "b", "box_a.part as parent_a", "box_b.part as parent_b"
    )
    for endpoint in ("a", "b"):
        child_boxes = boxes.toDF(endpoint, f"parent_{endpoint}", f"box_{endpoint}")
        pairs = pairs.join(child_boxes, [endpoint, f"parent_{endpoint}"])
    return pairs
