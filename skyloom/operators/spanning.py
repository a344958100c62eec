"""Exact minimum spanning trees for arbitrarily large groups of points on the sphere.

Uses Boruvka's algorithm: each iteration adds every component's shortest edge to another component
in its group, which at least halves the component count. The edges are found with a box tree,
pruning boxes that contain only points from the querying component.
"""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyloom.functions import sphere
from skyloom.functions.sql import named, struct
from skyloom.operators.box_pages import Page, to_matrix, norm
from skyloom.operators.box_tree import GROUP_GAP, PAGE_ITEMS, BoxTree, build_box_tree
from skyloom.operators.graph import connected_components
from skyloom.operators.joins import lookup, matched
from skyloom.runtime import write_scratch_table, register_module_by_value, union_all

register_module_by_value(__name__)


def build_minimum_spanning_trees(
    points: DataFrame, keys: Sequence[str], page_size: int = PAGE_ITEMS
) -> DataFrame:
    """Return each group's minimum spanning tree as edges `a`, `b` with `length` in degrees.

    `points` must have a unique `id` and a unit vector `position`.
    """
    # Deduplicate coincident points, linking duplicates to a representative by zero-length edges.
    position_key = struct(
        **{axis: f"rint(position.{axis} * 1e13)" for axis in sphere.AXES}
    )
    points = write_scratch_table(
        points.selectExpr(*keys, "id", "position", f"{position_key} as spot")
    )
    representative_aggs = named(id="min(id)", position="min_by(position, id)")
    unique_points = points.groupBy(*keys, "spot").agg(*representative_aggs)
    mapped_points = lookup(
        points,
        unique_points.selectExpr(*keys, "spot", "id as a"),
        [*keys, "spot"],
        "inner",
    )
    edge_dfs = [
        mapped_points.where("a != id").selectExpr(*keys, "a", "id as b", "0d as length")
    ]

    tree = build_box_tree(unique_points.drop("spot"), ["position"], keys, page_size)
    components = tree.points.selectExpr("*", "place as piece")
    while not components.isEmpty():
        min_edges = write_scratch_table(
            _find_min_outgoing_edges(tree, components, keys)
        )
        length = sphere.angular_separation("a.position", "b.position")
        edge_dfs.append(
            min_edges.selectExpr(*keys, "a.id as a", "b.id as b", f"{length} as length")
        )
        component_mapping = connected_components(
            min_edges.selectExpr("a.piece as a", "b.piece as b")
        )
        component_mapping = component_mapping.toDF("piece", "merged")
        disconnected_groups = (
            min_edges.select(*keys, "a.piece")
            .join(component_mapping, "piece")
            .groupBy(*keys)
            .agg(*named(in_pieces="min(merged) < max(merged)"))
            .where("in_pieces")
        )
        components = lookup(
            matched(components, disconnected_groups, keys),
            component_mapping,
            ["piece"],
            "inner",
        )
        components = write_scratch_table(
            components.drop("piece").withColumnRenamed("merged", "piece")
        )
    return union_all(edge_dfs)


def _find_min_outgoing_edges(
    tree: BoxTree, components: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find each component's shortest outgoing edge `a`, `b`.

    Ties are broken by `place` to prevent cycles.
    """
    endpoint_cols = ["place", "piece", "id", "position"]
    points = components.selectExpr("*", "piece as first_piece", "piece as last_piece")
    candidates = replace(tree, points=points).search(
        components.selectExpr(
            *keys, "at", "piece", f"struct({', '.join(endpoint_cols)}) as end"
        ),
        _find_nearest_other_component,
        returned=endpoint_cols,
        summaries={"first_piece": "min", "last_piece": "max"},
        extra="chord double",
    )
    edge = struct(
        chord="chord", a="least(probe.end, point)", b="greatest(probe.end, point)"
    )
    return (
        candidates.groupBy(*(f"probe.{key}" for key in keys), "probe.piece")
        .agg(*named(link=f"min({edge})"))
        .select(*keys, "link.a", "link.b")
        .distinct()
    )


def _find_nearest_other_component(
    page: Page, probes: pa.RecordBatch
) -> dict[str, np.ndarray]:
    positions = to_matrix(probes["at"])
    component_ids = probes["piece"].to_numpy()
    min_ids = page.rolled_up(np.minimum, page.items["first_piece"].to_numpy())
    max_ids = page.rolled_up(np.maximum, page.items["last_piece"].to_numpy())

    def compute_chord_bounds(
        depth: int, probe: np.ndarray, nodes: np.ndarray
    ) -> list[np.ndarray]:
        probe_positions = positions.take(probe, 0)
        component_id = component_ids[probe]
        min_id = min_ids[depth][nodes]
        max_id = max_ids[depth][nodes]
        min_distance, max_distance = page.distances(depth, nodes, probe_positions)
        is_disjoint = (component_id < min_id) | (component_id > max_id)
        upper_bound = np.where(
            is_disjoint,
            page.sample_distances(depth, nodes, probe_positions),
            max_distance,
        )
        is_candidate = (is_disjoint | (min_id < max_id)) & (min_distance < GROUP_GAP)
        return [
            np.where(is_candidate, bound, np.inf)
            for bound in (min_distance, upper_bound)
        ]

    matches = page.cheapest(component_ids, compute_chord_bounds, 1)
    return matches | {
        "chord": norm(positions[matches["probe"]] - page.samples[matches["item"]])
    }
