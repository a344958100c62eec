"""Cone searches over many wide, overlapping cones, without enumerating every cone-point pair.

Cones have a unique key, and `centre_ra`, `centre_dec` and `radius` in degrees. They may cross RA 0,
contain a pole or cover the whole sky. Points must have `ra` and `dec` within their valid ranges.
"""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyloom.functions import sphere
from skyloom.functions.sql import named
from skyloom.operators.box_pages import Page, to_matrix
from skyloom.operators.box_tree import build_box_tree, coordinates_expr
from skyloom.operators.ordered import top_k
from skyloom.runtime import register_module_by_value

register_module_by_value(__name__)

# Use large pages because a cone is shuffled once for each page that its boundary intersects.
PAGE_POINTS = 32_768

_POSITION = f"{sphere.unit_vector('ra', 'dec')} as position"
_CONE_COLUMNS = (
    coordinates_expr(sphere.unit_vector("centre_ra", "centre_dec")),
    f"{sphere.cone_chord_threshold('radius')} as reach",
)


def count_in_cones(
    cones: DataFrame,
    key: str,
    points: DataFrame,
    filters: Mapping[str, str],
    page_size: int = PAGE_POINTS,
) -> DataFrame:
    """Return, per cone `key`, the exact number of points inside that match each named filter.

    A box fully inside a cone contributes its pre-aggregated counts, so only boxes on the cone's
    boundary are expanded.
    """
    flags = (
        f"bigint(({condition}) is true) as {name}"
        for name, condition in filters.items()
    )
    tree = build_box_tree(
        points.selectExpr(_POSITION, *flags), ["position"], page_items=page_size
    )
    if not tree.size:
        return cones.selectExpr(key, *(f"0L as {name}" for name in filters))
    counts = tree.search(
        cones.selectExpr(key, *_CONE_COLUMNS),
        partial(_count_in_page, list(filters)),
        returned=["place"],
        summaries=dict.fromkeys(filters, "sum"),
        extra=", ".join(f"{name} bigint" for name in filters),
    )
    return counts.groupBy(f"probe.{key}").agg(
        *named(**{name: f"sum({name})" for name in filters})
    )


def top_in_cones(
    cones: DataFrame,
    key: str,
    points: DataFrame,
    order_by: Sequence[str],
    k: int,
    page_size: int = PAGE_POINTS,
) -> DataFrame:
    """Join each cone to its top `k` points by the unique, non-null `order_by`, adding `rank`.

    Each box stores its minimum sort key. Once `k` boxes are fully inside a cone, boxes with a
    larger minimum are pruned, so the cost per cone is roughly independent of radius and density.
    """
    keyed_points = points.selectExpr(
        "*", _POSITION, f"struct({', '.join(order_by)}) as leader"
    )
    matches = build_box_tree(keyed_points, ["position"], page_items=page_size).search(
        cones.selectExpr("*", *_CONE_COLUMNS),
        partial(_top_k_in_page, k),
        points.columns,
        {"leader": "min"},
    )
    candidates = matches.select(*(f"probe.{name}" for name in cones.columns), "point.*")
    return top_k(candidates, [key], order_by, k, "rank")


def _count_in_page(
    names: list[str], page: Page, cones: pa.RecordBatch
) -> dict[str, np.ndarray]:
    centres = to_matrix(cones["at"])
    radii = cones["reach"].to_numpy()
    node_counts = page.rolled_up(
        np.add, np.column_stack([page.items[name] for name in names])
    )
    totals = np.zeros((len(cones), len(names)), np.int64)

    def count_and_prune(
        depth: int, cone_idx: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        min_distance, max_distance = page.distances(
            depth, nodes, centres.take(cone_idx, 0)
        )
        is_inside = max_distance <= radii[cone_idx]
        np.add.at(totals, cone_idx[is_inside], node_counts[depth][nodes[is_inside]])
        return (min_distance <= radii[cone_idx]) & ~is_inside

    boundary = page.descend(len(cones), count_and_prune)
    return {
        "probe": np.append(np.arange(len(cones)), boundary["probe"]),
        "item": np.append(np.full(len(cones), -1), boundary["item"]),
        **{
            name: np.pad(total, (0, len(boundary["item"])))
            for name, total in zip(names, totals.T)
        },
    }


def _top_k_in_page(k: int, page: Page, cones: pa.RecordBatch) -> dict[str, np.ndarray]:
    centres = to_matrix(cones["at"])
    radii = cones["reach"].to_numpy()
    sort_keys = pa.RecordBatch.from_struct_array(page.items["leader"])
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    min_ranks = page.rolled_up(np.minimum, order.to_numpy().argsort())

    def get_rank_bounds(
        depth: int, cone_idx: np.ndarray, nodes: np.ndarray
    ) -> list[np.ndarray]:
        distances = page.distances(depth, nodes, centres.take(cone_idx, 0))
        return [
            np.where(d <= radii[cone_idx], min_ranks[depth][nodes], np.inf)
            for d in distances
        ]

    return page.cheapest(np.arange(len(cones)), get_rank_bounds, k)
