"""Find the connected components of each drawn figure.

Each figure's entire graph is stored in one document row, so it can be traversed in a single scan
with no shuffle. A join-based traversal would need one iteration per hop of the longest stroke.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from skyloom.runtime import register_module_by_value

register_module_by_value(__name__)

_SCHEMA = "constellation string, seq int, piece_seq int, piece_size bigint, hops int"
_ARROW_TYPES = {
    "constellation": pa.string(),
    "seq": pa.int32(),
    "piece_seq": pa.int32(),
    "piece_size": pa.int64(),
    "hops": pa.int32(),
}


def find_figure_components(figure_docs: DataFrame) -> DataFrame:
    """Return each drawn star's component root (lowest `seq`), component size and hops from root."""
    paths_df = figure_docs.where("size(stroke) > 0").selectExpr(
        "code", "stroke.stars as walks"
    )
    return paths_df.mapInArrow(_find_components_in_batches, _SCHEMA)


def _find_components_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        documents = zip(batch["code"].to_pylist(), batch["walks"].to_pylist())
        if rows := [
            (code, *node_row)
            for code, paths in documents
            for node_row in _bfs_components(paths)
        ]:
            columns = [
                pa.array(values, dtype)
                for values, dtype in zip(zip(*rows), _ARROW_TYPES.values())
            ]
            yield pa.record_batch(columns, names=list(_ARROW_TYPES))


def _bfs_components(
    paths: list[list[int | None] | None],
) -> Iterator[tuple[int, int, int, int]]:
    """Run breadth-first search from each component's lowest node. A null point splits its path."""
    adjacency = defaultdict(set)
    for path in filter(None, paths):
        for a, b in pairwise([*path, None]):
            adjacency[a].add(b)
            adjacency[b].add(a)
    unvisited = adjacency.keys() - {None}
    for root in sorted(unvisited):
        if root in unvisited:
            unvisited.remove(root)
            component = [(root, 0)]
            for node, hops in component:
                neighbours = adjacency[node] & unvisited
                unvisited -= neighbours
                component.extend((neighbour, hops + 1) for neighbour in neighbours)
            yield from ((node, root, len(component), hops) for node, hops in component)
