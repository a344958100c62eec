"""Task-side graph kernels that process edges in bounded chunks."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa

from skyloom.runtime import register_module_by_value

register_module_by_value(__name__)

_BATCHES_PER_CHUNK = 64


def label_components(
    batches: Iterator[pa.RecordBatch], batches_at_once: int = _BATCHES_PER_CHUNK
) -> Iterator[pa.RecordBatch]:
    """Label the nodes in each chunk of edges (`a`, `b`) with their smallest reachable node."""
    for chunk in batched(batches, batches_at_once):
        nodes, a, b = _index_nodes(pa.Table.from_batches(chunk))
        labels = lowest_connected(len(nodes), a, b)
        yield pa.record_batch({"node": nodes, "root": nodes.take(labels)})


def _index_nodes(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes (possibly structs) and each endpoint's index into them."""
    endpoints = pa.chunked_array(edges["a"].chunks + edges["b"].chunks).combine_chunks()
    fields = pa.table({"node": endpoints}).flatten().to_pandas()
    node_idx = fields.groupby(list(fields.columns)).ngroup().to_numpy()
    _, first_seen = np.unique(node_idx, return_index=True)
    return endpoints.take(first_seen), node_idx[: len(edges)], node_idx[len(edges) :]


def lowest_connected(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node from 0 to `n_nodes` - 1 with the smallest node in its connected component."""
    labels = np.arange(n_nodes)
    while (unmerged := labels[a] != labels[b]).any():
        a, b = labels[a[unmerged]], labels[b[unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels
