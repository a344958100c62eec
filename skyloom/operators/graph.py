"""Connected components of an undirected graph, given as an edge list with columns `a` and `b`."""

from functools import partial

from pyspark.sql import DataFrame

from skyloom.functions.sql import named
from skyloom.operators import graph_kernels
from skyloom.operators.joins import lookup
from skyloom.runtime import write_scratch_table

SMALL_GRAPH_MAX_EDGES = 1 << 16


def connected_components(
    links: DataFrame, few_links: int = SMALL_GRAPH_MAX_EDGES
) -> DataFrame:
    """Label each linked `node` with its `component`, the smallest node reachable from it.

    Each pass partitions the edges by one endpoint, chosen by hash, and contracts them within each
    task. A node seen by several tasks produces edges between its local roots, which form the next
    pass's graph. Each pass removes a constant fraction of the edges regardless of graph shape.
    The edges of a high-degree node need not be co-located, so Spark can split skewed partitions.
    Once at most `few_links` edges remain, a single task labels them, because the shuffle overhead
    of further passes would outweigh the remaining work.
    """
    links = links.select("a", "b").where("a != b")
    schema = links.toDF("node", "root").schema.toNullable()
    passes = []
    while not passes or (n_remaining := links.count()) > few_links:
        partition_key = f"least(xxhash64({len(passes)}, a), xxhash64({len(passes)}, b))"
        partitioned = links.selectExpr("a", "b", f"{partition_key} as end").hint(
            "rebalance", "end"
        )
        # Sort to keep each endpoint's edges contiguous and make task retries deterministic.
        partitioned = partitioned.sortWithinPartitions("end", "a", "b")
        contracted = partitioned.mapInArrow(graph_kernels.label_components, schema)
        roots = contracted.groupBy("node").agg(
            *named(roots="sort_array(collect_set(root))")
        )
        passes.append(write_scratch_table(roots))
        links = passes[-1].selectExpr(
            "roots[0] as a", "explode(slice(roots, 2, size(roots))) as b"
        )
    mappings = [
        pass_df.selectExpr("node", "roots[0] as component") for pass_df in passes
    ]
    if n_remaining:
        label_all = partial(graph_kernels.label_components, batches_at_once=n_remaining)
        remaining_labels = links.repartition(1).mapInArrow(label_all, schema)
        mappings.append(write_scratch_table(remaining_labels.toDF("node", "component")))
    *earlier_mappings, labels = mappings
    for mapping in reversed(earlier_mappings):
        labels = lookup(
            mapping, labels.toDF("component", "final"), ["component"]
        ).selectExpr("node", "coalesce(final, component) as component")
    return write_scratch_table(labels) if earlier_mappings else labels
