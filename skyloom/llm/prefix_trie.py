"""Build a prefix trie over conversation turns and measure the savings from prefix sharing.

Turns are hashed within their partitions, so no text is shuffled. A prefix is identified by its
depth, byte count and a 128-bit hash of its turns. Conversations are split into pages of
`TURNS_PER_PAGE` turns that are inserted into a z-fast trie in parallel, so no row or task has to
hold an entire conversation or subtree.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyloom.functions.sql import named, struct
from skyloom.llm.steps import stored, tidy
from skyloom.llm.zfast import LAST_PATH_ELEMENT, insert_paths
from skyloom.operators.joins import lookup
from skyloom.operators.ordered import (
    BLOCK_ROWS,
    RunningAggregate,
    with_running_aggregates,
)

TURNS_PER_PAGE = 16

_PATH_TYPE = "array<struct<depth long, bytes long, high long, low long>>"
_ROOT_PATH = f"cast(array(null, (0, 0, 0, 0)) as {_PATH_TYPE}) as path"


@dataclass(frozen=True)
class PrefixTrie:
    """A trie stored as one `path` per node in `compacted` and per conversation page in `pages`."""

    compacted: DataFrame
    pages: DataFrame

    def ends(self) -> DataFrame:
        """Return the terminal `node` for each `conv_id`. Identical conversations share a node."""
        return self.pages.groupBy("conv_id").agg(
            *named(node=f"max({LAST_PATH_ELEMENT})")
        )

    def nodes(self) -> DataFrame:
        """Return one row per `node` (a distinct turn prefix), including the root at `depth` 0.

        `n_convs` counts the conversations with that prefix. `conv_id` is their minimum id, and that
        conversation has the node's last turn at that depth. `parent` and `parent_conv_id` are null
        for the root. `n_children` counts the distinct next turns, and `n_leaves` counts the leaves
        in the node's subtree. `saved_bytes` is the size of the UTF-8 text in that subtree that
        prefix sharing avoids reprocessing. A subtree includes the node itself.
        """
        root = self.pages.sparkSession.sql(f"select {_ROOT_PATH}")
        edges = self.compacted.unionByName(root).selectExpr(
            "path", f"{LAST_PATH_ELEMENT} as node"
        )
        node_stats = _compute_node_stats(edges, self.pages)
        parents = node_stats.selectExpr("node as top", "owner as top_owner")
        edges_with_stats = edges.join(node_stats, "node").selectExpr(
            "* except (node)", "path[0] as top"
        )
        return (
            lookup(edges_with_stats, parents, ["top"])
            .selectExpr("*", "posexplode(slice(path, 2, size(path))) as (step, node)")
            .selectExpr(
                "node",
                "path[step] as parent",
                "owner as conv_id",
                "node.depth",
                "if(step = 0, top_owner, owner) as parent_conv_id",
                "n_convs",
                "if(step + 2 = size(path), n_children, 1) as n_children",
                "n_leaves",
                "shared_bytes - (n_convs - 1) * coalesce(path[step].bytes, 0) as saved_bytes",
            )
        )


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    earlier: PrefixTrie | None = None,
) -> PrefixTrie:
    """Build a conversation prefix trie from rows with `conv_id`, `turn`, `role` and `text`.

    Turns are ordered by `turn`, nulls first. Ties are broken by content hash, consistently across
    conversations, and a duplicate row counts as an extra turn. A null role or text is treated as
    empty. Texts and conversations may be of any length. Extra columns and rows with a null
    `conv_id` are ignored. With no conversations the trie has no nodes, not even a root.

    Each `conv_id` in `conv_ids` is included even if it has no turns. Pass an `earlier` trie with
    disjoint ids to insert only the new conversations incrementally.
    """
    pages = _build_page_paths(turns, conv_ids)
    paths = pages.where("path[0] is not null").select("path").distinct()
    if earlier is None:
        return PrefixTrie(insert_paths(paths), pages)
    return PrefixTrie(
        insert_paths(paths, earlier.compacted), earlier.pages.unionByName(pages)
    )


@tidy
def _build_page_paths(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return a root `path` and one `path` per page of turns for each `conv_id`."""
    content_sql = "coalesce(role, ''), coalesce(text, '')"
    hashed_turns = stored(
        turns.where("conv_id is not null").selectExpr(
            "conv_id",
            "turn",
            "bigint(coalesce(octet_length(text), 0)) as bytes",
            f"xxhash64(1, {content_sql}) as high",
            f"xxhash64(2, {content_sql}) as low",
        )
    )
    block_expr = f"coalesce(turn div {BLOCK_ROWS}, {-(2**62)})"
    step_expr = struct(
        depth="depth",
        bytes="bytes",
        high="xxhash64(depth, high)",
        low="xxhash64(depth, low)",
    )
    pages = stored(
        with_running_aggregates(
            hashed_turns,
            ["conv_id"],
            ["turn", "high", "low"],
            block_expr,
            n=RunningAggregate("sum", "1"),
        )
        .selectExpr("*", "n + 1 as depth")
        .selectExpr(
            "conv_id", f"n div {TURNS_PER_PAGE} as page", f"{step_expr} as step"
        )
        .groupBy("conv_id", "page")
        .agg(
            *named(
                steps="sort_array(collect_list(step))",
                page_bytes="sum(step.bytes)",
                page_high="bit_xor(step.high)",
                page_low="bit_xor(step.low)",
            )
        )
    )
    pages_with_prefix = with_running_aggregates(
        pages,
        ["conv_id"],
        ["page"],
        f"page div {BLOCK_ROWS // TURNS_PER_PAGE}",
        bytes=RunningAggregate("sum", "page_bytes"),
        high=RunningAggregate("bit_xor", "page_high"),
        low=RunningAggregate("bit_xor", "page_low"),
    )
    initial_path_expr = (
        f"cast(array((page * {TURNS_PER_PAGE}, bytes, high, low)) as {_PATH_TYPE})"
    )
    next_prefix_expr = struct(
        depth="step.depth",
        bytes=f"{LAST_PATH_ELEMENT}.bytes + step.bytes",
        high=f"{LAST_PATH_ELEMENT}.high ^ step.high",
        low=f"{LAST_PATH_ELEMENT}.low ^ step.low",
    )
    path_expr = f"aggregate(steps, {initial_path_expr}, (path, step) -> path || array({next_prefix_expr})) as path"
    all_conv_ids = pages.select("conv_id")
    if conv_ids is not None:
        all_conv_ids = all_conv_ids.union(conv_ids.select("conv_id").dropna())
    root_paths = all_conv_ids.distinct().selectExpr("conv_id", _ROOT_PATH)
    return pages_with_prefix.selectExpr("conv_id", path_expr).unionByName(root_paths)


@tidy
def _compute_node_stats(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """Compute node and subtree statistics for each compacted `node` without recursion.

    A node's `owner` is the minimum id of the conversations passing through it. Every leaf in its
    subtree is owned by one of those conversations, and every turn counts as saved for all but its
    owner. Subtree totals therefore reduce to sums over the node's conversations: the leaves each
    one owns, and the prefix bytes it shares with lower ids.
    """
    prefixes = pages.selectExpr(
        "conv_id", "explode(slice(path, 2, size(path))) as node"
    )
    conv_nodes = stored(lookup(prefixes, edges, ["node"], "left_semi"))
    child_counts = edges.groupBy(*named(node="path[0]")).agg(
        *named(n_children="count(*)")
    )
    nodes = stored(
        conv_nodes.groupBy("node")
        .agg(*named(owner="min(conv_id)", n_convs="count(*)"))
        .join(child_counts, "node", "left")
        .fillna(0, ["n_children"])
    )
    conv_stats = (
        lookup(conv_nodes, nodes, ["node"], "inner")
        .groupBy("conv_id")
        .agg(
            *named(
                leaves="count_if(conv_id = owner and n_children = 0)",
                shared="max(if(conv_id = owner, 0, node.bytes))",
            )
        )
    )
    subtree_stats = (
        lookup(conv_nodes, conv_stats, ["conv_id"], "inner")
        .groupBy("node")
        .agg(
            *named(
                n_leaves="sum(leaves)",
                shared_bytes="sum(shared) - min_by(shared, conv_id)",
            )
        )
    )
    return nodes.join(subtree_stats, "node")
