"""A z-fast trie as a DataFrame (Belazzougui, Boldi and Vigna, "Dynamic z-fast tries", 2010).

A *prefix* is a struct that identifies a sequence and has `depth` as its first field. A `path` is an
array of prefixes, each one element longer than the last. The trie stores one path per compacted
node, from its parent's prefix to its own, keyed by the node's *handle*: the prefix at the 2-fattest
depth on its edge, i.e. the depth with the most trailing zero bits. A search therefore needs one
join per bit of its path's length, regardless of how many nodes the path traverses.
"""

from pyspark.sql import DataFrame

from skyloom.functions.sql import named
from skyloom.llm.steps import stored, tidy
from skyloom.operators.joins import lookup

LAST_PATH_ELEMENT = "element_at(path, -1)"


@tidy
def insert_paths(paths: DataFrame, trie: DataFrame | None = None) -> DataFrame:
    """Insert distinct `paths` into `trie` (empty by default) so that each ends at a node.

    A path starts at the root or where another one ends. Each iteration finds the exits of all
    paths, and among those that branch off with the same next prefix, one becomes a leaf. The rest
    advance at least one level in the next iteration. Because the leaf is chosen by hash, most
    advance as far as half of the paths they conflict with.
    """
    while True:
        exits = stored(find_exits(paths, trie))
        suffix_expr = "slice(path, int(exit_depth - path[0].depth) + 1, size(path))"
        unmatched = exits.where(f"exit_depth < {LAST_PATH_ELEMENT}.depth").selectExpr(
            "path", f"{suffix_expr} as rest"
        )
        leaves = stored(
            unmatched.groupBy(*named(step="rest[1]")).agg(
                *named(
                    leaf=f"min_by(rest, xxhash64({LAST_PATH_ELEMENT}))",
                    contested="count(*) > 1",
                )
            )
        )
        new_nodes = leaves.selectExpr("leaf as path")
        trie = (
            new_nodes
            if trie is None
            else new_nodes.unionByName(_split_nodes_at_exits(trie, exits))
        )
        conflicts = leaves.where("contested")
        if conflicts.isEmpty():
            return trie
        conflicting_paths = lookup(
            unmatched.selectExpr("*", "rest[1] as step"), conflicts, ["step"], "inner"
        )
        trie = stored(trie)
        paths = stored(conflicting_paths.where("rest != leaf").select("path"))


def find_exits(paths: DataFrame, trie: DataFrame | None) -> DataFrame:
    """Find each `path`'s `exit_depth`, the depth of its longest prefix match, by fat binary search.

    If the match ends partway along an edge, `inside` is the first prefix on that edge, else null.
    """
    if trie is None:
        return paths.selectExpr("path", "path[0].depth as exit_depth")
    (max_steps,) = paths.selectExpr("coalesce(max(size(path)) - 1, 0)").first()
    handle_expr = _prefix_at_depth(
        two_fattest("path[0].depth", f"{LAST_PATH_ELEMENT}.depth")
    )
    by_handle = trie.selectExpr(f"{handle_expr} as probe", "path as found")
    searches = paths.selectExpr(
        "path",
        "path[0].depth as low",
        f"{LAST_PATH_ELEMENT}.depth as high",
        "slice(path, 1, 1) as node",
    )
    for _ in range(max_steps.bit_length()):
        probe_expr = (
            f"if(low < high, {_prefix_at_depth(two_fattest('low', 'high'))}, null)"
        )
        searches = _probe_index(searches, probe_expr, by_handle).selectExpr(
            "path",
            "coalesce(element_at(found, -1).depth, low) as low",
            "if(found is null and probe is not null, probe.depth - 1, high) as high",
            "coalesce(found, node) as node",
        )

    # The search stops at the exit node or its parent, so probe one level deeper for a child.
    by_first_step = trie.selectExpr("path[1] as probe", "path as found")
    shared_expr = f"filter(node, prefix -> prefix = {_prefix_at_depth('prefix.depth')})"
    return (
        _probe_index(searches, _prefix_at_depth("low + 1"), by_first_step)
        .selectExpr("path", "coalesce(found, node) as node")
        .selectExpr("*", f"size({shared_expr}) as n_shared")
        .selectExpr(
            "path",
            "node[0].depth + n_shared - 1 as exit_depth",
            "if(n_shared < size(node), node[1], null) as inside",
        )
    )


def two_fattest(low: str, high: str) -> str:
    """Return SQL for the integer in (`low`, `high`] with the most trailing zero bits."""
    return f"({high} & shiftleft(-1L, length(bin({low} ^ {high})) - 1))"


def _prefix_at_depth(depth: str) -> str:
    """Return SQL for the prefix of `path` at `depth`, which is null if out of bounds."""
    return f"get(path, int({depth} - path[0].depth))"


def _probe_index(searches: DataFrame, probe_expr: str, index: DataFrame) -> DataFrame:
    return lookup(
        searches.selectExpr("*", f"{probe_expr} as probe"),
        index,
        ["probe"],
        scatter_by=LAST_PATH_ELEMENT,
    )


def _split_nodes_at_exits(trie: DataFrame, exits: DataFrame) -> DataFrame:
    """Split each node at every exit that falls inside its edge."""
    split_points = exits.where("inside is not null").groupBy("inside")
    split_points = split_points.agg(*named(cuts="sort_array(collect_set(exit_depth))"))
    depths_expr = f"array(path[0].depth) || coalesce(cuts, array()) || array({LAST_PATH_ELEMENT}.depth)"
    slice_expr = "slice(path, int(depths[i] - depths[0]) + 1, int(depths[i + 1] - depths[i]) + 1)"
    return (
        lookup(trie.selectExpr("path", "path[1] as inside"), split_points, ["inside"])
        .selectExpr("path", f"{depths_expr} as depths")
        .selectExpr(
            f"explode(transform(sequence(0, size(depths) - 2), i -> {slice_expr})) as path"
        )
    )
