"""Entity resolution for catalogue IDs that are linked directly or transitively."""

from functools import partial

from pyspark.sql import DataFrame

from skyloom.functions import stars
from skyloom.functions.sql import literal, named, struct
from skyloom.operators.graph import connected_components
from skyloom.operators.joins import lookup
from skyloom.runtime import run_in_parallel, materialize, union_all

_ID_SYSTEMS = ("baily", "hd", "hip", "hr")
_ROOT_KEY = ["top_system", "top_value"]


def find_identity_components(
    crosswalk: DataFrame,
    astrometry: DataFrame,
    bright_stars: DataFrame,
    star_names: DataFrame,
) -> DataFrame:
    """Return each catalogue ID with the size and minimum ID of its connected component.

    The baily-to-hip, hip-to-hd and hr-to-hd links are many-to-one, so they form trees whose roots
    are at most two lookups away. Only the hip-to-hr edges derived from star names can connect
    these trees, so only those edges go through the iterative connected components algorithm.
    """
    name_edges = materialize(_build_name_edges(star_names, astrometry, bright_stars))
    entries = lookup(
        crosswalk, astrometry.select("hip", "hd"), ["hip"], scatter_by="baily"
    )
    node_roots = union_all(
        [
            _resolve_roots(entries, "baily", "hip", "hd"),
            _resolve_roots(astrometry, "hip", "hd"),
            _resolve_roots(bright_stars, "hr", "hd"),
        ]
    )
    # A root with no source row of its own, such as any hd, still counts as a node.
    trees = (
        node_roots.unionByName(
            name_edges.selectExpr("inline(array(a, b))"), allowMissingColumns=True
        )
        .groupBy(*_ROOT_KEY)
        .agg(
            *named(
                n_climbs="count(value)",
                is_bare="count_if(system = top_system) = 0",
                **_min_node_aggregates("system", "value"),
            )
        )
        .selectExpr("*", "(root_system <= top_system) is true as below_top")
        .selectExpr(
            *_ROOT_KEY,
            "is_bare",
            "if(below_top, root_system, top_system) as root_system",
            "if(below_top, root_value, top_value) as root_value",
            "n_climbs + int(is_bare) as n_nodes",
        )
    )
    steps = {
        "trees": partial(materialize, trees),
        "tied": partial(connected_components, name_edges),
    }
    trees = _merge_linked_trees(**run_in_parallel(crosswalk.sparkSession, steps))

    implicit_roots = trees.where("is_bare").selectExpr(
        "*", "top_system as system", "top_value as value"
    )
    system_literals = ", ".join(map(literal, _ID_SYSTEMS))
    return (
        lookup(node_roots, trees, _ROOT_KEY, "inner")
        .unionByName(implicit_roots)
        .selectExpr(
            f"elt(system + 1, {system_literals}) as id_system",
            "value as id_value",
            f"elt(root_system + 1, {system_literals}) as root_system",
            "root_value",
            "n_nodes",
        )
    )


def _root_expr(**path: str) -> str:
    """Build a SQL struct for the last non-null node in `path`, which maps ID systems to columns."""
    reversed_path = list(path.items())[::-1]
    cases = " ".join(
        f"when {column} is not null then {_ID_SYSTEMS.index(system)}"
        for system, column in reversed_path
    )
    values = ", ".join(column for _, column in reversed_path)
    return struct(top_system=f"case {cases} end", top_value=f"coalesce({values})")


def _resolve_roots(df: DataFrame, *path: str) -> DataFrame:
    """Return each row's node ID and the root of its tree."""
    root = _root_expr(**dict(zip(path, path)))
    return df.selectExpr(
        f"{_ID_SYSTEMS.index(path[0])} as system",
        f"{path[0]} as value",
        *(f"{root}.{column} as {column}" for column in _ROOT_KEY),
    )


def _build_name_edges(
    star_names: DataFrame, astrometry: DataFrame, bright_stars: DataFrame
) -> DataFrame:
    """Build an edge `a`, `b` between the tree roots of each hip and hr linked by a star name."""
    links = (
        star_names.selectExpr("hip", f"{stars.extract_hr_number('designation')} as hr")
        .where("hip is not null and hr is not null")
        .distinct()
    )
    links = lookup(links, astrometry.select("hip", "hd"), ["hip"])
    links = lookup(links, bright_stars.selectExpr("hr", "hd as star_hd"), ["hr"])
    return links.select(
        *named(a=_root_expr(hip="hip", hd="hd"), b=_root_expr(hr="hr", hd="star_hd"))
    )


def _min_node_aggregates(system_col: str, value_col: str) -> dict[str, str]:
    """Build aggregates for the minimum ID system and its minimum value, avoiding a sort."""
    min_values = (
        f"min({value_col}) filter (where {system_col} = {i})"
        for i in range(len(_ID_SYSTEMS))
    )
    return {
        "root_system": f"min({system_col})",
        "root_value": f"coalesce({', '.join(min_values)})",
    }


def _merge_linked_trees(trees: DataFrame, tied: DataFrame) -> DataFrame:
    """Assign each linked tree the minimum ID and node count of its connected component."""
    tied = tied.select("node.*", "component")
    agg_exprs = _min_node_aggregates("root_system", "root_value") | {
        "n_nodes": "sum(n_nodes)"
    }
    components = (
        trees.join(tied, _ROOT_KEY)
        .groupBy("component")
        .agg(*named(whole=struct(**agg_exprs)))
    )
    return trees.join(
        lookup(tied, components, ["component"]), _ROOT_KEY, "left"
    ).selectExpr(
        *_ROOT_KEY,
        "is_bare",
        *(f"coalesce(whole.{name}, {name}) as {name}" for name in agg_exprs),
    )
