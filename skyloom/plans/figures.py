"""Flatten figure documents into tables and derive stroke paths, edges and member lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyloom.functions import sphere, text
from skyloom.functions.sql import named
from skyloom.operators.arcs import find_crossing_arcs
from skyloom.operators.joins import lookup, matched
from skyloom.operators.ordered import (
    BLOCK_ROWS,
    RunningAggregate,
    collect_ordered,
    pair_consecutive_rows,
    with_running_aggregates,
)
from skyloom.operators.spanning import build_minimum_spanning_trees
from skyloom.runtime import materialize

STROKE_KEY = ["constellation", "stroke_seq"]
FIGURE_STAR_KEY = ["constellation", "seq"]

# A closed ring needs three vertices plus a repeat of the first.
MIN_RING_POINTS = 4


def constellations(figure_docs: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per document, collapsing whitespace in its hard-wrapped description."""
    return figure_docs.selectExpr(
        *scope,
        "code as constellation",
        "name_latin",
        "name_english",
        "stars_figure",
        "stars_unformed",
        f"{text.collapse_whitespace('description')} as description",
    )


def explode_strokes(figure_docs: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per stroke with its `stars` array, numbered from 1 within each document."""
    exploded = figure_docs.selectExpr(
        *scope, "code", "posexplode(stroke) as (place, drawn)"
    )
    return exploded.selectExpr(
        *scope,
        "code as constellation",
        "place + 1 as stroke_seq",
        "drawn.name as stroke",
        "drawn.comment",
        "drawn.stars",
    )


def strokes(figure_docs: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per stroke, including strokes with no points."""
    return explode_strokes(figure_docs, scope).drop("stars")


def stroke_points(figure_docs: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per stroke point, numbered from 1 in drawing order."""
    return (
        explode_strokes(figure_docs, scope)
        .selectExpr("* except (stars)", "posexplode(stars) as (place, seq)")
        .selectExpr(
            *scope, *STROKE_KEY, "place + 1 as point_order", "seq", "stroke", "comment"
        )
    )


def documents(
    headers: DataFrame, stroke_labels: DataFrame, points: DataFrame
) -> DataFrame:
    """Rebuild nested figure documents from the constellation, stroke and stroke point tables."""
    star_arrays = points.groupBy(*STROKE_KEY).agg(
        *named(stars=collect_ordered("seq", ["point_order"]))
    )
    stroke_struct = "struct(stroke as name, comment, coalesce(stars, array()) as stars)"
    stroke_arrays = (
        stroke_labels.join(star_arrays, STROKE_KEY, "left")
        .groupBy("constellation")
        .agg(*named(stroke=collect_ordered(stroke_struct, ["stroke_seq"])))
    )
    documents = headers.join(stroke_arrays, "constellation", "left")
    return documents.withColumnRenamed("constellation", "code")


def stroke_summary_columns(strokes_array: str, points_field: str) -> list[str]:
    """Build SQL expressions for the count, names and formatted paths of an array of strokes."""
    strokes_expr = f"coalesce({strokes_array}, array())"
    return [
        f"size({strokes_expr}) as n_strokes",
        f"array_join({strokes_expr}.name, '|', '') as stroke_names",
        f"array_join(transform({strokes_expr}, s -> array_join(s.{points_field}, '-')), '|') as walks",
    ]


def filter_figure_members(members: DataFrame) -> DataFrame:
    return members.where("member_type = 'figure'")


def filter_drawn_points(points: DataFrame, members: DataFrame) -> DataFrame:
    """Keep the stroke points that reference a figure member, without duplicating rows."""
    return matched(points, filter_figure_members(members), FIGURE_STAR_KEY)


def collect_stroke_paths(points: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Collect each stroke's points into an ordered `seqs` array. Input rows must be distinct."""
    return points.groupBy(*scope, *STROKE_KEY, "stroke", "comment").agg(
        *named(seqs=collect_ordered("seq", ["point_order"]))
    )


def format_stroke_walks(points: DataFrame) -> DataFrame:
    """Format each stroke's points as a string in drawing order, such as `4-5-7-6-4`."""
    return collect_stroke_paths(points).selectExpr(
        *STROKE_KEY,
        "stroke",
        "array_join(seqs, '-') as walk",
        "bigint(size(seqs)) as n_points",
        f"size(seqs) >= {MIN_RING_POINTS} and seqs[0] = element_at(seqs, -1) as is_ring",
    )


def deduplicate_figure_stars(members: DataFrame) -> DataFrame:
    """Return one figure member per constellation and `seq`, keeping the first in book order."""
    return (
        filter_figure_members(members)
        .groupBy(*FIGURE_STAR_KEY)
        .agg(
            *named(
                baily="min(baily)",
                ra="min_by(ra_deg, baily)",
                dec="min_by(dec_deg, baily)",
            )
        )
    )


def build_stroke_edges(points: DataFrame, members: DataFrame) -> DataFrame:
    """Build the edges between consecutive points, with their endpoints and angular length.

    A point with no matching figure member splits its stroke. `start` and `end` are unit vectors.
    """
    matched_points = lookup(
        points, deduplicate_figure_stars(members), FIGURE_STAR_KEY, "inner"
    )
    return (
        pair_consecutive_rows(
            matched_points, STROKE_KEY, "point_order", ["baily", "ra", "dec"]
        )
        .selectExpr(
            *STROKE_KEY,
            "point_order as edge_no",
            "start.baily as from_baily",
            "end.baily as to_baily",
            "start.ra as from_ra",
            "end.ra as to_ra",
            f"{sphere.unit_vector('start.ra', 'start.dec')} as start",
            f"{sphere.unit_vector('end.ra', 'end.dec')} as end",
        )
        .selectExpr("*", f"{sphere.angular_separation('start', 'end')} as length_deg")
    )


def find_edge_crossings(stroke_edges: DataFrame) -> DataFrame:
    """Find the pairs of crossing edges within each figure."""
    arcs = stroke_edges.where("length_deg > 0 and length_deg < 180").selectExpr(
        "constellation", "struct(stroke_seq, edge_no) as arc", "start", "end"
    )
    return find_crossing_arcs(arcs, ["constellation"]).selectExpr(
        "constellation",
        "arc.stroke_seq as stroke_a",
        "arc.edge_no as edge_a",
        "other_arc.stroke_seq as stroke_b",
        "other_arc.edge_no as edge_b",
    )


def find_incident_strokes(book_entries: DataFrame, figure_docs: DataFrame) -> DataFrame:
    """Return each figure entry's incident strokes and its number of adjacent stars.

    Each collected set is bounded by the size of a single document.
    """
    adjacency_struct = (
        "struct(seq as seq, array(get(stars, i - 1), get(stars, i + 1)) as others)"
    )
    adjacency = (
        explode_strokes(figure_docs)
        .selectExpr(
            *STROKE_KEY, f"inline(transform(stars, (seq, i) -> {adjacency_struct}))"
        )
        .selectExpr(*STROKE_KEY, "seq", "explode(others) as other")
    )
    star_summaries = adjacency.groupBy(*FIGURE_STAR_KEY).agg(
        *named(
            through="sort_array(collect_set(stroke_seq))",
            n_neighbours="size(collect_set(nullif(other, seq)))",
        )
    )
    return lookup(
        filter_figure_members(book_entries), star_summaries, FIGURE_STAR_KEY
    ).selectExpr(
        "baily",
        "constellation",
        "coalesce(array_size(through), 0L) as n_strokes",
        "coalesce(array_join(through, ','), '') as stroke_seqs",
        "coalesce(n_neighbours, 0L) as n_neighbours",
    )


def list_stroke_members(points: DataFrame, members: DataFrame) -> DataFrame:
    """List each stroke's distinct members, numbered in book order rather than drawing order."""
    stroke_members = (
        points.select(*STROKE_KEY, "seq")
        .distinct()
        .join(filter_figure_members(members), FIGURE_STAR_KEY)
        .select(*STROKE_KEY, "baily", "seq", "name", "caption")
    )
    indexed_members = with_running_aggregates(
        materialize(stroke_members),
        STROKE_KEY,
        ["baily"],
        f"struct(seq, baily div {BLOCK_ROWS})",
        earlier=RunningAggregate("sum", "1"),
    )
    return indexed_members.selectExpr(
        *STROKE_KEY, "int(earlier + 1) as list_order", "baily", "seq", "name", "caption"
    )


def build_spanning_strokes(members: DataFrame) -> DataFrame:
    """Build two-point strokes from the minimum spanning tree of each figure's placed stars."""
    points = filter_figure_members(members).where("is_placed")
    points = points.selectExpr(
        "constellation",
        "struct(baily, seq) as id",
        f"{sphere.unit_vector('ra_deg', 'dec_deg')} as position",
    )
    return build_minimum_spanning_trees(points, ["constellation"]).selectExpr(
        "constellation",
        "concat('draft ', a.baily, '-', b.baily) as stroke",
        "array(a.seq, b.seq) as stars",
        "a.baily as from_baily",
        "b.baily as to_baily",
        "length as length_deg",
    )
