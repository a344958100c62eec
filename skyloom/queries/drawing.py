"""Queries on constellation figures and the scenes they are drawn in."""

from pyspark.sql import DataFrame, SparkSession

from skyloom.functions.sql import named
from skyloom.jobs.drafts import draft_spanning_strokes
from skyloom.plans import figures, pieces, redraw, scenes
from skyloom.plans.sky import Sky
from skyloom.runtime import new_scratch_path


def book_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the constellations in book order, with counts and links to their neighbours."""
    sky = Sky.open(spark, data_dir)
    return scenes.book_index(sky.book_entries, sky.constellations)


def scene_backdrop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalogue stars inside each scene's frame."""
    sky = Sky.open(spark, data_dir)
    return scenes.backdrop_counts(sky.scene_views, sky.bright_stars)


def scene_backdrop_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scene's 25 brightest backdrop stars, projected for drawing."""
    sky = Sky.open(spark, data_dir)
    return scenes.backdrop_stars(sky.scene_views, sky.bright_stars)


def project_scene_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each placed member onto its scene's stereographic plane."""
    sky = Sky.open(spark, data_dir)
    return scenes.projected_members(sky.member_positions, sky.scene_views)


def scene_panel_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names of each constellation's figure, unformed and unplaced members."""
    return scenes.panel_lists(Sky.open(spark, data_dir).member_mart)


def seam_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the edges and figures cut by each meridian, and the best seam for an all-sky map."""
    sky = Sky.open(spark, data_dir)
    return scenes.seam_scan(
        figures.build_stroke_edges(sky.stroke_points, sky.located_entries)
    )


def frieze_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each placed member onto an all-sky band that is cut at the best seam."""
    sky = Sky.open(spark, data_dir)
    seams = scenes.seam_scan(
        figures.build_stroke_edges(sky.stroke_points, sky.member_positions)
    )
    return scenes.frieze(sky.member_positions, seams)


def stroke_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stroke as a sequence of stars in drawing order."""
    sky = Sky.open(spark, data_dir)
    return figures.format_stroke_walks(
        figures.filter_drawn_points(sky.stroke_points, sky.member_entries)
    )


def stroke_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges between consecutive stars of each stroke, with their angular lengths."""
    sky = Sky.open(spark, data_dir)
    return figures.build_stroke_edges(sky.stroke_points, sky.located_entries).select(
        *figures.STROKE_KEY, "edge_no", "from_baily", "to_baily", "length_deg"
    )


def stroke_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of intersecting edges within each figure."""
    sky = Sky.open(spark, data_dir)
    return figures.find_edge_crossings(
        figures.build_stroke_edges(sky.stroke_points, sky.located_entries)
    )


def redraw_crossed_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder the points of each self-intersecting stroke to remove its crossings."""
    sky = Sky.open(spark, data_dir)
    return redraw.redraw_crossed_strokes(sky.stroke_points, sky.member_positions)


def member_incident_strokes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each figure star's incident strokes and its number of adjacent stars."""
    sky = Sky.open(spark, data_dir)
    return figures.find_incident_strokes(sky.book_entries, sky.figure_docs)


def stroke_member_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each stroke's stars with name and caption, in book order."""
    sky = Sky.open(spark, data_dir)
    return figures.list_stroke_members(sky.stroke_points, sky.member_mart)


def figure_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each figure's connected components, with hop counts from each component's first star."""
    return pieces.find_figure_components(Sky.open(spark, data_dir).figure_docs)


def figure_spanning_strokes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft a minimum spanning tree over each figure's stars and summarise its edge lengths."""
    drafts = draft_spanning_strokes(spark, data_dir, new_scratch_path(spark, "drafts"))
    return (
        drafts.table("draft_strokes")
        .groupBy("constellation")
        .agg(
            *named(
                n_edges="count(*)",
                total_deg="sum(length_deg)",
                longest_deg="max(length_deg)",
            )
        )
    )
