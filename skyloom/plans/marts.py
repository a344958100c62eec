"""Build the four gold tables: backdrop stars, book members, scenes and stroke points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyloom.functions import sphere, stars
from skyloom.functions.sql import (
    min_by_with_tie_break,
    named,
    round_half_away_from_zero,
)
from skyloom.operators.framing import compute_centres, compute_view_frames
from skyloom.operators.joins import lookup

MEMBER_TYPES = ("figure", "unformed")

# Member columns required by `scene_views` and `scene_mart`. Both scan their members input twice.
VIEW_INPUTS = (
    "baily",
    "constellation",
    "member_type",
    "ra_deg",
    "dec_deg",
    "is_placed",
)
SCENE_INPUTS = (*VIEW_INPUTS, "name", "vmag", "dist_pc")


def star_mart(named_stars: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the backdrop stars: all non-ghost stars with preferred name, position and distance."""
    return named_stars.where("not is_ghost").selectExpr(
        *scope,
        "hr",
        "name",
        "name_tier",
        "proper_name",
        "bayer_name",
        "flamsteed_name",
        "cst",
        "vmag",
        "b_v",
        "sp_type",
        "ra_deg_j2000 as ra_deg",
        "dec_deg_j2000 as dec_deg",
        f"{stars.parsecs_from_arcsec('parallax_arcsec')} as dist_pc",
    )


def located_entries(
    book_entries: DataFrame, bridge: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Inner join book entries to the bridge table, adding `is_placed` and a coalesced `vmag`."""
    return book_entries.join(bridge, [*scope, "baily"]).selectExpr(
        "* except (ra_deg_j2000, dec_deg_j2000)",
        "ra_deg_j2000 as ra_deg",
        "dec_deg_j2000 as dec_deg",
        "ra_deg_j2000 is not null as is_placed",
        "coalesce(vmag_star, vmag_hip, vmag_cluster) as vmag",
    )


def member_mart(
    book_entries: DataFrame,
    bridge: DataFrame,
    backdrop_stars: DataFrame,
    star_names: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build one wide row per book entry, placed or not, using each attribute's preferred source.

    The book's long text columns are joined last so that they are shuffled at most once.
    """
    star_attributes_df = backdrop_stars.selectExpr(
        *scope, "hr", "struct(name, name_tier, b_v, sp_type) as star", "proper_name"
    )
    etymologies_df = star_names.groupBy(*scope, "proper_name").agg(
        *named(name_origin="min(origin)", name_language="min(language)")
    )
    enriched_df = lookup(bridge, star_attributes_df, [*scope, "hr"], scatter_by="baily")
    enriched_df = lookup(
        enriched_df, etymologies_df, [*scope, "proper_name"], scatter_by="baily"
    )
    return located_entries(book_entries, enriched_df, scope).selectExpr(
        *scope,
        "baily",
        "constellation",
        "member_type",
        "seq",
        "latin",
        "english",
        "caption",
        "ptolemy_mag",
        "mag_qualifier",
        "id_quality",
        "hip",
        "hd",
        "hr",
        "ra_deg",
        "dec_deg",
        "vmag",
        "coalesce(star.b_v, b_v_hip) as b_v",
        "coalesce(star.name, concat('HIP ', hip), concat('Baily ', baily)) as name",
        "coalesce(star.name_tier, if(hip is null, 'baily', 'hip')) as name_tier",
        "proper_name",
        "star.sp_type",
        f"{stars.parsecs_from_mas('plx_mas')} as dist_pc",
        "is_placed",
        "placement_source",
        "placement_note",
        "name_origin",
        "name_language",
    )


def scene_views(
    constellations: DataFrame,
    members: DataFrame,
    scope: Sequence[str] = (),
    **aggregations: str,
) -> DataFrame:
    """Compute the centre, field of view and `aggregations` of constellations that can be framed.

    The centre is derived from placed figure members; the field of view covers all placed members.
    """
    group_keys = [*scope, "constellation"]
    points_df = members.selectExpr(
        "*", f"{sphere.unit_vector('ra_deg', 'dec_deg')} as position"
    )
    centres_df = compute_centres(
        points_df.where("is_placed and member_type = 'figure'"), group_keys
    )
    frames_df = compute_view_frames(
        points_df, centres_df, group_keys, "is_placed", **aggregations
    )
    views_df = frames_df.where("fov_deg is not null").selectExpr(
        *group_keys,
        f"{sphere.wrap_longitude(round_half_away_from_zero('centre_ra', 3))} as view_ra_deg",
        f"{round_half_away_from_zero('centre_dec', 3)} as view_dec_deg",
        "fov_deg",
        *aggregations,
    )
    return constellations.join(views_df, group_keys)


def scene_mart(
    constellations: DataFrame, members: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Build one scene per constellation: its view and brightest, nearest and farthest members."""
    scenes_df = scene_views(
        constellations,
        members,
        scope,
        n_unplaced="count_if(not is_placed)",
        brightest=min_by_with_tie_break("vmag", "baily", name="name"),
        nearest=min_by_with_tie_break("dist_pc", "baily", name="name"),
        farthest=min_by_with_tie_break("-dist_pc", "baily", name="name"),
    )
    return scenes_df.selectExpr(
        "* except (brightest, nearest, farthest)",
        "brightest.name as brightest_name",
        "brightest.measure as brightest_vmag",
        "nearest.name as nearest_name",
        "nearest.measure as nearest_pc",
        "farthest.name as farthest_name",
        "-farthest.measure as farthest_pc",
    )


def stroke_point_mart(
    stroke_points: DataFrame, members: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join each stroke vertex to the figure members with the same `seq`, placed or not."""
    figure_members_df = members.where("member_type = 'figure'")
    return stroke_points.join(
        figure_members_df, [*scope, "constellation", "seq"]
    ).select(
        *scope,
        "constellation",
        "stroke_seq",
        "stroke",
        "comment",
        "point_order",
        "seq",
        "baily",
        "hr",
        "ra_deg",
        "dec_deg",
        "vmag",
        "is_placed",
    )
