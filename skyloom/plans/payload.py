"""Format the gold tables with the schema, sort order and precision the sky viewer expects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyloom.functions.sql import named, round_half_away_from_zero, struct
from skyloom.operators.ordered import collect_ordered
from skyloom.plans.figures import STROKE_KEY, collect_stroke_paths

# Display precision: angles to 4 decimals, magnitudes and colours to 2, distances to 1.
_DISPLAY_COLUMNS = (
    f"{round_half_away_from_zero('ra_deg', 4)} as ra",
    f"{round_half_away_from_zero('dec_deg', 4)} as dec",
    f"{round_half_away_from_zero('vmag', 2)} as v",
    f"{round_half_away_from_zero('b_v', 2)} as bv",
)
_DISTANCE_DECIMALS = 1


def build_star_records(star_mart: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the backdrop star records in catalogue order."""
    return star_mart.orderBy(*scope, "hr").selectExpr(
        *scope, "hr", "name", "name_tier as tier", "cst", *_DISPLAY_COLUMNS
    )


def build_member_records(
    member_mart: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the member records in book order."""
    return member_mart.orderBy(*scope, "baily").selectExpr(
        *scope,
        "baily",
        "constellation as cst",
        "member_type",
        "seq",
        "latin",
        "english",
        "caption",
        "ptolemy_mag as pt_mag",
        "mag_qualifier as pt_qual",
        "id_quality",
        "hip",
        "hd",
        "hr",
        *_DISPLAY_COLUMNS,
        "name",
        "name_tier as tier",
        "proper_name",
        "sp_type",
        f"{round_half_away_from_zero('dist_pc', _DISTANCE_DECIMALS)} as dist_pc",
        "is_placed",
        "placement_source",
        "placement_note",
        "name_origin as origin",
        "name_language as language",
    )


def build_scene_documents(
    scene_mart: DataFrame,
    member_mart: DataFrame,
    stroke_point_mart: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build one nested document per scene, with `first_baily` as the sort key.

    The collected arrays are bounded by the size of the source figure document.
    """
    scene_keys = [*scope, "constellation"]
    points_df = stroke_point_mart.select(
        *scope, *STROKE_KEY, "stroke", "comment", "point_order", "seq"
    )
    strokes_df = (
        collect_stroke_paths(points_df.distinct(), scope)
        .groupBy(*scene_keys)
        .agg(
            *named(
                strokes=collect_ordered(
                    "struct(stroke as name, comment, seqs)", ["stroke_seq"]
                )
            )
        )
    )
    sort_keys_df = member_mart.groupBy(*scene_keys).agg(
        *named(first_baily="min(baily)")
    )
    stats_struct = struct(
        brightest="brightest_name",
        brightest_v="brightest_vmag",
        nearest="nearest_name",
        nearest_pc=round_half_away_from_zero("nearest_pc", _DISTANCE_DECIMALS),
        farthest="farthest_name",
        farthest_pc=round_half_away_from_zero("farthest_pc", _DISTANCE_DECIMALS),
    )
    return (
        scene_mart.join(sort_keys_df, scene_keys)
        .join(strokes_df, scene_keys, "left")
        .selectExpr(
            *scope,
            "first_baily",
            "constellation as code",
            "name_latin as latin",
            "name_english as english",
            "stars_figure as n_figure",
            "stars_unformed as n_unformed",
            "n_unplaced",
            "description",
            "struct(view_ra_deg as ra, view_dec_deg as dec, fov_deg as fov) as view",
            f"{stats_struct} as stats",
            "coalesce(strokes, array()) as strokes",
        )
    )


def build_scene_records(documents: DataFrame) -> DataFrame:
    """Return the scene documents in book order."""
    return documents.orderBy("first_baily").drop("first_baily")
