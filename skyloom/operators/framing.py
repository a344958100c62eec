"""Centres and fields of view of groups of points on the sphere."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyloom.functions import sphere
from skyloom.functions.sql import named, round_half_away_from_zero, struct
from skyloom.operators.joins import lookup

# The field of view is 2.6 times the largest offset from the centre (the diameter plus 30%), with a
# minimum of 12 degrees.
FOV_PER_OFFSET = 2.6
MIN_FOV_DEG = 12


def compute_centres(
    points: DataFrame, keys: Sequence[str], where: str = "true", **extra_aggs: str
) -> DataFrame:
    """Compute each group's `centre`, the mean direction of its `position` unit vectors.

    Only rows matching `where` contribute to the centre. `extra_aggs` are additional aggregates
    over all rows in the group.
    """
    return (
        points.groupBy(*keys)
        .agg(*named(mean=sphere.mean_vector("position", where), **extra_aggs))
        .selectExpr("*", f"{sphere.norm('mean')} as length")
        .selectExpr(
            *keys, *extra_aggs, f"{sphere.normalize('mean', 'length')} as centre"
        )
    )


def compute_view_frames(
    points: DataFrame,
    centres: DataFrame,
    keys: Sequence[str],
    fov_filter: str,
    **extra_aggs: str,
) -> DataFrame:
    """Compute `centre_ra`, `centre_dec` and `fov_deg` for each group.

    The field of view covers the rows matching `fov_filter`. `centres` is the output of
    `compute_centres`; all three columns are null if the centre is null. `extra_aggs` are
    additional aggregates over all rows in the group and may reference the columns of `centres`.
    """
    group_stats = (
        lookup(points, centres, keys, "inner")
        .groupBy(*keys)
        .agg(
            *named(
                centre=struct(**{axis: f"max(centre.{axis})" for axis in sphere.AXES}),
                chord=f"max({sphere.euclidean_distance('position', 'centre')}) filter (where {fov_filter})",
                **extra_aggs,
            )
        )
    )
    fov = round_half_away_from_zero(
        f"{FOV_PER_OFFSET}d * {sphere.chord_to_angle('chord')}", 1
    )
    return group_stats.selectExpr(
        *keys,
        f"{sphere.ra_from_vector('centre')} as centre_ra",
        f"{sphere.dec_from_vector('centre')} as centre_dec",
        f"if(chord is null, null, greatest({fov}, {MIN_FOV_DEG}d)) as fov_deg",
        *extra_aggs,
    )
