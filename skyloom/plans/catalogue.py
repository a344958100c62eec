"""Analyses of the modern catalogues and consistency checks between them."""

from pyspark.sql import DataFrame

from skyloom.functions import sphere, stars
from skyloom.functions.sphere import ARCSEC_PER_DEGREE
from skyloom.functions.sql import named, round_half_away_from_zero
from skyloom.operators.chains import cluster_by_distance
from skyloom.operators.curves import find_approximate_neighbours
from skyloom.operators.framing import compute_centres, compute_view_frames
from skyloom.operators.joins import lookup
from skyloom.operators.neighbours import find_k_nearest, join_within_angle
from skyloom.plans.bridge import with_j2000_position, select_brightest_components
from skyloom.runtime import materialize

_J2000 = ("ra_deg_j2000", "dec_deg_j2000")
_POSITION = sphere.unit_vector(*_J2000)
_HAS_VALID_COORDINATES = sphere.is_valid_position(*_J2000)


def stars_on_sky(bright_stars: DataFrame) -> DataFrame:
    """Keep non-ghost stars with valid coordinates and add `ra`, `dec` and `position`."""
    return bright_stars.where(f"not is_ghost and {_HAS_VALID_COORDINATES}").selectExpr(
        "*", "ra_deg_j2000 as ra", "dec_deg_j2000 as dec", f"{_POSITION} as position"
    )


def filter_valid_astrometry(astrometry: DataFrame) -> DataFrame:
    """Keep astrometry rows with valid coordinates at epoch 2000.0 and add `position`."""
    return (
        with_j2000_position(astrometry)
        .where(_HAS_VALID_COORDINATES)
        .selectExpr("*", f"{_POSITION} as position")
    )


def summarise_regions(bright_stars: DataFrame) -> DataFrame:
    """Return each region's counts, centre, field of view and brightest/nearest/farthest stars."""
    points = bright_stars.where("cst is not null").selectExpr(
        "cst",
        "hr",
        "is_ghost",
        f"{_POSITION} as position",
        f"not is_ghost and {_HAS_VALID_COORDINATES} as is_placed",
        "if(is_ghost, null, vmag) as vmag",
        f"""if(not is_ghost and parallax_arcsec >= {stars.MIN_PARALLAX_ARCSEC}d,
            parallax_arcsec, null) as parallax""",
    )
    # Use two passes to avoid a sort: compute the min/max values, then find the matching stars.
    extrema = {
        "brightest": "min(vmag)",
        "nearest": "max(parallax)",
        "farthest": "min(parallax)",
    }
    return compute_view_frames(
        points,
        compute_centres(points, ["cst"], "is_placed", **extrema),
        ["cst"],
        "is_placed",
        n_stars="count_if(not is_ghost)",
        n_ghosts="count_if(is_ghost)",
        brightest_hr="min(hr) filter (where vmag = brightest)",
        nearest_hr="min(hr) filter (where parallax = nearest)",
        farthest_hr="min(hr) filter (where parallax = farthest)",
    ).select(
        "cst",
        "n_stars",
        "n_ghosts",
        "centre_ra",
        "centre_dec",
        "fov_deg",
        "brightest_hr",
        "nearest_hr",
        "farthest_hr",
    )


def crossmatch(
    astrometry: DataFrame, bright_stars: DataFrame, max_sep_arcsec: float = 5
) -> DataFrame:
    """Match each astrometry row to the nearest catalogue star within `max_sep_arcsec`.

    Matching uses position only.
    """
    measurements = filter_valid_astrometry(astrometry).select("hip", "hd", "position")
    # Pre-aggregate stars with identical coordinates so each position is joined only once.
    unique_positions = (
        stars_on_sky(bright_stars)
        .groupBy(*_J2000)
        .agg(*named(n_stars="count(*)", hr="min(hr)", star_hd="min_by(hd, hr)"))
        .selectExpr("n_stars", "hr", "star_hd", f"{_POSITION} as other_position")
    )
    best_matches = (
        join_within_angle(
            measurements.drop("hd"),
            unique_positions,
            max_sep_arcsec / ARCSEC_PER_DEGREE,
        )
        .groupBy("hip")
        .agg(
            *named(
                n_candidates="sum(n_stars)", best="min(struct(sep_deg, hr, star_hd))"
            )
        )
    )
    return measurements.join(best_matches, "hip", "left").selectExpr(
        "hip",
        "coalesce(n_candidates, 0) as n_candidates",
        "best.hr",
        f"best.sep_deg * {ARCSEC_PER_DEGREE} as sep_arcsec",
        "hd = best.star_hd as same_hd",
    )


def find_catalogue_mismatches(
    astrometry: DataFrame,
    bright_stars: DataFrame,
    max_sep_arcsec: float = 60,
    max_mag_diff: float = 0.5,
) -> DataFrame:
    """Join the catalogues on `hd` and return stars whose position or magnitude disagrees."""
    components = select_brightest_components(bright_stars.where("not is_ghost"))
    pairs = lookup(
        with_j2000_position(astrometry), components, ["hd"], "inner"
    ).selectExpr(
        "*",
        f"{_POSITION} as position",
        f"{sphere.unit_vector('component.ra', 'component.dec')} as other_position",
    )
    return pairs.selectExpr(
        "hip",
        "hd",
        "component.hr",
        f"{sphere.angular_separation('position', 'other_position')} * {ARCSEC_PER_DEGREE} as sep_arcsec",
        f"{round_half_away_from_zero('vmag - component.vmag', 2)} as dmag",
        f"(sep_arcsec > {max_sep_arcsec}) is true as position_differs",
        f"(abs(dmag) > {max_mag_diff}) is true as magnitude_differs",
    ).where("position_differs or magnitude_differs")


def suggest_anchors(
    star_clusters: DataFrame,
    bright_stars: DataFrame,
    n_anchors: int = 3,
    max_vmag: float = stars.NAKED_EYE_LIMIT,
) -> DataFrame:
    """Return the visible stars nearest to each cluster as anchor candidates for a curator."""
    clusters = star_clusters.where(_HAS_VALID_COORDINATES).selectExpr(
        "cluster_id", f"{_POSITION} as position"
    )
    visible_stars = stars_on_sky(bright_stars).where(f"vmag <= {max_vmag}")
    neighbours = find_k_nearest(
        clusters,
        visible_stars.selectExpr("hr", "position as other_position"),
        "hr",
        n_anchors,
    )
    return neighbours.selectExpr("cluster_id", "rank as anchor_rank", "hr", "sep_deg")


def find_star_systems(bright_stars: DataFrame, max_sep_arcsec: float = 30) -> DataFrame:
    """Group stars into double and multiple systems using single-linkage clustering."""
    points = stars_on_sky(bright_stars).select("hr", "vmag", "position")
    members = materialize(
        cluster_by_distance(points, max_sep_arcsec / ARCSEC_PER_DEGREE).drop("position")
    )
    systems = members.groupBy("chain").agg(
        *named(
            system_hr="min(hr)",
            n_components="count(*)",
            primary_hr=f"{stars.brightest_star()}.hr",
        )
    )
    return lookup(members, systems, ["chain"], "inner").drop("chain", "vmag")


def compute_space_positions(astrometry: DataFrame) -> DataFrame:
    """Compute heliocentric Cartesian coordinates in parsecs for stars with a usable parallax."""
    valid_astrometry = astrometry.where(
        f"ra_deg is not null and dec_deg is not null and plx_mas >= {stars.MIN_PARALLAX_MAS}"
    )
    return with_j2000_position(valid_astrometry).selectExpr(
        "hip",
        f"{stars.parsecs_from_mas('plx_mas')} as dist_pc",
        *(f"dist_pc * {_POSITION}.{axis} as {axis}_pc" for axis in sphere.AXES),
    )


def find_space_neighbours(astrometry: DataFrame, n_neighbours: int = 3) -> DataFrame:
    """Find each star's approximate nearest neighbours in 3D space."""
    points = compute_space_positions(astrometry).selectExpr(
        "hip as id", "struct(x_pc as x, y_pc as y, z_pc as z) as position"
    )
    neighbours = find_approximate_neighbours(points, n_neighbours)
    return neighbours.toDF("hip", "neighbour_rank", "neighbour_hip", "gap_pc")


def build_region_sketches(bright_stars: DataFrame, precision: int = 14) -> DataFrame:
    """Build per-region star counts and HyperLogLog sketches that can be stored and merged."""
    # Hash strings first, because the sketches ignore empty strings.
    sp_type_hash = "if(sp_type is null, null, xxhash64(sp_type))"
    return (
        bright_stars.where("not is_ghost")
        .groupBy("cst")
        .agg(
            *named(
                n_stars="count(*)",
                hd_sketch=f"hll_sketch_agg(hd, {precision})",
                sp_type_sketch=f"hll_sketch_agg({sp_type_hash}, {precision})",
            )
        )
    )


def estimate_region_cardinality(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts of star systems and spectral types, per region and overall."""
    merge_aggs = named(
        n_stars="coalesce(sum(n_stars), 0)",
        approx_hd="hll_sketch_estimate(hll_union_agg(hd_sketch))",
        approx_sp_types="hll_sketch_estimate(hll_union_agg(sp_type_sketch))",
    )
    sketches = materialize(sketches)
    regions = sketches.where("cst is not null").groupBy("cst").agg(*merge_aggs)
    whole_sky = sketches.agg(*merge_aggs).selectExpr(
        "'all' as scope", "'*' as cst", "*"
    )
    return regions.selectExpr("'region' as scope", "*").unionByName(whole_sky)


def estimate_magnitude_quantiles(
    bright_stars: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate magnitude quantiles per region, with relative rank error at most 1/`accuracy`."""
    is_valid = (
        f"not is_ghost and cst is not null and {stars.plausible_magnitude('vmag')}"
    )
    quantiles = f"approx_percentile(vmag, array(0.1, 0.5, 0.9), {accuracy})"
    return (
        bright_stars.where(is_valid)
        .groupBy("cst")
        .agg(*named(n_stars="count(*)", q=quantiles))
        .selectExpr(
            "cst", "n_stars", "q[0] as vmag_p10", "q[1] as vmag_p50", "q[2] as vmag_p90"
        )
    )
