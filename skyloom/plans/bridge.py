"""Bridge tables that map book entries to stars and positions via the keys baily, hip, hd and hr."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyloom.functions import sphere, stars
from skyloom.functions.sql import coalesce_tiers, named
from skyloom.operators.framing import compute_centres
from skyloom.operators.joins import lookup

# Position sources in priority order: Hipparcos, Bright Star Catalogue, cluster, anchor mean.
PLACEMENT_SOURCES = ("hipparcos", "bsc", "cluster", "anchors")


def with_j2000_position(astrometry: DataFrame) -> DataFrame:
    """Add `ra_deg_j2000` and `dec_deg_j2000`: the measured position propagated to epoch 2000.0."""
    ra, dec = stars.apply_proper_motion()
    return astrometry.selectExpr(
        "*", f"{ra} as ra_deg_j2000", f"{dec} as dec_deg_j2000"
    )


def select_brightest_components(
    bright_stars: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the brightest `component` and the component count for each `hd`.

    Close companions share an `hd`, so it is not unique in `bright_stars`.
    """
    return (
        bright_stars.where("hd is not null")
        .groupBy(*scope, "hd")
        .agg(
            *named(
                component=stars.brightest_star(
                    ra="ra_deg_j2000", dec="dec_deg_j2000", ghost="is_ghost"
                ),
                n_components="count(*)",
            )
        )
    )


def key_bridge(
    crosswalk: DataFrame,
    astrometry: DataFrame,
    bright_stars: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Enrich each crosswalk row with its keys, `measured` astrometry and catalogue `component`."""
    measurements = with_j2000_position(astrometry).selectExpr(
        *scope,
        "hip",
        "hd",
        "struct(ra_deg_j2000 as ra, dec_deg_j2000 as dec, vmag, b_v, plx_mas) as measured",
    )
    entries = lookup(crosswalk, measurements, [*scope, "hip"], scatter_by="baily")
    # Drop unreferenced stars early with a semi join; both sides are already grouped by `hd`.
    referenced_keys = astrometry.select(*scope, "hd").distinct()
    components = select_brightest_components(bright_stars, scope).join(
        referenced_keys, referenced_keys.columns, "left_semi"
    )
    return lookup(entries, components, [*scope, "hd"], scatter_by="baily").selectExpr(
        "* except (n_components)",
        "component.hr as hr",
        "coalesce(n_components, 0) as n_components",
    )


def anchor_positions(
    placements: DataFrame, bright_stars: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean direction of each entry's distinct anchor stars that have a position."""
    anchors = placements.where("anchor_hr is not null").select(
        *scope, "baily", "anchor_hr"
    )
    star_positions = bright_stars.where(
        "ra_deg_j2000 is not null and dec_deg_j2000 is not null"
    )
    star_positions = star_positions.selectExpr(
        *scope, "hr as anchor_hr", "ra_deg_j2000", "dec_deg_j2000"
    )
    points = (
        anchors.distinct()
        .join(star_positions, [*scope, "anchor_hr"])
        .selectExpr(
            "*", f"{sphere.unit_vector('ra_deg_j2000', 'dec_deg_j2000')} as position"
        )
    )
    return compute_centres(points, [*scope, "baily"], n_anchors="count(*)").selectExpr(
        *scope,
        "baily",
        "n_anchors",
        f"{sphere.ra_from_vector('centre')} as ra_deg",
        f"{sphere.dec_from_vector('centre')} as dec_deg",
    )


def resolve_cluster_placements(
    placements: DataFrame, star_clusters: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the `cluster` and `placement_note` for each manually placed entry.

    If an entry has several clusters or notes, the minimum of each is used.
    """
    clusters = star_clusters.selectExpr(
        *scope,
        "cluster_id",
        "struct(cluster_id, ra_deg_j2000 as ra, dec_deg_j2000 as dec, vmag) as cluster",
    )
    return (
        lookup(placements, clusters, [*scope, "cluster_id"], scatter_by="baily")
        .groupBy(*scope, "baily")
        .agg(
            *named(
                cluster="min(cluster)",
                placement_note="min(note) filter (where anchor_hr is null)",
            )
        )
    )


def position_bridge(
    keys: DataFrame, clusters: DataFrame, anchors: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each entry's keys, preferred position, position source and per-source attributes."""
    join_keys = [*scope, "baily"]
    anchors = anchors.selectExpr(
        *join_keys, "struct(ra_deg as ra, dec_deg as dec) as anchored"
    )
    source_cols = ("measured", "component", "cluster", "anchored")
    position = coalesce_tiers(
        {
            source: {"ra": f"{column}.ra", "dec": f"{column}.dec"}
            for source, column in zip(PLACEMENT_SOURCES, source_cols)
        }
    )
    return (
        keys.join(clusters, join_keys, "left")
        .join(anchors, join_keys, "left")
        .selectExpr("*", f"{position} as best")
        .selectExpr(
            *join_keys,
            "hip",
            "hd",
            "hr",
            "id_quality",
            "ptolemy_mag",
            "mag_qualifier",
            "measured.vmag as vmag_hip",
            "measured.b_v as b_v_hip",
            "measured.plx_mas",
            "cluster.vmag as vmag_cluster",
            "best.ra as ra_deg_j2000",
            "best.dec as dec_deg_j2000",
            "best.tier as placement_source",
            "placement_note",
            "if(component.ghost, null, component.vmag) as vmag_star",
        )
    )
