"""Example-based tests for name resolution, position resolution and scene framing."""

import pytest

from skyloom.plans import coverage, naming
from skyloom.plans.bridge import with_j2000_position
from skyloom.plans.sky import Sky
from skyloom.queries import linking
from tests.plain_deliveries import parse_unsigned_int
from tests.support import (
    assert_same_rows,
    reference_components,
    make_df,
    read_records,
    make_sky,
    to_sorted_tuples,
)


def make_star(hr: int, **overrides) -> dict:
    return {"hr": hr, "is_ghost": False, "cst": "Tao", **overrides}


def test_parses_designations(spark):
    labels = {
        "stated": ("HR  12 ", "β1 Tao"),
        "companion": ("HR 12a", "α Tao B"),
        "spelt": ("HD 12", "bRI Tao"),
        "short": (None, "mo Tao"),
        "numbered": ("* 61 Vuz", None),
    }
    names = [
        {"proper_name": k, "designation": d, "bayer_id": b}
        for k, (d, b) in labels.items()
    ]
    assert to_sorted_tuples(make_sky(spark, star_names=names).designations) == [
        ("companion", None, "Arv", None, "Tao", None, None),
        ("numbered", None, None, None, None, "61", "Vuz"),
        ("short", None, None, None, "Tao", None, None),
        ("spelt", None, "Bri", None, "Tao", None, None),
        ("stated", 12, "Bri", "1", "Tao", None, None),
    ]


def test_bayer_superscript_ranks_candidates_without_filtering(spark):
    sky = make_sky(
        spark,
        bright_stars=[
            make_star(1, bayer="Arv", bayer_sup="1", vmag=2.0),
            make_star(2, bayer="Arv", bayer_sup="2", vmag=5.0),
            make_star(3, bayer="Arv", bayer_sup="3", vmag=0.0, is_ghost=True),
            make_star(4, bayer="Arv"),
        ],
        star_names=[
            {"proper_name": f"α{n}", "bayer_id": f"α{n} Tao"} for n in ("", "2", "3")
        ],
    )
    result_df = naming.select_route_candidates(sky.label_matches).select(
        "proper_name", "hr", "n_matches"
    )
    assert_same_rows(result_df, [("α", 1, 3), ("α2", 2, 3), ("α3", 1, 3)])


def test_name_resolution_uses_two_passes_and_preserves_ties(spark):
    labels = {
        "holder": ("HR 1", "α Vuz"),
        "loser": ("* 2 Tao", "α Tao"),
        "unblocked": (None, "3 Vuz"),
        "twin a": ("HR 4", None),
        "twin b": ("HR 4", None),
    }
    sky = make_sky(
        spark,
        bright_stars=[
            make_star(1, bayer="Arv"),
            make_star(2, flamsteed="2"),
            make_star(3, bayer="Arv", flamsteed="3", cst="Vuz"),
            make_star(4, bayer="Bri", bayer_sup="2"),
        ],
        star_names=[
            {"proper_name": k, "designation": d, "bayer_id": b}
            for k, (d, b) in labels.items()
        ],
    )
    assert to_sorted_tuples(sky.resolved_names.drop("match_via")) == [
        ("holder", 1),
        ("twin a", 4),
        ("twin b", 4),
        ("unblocked", 3),
    ]
    names = to_sorted_tuples(sky.star_mart.select("hr", "name"))
    assert names == [(1, "holder"), (2, "2 Tao"), (3, "unblocked"), (4, "β2 Tao")]


def test_propagation_wraps_at_ra_0(spark):
    rows = [(1, 359.9999, 60.0, None, 3600.0, -3600.0), (2, 360.0, 5.0), (3, None, 5.0)]
    propagated_df = with_j2000_position(make_df(spark, "astrometry", rows)).select(
        "hip", "ra_deg_j2000", "dec_deg_j2000"
    )
    assert_same_rows(
        propagated_df, [(1, 0.0174, 59.99125), (2, 0.0, 5.0), (3, None, None)]
    )


def test_entries_use_first_available_position_source(spark):
    def make_position(ra: float) -> dict:
        return {"ra_deg_j2000": ra, "dec_deg_j2000": 0.0}

    sky = make_sky(
        spark,
        book_entries=[(baily, "C", "figure", baily) for baily in range(1, 8)],
        crosswalk=[(1, 10), (2, 20), (3,), (4,), (5,), (6,), (7, 70)],
        astrometry=[
            (10, 1.0, 0.0),
            {"hip": 20, "ra_deg": 9.0, "hd": 2},
            {"hip": 70, "hd": 7},
        ],
        bright_stars=[
            *(
                make_star(2, hd=2, vmag=3.0, **make_position(2.0)),
                make_star(3, hd=2, vmag=3.0),
                make_star(1, hd=2),
            ),
            *(
                make_star(4, **make_position(359.0)),
                make_star(5, **make_position(3.0)),
                make_star(6, **make_position(183.0)),
            ),
            make_star(7, hd=7, is_ghost=True),
        ],
        star_clusters=[{"cluster_id": "K 1", **make_position(30.0)}],
        placements=[
            *((3, None, "K 1", "a swarm"), (4, 4), (4, 4), (4, 5), (4, 99)),
            *((5, None, None, "never identified"), (6, 5), (6, 6)),
        ],
    )
    assert_same_rows(
        sky.member_mart.select(
            "baily", "name", "ra_deg", "placement_source", "placement_note"
        ),
        [
            (1, "HIP 10", 1.0, "hipparcos", None),
            (2, "HR 2", 2.0, "bsc", None),
            (3, "Baily 3", 30.0, "cluster", "a swarm"),
            (4, "Baily 4", 1.0, "anchors", None),
            (5, "Baily 5", None, None, "never identified"),
            (6, "Baily 6", None, None, None),
            (7, "HIP 70", None, None, None),
        ],
    )


def test_mean_anchor_positions_rotate_with_input_stars(spark, small_dir):
    sky = Sky.open(spark, small_dir)
    stars_df = sky.bright_stars
    rotated_sky = sky.using(
        bright_stars=stars_df.withColumn("ra_deg_j2000", stars_df["ra_deg_j2000"] + 200)
    )
    expected = [
        (b, n, (ra + 200) % 360, dec)
        for b, n, ra, dec in to_sorted_tuples(sky.anchor_positions)
    ]
    assert_same_rows(rotated_sky.anchor_positions, expected)


def test_unformed_members_widen_field_of_view_without_moving_its_centre(spark):
    members = [
        *(("Tight", "figure", ra) for ra in (10.0, 12.0)),
        *(
            ("Wide", "figure", 10.0),
            ("Wide", "figure", 12.0),
            ("Wide", "unformed", 21.0),
        ),
        *(("Seam", "figure", 359.0), ("Seam", "figure", 0.9996)),
        *(
            ("Opposed", "figure", 0.0),
            ("Opposed", "figure", 180.0),
            ("Loose", "unformed", 5.0),
        ),
    ]
    members_df = make_df(
        spark, "constellation string, member_type string, ra_deg double", members
    )
    members_df = members_df.selectExpr(
        "*", "1L as baily", "1 as seq", "0d as dec_deg", "true as is_placed"
    )
    sky = make_sky(
        spark, figure_docs=[(code,) for code in {member[0] for member in members}]
    )
    views_df = sky.using(member_mart=members_df).scene_views.select(
        "constellation", "view_ra_deg", "fov_deg"
    )
    assert to_sorted_tuples(views_df) == [
        ("Seam", 0.0, 12.0),
        ("Tight", 11.0, 12.0),
        ("Wide", 11.0, 26.0),
    ]


@pytest.mark.parametrize(
    ("magnitudes", "median"),
    [([1, 2, 9], 2), ([1, 2, 4, 9], 3), ([1, 1, 1, 9], 1), ([1, 1, 9, 9], 5)],
)
def test_median_magnitude_is_exact(spark, magnitudes, median):
    crosswalk_df = make_df(
        spark, "crosswalk", [(i, i, 1, 1) for i in range(len(magnitudes))]
    )
    astrometry_df = make_df(
        spark, "astrometry", [{"hip": i, "vmag": v} for i, v in enumerate(magnitudes)]
    )
    assert (
        coverage.compare_magnitudes(crosswalk_df, astrometry_df).first().median_vmag
        == median
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_identity_components_match_reference(spark, request, folder):
    folder = request.getfixturevalue(folder)
    id_columns = {
        "crosswalk": ("baily", "hip"),
        "astrometry": ("hip", "hd"),
        "bright_stars": ("hr", "hd"),
    }
    edges = [
        ((a, row[a]), (a, row[a]) if row[b] is None else (b, row[b]))
        for table, (a, b) in id_columns.items()
        for row in read_records(folder, table)
    ]
    for row in read_records(folder, "star_names"):
        prefix = (row["designation"] or "")[:3]
        suffix = (row["designation"] or "")[3:].strip(" ")
        if (
            row["hip"] is not None
            and prefix == "HR "
            and parse_unsigned_int(suffix) is not None
        ):
            edges.append((("hip", row["hip"]), ("hr", int(suffix))))
    expected = [
        (*node, *min(nodes), len(nodes))
        for nodes in reference_components(edges)
        for node in nodes
    ]
    assert_same_rows(linking.identity_components(spark, folder), expected)
