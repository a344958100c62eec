"""Queries on a sky that is made up for the test and small enough to work out by hand."""

from datetime import UTC, datetime
from math import radians, tan

import pytest

from skyloom.queries import catalogue, drawing, linking, updates
from tests.support import assert_same_rows, write_tables


def make_star(
    hr: int, ra: float | None = 0.0, dec: float | None = 0.0, **overrides
) -> dict:
    return {
        "hr": hr,
        "ra_deg_j2000": ra,
        "dec_deg_j2000": dec,
        "is_ghost": False,
    } | overrides


@pytest.fixture(scope="module")
def book(tmp_path_factory) -> str:
    """Write the example tables and return their directory.

    The Kite is a cross centred on RA 0 at the equator. The Rod's two endpoints are antipodal.
    """
    return write_tables(
        tmp_path_factory.mktemp("book"),
        book_entries=[
            (1, "Rod", "figure", 1),
            (2, "Rod", "figure", 2),
            (3, "Kit", "figure", 2, None, None, "west"),
            (4, "Kit", "figure", 1, None, None, "east"),
            (5, "Kit", "figure", 3),
            (6, "Kit", "figure", 4),
            (7, "Kit", "unformed", 1),
            (8, "Lost", "Figure", 1),
        ],
        figure_docs=[
            (
                "Kit",
                "Milvus",
                "Kite",
                4,
                1,
                "",
                [{"stars": [2, 1, 3, 2]}, {"stars": [3, 9]}],
            ),
            ("Rod", "Virga", None, 2, 0, "", [{"stars": [1, 2]}]),
            ("Bare",),
        ],
        crosswalk=[(1, 1), (2, 2), (3, 3), (4, 4), (5, None), (6, None), (7, None)],
        astrometry=[
            {"hip": 1, "ra_deg": 90.0, "dec_deg": 0.0},
            {"hip": 2, "ra_deg": 270.0, "dec_deg": 0.0, "hd": 99},
            {"hip": 3, "ra_deg": 358.0, "dec_deg": 0.0, "hd": 30},
            {"hip": 4, "hd": 40},
        ],
        bright_stars=[
            make_star(30, 358.0, hd=30),
            make_star(40, 2.0, hd=40, bayer="Arv", cst="Tao"),
            make_star(50, 0.0, -4.0),
        ],
        star_names=[("Izmar", "HR 30")],
        star_clusters=[("K 1", None, 0.0, 4.0)],
        placements=[(5, None, "K 1"), (6, 50)],
    )


def test_book_index(spark, book):
    assert_same_rows(
        drawing.book_index(spark, book),
        [
            ("Rod", 1, 1, 2, 2, 0, "Virga", None, None, "Kit"),
            ("Kit", 2, 3, 5, 4, 1, "Milvus", "Kite", "Rod", "Lost"),
            ("Lost", 3, 8, 1, 0, 0, None, None, "Kit", None),
        ],
    )


def test_project_scene_members(spark, book):
    x_offset = 2 * tan(radians(1))
    y_offset = 2 * tan(radians(2))
    assert_same_rows(
        drawing.project_scene_members(spark, book).drop("constellation"),
        [
            (3, -x_offset, 0.0),
            (4, x_offset, 0.0),
            (5, 0.0, y_offset),
            (6, 0.0, -y_offset),
        ],
    )


def test_scene_panel_lists(spark, book):
    assert_same_rows(
        drawing.scene_panel_lists(spark, book),
        [
            ("Rod", 2, 0, 0, "HIP 1|HIP 2", "", ""),
            ("Kit", 4, 1, 1, "α Tao|Izmar|Baily 5|Baily 6", "Baily 7", "Baily 7"),
        ],
    )


def test_seam_scan_wraps_at_ra_0_and_excludes_endpoints_and_antipodal_edges(
    spark, book
):
    cuts_by_ra = {359: 2, 0: 1, 1: 2}
    assert_same_rows(
        drawing.seam_scan(spark, book),
        [
            (ra, cuts_by_ra.get(ra, 0), int(ra in cuts_by_ra), ra == 2)
            for ra in range(360)
        ],
    )


def test_frieze_coordinates(spark, book):
    assert_same_rows(
        drawing.frieze_coordinates(spark, book),
        [
            (1, "Rod", 2, 272.0, 0.0),
            (2, "Rod", 2, 92.0, 0.0),
            (3, "Kit", 2, 4.0, 0.0),
            (4, "Kit", 2, 360.0, 0.0),
            (5, "Kit", 2, 2.0, 4.0),
            (6, "Kit", 2, 2.0, -4.0),
        ],
    )


def test_member_incident_strokes(spark, book):
    assert_same_rows(
        drawing.member_incident_strokes(spark, book),
        [
            (1, "Rod", 1, "1", 1),
            (2, "Rod", 1, "1", 1),
            (3, "Kit", 1, "1", 2),
            (4, "Kit", 1, "1", 2),
            (5, "Kit", 2, "1,2", 3),
            (6, "Kit", 0, "", 0),
        ],
    )


def test_stroke_member_lists(spark, book):
    assert_same_rows(
        drawing.stroke_member_lists(spark, book),
        [
            ("Rod", 1, 1, 1, 1, "HIP 1", None),
            ("Rod", 1, 2, 2, 2, "HIP 2", None),
            ("Kit", 1, 1, 4, 1, "α Tao", "east"),
            ("Kit", 1, 2, 3, 2, "Izmar", "west"),
            ("Kit", 1, 3, 5, 3, "Baily 5", None),
            ("Kit", 2, 1, 5, 3, "Baily 5", None),
        ],
    )


def test_bridge_coverage(spark, book):
    assert_same_rows(
        linking.bridge_coverage(spark, book),
        [
            ("Rod", 2, 2, 1, 0, 2, 0, 0, 0, 0, 0, 2),
            ("Kit", 5, 2, 2, 2, 1, 1, 1, 1, 1, 1, 3),
        ],
    )


def test_name_resolution_audit_reports_every_outcome(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        bright_stars=[
            make_star(1, bayer="Arv", cst="Tao"),
            make_star(2),
            make_star(3, is_ghost=True),
        ],
        star_names=[
            ("Stated", "HR 1"),
            ("Inferred", None, None, "α Tao"),
            *((name, "HR 2") for name in ("Left", "Right")),
            ("Spectre", "HR 3"),
            ("Astray", "HR 4"),
            ("Nowhere", "HD 4"),
        ],
    )
    assert_same_rows(
        linking.name_resolution_audit(spark, input_dir),
        [
            ("Stated", 1, "designation", 1, "shown"),
            ("Inferred", 1, "bayer", 1, "outranked"),
            *((name, 2, "designation", 1, "contested") for name in ("Left", "Right")),
            ("Spectre", 3, "designation", 0, "ghost"),
            ("Astray", 4, "designation", 0, "missing_star"),
            ("Nowhere", None, None, 0, "unmatched"),
        ],
    )


def test_region_summary(spark, tmp_path):
    stars = [
        make_star(1, 350.0, cst="Tao", vmag=2.0, parallax_arcsec=0.001),
        make_star(2, 30.0, cst="Tao", vmag=2.0, parallax_arcsec=0.5),
        make_star(3, 400.0, cst="Tao", parallax_arcsec=0.0009),
        make_star(4, cst="Tao", vmag=0.0, is_ghost=True),
        make_star(5, 7.0, 8.0, cst="tao"),
        make_star(6, cst="Gho", is_ghost=True),
        make_star(7),
    ]
    assert_same_rows(
        catalogue.region_summary(spark, write_tables(tmp_path, bright_stars=stars)),
        [
            ("Tao", 3, 1, 10.0, 0.0, 52.0, 1, 2, 1),
            ("tao", 1, 0, 7.0, 8.0, 12.0, None, None, None),
            ("Gho", 0, 1, *[None] * 6),
        ],
    )


def test_source_disagreement(spark, tmp_path):
    measurements = [(1, 0.01, 3.504), (2, 0.1, None), (3, None, 2.0)]
    input_dir = write_tables(
        tmp_path,
        astrometry=[
            {"hip": n, "hd": n, "ra_deg": ra, "dec_deg": 0.0, "vmag": vmag}
            for n, ra, vmag in measurements
        ],
        bright_stars=[
            *(make_star(n, hd=n, vmag=3.0) for n in (1, 2, 3)),
            make_star(4, 9.0, hd=1, vmag=5.0),
        ],
    )
    assert_same_rows(
        catalogue.source_disagreement(spark, input_dir),
        [(2, 2, 2, 360.0, None, True, False), (3, 3, 3, None, -1.0, False, True)],
    )


def test_star_space_positions(spark, tmp_path):
    stars = [
        (1, 90.0, 0.0, 100.0),
        (2, 0.0, -90.0, 1.0),
        (3, 0.0, 0.0, 0.9),
        (4, None, 0.0, 5.0),
    ]
    assert_same_rows(
        catalogue.star_space_positions(spark, write_tables(tmp_path, astrometry=stars)),
        [(1, 10.0, 0.0, 10.0, 0.0), (2, 1000.0, 0.0, 0.0, -1000.0)],
    )


def test_astrometry_release_diff(spark, tmp_path):
    changes = [
        (1, {"hd": 5}),
        (2, None),
        (3, {"vmag": 3.0}),
        (4, {}),
        (5, {}),
        (5, None),
    ]
    issued_at = datetime(2024, 1, 1, tzinfo=UTC)
    input_dir = write_tables(
        tmp_path,
        astrometry=[{"hip": hip, "vmag": 3.0} for hip in (1, 2, 3)],
        astrometry_revisions=[
            {
                "revision_id": n,
                "hip": hip,
                "issued_at": issued_at,
                "is_withdrawn": values is None,
            }
            | (values or {})
            for n, (hip, values) in enumerate(changes)
        ],
    )
    assert_same_rows(
        updates.astrometry_release_diff(spark, input_dir),
        [(1, "changed", "vmag,hd"), (2, "removed", None), (4, "added", None)],
    )
