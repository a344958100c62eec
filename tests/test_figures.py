"""Tests for figure edge crossings, stroke redrawing, connected components and spanning trees."""

import math
import random
from itertools import combinations, pairwise, permutations, product

import numpy as np
import pytest

from skyloom.operators.untangling import two_opt_order
from skyloom.plans import figures, redraw
from skyloom.plans.sky import Sky
from skyloom.queries import drawing
from skyloom.queries.statements import load_statement
from tests.support import (
    pairwise_angles,
    assert_same_rows,
    reference_components,
    connect_duckdb,
    make_df,
    read_records,
    mst_edge_lengths,
    to_sorted_tuples,
    unit_vectors,
)


def make_figure_dfs(spark, shapes: dict[str, tuple[list[tuple], list[list[int]]]]):
    """Build the stroke point and member DataFrames from each figure's star positions and walks."""
    documents = [
        {"code": code, "stroke": [{"stars": walk} for walk in walks]}
        for code, (_, walks) in shapes.items()
    ]
    stars = [
        (code, seq, *position)
        for code, (positions, _) in shapes.items()
        for seq, position in enumerate(positions, start=1)
    ]
    members_df = make_df(
        spark,
        """baily bigint, member_type string, constellation string, seq int,
        ra_deg double, dec_deg double""",
        [(baily, "figure", *star) for baily, star in enumerate(stars)],
    )
    return figures.stroke_points(make_df(spark, "figure_docs", documents)), members_df


def test_flat_tables_round_trip_through_nested_documents(spark, awkward_dir):
    sky = Sky.open(spark, awkward_dir)
    nested_df = figures.documents(sky.constellations, sky.strokes, sky.stroke_points)
    for name in ("constellations", "strokes", "stroke_points"):
        assert_same_rows(sky.using(figure_docs=nested_df)[name], sky[name])


def test_only_proper_intersections_count_as_crossings(spark):
    two_strokes = [[1, 2], [3, 4]]
    shapes = {
        "at the seam": ([(358, -1), (2, 1), (358, 1), (2, -1)], two_strokes),
        "over the pole": ([(0, 80), (180, 80), (90, 80), (270, 80)], two_strokes),
        "tiny on huge": ([(0, 0), (170, 0), (169, -1e-5), (169, 1e-5)], two_strokes),
        "drawn twice": ([(8, -1), (12, 1), (8, 1), (12, -1)], [[1, 2, 1], [3, 4]]),
        "touching": ([(33, 10), (33, 20), (33, 15), (40, 15)], two_strokes),
        "overlapping": ([(33, 10), (33, 20), (33, 15), (33, 25)], two_strokes),
        "sharing an end": ([(0, 5), (9, 9), (360, 5), (350, 9)], two_strokes),
        "on opposite sides": ([(358, -1), (2, 1), (178, -1), (182, 1)], two_strokes),
    }
    assert to_sorted_tuples(
        figures.find_edge_crossings(
            figures.build_stroke_edges(*make_figure_dfs(spark, shapes))
        )
    ) == [
        ("at the seam", 1, 1, 2, 1),
        ("drawn twice", 1, 1, 2, 1),
        ("drawn twice", 1, 2, 2, 1),
        ("over the pole", 1, 1, 2, 1),
        ("tiny on huge", 1, 1, 2, 1),
    ]


def test_redraw_removes_self_crossings_and_preserves_stars_and_endpoints(spark):
    rng = random.Random(4)
    square = [(0, 0), (4, 0), (4, 4), (0, 4)]
    shapes = {
        "bow tie": (square, [[1, 2, 4, 3, 1]]),
        "with holes": ([*square, (None, None)], [[None, 1, 3, 2, 4, 5, 99]]),
        "two strokes": (square, [[1, 3], [2, 4]]),
    }
    for n in (8, 20, 60):
        positions = [
            (rng.uniform(-30, 30) % 360, rng.uniform(50, 90)) for _ in range(n)
        ]
        shapes[f"scribble {n}"] = positions, [[*range(1, n + 1), 3, 1]]
    proposals = {
        r.constellation: r
        for r in redraw.redraw_crossed_strokes(
            *make_figure_dfs(spark, shapes)
        ).collect()
    }

    assert set(proposals) == set(shapes) - {"two strokes"}
    assert (proposals["bow tie"].new_walk, proposals["bow tie"].n_edges_kept) == (
        "1-2-3-4-1",
        2,
    )
    assert proposals["with holes"].new_walk == "?-1-2-3-4-5-99"
    for row in proposals.values():
        old_walk = row.old_walk.split("-")
        new_walk = row.new_walk.split("-")
        assert sorted(old_walk) == sorted(new_walk) and (old_walk[0], old_walk[-1]) == (
            new_walk[0],
            new_walk[-1],
        )
        assert row.self_crossings_before > 0 == row.self_crossings_after


def reference_crossing_count(vectors, *walks: list[int]) -> int:
    """Count edge crossings in the walks by brute force. All stars must lie in one hemisphere."""

    def separates(edge: tuple, endpoints: tuple) -> bool:
        return (
            math.prod(
                np.linalg.det(vectors[np.array([*edge, end]) - 1]) for end in endpoints
            )
            < 0
        )

    edges = [edge for walk in walks for edge in pairwise(walk)]
    nonadjacent_pairs = (
        (e, f) for e, f in combinations(edges, 2) if len({*e, *f}) == 4
    )
    return sum(separates(e, f) and separates(f, e) for e, f in nonadjacent_pairs)


def test_proposals_maximise_retained_edges_and_add_no_crossings_unless_flagged(spark):
    rng, shapes = random.Random(5), {}
    for i in range(30):
        stars = [(rng.uniform(0, 20), rng.uniform(0, 20)) for _ in range(16)]
        shapes[str(i)] = stars, [rng.sample(range(1, 17), n) for n in (7, 5, 4, 2, 2)]
    proposals = redraw.redraw_crossed_strokes(*make_figure_dfs(spark, shapes)).collect()
    assert 0 < sum(row.may_worsen_figure for row in proposals) < len(proposals) / 2

    for code, (stars, walks) in shapes.items():
        vectors, candidate_walks = unit_vectors(*zip(*stars)), [
            [walk] for walk in walks
        ]
        for row in (row for row in proposals if row.constellation == code):
            old_walk, new_walk = walks[row.stroke_seq - 1], list(
                map(int, row.new_walk.split("-"))
            )
            old_edges = {*pairwise(old_walk), *pairwise(old_walk[::-1])}
            orders = [
                [old_walk[0], *interior, old_walk[-1]]
                for interior in permutations(old_walk[1:-1])
            ]
            ranked = sorted(
                ((len(old_edges & {*pairwise(o)}), o) for o in orders), reverse=True
            )
            max_retained = next(
                n_retained
                for n_retained, order in ranked
                if not reference_crossing_count(vectors, order)
            )
            assert (
                row.n_edges_kept
                == len(old_edges & {*pairwise(new_walk)})
                == max_retained
            )
            if not row.may_worsen_figure:
                candidate_walks[row.stroke_seq - 1].append(new_walk)
        crossings_before = reference_crossing_count(vectors, *walks)
        assert all(
            reference_crossing_count(vectors, *selected) <= crossings_before
            for selected in product(*candidate_walks)
        )


def test_redraw_of_long_strokes_retains_more_edges_than_two_opt(spark):
    rng, walk = random.Random(6), list(range(1, 301))
    shapes = {
        "wandering": [(n / 5 + rng.gauss(0, 0.5) + 9, rng.gauss(0, 0.5)) for n in walk],
        "scribble": [(rng.uniform(0, 40), rng.uniform(0, 40)) for _ in walk],
    }
    figure_dfs = make_figure_dfs(
        spark, {code: (stars, [walk]) for code, stars in shapes.items()}
    )
    proposals = redraw.redraw_crossed_strokes(*figure_dfs).collect()
    assert len(proposals) == 2
    for row in proposals:
        baseline = two_opt_order(unit_vectors(*zip(*shapes[row.constellation])))
        new_walk = list(map(int, row.new_walk.split("-")))
        n_baseline, n_retained = (
            sum(abs(a - b) == 1 for a, b in pairwise(order))
            for order in (baseline, new_walk)
        )
        assert row.n_edges_kept == n_retained > n_baseline + 5
        assert sorted(new_walk) == walk and row.self_crossings_after == 0


def test_redraw_breaks_ties_by_fewest_crossings_with_other_strokes(spark):
    stars = [(0, 0), (4, 4), (4, 0), (0, 4), (2, 9)]
    walks = [[1, 2, 3, 4, 5], [6, 7]]
    obstacles = {"low": [(3, -1), (3, 0.5)], "left": [(359, 3), (0.5, 3)]}
    shapes = {code: (stars + obstacle, walks) for code, obstacle in obstacles.items()}
    proposals_df = redraw.redraw_crossed_strokes(*make_figure_dfs(spark, shapes))
    assert to_sorted_tuples(
        proposals_df.select("constellation", "new_walk", "other_crossings_after")
    ) == [
        ("left", "1-3-2-4-5", 0),
        ("low", "1-4-3-2-5", 0),
    ]


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_figure_components_match_reference(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = []
    for document in read_records(folder, "figure_docs"):
        walks = [stroke["stars"] or [] for stroke in document["stroke"] or [] if stroke]
        edges = [pair for walk in walks for pair in [*pairwise(walk), *zip(walk, walk)]]
        edges = [
            edge for a, b in edges if None not in (a, b) for edge in ((a, b), (b, a))
        ]
        for component in reference_components(edges):
            hops = {min(component): 0}
            while len(hops) < len(component):
                hops = {b: max(hops.values()) + 1 for a, b in edges if a in hops} | hops
            expected += [
                (document["code"], seq, min(component), len(component), hops[seq])
                for seq in component
            ]
    assert_same_rows(drawing.figure_pieces(spark, folder), expected)


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_spanning_strokes_match_reference_mst(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = []
    members_pdf = connect_duckdb(folder).sql(load_statement("member_mart")).df()
    figure_members_pdf = members_pdf.query("is_placed and member_type == 'figure'")
    for code, group in figure_members_pdf.groupby("constellation"):
        vectors = unit_vectors(group["ra_deg"], group["dec_deg"])
        if lengths := mst_edge_lengths(pairwise_angles(vectors, vectors)):
            expected.append((code, len(lengths), sum(lengths), max(lengths)))
    assert_same_rows(drawing.figure_spanning_strokes(spark, folder), expected)
