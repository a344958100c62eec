"""Tests for spatial searches on the sphere, checked against brute-force pairwise comparisons."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from skyloom.functions import sphere
from skyloom.operators.arcs import find_crossing_arcs, find_crossings
from skyloom.operators.box_pages import Page
from skyloom.operators.box_tree import build_box_tree
from skyloom.operators.chains import cluster_by_distance
from skyloom.operators.cones import count_in_cones, top_in_cones
from skyloom.operators.curves import find_approximate_neighbours
from skyloom.operators.neighbours import find_nearest, find_k_nearest, join_within_angle
from skyloom.operators.spanning import build_minimum_spanning_trees
from tests.support import (
    pairwise_angles,
    assert_same_rows,
    reference_components,
    make_df,
    settings,
    mst_edge_lengths,
    to_sorted_tuples,
    unit_vectors,
)

# Small pages make the tree for a small test dataset as deep as the tree for a full catalogue.
PAGE_SIZES = pytest.mark.parametrize(
    "pages", [(), (30,)], ids=["default pages", "small pages"]
)


def generate_clustered_positions(seed: int, n: int) -> np.ndarray:
    """Generate a mix of positions: uniform, near both poles, across RA 0, clustered and identical."""
    rng = np.random.default_rng(seed)
    samples = [
        (rng.uniform(0, 360, 2 * n), np.degrees(np.arcsin(rng.uniform(-1, 1, 2 * n)))),
        (rng.uniform(0, 360, n), rng.choice([-1, 1], n) * rng.uniform(89.9, 90, n)),
        (rng.normal(0, 0.05, n) % 360, rng.normal(0, 0.05, n)),
        (rng.normal(100, 0.004, n), rng.normal(30, 0.004, n)),
        (np.full(n // 4, 200.0), np.full(n // 4, -45.0)),
    ]
    return np.hstack(samples).T


def make_points_df(
    spark, positions: np.ndarray, key_col: str = "id", vector_col: str = "position"
):
    df = make_df(
        spark,
        f"{key_col} bigint, ra double, dec double",
        [(i, *p) for i, p in enumerate(positions)],
    )
    return df.selectExpr(key_col, f"{sphere.unit_vector('ra', 'dec')} as {vector_col}")


def angles_between_positions(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return pairwise_angles(unit_vectors(*left.T), unit_vectors(*right.T))


@pytest.mark.parametrize("degrees", [0.002, 0.05, 40])
def test_join_within_angle(spark, degrees):
    probes = generate_clustered_positions(1, 30)
    points = generate_clustered_positions(2, 60)
    result_df = join_within_angle(
        make_points_df(spark, probes),
        make_points_df(spark, points, "other", "other_position"),
        degrees,
    )
    angles = angles_between_positions(probes, points)
    expected = [
        (i, j, angles[i, j]) for i, j in np.argwhere(angles <= degrees).tolist()
    ]
    assert_same_rows(result_df.select("id", "other", "sep_deg"), expected)


def make_arcs_df(spark, endpoints: np.ndarray):
    vector_type = "struct<x: double, y: double, z: double>"
    rows = [(1, i, tuple(arc[:3]), tuple(arc[3:])) for i, arc in enumerate(endpoints)]
    return make_df(
        spark, f"grp int, arc int, start {vector_type}, end {vector_type}", rows
    )


def boxes_per_probe(search_fn, tree, probes: np.ndarray) -> float:
    """Return the mean number of boxes and points tested per probe, treating the tree as one page."""
    node_counts = []

    class CountingPage(Page):
        def descend(self, n_probes, predicate):
            def counting_predicate(depth, probes, nodes):
                node_counts.append(len(nodes))
                return predicate(depth, probes, nodes)

            return super().descend(n_probes, counting_predicate)

    coords = tree.points.toArrow().sort_by("place")["at"].combine_chunks()
    page = CountingPage(
        pa.record_batch({"low": coords, "high": coords, "sample": coords})
    )
    for batch in np.array_split(probes, 20):
        search_fn(page, pa.record_batch({"at": list(batch)}))
    return sum(node_counts) / len(probes)


def test_k_nearest_prunes_most_of_a_nearby_dense_cluster(spark):
    rng = np.random.default_rng(12)
    stars = rng.normal((100, 0), 0.1, (40_000, 2))
    probes = rng.normal((103, 0), 0.3, (400, 2))
    star_vectors = unit_vectors(*stars.T)
    probe_vectors = unit_vectors(*probes.T)
    stars_df = make_points_df(spark, stars, "other", "other_position")
    tree = build_box_tree(stars_df, ["other_position"])
    assert boxes_per_probe(partial(find_nearest, 3), tree, probe_vectors) < 300

    expected = [
        (i, rank, j)
        for i, vector in enumerate(probe_vectors)
        for rank, j in enumerate(
            np.argsort(-star_vectors @ vector)[:3].tolist(), start=1
        )
    ]
    result_df = find_k_nearest(make_points_df(spark, probes), stars_df, "other", 3)
    assert_same_rows(result_df.select("id", "rank", "other"), expected)


@pytest.mark.parametrize(
    "points",
    [
        generate_clustered_positions(2, 900),
        generate_clustered_positions(2, 1)[:2],
        np.empty((0, 2)),
    ],
)
def test_k_nearest_has_no_distance_limit(spark, points):
    probes = generate_clustered_positions(1, 30)
    result_df = find_k_nearest(
        make_points_df(spark, probes),
        make_points_df(spark, points, "other", "other_position"),
        "other",
        3,
    )
    expected = [
        (i, rank, j, angles[j])
        for i, angles in enumerate(angles_between_positions(probes, points))
        for rank, j in enumerate(
            angles.round(11).argsort(stable=True)[:3].tolist(), start=1
        )
    ]
    assert_same_rows(result_df.select("id", "rank", "other", "sep_deg"), expected)


@pytest.fixture(scope="module")
def cone_case(spark):
    rng = np.random.default_rng(3)
    stars = np.vstack(
        [generate_clustered_positions(4, 4000), [(0, 90), (0, -90), (359.999999, 0)]]
    )
    magnitudes = rng.integers(0, 30, len(stars)).tolist()
    centres = np.vstack(
        [generate_clustered_positions(5, 30), [(0, 90), (77, -90), (0, 0)]]
    )
    radii = rng.choice([0.01, 1, 6, 25, 89, 90.5, 130, 179.9, 200], len(centres))
    cones_df = make_df(
        spark,
        "cone bigint, centre_ra double, centre_dec double, radius double",
        [
            (i, *centre, radius)
            for i, (centre, radius) in enumerate(zip(centres, radii))
        ],
    )
    points_df = make_df(
        spark,
        "id bigint, mag int, ra double, dec double",
        [(i, magnitudes[i], *star) for i, star in enumerate(stars)],
    )
    return (
        cones_df,
        points_df,
        np.array(magnitudes),
        angles_between_positions(centres, stars) <= radii[:, None],
    )


@PAGE_SIZES
def test_count_in_cones(cone_case, pages):
    cones_df, points_df, magnitudes, in_cone = cone_case
    result_df = count_in_cones(
        cones_df, "cone", points_df, {"n": "true", "n_bright": "mag < 9"}, *pages
    )
    counts = zip(
        in_cone.sum(axis=1).tolist(), (in_cone & (magnitudes < 9)).sum(axis=1).tolist()
    )
    assert_same_rows(result_df, [(i, *pair) for i, pair in enumerate(counts)])


def test_cone_searches_with_no_points(cone_case):
    cones_df = cone_case[0]
    points_df = cone_case[1].limit(0)
    counts_df = count_in_cones(cones_df, "cone", points_df, {"n": "true"})
    assert_same_rows(counts_df, cones_df.selectExpr("cone", "0"))
    assert top_in_cones(cones_df, "cone", points_df, ["id"], 5).isEmpty()


@PAGE_SIZES
def test_top_in_cones(cone_case, pages):
    cones_df, points_df, magnitudes, in_cone = cone_case
    order = magnitudes.argsort(stable=True)
    expected = [
        (cone, rank, star)
        for cone, mask in enumerate(in_cone)
        for rank, star in enumerate(order[mask[order]][:5].tolist(), start=1)
    ]
    result_df = top_in_cones(cones_df, "cone", points_df, ["mag", "id"], 5, *pages)
    assert_same_rows(result_df.select("cone", "rank", "id"), expected)


def test_cluster_by_distance_with_dense_clusters_near_the_threshold(spark):
    rng = np.random.default_rng(6)
    threshold_deg = 0.005
    # Dense clusters about one linking distance apart, so few pairs, if any, connect them.
    dense_clusters = [
        (50 + 0.00555 * i, 0) + rng.normal(0, 0.0001, (150, 2)) for i in range(10)
    ]
    chain = [((359.8 + 0.0049 * i) % 360, 1) for i in range(100)]
    stars = np.vstack([generate_clustered_positions(7, 150), *dense_clusters, chain])
    edges = np.argwhere(
        np.triu(angles_between_positions(stars, stars) <= threshold_deg, 1)
    ).tolist()

    clusters = {}
    for star, cluster_id in to_sorted_tuples(
        cluster_by_distance(make_points_df(spark, stars), threshold_deg).select(
            "id", "chain"
        )
    ):
        clusters.setdefault(cluster_id, []).append(star)
    assert sorted(map(sorted, clusters.values())) == sorted(
        map(sorted, reference_components(edges))
    )


def generate_dense_arcs(shape: str, n: int) -> np.ndarray:
    """Generate n densely packed non-crossing arcs, plus one distant long arc for every twenty."""
    offsets = np.linspace(0, 0.2, n)
    long_arc_ra = np.linspace(100, 200, n // 20)
    theta = np.linspace(0, 2 * np.pi, n, endpoint=False)
    starts, ends = {
        "parallel": (
            (30 + offsets, 40 + 0 * offsets),
            (30.1 + offsets, 40.1 + 0 * offsets),
        ),
        "fan": (
            (30 + 0 * theta, 40 + 0 * theta),
            (30 + np.cos(theta), 40 + np.sin(theta)),
        ),
        "in line": (
            (30 + 0 * offsets, 40 + offsets),
            (30 + 0 * offsets, 40 + offsets + 0.2 / n),
        ),
    }[shape]
    long_arcs = np.hstack(
        [
            unit_vectors(long_arc_ra, long_arc_ra * 0 - 40),
            unit_vectors(long_arc_ra, long_arc_ra * 0 + 40),
        ]
    )
    return np.vstack(
        [np.hstack([unit_vectors(*starts), unit_vectors(*ends)]), long_arcs]
    )


@pytest.mark.parametrize("shape", ["parallel", "fan", "in line"])
def test_crossing_search_avoids_all_pairs_comparison_of_dense_arcs(spark, shape):
    small_input_cost, large_input_cost = (
        boxes_per_probe(
            find_crossings,
            build_box_tree(make_arcs_df(spark, arcs), ["start", "end"]),
            arcs,
        )
        for arcs in (
            generate_dense_arcs(shape, 4000),
            generate_dense_arcs(shape, 16_000),
        )
    )
    assert large_input_cost < 150 and large_input_cost < 1.5 * small_input_cost


@PAGE_SIZES
def test_crossing_arcs_of_all_lengths(spark, pages):
    rng = np.random.default_rng(10)
    vectors = unit_vectors(*np.unique(generate_clustered_positions(11, 30), axis=0).T)
    endpoints = rng.integers(0, len(vectors), (240, 2))
    endpoints[:60, 0], endpoints[50:110, 1] = 3, 77
    a, b = vectors[endpoints[endpoints[:, 0] != endpoints[:, 1]].T]

    # Two great circles intersect at two antipodal points; the arcs cross if one is inside both.
    normals = np.cross(a, b - a)
    intersections = np.cross(normals[:, None], normals[None])
    past_start = np.sign(
        np.einsum("ijk,ik->ij", np.cross(a[:, None], intersections), normals)
    )
    before_end = np.sign(
        np.einsum("ijk,ik->ij", np.cross(intersections, b[:, None]), normals)
    )
    containment = past_start + before_end
    shares_endpoint = np.any(
        [pairwise_angles(u, v) == 0 for u in (a, b) for v in (a, b)], axis=0
    )
    expected = np.argwhere(
        np.triu((abs(containment - containment.T) == 4) & ~shares_endpoint)
    ).tolist()

    arcs_df = make_arcs_df(spark, np.hstack([a, b]))
    assert_same_rows(find_crossing_arcs(arcs_df, ["grp"], *pages).drop("grp"), expected)


@PAGE_SIZES
def test_minimum_spanning_trees(spark, pages):
    rng = np.random.default_rng(8)
    groups = [
        np.vstack([rng.normal((0, 80), 3, (300, 2)), rng.normal((40, 70), 2, (60, 2))]),
        np.array([(ra, dec) for ra in range(-6, 6) for dec in range(-3, 3)] * 2, float),
        np.array([(ra, 90) for ra in range(30)] + [(0, 85), (360, 85)], float),
        np.array([(ra / 10, 0) for ra in range(200)] + [(7, 30), (9, -31)], float),
        np.array([(0, 0), (180, 0), (90, 0)], float),
        np.array([(5, 5)], float),
    ]
    stars = np.vstack(groups)
    boundaries = np.cumsum([len(group) for group in groups])
    group_expr = " + ".join(f"int(id >= {boundary})" for boundary in boundaries)
    points_df = make_points_df(spark, stars).selectExpr("*", f"{group_expr} as grp")
    edges = to_sorted_tuples(
        build_minimum_spanning_trees(points_df, ["grp"], *pages).select(
            "grp", "a", "b", "length"
        )
    )

    angles = angles_between_positions(stars, stars)
    assert all(
        length == pytest.approx(angles[a, b], abs=1e-9) for _, a, b, length in edges
    )
    assert sorted(map(len, reference_components(edge[1:3] for edge in edges))) == [
        3,
        32,
        144,
        202,
        360,
    ]
    for group_id, group in enumerate(groups):
        lengths = sorted(edge[3] for edge in edges if edge[0] == group_id)
        assert lengths == pytest.approx(
            mst_edge_lengths(angles_between_positions(group, group)), abs=1e-9
        )


@pytest.mark.parametrize("n_points", [1, 3, 12_000])
def test_approximate_neighbours(spark, n_points):
    rng = np.random.default_rng(9)
    scales = rng.choice([300, 5, 1e-5, 0], (n_points, 1), p=[0.4, 0.3, 0.25, 0.05])
    xyz = 17 + scales * rng.normal(size=(n_points, 3))
    points_df = make_df(
        spark,
        "id bigint, x double, y double, z double",
        [(i, *p) for i, p in enumerate(xyz)],
    )
    points_df = points_df.selectExpr("id", "struct(x, y, z) as position")
    result_pdf = (
        find_approximate_neighbours(points_df, 3).orderBy("id", "rank").toPandas()
    )
    partitioning_conf = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, partitioning_conf):
        assert result_pdf.equals(
            find_approximate_neighbours(points_df, 3).orderBy("id", "rank").toPandas()
        )

    k = min(3, n_points - 1)
    assert (
        len(result_pdf)
        == len(result_pdf[["id", "neighbour"]].drop_duplicates())
        == k * n_points
    )
    assert (result_pdf["id"] != result_pdf["neighbour"]).all()
    if k:
        distances = result_pdf["gap"].to_numpy()
        assert distances == pytest.approx(
            np.linalg.norm(xyz[result_pdf["id"]] - xyz[result_pdf["neighbour"]], axis=1)
        )
        assert (np.diff(distances.reshape(-1, k)) >= 0).all()
        exact_kth_distances = [
            np.partition(np.linalg.norm(xyz - p, axis=1), k)[k] for p in xyz
        ]
        assert (
            distances <= np.repeat(exact_kth_distances, k) * (1 + 1e-9)
        ).mean() >= 0.97
