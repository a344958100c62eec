"""Test star systems against brute force, estimates against exact values, models on held-out rows."""

import numpy as np
import pandas as pd
import pytest

from skyloom.learning.links import score_candidate_links
from skyloom.learning.magnitudes import estimate_book_magnitudes
from skyloom.learning.sky_scenes import cluster_sky_scenes
from skyloom.learning.spectral import CLASSES, predict_spectral_classes
from skyloom.queries import catalogue
from skyloom.queries.statements import load_statement
from tests.support import (
    pairwise_angles,
    assert_same_rows,
    reference_components,
    connect_duckdb,
    make_df,
    unit_vectors,
)

WITH_BOTH_DATASETS = pytest.mark.parametrize(
    "folder", ["data_dir", "awkward_dir"], indirect=True
)


@pytest.fixture
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def run_duckdb_query(folder: str, query: str) -> pd.DataFrame:
    with connect_duckdb(folder) as connection:
        return connection.sql(query).df()


def make_stars_df(spark, positions):
    rows = [
        {
            "hr": hr,
            "ra_deg_j2000": ra,
            "dec_deg_j2000": dec,
            "vmag": 3.0,
            "is_ghost": False,
        }
        for hr, (ra, dec) in enumerate(positions)
    ]
    return make_df(spark, "bright_stars", rows)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@WITH_BOTH_DATASETS
def test_multiple_star_systems_match_brute_force(spark, folder):
    stars = run_duckdb_query(folder, load_statement("stars_on_sky")).sort_values(
        ["vmag", "hr"]
    )
    vectors = unit_vectors(stars["ra"], stars["de"])
    hr = stars["hr"].tolist()
    max_chord = 2 * np.sin(np.radians(30 / 3600) / 2)
    edges = [
        (i, j)
        for i, vector in enumerate(vectors)
        for j in np.flatnonzero(
            np.linalg.norm(vectors[:i] - vector, axis=1) <= max_chord
        )
    ]
    expected = [
        (hr[i], min(hr[j] for j in system), len(system), hr[min(system)])
        for system in reference_components(edges)
        for i in system
    ]
    assert_same_rows(catalogue.multiple_star_systems(spark, folder), expected)


def test_approx_space_neighbours_meet_recall_threshold(spark, data_dir):
    stars = run_duckdb_query(
        data_dir, load_statement("star_space_positions")
    ).set_index("hip")
    xyz = stars[["x_pc", "y_pc", "z_pc"]].to_numpy()
    third_nearest_pc = pd.Series(
        [np.sort(np.linalg.norm(xyz - p, axis=1))[3] for p in xyz], stars.index
    )
    actual = catalogue.approx_space_neighbours(spark, data_dir).toPandas()
    assert len(actual) == 3 * len(stars)
    assert (
        actual["gap_pc"] <= actual["hip"].map(third_nearest_pc) * (1 + 1e-9)
    ).mean() >= 0.97


@WITH_BOTH_DATASETS
def test_approx_region_cardinality_is_within_tolerance(spark, folder):
    exact = run_duckdb_query(
        folder,
        """select if(grouping(cst) = 1, '*', cst) as region, count(*) as n_stars,
            count(distinct hd) as approx_hd, count(distinct sp_type) as approx_sp_types
        from bright_stars where not is_ghost group by rollup (cst) having region is not null""",
    ).set_index("region")
    actual = (
        catalogue.approx_region_cardinality(spark, folder).toPandas().set_index("cst")
    )
    assert len(actual) == len(exact)
    assert actual["scope"].eq("all").tolist() == list(actual.index == "*")
    actual = actual.loc[exact.index, exact.columns]
    assert (actual["n_stars"] == exact["n_stars"]).all()
    assert ((actual - exact).abs() <= 0.03 * exact).all(axis=None)


@WITH_BOTH_DATASETS
def test_approx_backdrop_floor_is_within_rank_tolerance(spark, folder):
    valid_stars = run_duckdb_query(
        folder, "from bright_stars where not is_ghost and vmag between -2 and 14"
    )
    vmags_by_region = {
        cst: np.sort(group) for cst, group in valid_stars.groupby("cst")["vmag"]
    }
    actual = catalogue.approx_backdrop_floor(spark, folder).collect()
    assert {row.cst: row.n_stars for row in actual} == {
        k: len(v) for k, v in vmags_by_region.items()
    }
    for cst, n, *quantiles in actual:
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            ranks = np.flatnonzero(vmags_by_region[cst] == value) + 1
            assert np.abs(ranks - probability * n).min() <= 0.005 * n + 1


def test_spectral_classifier_outperforms_nearest_mean_colour_baseline(spark, data_dir):
    stars = run_duckdb_query(
        data_dir, "from bright_stars where not is_ghost and b_v is not null"
    )
    actual = stars.merge(
        catalogue.learn_spectral_class(spark, data_dir).toPandas(), validate="1:1"
    )
    labels = actual["sp_type"].str.extract(f"^[a-z]*([{CLASSES}])")[0]
    assert (
        len(actual) == len(stars)
        and (actual["true_class"].fillna("") == labels.fillna("")).all()
    )
    splits = np.select(
        [labels.isna(), actual["hr"] % 5 == 0], ["unlabelled", "test"], "train"
    )
    assert (actual["split"] == splits).all() and actual["predicted_class"].isin(
        list(CLASSES)
    ).all()

    class_means = actual.query("split == 'train'").groupby("true_class")["b_v"].mean()
    test_df = actual.query("split == 'test'")
    baseline = test_df["b_v"].map(lambda colour: (class_means - colour).abs().idxmin())
    test_labels = test_df["true_class"]
    assert (test_df["predicted_class"] == test_labels).mean() > (
        baseline == test_labels
    ).mean()


def test_book_magnitude_model_outperforms_class_mean_baseline(spark, data_dir):
    entries = run_duckdb_query(data_dir, "from crosswalk")
    actual = entries.merge(
        catalogue.learn_book_magnitude(spark, data_dir).toPandas(), validate="1:1"
    )
    assert len(actual) == len(entries) and np.isfinite(actual["predicted_vmag"]).all()
    predictions_by_features = actual.groupby(
        ["ptolemy_mag", "mag_qualifier"], dropna=False
    )["predicted_vmag"]
    assert (predictions_by_features.nunique() == 1).all()

    class_means = (
        actual.query("split == 'train'").groupby("ptolemy_mag")["true_vmag"].mean()
    )
    test_df = actual.query("split == 'test'")
    baseline_mse = (
        (test_df["ptolemy_mag"].map(class_means) - test_df["true_vmag"]) ** 2
    ).mean()
    assert (
        (test_df["predicted_vmag"] - test_df["true_vmag"]) ** 2
    ).mean() < baseline_mse


def test_link_scores_outperform_separation_baseline(spark, data_dir):
    pairs = run_duckdb_query(data_dir, load_statement("close_records"))
    actual = catalogue.learn_link_score(spark, data_dir).toPandas()
    joined = pairs.merge(
        actual, on=["hip", "hr"], validate="1:1", suffixes=("", "_found")
    )
    assert (
        len(joined) == len(pairs) == len(actual) and joined["score"].between(0, 1).all()
    )
    assert (
        joined["same_hd"]
        .astype("boolean")
        .equals(joined["same_hd_found"].astype("boolean"))
    )

    test_df = joined.query("split == 'test'")
    labels = test_df["same_hd"].astype(bool)
    assert area_under_curve(test_df["score"], labels) > area_under_curve(
        -test_df["sep_arcsec"], labels
    )


@pytest.mark.parametrize(
    "keys", [[5, 10], [1, 5, 10]], ids=["no training", "one class"]
)
def test_models_handle_degenerate_training_sets_without_data_leakage(spark, keys):
    position = {
        "ra_deg": 1.0,
        "dec_deg": 1.0,
        "ra_deg_j2000": 1.0,
        "dec_deg_j2000": 1.0,
    }
    rows = [
        {
            "hr": n,
            "hip": n,
            "baily": n,
            "hd": n,
            "id_quality": 1,
            "ptolemy_mag": n,
            **position,
        }
        | {
            "is_ghost": False,
            "b_v": n / 10,
            "vmag": float(n),
            "sp_type": "K" if n == 1 else "M",
        }
        for n in keys
    ]
    stars, astrometry, crosswalk = (
        make_df(spark, name, rows)
        for name in ("bright_stars", "astrometry", "crosswalk")
    )
    predicted = {
        row.predicted_class for row in predict_spectral_classes(stars).collect()
    }
    assert predicted == ({"K"} if 1 in keys else {CLASSES[0]})
    magnitudes = {
        row.predicted_vmag
        for row in estimate_book_magnitudes(crosswalk, astrometry).collect()
    }
    assert magnitudes == ({1.0} if 1 in keys else {3.5})
    assert all(
        0 <= row.score <= 1
        for row in score_candidate_links(astrometry, stars).collect()
    )


def assert_scenes_converged(
    scenes: pd.DataFrame, vectors: np.ndarray, n_scenes: int
) -> None:
    scenes = scenes.sort_values("scene_no")
    assert scenes["scene_no"].tolist() == list(range(1, n_scenes + 1))
    centroids = unit_vectors(scenes["centre_ra"], scenes["centre_dec"])
    distances = pairwise_angles(vectors, centroids)
    for i, scene in enumerate(scenes.itertuples()):
        in_cluster = distances.argmin(axis=1) == i
        assert 0 <= scene.centre_ra < 360 and scene.n_stars == in_cluster.sum() > 0
        assert scene.radius_deg == pytest.approx(
            distances[in_cluster, i].max(), abs=1e-7
        )
        assert (
            pairwise_angles(
                vectors[in_cluster].mean(axis=0)[None], centroids[[i]]
            ).item()
            <= 1
        )


@WITH_BOTH_DATASETS
def test_sky_scene_clustering_converges(spark, folder):
    stars = run_duckdb_query(folder, load_statement("stars_on_sky")).query(
        "vmag <= 6.5"
    )
    actual = catalogue.learn_sky_scenes(spark, folder).toPandas()
    assert_scenes_converged(actual, unit_vectors(stars["ra"], stars["de"]), 48)


def test_small_input_yields_one_scene_per_distinct_position(spark):
    positions = [(10.0, 90.0), (99.0, 90.0), (5.0, 5.0), (5.0, 5.0), (5.0, 5.0001)]
    actual = cluster_sky_scenes(make_stars_df(spark, positions)).toPandas()
    assert_scenes_converged(actual, unit_vectors(*zip(*positions)), 3)
    assert cluster_sky_scenes(make_stars_df(spark, [])).isEmpty()
