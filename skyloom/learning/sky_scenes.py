"""Cluster naked-eye stars into compact scenes with spherical k-means.

Most iterations run on a grid aggregate of bounded size, so the stars are scanned only a few
times: once to build the aggregate, then to refine the exact centroids until they converge.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from skyloom.functions import sphere
from skyloom.functions.sql import named
from skyloom.functions.stars import NAKED_EYE_LIMIT
from skyloom.plans.catalogue import stars_on_sky
from skyloom.runtime import materialize

N_SCENES = 48
# Converged when every centroid is within this angle of the mean direction of its stars.
CONVERGENCE_TOL_DEG = 0.5
MAX_ITERATIONS = 100

# Cubes of this side length split the sphere into under 20,000 cells, regardless of star count.
_GRID_CELL_SIZE = 1 / 32
_GRID_MAX_ITERATIONS = 200
_GRID_CONVERGENCE_TOL_DEG = 0.05

_SCHEMA = "scene_no int, centre_ra double, centre_dec double, n_stars bigint, radius_deg double"


def cluster_sky_scenes(
    bright_stars: DataFrame, n_scenes: int = N_SCENES, seed: int = 0
) -> DataFrame:
    """Cluster the visible stars and return each scene's centroid, star count and bounding radius."""
    # Normalize RA at the poles, where all longitudes map to the same position.
    position = sphere.unit_vector("if(abs(dec) = 90, 0, ra)", "dec")
    visible_df = stars_on_sky(bright_stars).where(f"vmag <= {NAKED_EYE_LIMIT}")
    # Non-nullable columns keep the generated distance code small enough to compile.
    axis_exprs = (f"coalesce({position}.{axis}, 0d) as {axis}" for axis in sphere.AXES)
    stars_df = materialize(visible_df.selectExpr(*axis_exprs))

    centroids = _init_centroids_from_grid(
        stars_df, n_scenes, np.random.default_rng(seed)
    )
    if not len(centroids):
        return stars_df.sparkSession.createDataFrame([], _SCHEMA)
    for _ in range(MAX_ITERATIONS):
        assigned_df = _assign_clusters(stars_df, centroids)
        clusters_df = assigned_df.groupBy("scene").agg(
            *named(
                n="count(*)",
                reach="sqrt(max(squared))",
                x="sum(x)",
                y="sum(y)",
                z="sum(z)",
            )
        )
        cluster_stats = np.array(sorted(clusters_df.collect()), float)
        centroids = centroids[cluster_stats[:, 0].astype(int)]
        if len(
            extra_centroids := _find_farthest_stars(
                assigned_df, n_scenes - len(centroids)
            )
        ):
            centroids = np.vstack([centroids, extra_centroids])
            continue
        new_centroids = _normalize_centroids(cluster_stats[:, 3:], centroids)
        if np.linalg.norm(
            new_centroids - centroids, axis=1
        ).max() <= sphere.angle_to_chord(CONVERGENCE_TOL_DEG):
            return _build_scenes_df(
                stars_df.sparkSession,
                centroids,
                cluster_stats[:, 1],
                cluster_stats[:, 2],
            )
        centroids = new_centroids
    raise RuntimeError(
        f"the scene centres did not come to rest in {MAX_ITERATIONS} passes"
    )


def _init_centroids_from_grid(
    stars_df: DataFrame, n_scenes: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means++ and Lloyd's algorithm on coarse grid cells, weighted by their stars."""
    cell_cols = named(
        **{
            f"cell_{axis}": f"floor({axis} / {_GRID_CELL_SIZE}d)"
            for axis in sphere.AXES
        }
    )
    cell_sums = np.array(
        stars_df.groupBy(*cell_cols).sum(*sphere.AXES).collect(), float
    ).reshape(-1, 6)[:, 3:]
    weights = np.linalg.norm(cell_sums, axis=1)
    cells = cell_sums / weights[:, None]
    if not len(cells):
        return cells
    order = np.lexsort(cells.round(9).T)
    cell_sums, weights, cells = cell_sums[order], weights[order], cells[order]

    centroids, min_sq_dists = [], np.full(len(cells), 4.0)
    while len(centroids) < n_scenes and min_sq_dists.any():
        centroids.append(
            cells[
                rng.choice(
                    len(cells), p=weights * min_sq_dists / (weights @ min_sq_dists)
                )
            ]
        )
        min_sq_dists = np.minimum(
            min_sq_dists, np.square(cells - centroids[-1]).sum(axis=1)
        )
    centroids = np.array(centroids)
    for _ in range(_GRID_MAX_ITERATIONS):
        labels = (cells @ centroids.T).argmax(axis=1)
        cluster_sums = np.column_stack(
            [
                np.bincount(labels, axis_sums, len(centroids))
                for axis_sums in cell_sums.T
            ]
        )
        centroids, prev_centroids = (
            _normalize_centroids(cluster_sums, centroids),
            centroids,
        )
        if np.linalg.norm(
            centroids - prev_centroids, axis=1
        ).max() <= sphere.angle_to_chord(_GRID_CONVERGENCE_TOL_DEG):
            break
    return centroids


def _assign_clusters(stars_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return each star's nearest centroid and `squared` distance. Ties go to the lowest index."""
    distance_exprs = ", ".join(
        " + ".join(
            f"pow({axis} - {value!r}d, 2)" for axis, value in zip(sphere.AXES, centroid)
        )
        for centroid in centroids.tolist()
    )
    return stars_df.selectExpr("*", f"array({distance_exprs}) as distances").selectExpr(
        *sphere.AXES,
        "array_min(distances) as squared",
        "array_position(distances, squared) - 1 as scene",
    )


def _find_farthest_stars(assigned_df: DataFrame, limit: int) -> np.ndarray:
    """Return up to `limit` positions farthest from their centroids, to seed new clusters."""
    if limit == 0:
        return np.empty((0, 3))
    candidates_df = assigned_df.where("squared > 1e-24").distinct()
    farthest_df = candidates_df.orderBy("squared", *sphere.AXES, ascending=False).limit(
        limit
    )
    return np.array(farthest_df.select(*sphere.AXES).collect(), float).reshape(-1, 3)


def _normalize_centroids(cluster_sums: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(cluster_sums, axis=1, keepdims=True)
    return np.divide(
        cluster_sums, norms, out=fallback.copy(), where=norms >= sphere.MIN_MEAN_NORM
    )


def _build_scenes_df(
    spark: SparkSession, centroids: np.ndarray, sizes: np.ndarray, chords: np.ndarray
) -> DataFrame:
    values_sql = ", ".join(
        f"({scene_no}, named_struct('x', {x!r}d, 'y', {y!r}d, 'z', {z!r}d), {int(size)}L, {chord!r}d)"
        for scene_no, (x, y, z, size, chord) in enumerate(
            np.column_stack([centroids, sizes, chords]).tolist(), start=1
        )
    )
    return spark.sql(
        f"values {values_sql} as t(scene_no, centre, n_stars, chord)"
    ).selectExpr(
        "scene_no",
        f"{sphere.ra_from_vector('centre')} as centre_ra",
        f"{sphere.dec_from_vector('centre')} as centre_dec",
        "n_stars",
        f"{sphere.chord_to_angle('chord')} as radius_deg",
    )
