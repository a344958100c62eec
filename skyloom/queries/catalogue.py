"""Queries on the modern catalogues: geometry, approximate aggregates and ML models."""

from pyspark.sql import DataFrame, SparkSession

from skyloom.learning.links import score_candidate_links
from skyloom.learning.magnitudes import estimate_book_magnitudes
from skyloom.learning.sky_scenes import cluster_sky_scenes
from skyloom.learning.spectral import predict_spectral_classes
from skyloom.plans import catalogue
from skyloom.plans.sky import Sky


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts, centre, field of view and extreme stars of each sky region."""
    return catalogue.summarise_regions(Sky.open(spark, data_dir).bright_stars)


def positional_crossmatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each astrometry record to the nearest catalogue star within 5 arcseconds."""
    sky = Sky.open(spark, data_dir)
    return catalogue.crossmatch(sky.astrometry, sky.bright_stars)


def source_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the catalogues by key and return stars with mismatched position or magnitude."""
    sky = Sky.open(spark, data_dir)
    return catalogue.find_catalogue_mismatches(sky.astrometry, sky.bright_stars)


def suggest_anchor_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three naked-eye stars nearest to each cluster."""
    sky = Sky.open(spark, data_dir)
    return catalogue.suggest_anchors(sky.star_clusters, sky.bright_stars)


def multiple_star_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find double and multiple systems by angular separation, with the brightest star of each."""
    return catalogue.find_star_systems(Sky.open(spark, data_dir).bright_stars)


def star_space_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 3D heliocentric star positions."""
    return catalogue.compute_space_positions(Sky.open(spark, data_dir).astrometry)


def approx_space_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each star's three approximate nearest neighbours in 3D space."""
    return catalogue.find_space_neighbours(Sky.open(spark, data_dir).astrometry)


def approx_region_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of star systems and spectral types, per region and overall."""
    sketches = catalogue.build_region_sketches(Sky.open(spark, data_dir).bright_stars)
    return catalogue.estimate_region_cardinality(sketches)


def approx_backdrop_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate magnitude quantiles per region, for choosing a backdrop's limiting magnitude."""
    return catalogue.estimate_magnitude_quantiles(
        Sky.open(spark, data_dir).bright_stars
    )


def learn_spectral_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each star's spectral class from its colour, brightness and motion."""
    return predict_spectral_classes(Sky.open(spark, data_dir).bright_stars)


def learn_book_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each entry's modern magnitude from its brightness class in the book."""
    sky = Sky.open(spark, data_dir)
    return estimate_book_magnitudes(sky.crosswalk, sky.astrometry)


def learn_link_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that two nearby records refer to the same star."""
    sky = Sky.open(spark, data_dir)
    return score_candidate_links(sky.astrometry, sky.bright_stars)


def learn_sky_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the naked-eye stars into 48 compact scenes and return the centroids."""
    return cluster_sky_scenes(Sky.open(spark, data_dir).bright_stars)
