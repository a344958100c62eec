"""Record linkage for missing join keys: predict whether two nearby records are the same star."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from skyloom.functions.sphere import ARCSEC_PER_DEGREE
from skyloom.functions.sql import named
from skyloom.learning.classifier import with_probabilities
from skyloom.learning.splits import assign_split
from skyloom.operators.neighbours import join_within_angle
from skyloom.plans.catalogue import filter_valid_astrometry, stars_on_sky
from skyloom.runtime import materialize

# Pairwise difference features. Only differences above the measurement noise count as evidence;
# missing values contribute none.
_DIFFERENCE_FEATURES = {
    "in_magnitude": "abs(vmag - star.vmag)",
    "in_colour": "abs(b_v - star.b_v)",
    "in_motion": """hypot(pm_ra_mas_yr - 1000 * star.pm_ra_arcsec,
        pm_de_mas_yr - 1000 * star.pm_de_arcsec)""",
    "in_parallax": "abs(plx_mas - 1000 * star.parallax_arcsec)",
}
# Noise is estimated as this quantile of each difference over the matching training pairs.
_NOISE_QUANTILE = 0.95


def score_candidate_links(
    astrometry: DataFrame, bright_stars: DataFrame, radius_arcsec: float = 60
) -> DataFrame:
    """Score each record pair within `radius_arcsec` by the probability of having the same `hd`."""
    stars_df = stars_on_sky(bright_stars).selectExpr(
        "hr",
        "struct(hd, vmag, b_v, pm_ra_arcsec, pm_de_arcsec, parallax_arcsec) as star",
        "position as other_position",
    )
    pairs_df = join_within_angle(
        filter_valid_astrometry(astrometry), stars_df, radius_arcsec / ARCSEC_PER_DEGREE
    )
    keep_cols = ["hip", "hr", "split", "same_hd"]
    label_cols = named(
        same_hd="hd = star.hd", split=assign_split("(hd = star.hd)", "hip")
    )
    pairs_df = materialize(
        pairs_df.select(
            "hip", "hr", "sep_deg", *label_cols, *named(**_DIFFERENCE_FEATURES)
        )
    )
    quantile_exprs = (
        f"approx_percentile({name}, {_NOISE_QUANTILE})" for name in _DIFFERENCE_FEATURES
    )
    noise_levels = (
        pairs_df.where("split = 'train' and same_hd")
        .selectExpr(*quantile_exprs)
        .first()
    )
    features = [f"sep_deg * {ARCSEC_PER_DEGREE}"] + [
        f"ln(greatest({name} / {noise!r}d, 1))"
        for name, noise in zip(_DIFFERENCE_FEATURES, noise_levels)
        if noise
    ]
    classifier = LogisticRegression(regParam=1e-4, maxIter=30, tol=1e-4)
    scored_df = with_probabilities(
        pairs_df,
        classifier,
        keep=keep_cols,
        features=features,
        label="same_hd",
        n_classes=2,
    )
    return scored_df.selectExpr(*keep_cols, "chances[1] as score")
