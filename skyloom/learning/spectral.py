"""Predict a star's spectral class from its colour, brightness and motion."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame

from skyloom.functions import text
from skyloom.learning.classifier import with_probabilities
from skyloom.learning.splits import assign_split

# The spectral classes, hottest first.
CLASSES = "OBAFGKM"

_FEATURES = ("b_v", "vmag", "parallax_arcsec", "hypot(pm_ra_arcsec, pm_de_arcsec)")
# Trees split on thresholds, so outliers are harmless and a value below all others can encode null.
_MISSING_SENTINEL = "-1e9"


def predict_spectral_classes(bright_stars: DataFrame) -> DataFrame:
    """Return the catalogued and predicted class of every non-ghost star with a colour index."""
    stars_df = bright_stars.where("not is_ghost and b_v is not null").selectExpr(
        "*",
        f"{text.extract_or_null('sp_type', rf'\A[a-z]*+([{CLASSES}])')} as true_class",
        f"{assign_split('true_class', 'hr')} as split",
    )
    keep_cols = ["hr", "split", "true_class"]
    scored_df = with_probabilities(
        stars_df,
        DecisionTreeClassifier(maxDepth=6, maxBins=128, minInstancesPerNode=10, seed=0),
        keep=keep_cols,
        features=[f"coalesce({feature}, {_MISSING_SENTINEL})" for feature in _FEATURES],
        label=f"instr('{CLASSES}', true_class) - 1",
        n_classes=len(CLASSES),
    )
    argmax_expr = "int(array_position(chances, array_max(chances)))"
    return scored_df.selectExpr(
        *keep_cols, f"substring('{CLASSES}', {argmax_expr}, 1) as predicted_class"
    )
