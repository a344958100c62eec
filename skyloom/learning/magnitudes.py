"""Estimate modern magnitudes from the book's brightness classes, to size unmeasured entries."""

from pyspark.sql import DataFrame

from skyloom.functions.sql import named
from skyloom.functions.stars import plausible_magnitude
from skyloom.learning.splits import assign_split
from skyloom.operators.joins import lookup
from skyloom.plans.coverage import SECURE_GRADES
from skyloom.runtime import write_scratch_table

# Pseudo-count used to shrink each qualifier's mean towards its class mean.
PRIOR_ENTRIES = 2
# Fallback prediction when there is no training data: the midpoint of the book's six classes.
DEFAULT_VMAG = 3.5


def estimate_book_magnitudes(crosswalk: DataFrame, astrometry: DataFrame) -> DataFrame:
    """Return each entry's predicted magnitude and, if securely identified, its measured one.

    The model is a mean per class and qualifier, shrunk towards the class mean. An unseen
    qualifier falls back to the class mean, and an unseen class to the global mean.
    """
    measured_df = astrometry.where(plausible_magnitude("vmag")).select("hip", "vmag")
    entries_df = lookup(crosswalk, measured_df, ["hip"], scatter_by="baily").selectExpr(
        "baily",
        "ptolemy_mag",
        "coalesce(mag_qualifier, '') as qualifier",
        f"if(id_quality in {SECURE_GRADES}, vmag, null) as true_vmag",
        f"{assign_split('true_vmag', 'baily')} as split",
    )
    group_stats = write_scratch_table(
        entries_df.where("split = 'train'")
        .groupBy("ptolemy_mag", "qualifier")
        .agg(*named(n="count(*)", total="sum(true_vmag)"))
    )
    class_means = group_stats.groupBy("ptolemy_mag").agg(
        *named(class_mean="sum(total) / sum(n)")
    )
    (global_mean,) = group_stats.selectExpr(
        f"coalesce(sum(total) / sum(n), {DEFAULT_VMAG}d)"
    ).first()
    smoothed_mean = f"(total + {PRIOR_ENTRIES} * class_mean) / (n + {PRIOR_ENTRIES})"
    entries_df = lookup(
        lookup(entries_df, group_stats, ["ptolemy_mag", "qualifier"]),
        class_means,
        ["ptolemy_mag"],
    )
    return entries_df.selectExpr(
        "baily",
        "split",
        "true_vmag",
        f"coalesce({smoothed_mean}, class_mean, {global_mean!r}d) as predicted_vmag",
    )
