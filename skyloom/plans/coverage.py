"""Coverage and agreement metrics for book entries against the modern catalogues."""

from pyspark.sql import DataFrame

from skyloom.functions.sql import named
from skyloom.operators.ordered import RunningAggregate, with_running_aggregates
from skyloom.plans.bridge import PLACEMENT_SOURCES

# Identification grades considered secure, and the range of brightness classes that are magnitudes.
SECURE_GRADES = (1, 2)
MAGNITUDE_CLASSES = (1, 6)


def compute_bridge_coverage(members: DataFrame) -> DataFrame:
    """Count each constellation's entries by resolved key, position source and name source."""
    return members.groupBy("constellation").agg(
        *named(
            n_members="count(*)",
            **{f"n_{key}": f"count({key})" for key in ("hip", "hd", "hr")},
            **{
                f"n_{s}": f"count_if(placement_source = '{s}')"
                for s in PLACEMENT_SOURCES
            },
            n_unplaced="count_if(placement_source is null)",
            n_proper="count_if(name_tier = 'proper')",
            n_numbered="count_if(name_tier in ('hr', 'hip', 'baily'))",
        )
    )


def compare_magnitudes(crosswalk: DataFrame, astrometry: DataFrame) -> DataFrame:
    """Summarise modern magnitudes of securely identified stars by the book's magnitude class.

    The median is exact. It is computed from cumulative counts over each class's distinct
    magnitudes, which avoids collecting each of the few classes into a single task.
    """
    group_keys = ["ptolemy_mag", "qualifier"]
    histogram = (
        crosswalk.where(f"id_quality in {SECURE_GRADES}")
        .join(astrometry.where("vmag is not null"), "hip")
        .selectExpr("ptolemy_mag", "coalesce(mag_qualifier, '') as qualifier", "vmag")
        .groupBy(*group_keys, "vmag")
        .count()
    )
    cumulative_counts = with_running_aggregates(
        histogram,
        group_keys,
        ["vmag"],
        "rint(vmag * 100)",
        below=RunningAggregate("sum", "count"),
        above=RunningAggregate("sum", "count", after=True),
    )
    min_class, max_class = MAGNITUDE_CLASSES
    return cumulative_counts.groupBy(*group_keys).agg(
        *named(
            n="sum(count)",
            mean_vmag="sum(vmag * count) / sum(count)",
            median_vmag="avg(vmag) filter (where abs(below - above) <= count)",
            min_vmag="min(vmag)",
            max_vmag="max(vmag)",
            n_far=f"""if(ptolemy_mag between {min_class} and {max_class},
                sum(if(vmag > ptolemy_mag + 1L or vmag < ptolemy_mag - 1L, count, 0)), null)""",
        )
    )
