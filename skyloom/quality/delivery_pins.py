"""Assertions (pins) that a delivery's upstream files must pass before replacing the current ones.

A truncated file still passes format validation, so only these pins can catch it. Each pin is a
row of the `delivery_pins` table and applies to one `delivery_id`:

    kind       passes if
    count      there are exactly `n` records of `label`: crosswalk, bright or ghosts
    min_names  there are at least `n` name records
    star       star `hr` is in region `label` and has the pinned magnitude
    name       the proper name `label` belongs to star `hip`
    cluster    cluster `label` has the pinned `name`, position and magnitude
    shared     the entries `baily` and `other_baily` both map to star `hip`

Strings are compared with exact, null-safe equality. Magnitudes and coordinates are pinned as
ranges, such as `min_vmag` to `max_vmag`: one null bound leaves that side unbounded, and two null
bounds require a null value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.functions.sql import named
from skyloom.operators.joins import flag_matches, lookup
from skyloom.plans.sky import Sky
from skyloom.runtime import union_all

PIN_KINDS = ("count", "min_names", "star", "name", "cluster", "shared")

_FILE_OF_PIN = """case
    when kind in ('min_names', 'name') then 'names'
    when kind = 'cluster' then 'clusters'
    when kind = 'shared' or kind = 'count' and label = 'crosswalk' then 'crosswalk'
    when kind in ('star', 'count') then 'bright' end"""


def failed_pins(pins: DataFrame, sky: Sky, counts: DataFrame) -> DataFrame:
    """The pins that the deliveries' `records` do not satisfy. One of an unknown kind fails.

    `counts` are the `certified.source_counts` of the records.
    """
    known_kinds = pins.select("kind").where(f"kind in {PIN_KINDS}")
    used_kinds = {pin.kind for pin in known_kinds.distinct().collect()}

    def filter_pins(kind: str) -> DataFrame:
        # limit(0) lets Spark skip scanning and shuffling the records for a kind with no pins.
        return pins.where(f"kind = '{kind}'") if kind in used_kinds else pins.limit(0)

    def find_unmatched(kind: str, df: DataFrame, *conditions: str) -> DataFrame:
        join_condition = " and ".join(["delivery_id = found.delivery_id", *conditions])
        actual = df.selectExpr("struct(*) as found")
        return filter_pins(kind).join(actual, F.expr(join_condition), "left_anti")

    magnitude_match = _in_range("found.vmag", "vmag")
    position_match = _in_range("found.ra_deg_j2000", "ra"), _in_range(
        "found.dec_deg_j2000", "dec"
    )
    cluster_match = "label = found.cluster_id and name <=> found.name"
    failures = [
        find_unmatched(
            "star",
            sky.bright_stars,
            "hr = found.hr and label <=> found.cst",
            magnitude_match,
        ),
        find_unmatched(
            "name", sky.star_names, "label = found.proper_name and hip <=> found.hip"
        ),
        find_unmatched(
            "cluster",
            sky.star_clusters,
            cluster_match,
            *position_match,
            magnitude_match,
        ),
        _find_failed_shared_pins(filter_pins("shared"), sky.crosswalk),
        _find_failed_count_pins(pins, counts),
        pins.where(f"(kind in {PIN_KINDS}) is not true"),
    ]
    return union_all(failed_pins.select(*pins.columns) for failed_pins in failures)


def find_unmet_pinned_counts(pins: DataFrame, counts: DataFrame) -> DataFrame:
    """Return failed count pins with the same columns as `certified.unmet_counts`."""
    failed_pins = _find_failed_count_pins(pins, counts)
    return failed_pins.selectExpr(
        "delivery_id", "counted as name", "n as expected", "found"
    ).distinct()


def as_violations(failed_pins: DataFrame) -> DataFrame:
    """Aggregate failed pins into violation counts per delivery and file kind."""
    by_file = failed_pins.groupBy("delivery_id", *named(file_kind=_FILE_OF_PIN))
    return by_file.agg(*named(problem="'failed_pin'", n="count(*)"))


def _in_range(value: str, bound_suffix: str) -> str:
    low = f"min_{bound_suffix}"
    high = f"max_{bound_suffix}"
    return f"""if({low} is null and {high} is null, {value} is null,
        {value} >= coalesce({low}, {value}) and {value} <= coalesce({high}, {value}))"""


def _find_failed_shared_pins(pins: DataFrame, crosswalk: DataFrame) -> DataFrame:
    for entry_column in ("baily", "other_baily"):
        hip_lookup = crosswalk.selectExpr(
            "delivery_id", f"baily as {entry_column}", "hip"
        )
        pins = flag_matches(
            pins, hip_lookup, hip_lookup.columns, f"{entry_column}_holds"
        )
    return pins.where("not (baily_holds and other_baily_holds)")


def _find_failed_count_pins(pins: DataFrame, counts: DataFrame) -> DataFrame:
    """Return failed count pins with the count's name (`counted`) and actual value (`found`)."""
    pins = pins.where("kind in ('count', 'min_names')").selectExpr(
        "*", "if(kind = 'count', label, 'names') as counted"
    )
    counts = counts.toDF("delivery_id", "counted", "found")
    return (
        lookup(pins, counts, ["delivery_id", "counted"])
        .fillna(0, ["found"])
        .where("if(kind = 'count', found = n, found >= n) is not true")
    )
