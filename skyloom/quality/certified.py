"""Certified record counts, used to reject deliveries whose files are well formed but incomplete.

A counts table has the columns `delivery_id`, `name` and `n`. The supported names are:

    sources   crosswalk, bright, ghosts, names (certified as pins; see `delivery_pins`)
    seeds     entries, figure and unformed (the entries of that type), documents
    payload   stars, members, constellations, strokes, stroke_points

Any other name has an actual count of 0, so a misspelt one fails. Counts without an expected row
are not checked.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from skyloom.functions.sql import named
from skyloom.operators.joins import lookup
from skyloom.plans.marts import MEMBER_TYPES
from skyloom.plans.sky import Sky
from skyloom.runtime import union_all

# The background star count is omitted because it is derived from the source counts.
PAYLOAD_COUNTS = ("members", "constellations", "strokes", "stroke_points")
UNMET_COUNTS_SCHEMA = "delivery_id bigint, name string, expected bigint, found bigint"


def count_source_records(sky: Sky, deliveries: DataFrame | None = None) -> DataFrame:
    """Count upstream records per delivery, including zero counts for those in `deliveries`."""
    count_specs = [
        (sky.crosswalk, {"crosswalk": "true"}),
        (sky.bright_stars, {"bright": "true", "ghosts": "is_ghost"}),
        (sky.star_names, {"names": "true"}),
    ]
    return _counts(count_specs, deliveries)


def seed_counts(sky: Sky, deliveries: DataFrame | None = None) -> DataFrame:
    """Count curated records per delivery, including zero counts for those in `deliveries`."""
    type_conditions = {kind: f"member_type = '{kind}'" for kind in MEMBER_TYPES}
    count_specs = [
        (sky.book_entries, {"entries": "true", **type_conditions}),
        (sky.figure_docs, {"documents": "true"}),
    ]
    return _counts(count_specs, deliveries)


def unmet_counts(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the distinct `expected` counts that differ from `actual`, as `UNMET_COUNTS_SCHEMA`."""
    join_keys = ["delivery_id", "name"]
    return (
        lookup(
            expected.selectExpr(*join_keys, "n as expected").distinct(),
            actual,
            join_keys,
        )
        .selectExpr(*join_keys, "bigint(expected)", "coalesce(n, 0) as found")
        .where("not expected <=> found")
    )


def as_seed_violations(mismatches: DataFrame) -> DataFrame:
    """Aggregate count mismatches into violations per delivery and seed file."""
    by_file = mismatches.groupBy(
        "delivery_id", *named(file_kind="if(name = 'documents', 'figures', 'entries')")
    )
    return by_file.agg(*named(problem="'unmet_count'", n="count(*)"))


def _counts(
    count_specs: Sequence[tuple[DataFrame, Mapping[str, str]]],
    deliveries: DataFrame | None,
) -> DataFrame:
    """Count the rows matching each named condition, scanning each table once."""
    names = [name for _, conditions in count_specs for name in conditions]
    indicator_dfs = [
        df.selectExpr(
            "delivery_id",
            *(
                f"if({condition}, 1, null) as {name}"
                for name, condition in conditions.items()
            ),
        )
        for df, conditions in count_specs
    ]
    if deliveries is not None:
        indicator_dfs.append(
            deliveries.selectExpr("delivery_id", *(f"0 as {name}" for name in names))
        )
    return (
        union_all(indicator_dfs, fill_missing=True)
        .groupBy("delivery_id")
        .agg(*named(**{name: f"sum({name})" for name in names}))
        .unpivot("delivery_id", names, "name", "n")
        .where("n is not null")
    )
