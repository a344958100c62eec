"""Consistency checks across the curated entries, figures and placements.

These checks need no catalogue data, so they also validate each delivery before it is published.
"""

from pyspark.sql import DataFrame

from skyloom.functions.sql import literal, named
from skyloom.operators.checks import find_rule_violations, find_invalid_sequences, rule
from skyloom.operators.joins import flag_matches, lookup, anti_join
from skyloom.plans.figures import FIGURE_STAR_KEY, STROKE_KEY, filter_figure_members
from skyloom.plans.sky import Sky

MIN_STROKE_POINTS = 2


def contiguous_seq(sky: Sky) -> DataFrame:
    """Return book sections whose sequence numbers are not exactly 1 through their row count."""
    section_keys = [*sky.scope, "constellation", "member_type"]
    return find_invalid_sequences(sky.book_entries, section_keys, "seq").selectExpr(
        *section_keys,
        "n_rows",
        "n_distinct",
        *(f"int({name}) as {name}" for name in ("min_seq", "max_seq", "first_missing")),
    )


def declared_counts(sky: Sky) -> DataFrame:
    """Return member counts that are incorrect or missing in the figure documents."""
    group_keys = [*sky.scope, "constellation"]
    actual_counts = sky.book_entries.groupBy(*group_keys).agg(
        *named(
            figure="count_if(member_type = 'figure')",
            unformed="count_if(member_type = 'unformed')",
        )
    )
    return (
        sky.constellations.join(actual_counts, group_keys, "full")
        .selectExpr(
            *group_keys,
            """stack(2, 'figure', stars_figure, coalesce(figure, 0),
                'unformed', stars_unformed, coalesce(unformed, 0))
                as (member_type, n_declared, n_found)""",
        )
        .where("not n_declared <=> n_found")
    )


def stroke_rules(sky: Sky) -> DataFrame:
    """Return strokes with too few points, a duplicate name or points matching no figure member."""
    stroke_keys = [*sky.scope, *STROKE_KEY]
    points = flag_matches(
        sky.stroke_points,
        filter_figure_members(sky.book_entries),
        [*sky.scope, *FIGURE_STAR_KEY],
        "is_member",
    )
    point_counts = points.groupBy(*stroke_keys).agg(
        *named(n_points="count(*)", n_stray="count_if(not is_member)")
    )
    # Each window partition is bounded by the strokes of one document, which is a single input row.
    partition_clause = (
        f"partition by {', '.join([*sky.scope, 'constellation', 'stroke'])}"
    )
    strokes = sky.strokes.selectExpr(
        *stroke_keys,
        "stroke",
        f"row_number() over ({partition_clause} order by stroke_seq) - 1L as n_earlier",
    )
    n_points = "coalesce(n_points, 0)"
    return find_rule_violations(
        lookup(strokes, point_counts, stroke_keys),
        stroke_keys,
        [
            rule(
                f"{n_points} < {MIN_STROKE_POINTS}", problem="'too_short'", n=n_points
            ),
            rule(
                "stroke is not null and n_earlier > 0",
                problem="'repeated_name'",
                n="n_earlier",
            ),
            rule("n_stray > 0", problem="'stray_points'", n="n_stray"),
        ],
    )


def undrawn_members(sky: Sky) -> DataFrame:
    """Return figure entries that are not referenced by any stroke in their constellation."""
    unreferenced = anti_join(
        filter_figure_members(sky.book_entries),
        sky.stroke_points,
        [*sky.scope, *FIGURE_STAR_KEY],
    )
    return unreferenced.select(*sky.scope, "baily", *FIGURE_STAR_KEY)


def placement_kinds(sky: Sky) -> DataFrame:
    """Return invalid manual placements. Each must use one method: anchors, cluster or reason."""
    entry_keys = [*sky.scope, "baily"]
    summary = (
        sky.placements.groupBy(*entry_keys, "anchor_hr", "cluster_id")
        .count()
        .groupBy(*entry_keys)
        .agg(
            *named(
                n_rows="sum(count)",
                n_anchor_rows="sum(if(anchor_hr is null, 0, count))",
                has_repeat="bool_or(count > 1)",
                has_both="bool_or(anchor_hr is not null and cluster_id is not null)",
            )
        )
    )
    failure_conditions = {
        "unknown_entry": "not is_known",
        "anchor_and_cluster": "has_both",
        "repeated_row": "has_repeat",
        "mixed_kinds": "n_anchor_rows > 0 and n_anchor_rows < n_rows",
        "single_anchor": "n_anchor_rows = 1",
        "several_non_anchor": "n_anchor_rows = 0 and n_rows > 1",
    }
    return find_rule_violations(
        flag_matches(summary, sky.book_entries, entry_keys, "is_known"),
        [*entry_keys, "n_rows", "n_anchor_rows"],
        (
            rule(condition, problem=literal(problem))
            for problem, condition in failure_conditions.items()
        ),
    ).select(*entry_keys, "problem", "n_rows", "n_anchor_rows")
