"""Checks that validate warehouse output against curator-defined expectations.

A pin records a known fact or a known exception, so that any change to it is detected.
"""

from pyspark.sql import DataFrame

from skyloom.functions.sql import literal, named
from skyloom.operators.checks import find_rule_violations, find_unmatched_keys, rule
from skyloom.operators.joins import lookup, matched, anti_join
from skyloom.plans.sky import Sky
from skyloom.runtime import union_all


def known_rows(sky: Sky) -> DataFrame:
    """Return star, name and cluster pins whose record is missing or has different values."""
    in_bounds = "(min_vmag is null or vmag >= min_vmag) and (max_vmag is null or vmag <= max_vmag)"
    checks = {
        "star": (
            sky.bright_stars.select("hr", "cst", "vmag"),
            "hr",
            f"(label is null or cst = label) and {in_bounds}",
        ),
        "name": (
            sky.star_names.selectExpr(
                "proper_name as label", "hip as found_hip"
            ).distinct(),
            "label",
            "hip is null or found_hip = hip",
        ),
        "cluster": (
            sky.star_clusters.selectExpr("cluster_id as label", "vmag"),
            "label",
            in_bounds,
        ),
    }
    return union_all(
        lookup(
            _get_pins_by_kind(sky, kind),
            df.selectExpr("*", "true as found"),
            [key],
            scatter_by="pin_id",
        )
        .where(f"(found and ({match_condition})) is not true")
        .selectExpr("pin_id", "kind", "if(found, 'mismatch', 'missing') as problem")
        for kind, (df, key, match_condition) in checks.items()
    )


def shared_stars(sky: Sky) -> DataFrame:
    """Return pinned entry pairs where either entry does not map to the pinned star."""
    pins = _get_pins_by_kind(sky, "shared")
    for entry_column, hip_column in (
        ("baily", "found_hip"),
        ("other_baily", "other_found_hip"),
    ):
        hip_lookup = sky.crosswalk.selectExpr(
            f"baily as {entry_column}", f"hip as {hip_column}"
        )
        pins = lookup(pins, hip_lookup, [entry_column], scatter_by="pin_id")
    return pins.where("(found_hip = hip and other_found_hip = hip) is not true").select(
        "pin_id", "hip", "baily", "other_baily", "found_hip", "other_found_hip"
    )


def placements_resolve(sky: Sky) -> DataFrame:
    """Return manual placements that have invalid references, are redundant or were not applied."""
    placements = sky.placements
    scope = sky.scope
    entry_keys = [*sky.scope, "baily"]
    valid_anchors = sky.bright_stars.where("not is_ghost and ra_deg_j2000 is not null")
    expected_sources = (
        placements.where("anchor_hr is not null or cluster_id is not null")
        .groupBy(*entry_keys)
        .agg(*named(intended="if(count(anchor_hr) > 0, 'anchors', 'cluster')"))
    )
    invalid_rows = {
        "bad_anchor": anti_join(
            placements.where("anchor_hr is not null"),
            valid_anchors.selectExpr(*scope, "hr as anchor_hr"),
            [*scope, "anchor_hr"],
        ),
        "unknown_cluster": anti_join(
            placements.where("cluster_id is not null"),
            sky.star_clusters,
            [*scope, "cluster_id"],
        ),
        "not_needed": matched(
            placements, sky.crosswalk.where("hip is not null"), entry_keys
        ),
        "did_not_land": sky.located_entries.join(expected_sources, entry_keys).where(
            "not placement_source <=> intended"
        ),
    }
    violations = union_all(
        df.selectExpr(*entry_keys, f"'{problem}' as problem")
        for problem, df in invalid_rows.items()
    )
    return violations.groupBy(*entry_keys, "problem").agg(*named(n="count(*)"))


def unplaced_pins(sky: Sky) -> DataFrame:
    """Return mismatches between unplaced entries and pins, and unplaced entries with no reason."""
    pinned = (
        _get_pins_by_kind(sky, "unplaced")
        .where("baily is not null")
        .select("baily")
        .distinct()
    )
    failure_conditions = {
        "unexpectedly_unplaced": "not is_placed and is_pinned is null",
        "pinned_but_placed": "is_placed and is_pinned",
        "pinned_but_missing": "is_placed is null",
        "no_reason": "not is_placed and coalesce(placement_note, '') = ''",
    }
    return find_rule_violations(
        sky.located_entries.join(
            pinned.selectExpr("*", "true as is_pinned"), "baily", "full"
        ),
        ["baily"],
        (
            rule(condition, problem=literal(problem))
            for problem, condition in failure_conditions.items()
        ),
    )


def naming_pins(sky: Sky) -> DataFrame:
    """Return mismatches between `name_gap` pins and entries missing their `hip`'s proper name."""
    unnamed_members = sky.member_mart.where("proper_name is null")
    tables = {
        "unexpected_gap": matched(unnamed_members, sky.star_names, ["hip"]),
        "stale_pin": _get_pins_by_kind(sky, "name_gap"),
    }
    return find_unmatched_keys(tables, "baily").withColumnRenamed("only_in", "problem")


def _get_pins_by_kind(sky: Sky, kind: str) -> DataFrame:
    return sky.pinned_facts.where(f"kind = '{kind}'")
