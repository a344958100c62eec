"""Table-level checks on keys, required values, value domains and row counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyloom.functions import sphere, stars, text
from skyloom.functions.sql import literal, named
from skyloom.operators.checks import (
    Rule,
    find_rule_violations,
    find_key_gaps,
    find_unmatched_keys,
    profile_columns,
    find_duplicate_keys,
    rule,
)
from skyloom.plans.marts import MEMBER_TYPES
from skyloom.plans.naming import verdicts
from skyloom.plans.sky import Sky
from skyloom.runtime import union_all

EXTRACTS = ("bright_stars", "astrometry", "crosswalk", "star_names", "star_clusters")

# Identification grades: 1-2 secure, 3 probable, 4 possible, 5 unidentified, 6 duplicate entry.
GRADES = (1, 2, 3, 4, 5, 6)

# Curator expectations: the exact ghost record count and the minimum number of proper names.
PINNED_GHOSTS = 14
PINNED_MIN_NAMES = 400


def unique_keys(sky: Sky) -> DataFrame:
    """Return duplicate keys. Duplicate `hd` and `hip` values are reported but are not errors."""

    def format_duplicates(
        rule_name: str, duplicates: DataFrame, keys: Sequence[str], is_error: bool
    ) -> DataFrame:
        key_exprs = ", ".join(f"coalesce(string({key}), '<null>')" for key in keys)
        return duplicates.selectExpr(
            *sky.scope,
            f"'{rule_name}' as rule_name",
            f"concat_ws('|', {key_exprs}) as key_text",
            "n",
            f"{is_error} as is_error",
        )

    def check_single_key(table: str, key: str, is_error: bool = True) -> DataFrame:
        duplicates = find_duplicate_keys(
            sky[table].where(f"{key} is not null"), [*sky.scope, key]
        )
        return format_duplicates(f"{table}.{key}", duplicates, [key], is_error)

    def check_composite_key(table: str, *keys: str) -> DataFrame:
        return format_duplicates(
            f"{table}.key",
            find_duplicate_keys(sky[table], [*sky.scope, *keys]),
            keys,
            True,
        )

    name_conflicts = verdicts(sky.name_claims, sky.scope).where("n_claims > 1")
    return union_all(
        [
            check_single_key("star_names", "proper_name"),
            format_duplicates(
                "resolved.hr",
                name_conflicts.withColumnRenamed("n_claims", "n"),
                ["hr"],
                True,
            ),
            check_single_key("bright_stars", "hr"),
            check_single_key("bright_stars", "hd", is_error=False),
            check_single_key("crosswalk", "hip", is_error=False),
            check_composite_key("book_entries", "constellation", "member_type", "seq"),
            check_composite_key("placements", "baily", "anchor_hr", "cluster_id"),
        ]
    )


def required_values(sky: Sky) -> DataFrame:
    """Return violations for nulls and blank strings in required columns."""

    def not_null(*columns: str) -> list[Rule]:
        return [column_rule(name, "null", f"{name} is null") for name in columns]

    def not_blank(*columns: str) -> list[Rule]:
        return [column_rule(name, "blank", text.is_blank(name)) for name in columns]

    rules = {
        ("astrometry", "astrometry", "hip"): not_null("hd"),
        ("book_entries", "book_entries", "baily"): [
            *not_null("latin", "english", "caption"),
            *not_blank("latin", "english"),
            column_rule("caption", "blank", "caption = ''"),
        ],
        ("placements", "placements", "baily"): [*not_null("note"), *not_blank("note")],
        ("constellations", "figure_docs", "constellation"): not_null(
            "name_latin",
            "name_english",
            "stars_figure",
            "stars_unformed",
            "description",
        ),
        ("strokes", "figure_docs", "constellation"): [
            column_rule("stroke.name", "null", "stroke is null"),
            column_rule("stroke.comment", "null", "comment is null"),
        ],
    }
    violations = union_all(
        find_column_violations(sky[table], source_table, key, table_rules, sky.scope)
        for (table, source_table, key), table_rules in rules.items()
    )
    return violations.groupBy(*violations.columns).agg(*named(n="count(*)"))


def value_domains(sky: Sky) -> DataFrame:
    """Return missing or out-of-range coordinates and magnitudes, and invalid categorical values."""

    def range_rules(column: str, is_in_range) -> list[Rule]:
        return [
            column_rule(column, "missing", f"{column} is null"),
            column_rule(column, "out_of_range", f"not {is_in_range(column)}"),
        ]

    def accepted_values(column: str, values: tuple) -> list[Rule]:
        return [column_rule(column, "not_accepted", f"{column} not in {values}")]

    def position_rules(ra: str, dec: str) -> list[Rule]:
        return range_rules(ra, sphere.valid_ra) + range_rules(dec, sphere.valid_dec)

    j2000_rules = position_rules("ra_deg_j2000", "dec_deg_j2000")
    checks = (
        (
            "bright_stars",
            "not is_ghost",
            "hr",
            j2000_rules + range_rules("vmag", stars.plausible_magnitude),
        ),
        (
            "astrometry",
            "ra_deg is not null",
            "hip",
            position_rules("ra_deg", "dec_deg"),
        ),
        ("star_clusters", "true", "cluster_id", j2000_rules),
        ("crosswalk", "true", "baily", accepted_values("id_quality", GRADES)),
        ("book_entries", "true", "baily", accepted_values("member_type", MEMBER_TYPES)),
    )
    return union_all(
        find_column_violations(sky[table].where(row_filter), table, key, rules)
        for table, row_filter, key, rules in checks
    )


def pinned_counts(
    sky: Sky, ghosts: int = PINNED_GHOSTS, min_names: int = PINNED_MIN_NAMES
) -> DataFrame:
    """Compare row and category counts with declared or pinned values, including passing checks."""
    per_constellation = sky.book_entries.groupBy("constellation").agg(
        *named(
            constellations="1L",
            entries="count(*)",
            **{kind: f"count_if(member_type = '{kind}')" for kind in MEMBER_TYPES},
        )
    )
    metrics = union_all(
        [
            per_constellation.drop("constellation"),
            sky.constellations.selectExpr(
                "1 as documents", "stars_figure", "stars_unformed"
            ),
            sky.member_positions.selectExpr("1 as members"),
            sky.scene_views.selectExpr("1 as scenes"),
            sky.bright_stars.where("is_ghost").selectExpr("1 as ghosts"),
            sky.star_names.selectExpr("1 as names"),
        ],
        fill_missing=True,
    )
    totals = metrics.selectExpr(
        *(f"coalesce(sum({name}), 0) as {name}" for name in metrics.columns)
    )
    comparisons = {
        "entries": "entries, stars_figure + stars_unformed",
        "figure": "figure, stars_figure",
        "unformed": "unformed, stars_unformed",
        "other_types": "entries - figure - unformed, 0L",
        "members": "members, entries",
        "constellations": "constellations, documents",
        "scenes": "scenes, documents",
        "ghosts": f"ghosts, {ghosts}L",
        "names": f"names, {min_names}L",
    }
    stack_args = ", ".join(f"'{name}', {pair}" for name, pair in comparisons.items())
    return totals.selectExpr(
        f"stack({len(comparisons)}, {stack_args}) as (check_name, observed, expected)"
    ).selectExpr(
        "*",
        "if(check_name = 'names', observed >= expected, observed = expected) as passed",
    )


def dense_keys(sky: Sky) -> DataFrame:
    """Return gaps and values below 1 in keys that should be contiguous from 1."""
    key_columns = {"book_entries": "baily", "crosswalk": "baily", "bright_stars": "hr"}
    keys = union_all(
        sky[table].selectExpr(f"'{table}' as table_name", f"{key} as key")
        for table, key in key_columns.items()
    )
    gaps = find_key_gaps(keys, ["table_name"], "key").selectExpr(
        "table_name", "'gap' as problem", "first_key", "last_key"
    )
    non_positive = (
        keys.where("key < 1")
        .distinct()
        .selectExpr(
            "table_name",
            "'below_one' as problem",
            "key as first_key",
            "key as last_key",
        )
    )
    return gaps.unionByName(non_positive).selectExpr(
        "*", "last_key - first_key + 1 as n_keys"
    )


def key_sets(sky: Sky) -> DataFrame:
    """Return keys present in only one of two related tables. Extra astrometry keys are allowed."""
    comparisons = {
        "baily": {"book_entries": sky.book_entries, "crosswalk": sky.crosswalk},
        "constellation": {
            "book_entries": sky.book_entries,
            "figure_docs": sky.constellations,
        },
        "hip": {"crosswalk": sky.crosswalk, "astrometry": sky.astrometry},
    }
    return union_all(
        find_unmatched_keys(tables, key, sky.scope)
        .where("only_in != 'astrometry'")
        .selectExpr(
            *sky.scope, f"'{key}' as key_name", f"string({key}) as key_text", "only_in"
        )
        for key, tables in comparisons.items()
    )


def profile_extracts(sky: Sky) -> DataFrame:
    """Return row, null and distinct counts for every column of the five extracts."""
    return profile_columns({name: sky[name] for name in EXTRACTS})


def column_rule(column: str, problem: str, failure_condition: str) -> Rule:
    return rule(
        failure_condition, column_name=literal(column), problem=literal(problem)
    )


def find_column_violations(
    df: DataFrame,
    table: str,
    key: str,
    rules: Sequence[Rule],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return a table's column rule violations, each with its row key cast to a string."""
    return find_rule_violations(
        df, [*scope, f"string({key}) as row_key"], rules
    ).selectExpr(
        *scope, f"'{table}' as table_name", "column_name", "row_key", "problem"
    )
