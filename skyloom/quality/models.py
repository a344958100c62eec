"""Data contracts for each model: unique keys, non-null columns and accepted values."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from skyloom.functions.sql import literal, named
from skyloom.operators.checks import find_duplicate_keys
from skyloom.operators.joins import flag_matches, anti_join
from skyloom.plans.bridge import PLACEMENT_SOURCES
from skyloom.plans.naming import ROUTES, STAR_NAME_TIERS
from skyloom.plans.sky import Sky
from skyloom.runtime import union_all


@dataclass(frozen=True)
class ModelConstraints:
    """Unique keys, non-null columns and the accepted values of categorical columns."""

    unique: tuple[tuple[str, ...], ...]
    not_null: tuple[str, ...]
    accepted: Mapping[str, tuple[str, ...]] = field(default_factory=dict)


MODEL_CONSTRAINTS = {
    "greek_letters": ModelConstraints(
        (("greek_seq",), ("abbr",), ("name",), ("letter",)),
        ("greek_seq", "abbr", "name", "letter"),
    ),
    "crosswalk": ModelConstraints((("baily",),), ("baily", "id_quality")),
    "bright_stars": ModelConstraints((("hr",),), ("hr",)),
    "astrometry": ModelConstraints((("hip",),), ("hip",)),
    "star_clusters": ModelConstraints(
        (("cluster_id",),), ("cluster_id", "ra_deg_j2000", "dec_deg_j2000")
    ),
    "book_entries": ModelConstraints(
        (("baily",),), ("baily", "constellation", "member_type", "seq")
    ),
    "constellations": ModelConstraints((("constellation",),), ("constellation",)),
    "strokes": ModelConstraints(
        (("constellation", "stroke_seq"),), ("constellation", "stroke_seq")
    ),
    "stroke_points": ModelConstraints(
        (("constellation", "stroke_seq", "point_order"),),
        ("constellation", "stroke_seq", "point_order", "seq"),
    ),
    "resolved_names": ModelConstraints(
        (("proper_name",), ("hr",)),
        ("proper_name", "hr", "match_via"),
        {"match_via": ROUTES},
    ),
    "named_stars": ModelConstraints(
        (("hr",),), ("hr", "name", "name_tier"), {"name_tier": STAR_NAME_TIERS}
    ),
    "position_bridge": ModelConstraints((("baily",),), ("baily",)),
    "star_mart": ModelConstraints(
        (("hr",),),
        ("hr", "name", "name_tier", "ra_deg", "dec_deg"),
        {"name_tier": STAR_NAME_TIERS},
    ),
    "member_mart": ModelConstraints(
        (("baily",),), ("baily", "name"), {"placement_source": PLACEMENT_SOURCES}
    ),
    "scene_mart": ModelConstraints(
        (("constellation",),),
        ("constellation", "view_ra_deg", "view_dec_deg", "fov_deg"),
    ),
    "stroke_point_mart": ModelConstraints(
        (("constellation", "stroke_seq", "point_order"),), ("baily",)
    ),
}


def check_model_constraints(
    sky: Sky, constraints: Mapping[str, ModelConstraints] = MODEL_CONSTRAINTS
) -> DataFrame:
    """Return one row per constraint, with the number of rows or keys that violate it."""
    return union_all(
        result.selectExpr(f"'{table}' as table_name", "*", "n_failures = 0 as passed")
        for table, table_constraints in constraints.items()
        for result in _count_constraint_violations(sky[table], table_constraints)
    )


def bad_links(sky: Sky) -> DataFrame:
    """Return rows that would break a link due to a null or duplicate key, or a missing name."""

    def find_invalid_rows(table: str, key: str, failure_condition: str) -> DataFrame:
        keys = [*sky.scope, key]
        flagged = flag_matches(
            sky[table], find_duplicate_keys(sky[table], keys), keys, "is_repeated"
        )
        return flagged.where(f"{key} is null or {failure_condition}").selectExpr(
            *sky.scope, f"'{table}' as table_name", f"{key} as row_key"
        )

    invalid_name = (
        f"name is null or (name_tier in {tuple(STAR_NAME_TIERS)}) is not true"
    )
    return union_all(
        [
            find_invalid_rows("position_bridge", "baily", "is_repeated"),
            find_invalid_rows("bright_stars", "hr", "false"),
            find_invalid_rows("named_stars", "hr", f"is_repeated or {invalid_name}"),
        ]
    )


def unexplained_members(sky: Sky) -> DataFrame:
    """Return members that have neither a position nor a placement note."""
    unplaced = sky.member_mart.where("not is_placed and placement_note is null")
    return unplaced.select(*sky.scope, "baily")


def unframed_constellations(sky: Sky) -> DataFrame:
    """Return constellations that are missing from the scene mart."""
    join_keys = [*sky.scope, "constellation"]
    return anti_join(sky.constellations.select(*join_keys), sky.scene_mart, join_keys)


def _count_constraint_violations(
    df: DataFrame, constraints: ModelConstraints
) -> list[DataFrame]:
    row_rules = [
        *(("not_null", column, f"{column} is null") for column in constraints.not_null),
        *(
            (
                "accepted_values",
                column,
                f"{column} not in ({', '.join(map(literal, values))})",
            )
            for column, values in constraints.accepted.items()
        ),
    ]
    count_exprs = {
        f"rule_{i}": f"count_if({condition})"
        for i, (*_, condition) in enumerate(row_rules)
    }
    stack_args = ", ".join(
        f"'{kind}', '{column}', {alias}"
        for (kind, column, _), alias in zip(row_rules, count_exprs)
    )
    row_rule_counts = df.agg(*named(**count_exprs)).selectExpr(
        f"stack({len(count_exprs)}, {stack_args}) as (guarantee, column_names, n_failures)"
    )
    duplicate_counts = (
        find_duplicate_keys(df.dropna(how="all", subset=key), key).selectExpr(
            "'unique' as guarantee",
            f"'{','.join(key)}' as column_names",
            "count(*) as n_failures",
        )
        for key in constraints.unique
    )
    return [row_rule_counts, *duplicate_counts]
