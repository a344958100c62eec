"""Match proper names to stars and select each star's preferred name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyloom.functions import stars
from skyloom.functions.sql import coalesce_tiers, literal, named, struct
from skyloom.functions.text import ascii_lower
from skyloom.operators.joins import lookup

# Methods for matching a name to a star, in priority order; `route` is the 1-based index.
ROUTES = ("designation", "bayer", "flamsteed")
STAR_NAME_TIERS = ("proper", "bayer", "flamsteed", "hr")

_MATCH_VIA = f"elt(route, {', '.join(map(literal, ROUTES))}) as match_via"
_LABEL_KEY = ["route", "label", "cst", "component", "is_exact"]
_IS_COMPLETE_LABEL = "label is not null and cst is not null and component is not null"


def designations(
    star_names: DataFrame, greek_letters: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Parse each name's free text into an explicit HR number and Bayer and Flamsteed labels.

    The Greek letter may be a symbol or an abbreviation, so it is resolved with two equi-joins.
    Duplicate rows are preserved.
    """
    names_df = star_names.select(*scope, "proper_name", "designation", "bayer_id")
    names_df = _lookup_greek_letter(
        names_df, greek_letters, "letter", "left(bayer_id, 1)"
    )
    names_df = _lookup_greek_letter(
        names_df, greek_letters, "any_case", ascii_lower("left(bayer_id, 3)")
    )
    flam_number, flam_cst = stars.extract_flamsteed_parts("bayer_id", "designation")
    return names_df.selectExpr(
        *scope,
        "proper_name",
        f"{stars.extract_hr_number('designation')} as hr_stated",
        "least(by_letter, by_any_case).abbr as bayer_abbr",
        f"{stars.extract_bayer_superscript('bayer_id')} as bayer_sup",
        f"{stars.extract_bayer_region('bayer_id')} as bayer_cst",
        f"{flam_number} as flam_number",
        f"{flam_cst} as flam_cst",
    )


def label_matches(
    parsed_designations: DataFrame, bright_stars: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the brightest matching star and the match count for each label of each name.

    Stars are aggregated to one row per label before the join to avoid many-to-many fan-out on
    shared labels. An explicit HR number is used without validation.
    """
    label_index_df = (
        bright_stars.where(
            "not is_ghost and (bayer is not null or flamsteed is not null)"
        )
        .selectExpr(
            *scope,
            "hr",
            "vmag",
            _explode_labels_expr("bayer", "cst", "flamsteed", "cst"),
        )
        .where(_IS_COMPLETE_LABEL)
        .groupBy(*scope, *_LABEL_KEY)
        .agg(*named(hr=f"{stars.brightest_star()}.hr", n_matches="count(*)"))
    )
    name_labels_df = parsed_designations.selectExpr(
        *scope,
        "proper_name",
        "hr_stated",
        _explode_labels_expr("bayer_abbr", "bayer_cst", "flam_number", "flam_cst"),
    ).where(f"if(route = 1, hr_stated is not null, {_IS_COMPLETE_LABEL})")
    return (
        lookup(
            name_labels_df,
            label_index_df,
            [*scope, *_LABEL_KEY],
            scatter_by="proper_name",
        )
        .selectExpr(
            *scope,
            "proper_name",
            "route",
            "is_exact",
            "if(route = 1, hr_stated, hr) as hr",
            "coalesce(n_matches, 1) as n_matches",
        )
        .where("hr is not null")
    )


def select_route_candidates(matches: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Select one star per name and route. A matching component digit is preferred, not required."""
    return (
        matches.groupBy(*scope, "proper_name", "route")
        .agg(*named(hr="max_by(hr, is_exact)", n_matches="max(n_matches)"))
        .selectExpr(*scope, "proper_name", "route", _MATCH_VIA, "hr", "n_matches")
    )


def select_best_matches(matches: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Select one star per name, using its highest-priority matching route."""
    priority_expr = "2 * route - int(is_exact)"
    return matches.groupBy(*scope, "proper_name").agg(
        *named(route="min(route)", hr=f"min_by(hr, {priority_expr})")
    )


def verdicts(best_matches: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each matched star's best route, with name counts for that route and for all routes.

    `proper_name` is set only if the best match is unique; ties are never broken arbitrarily.
    """
    route_counts = ", ".join(
        f"count_if(route = {route})" for route in range(1, len(ROUTES) + 1)
    )
    return (
        best_matches.groupBy(*scope, "hr")
        .agg(
            *named(
                best_route="min(route)",
                n_claims=f"element_at(array({route_counts}), min(route))",
                n_contenders="count(*)",
                winner="min_by(proper_name, route)",
            )
        )
        .selectExpr(
            "* except (winner)", "if(n_claims = 1, winner, null) as proper_name"
        )
    )


def resolved_names(best_matches: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Keep only the names matched by each star's highest-priority route, including ties."""
    return (
        _with_match_resolution(best_matches, scope)
        .where("route = best_route")
        .selectExpr(*scope, "proper_name", "hr", _MATCH_VIA)
    )


def named_stars(
    bright_stars: DataFrame,
    best_matches: DataFrame,
    greek_letters: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add each star's names to the catalogue, replacing the raw `name` with the preferred one."""
    name_exprs = ("proper_name", "bayer_name", "flamsteed_name", "concat('HR ', hr)")
    preferred_name = coalesce_tiers(
        {tier: {"name": name} for tier, name in zip(STAR_NAME_TIERS, name_exprs)}
    )
    return (
        _lookup_greek_letter(bright_stars.drop("name"), greek_letters, "abbr", "bayer")
        .join(verdicts(best_matches, scope), [*scope, "hr"], "left")
        .selectExpr(
            "* except (n_claims, by_abbr, best_route, n_contenders)",
            "coalesce(n_claims, 0) as n_claims",
            "concat(by_abbr.letter, coalesce(bayer_sup, ''), ' ', cst) as bayer_name",
            "concat(flamsteed, ' ', cst) as flamsteed_name",
        )
        .selectExpr(
            "*",
            f"({preferred_name}).name as name",
            f"({preferred_name}).tier as name_tier",
        )
    )


def audit_name_resolution(
    star_names: DataFrame, best_matches: DataFrame, bright_stars: DataFrame
) -> DataFrame:
    """Report why each proper name is included in or excluded from the published output."""
    resolution_df = lookup(
        _with_match_resolution(best_matches),
        bright_stars.select("hr", "is_ghost"),
        ["hr"],
    )
    outcome_expr = """case
        when hr is null then 'unmatched'
        when route > best_route then 'outranked'
        when n_claims > 1 then 'contested'
        when is_ghost is null then 'missing_star'
        when is_ghost then 'ghost'
        else 'shown' end"""
    return (
        star_names.select("proper_name")
        .distinct()
        .join(resolution_df, "proper_name", "left")
        .selectExpr(
            "proper_name",
            "hr",
            _MATCH_VIA,
            "coalesce(n_contenders - 1, 0) as n_rivals",
            f"{outcome_expr} as outcome",
        )
    )


def _lookup_greek_letter(
    df: DataFrame, greek_letters: DataFrame, variant: str, key_expr: str
) -> DataFrame:
    """Add `by_<variant>`: the first Greek letter whose `variant` spelling equals `key_expr`.

    All spelling variants share one lookup table so that Spark computes it once and reuses it.
    """
    variants_df = greek_letters.selectExpr(
        "struct(greek_seq, abbr, letter) as found",
        f"""stack(3, 'letter', letter, 'abbr', abbr, 'any_case', {ascii_lower("abbr")})
            as (way, text)""",
    )
    lookup_df = variants_df.groupBy(*named(spelt="concat(way, ' ', text)")).agg(
        *named(found="min(found)")
    )
    return (
        df.selectExpr("*", f"concat('{variant} ', {key_expr}) as spelt")
        .join(lookup_df.toDF("spelt", f"by_{variant}"), "spelt", "left")
        .drop("spelt")
    )


def _with_match_resolution(
    best_matches: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    resolution_df = verdicts(best_matches, scope).drop("proper_name")
    return lookup(best_matches, resolution_df, [*scope, "hr"], "inner")


def _explode_labels_expr(
    bayer: str, bayer_cst: str, flamsteed: str, flamsteed_cst: str
) -> str:
    """Build an expression that emits one row per join key. Callers must drop incomplete keys.

    The keys cover HR number, Bayer label with and without its component, and Flamsteed label.
    """
    key_variants = (
        ("1", "string(null)", "string(null)", "''", "false"),
        ("2", bayer, bayer_cst, "bayer_sup", "true"),
        ("2", bayer, bayer_cst, "''", "false"),
        ("3", flamsteed, flamsteed_cst, "''", "false"),
    )
    return f"inline(array({', '.join(struct(**dict(zip(_LABEL_KEY, key))) for key in key_variants)}))"
