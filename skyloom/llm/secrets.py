"""Detect credentials in text, including multi-part credentials.

Strong matches are always reported. A weak match, such as a username, an endpoint or a
random-looking token, is reported only if there is a complementary match nearby in the same scope.
The scan is pure Spark SQL and emits only offsets, so no secret is shuffled or stored.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.functions.sql import literal, named, struct
from skyloom.llm.steps import (
    passthrough_columns,
    let,
    pack_columns,
    stored,
    unpack_columns,
)

MAX_PAIR_DISTANCE = 200
# The roles each role can pair with. An identifier and an endpoint alone are not a credential.
COMPLEMENTARY_ROLES = {
    "secret": ("identifier", "endpoint"),
    "identifier": ("secret",),
    "endpoint": ("secret",),
}


@dataclass(frozen=True)
class SecretRule:
    """A detection rule: a Java regex and a SQL condition on the matched text, `found`.

    `pattern` must never match the empty string. `lead` is a regex for a prefix of the match that
    is excluded from the reported span.
    """

    name: str
    role: str
    strong: bool
    pattern: str
    condition: str = "true"
    lead: str = ""


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"""[^\s"',;<>]+"""
_ASSIGNMENT_PATTERN = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_MIN_LENGTH_CONDITION = (
    f"length(regexp_extract(found, {literal(_ASSIGNMENT_PATTERN)}, 2)) >= 6"
)

# Prefixes that identify each kind of weak match in a config file or a request.
_PASSWORD_PREFIX = (
    rf"(?:pass(?:word|wd|phrase)?|pwd|pin|(?:access|account|secret)_?key){_ASSIGNMENT_OPERATOR}"
    rf"|authorization{_ASSIGNMENT_OPERATOR}(?:basic|bearer)\x20+"
)
_ACCOUNT_PREFIX = rf"(?:user|login|(?:account|user)_?name|(?:client|account|user|key)_?s?id){_ASSIGNMENT_OPERATOR}"
_HOST_PREFIX = rf"(?:host|server|endpoint){_ASSIGNMENT_OPERATOR}"

# Patterns for the three parts of scheme://account:password@host, and for URLs without credentials.
_IN_LOGIN, _IN_NAME = r"""[^\s"'<>/?#@]""", r"""[^\s"'<>/?#@:]"""
_URL_ACCOUNT = rf"(?<=://){_IN_NAME}++(?={_IN_LOGIN}*+@)"
_UP_TO_PHRASE = rf"://{_IN_NAME}*+:"
_UP_TO_HOST = rf"://{_IN_LOGIN}++@"
_URL_PHRASE = rf"{_UP_TO_PHRASE}{_IN_LOGIN}++(?=@)"
_URL_HOST = rf"{_UP_TO_HOST}{_VALUE_PATTERN}"
_PLAIN_URL_PREFIX = rf"[a-z][a-z0-9+]{{1,15}}+://(?!{_IN_LOGIN}*+@)"


def _build_weak_pattern(prefix_pattern: str, url_pattern: str) -> str:
    return rf"(?i)(?<![a-z])(?:{prefix_pattern}){_VALUE_PATTERN}|{url_pattern}"


SECRET_RULES = (
    SecretRule("assign", "secret", True, _ASSIGNMENT_PATTERN, _MIN_LENGTH_CONDITION),
    SecretRule("access", "identifier", True, "AKIA[A-Z0-9]{16,}"),
    # A hex string is as likely to be a checksum as a key, so it never pairs with a weak match.
    SecretRule("hex", "digest", True, "[0-9a-f]{24,}"),
    SecretRule(
        "key",
        "secret",
        False,
        r"(?<![\w/+-])[\w/+-]{20,}={0,2}",
        "found rlike '[0-9]' and found rlike '[A-Z]' and found rlike '[a-z]'",
    ),
    SecretRule(
        "phrase",
        "secret",
        False,
        _build_weak_pattern(_PASSWORD_PREFIX, _URL_PHRASE),
        f"startswith(found, '://') or not {_MIN_LENGTH_CONDITION}",
        lead=_UP_TO_PHRASE,
    ),
    SecretRule(
        "account",
        "identifier",
        False,
        _build_weak_pattern(_ACCOUNT_PREFIX, _URL_ACCOUNT),
    ),
    SecretRule(
        "endpoint",
        "endpoint",
        False,
        _build_weak_pattern(f"{_PLAIN_URL_PREFIX}|{_HOST_PREFIX}", _URL_HOST),
        lead=_UP_TO_HOST,
    ),
)

# A blank line, a [section] header or a line of dashes starts a new scope.
_SECTION_BOUNDARY = SecretRule(
    "border", "border", False, r"\n[ \t]*+(?:\[[^\]\n]++\]|---++)?[ \t\r]*+(?=\n)"
)


def scan_secrets(
    docs: DataFrame,
    kinds: Sequence[SecretRule] = SECRET_RULES,
    reach: int = MAX_PAIR_DISTANCE,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns and each row's `findings` (`start`, `end`, `kind`, `role`, `strong`).

    Each rule finds the leftmost non-overlapping matches in the full text, then drops those that
    fail its condition. Offsets are zero-based, end-exclusive code point positions that omit the
    rule's `lead` prefix. Findings are sorted by start, then by rule order in `kinds`. A weak match
    requires a non-overlapping complementary match at most `reach` characters away.

    Null or empty text has no findings. Rows are scanned independently of each other and of their
    ids, so duplicate rows get identical results and empty input gives empty output. An existing
    `findings` column is replaced.
    """
    rule_matches_expr = " || ".join(
        _matches_expr(rule, rank) for rank, rule in enumerate(kinds)
    )
    boundaries_expr = f"if(exists(parts, p -> p.valid and not p.strong), {_matches_expr(_SECTION_BOUNDARY, -1)}, array())"
    all_matches_expr = let("parts", rule_matches_expr, f"parts || {boundaries_expr}")
    passthrough_cols = passthrough_columns(docs, ["findings"], keep)
    scanned_df = stored(
        docs.select(pack_columns(passthrough_cols), "text")
        .selectExpr("given", "coalesce(text, '') as text")
        .selectExpr(
            "given",
            "monotonically_increasing_id() as row",
            f"{all_matches_expr} as matches",
        )
    )
    matches = _resolve_match_offsets(scanned_df.selectExpr("row", "inline(matches)"))
    reported_df = matches.where("strong").unionByName(
        _find_paired_weak_matches(matches, reach)
    )
    sorted_expr = (
        "sort_array(collect_list(struct(start, rank, end, kind, role, strong)))"
    )
    findings = reported_df.groupBy("row").agg(
        F.transform(
            F.expr(sorted_expr), lambda finding: finding.dropFields("rank")
        ).alias("findings")
    )
    return scanned_df.join(findings, "row", "left").select(
        *unpack_columns(passthrough_cols),
        *named(findings="coalesce(findings, array())"),
    )


def _matches_expr(rule: SecretRule, rank: int) -> str:
    """Build SQL for a rule's matches in order, each with its size and gap from the previous one."""
    pattern = literal(rule.pattern)
    prefix_length = (
        f"length(regexp_extract(found, {literal(f'^(?:{rule.lead})')}, 0))"
        if rule.lead
        else "0"
    )
    match_struct = struct(
        rank=str(rank),
        kind=literal(rule.name),
        role=literal(rule.role),
        strong=str(rule.strong),
        number="i",
        gap=f"length(gaps[i]) + {prefix_length}",
        size=f"length(found) - {prefix_length}",
        valid=rule.condition,
    )
    gaps_expr = f"if(size(hits) = 0, null, split(text, {pattern}))"
    structs_expr = let(
        "gaps", gaps_expr, f"transform(hits, (found, i) -> {match_struct})"
    )
    return let("hits", f"regexp_extract_all(text, {pattern}, 0)", structs_expr)


def _resolve_match_offsets(matches: DataFrame) -> DataFrame:
    """Return valid matches with offsets and `scope`. Each window covers only one text's matches."""
    end_expr = "sum(gap + size) over (partition by row, rank order by number)"
    scope_expr = "count_if(role = 'border') over (partition by row order by start)"
    return (
        matches.repartition("row")
        .selectExpr("*", f"{end_expr} as end", f"{end_expr} - size as start")
        .where("valid")
        .selectExpr(
            "row",
            "rank",
            "kind",
            "role",
            "strong",
            "start",
            "end",
            f"{scope_expr} as scope",
        )
        .where("role != 'border'")
    )


def _find_paired_weak_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Return weak matches with a complementary match at most `reach` characters before or after.

    The range join uses bins as wide as the search intervals. An interval covers the end of one bin
    and the start of the next, so only each bin's minimum and maximum offsets need to be checked.
    """
    bin_width = reach + 1
    bin_bounds = (
        matches.selectExpr("*", "stack(2, 'before', end, 'after', start) as (side, at)")
        .selectExpr(
            "row",
            "scope",
            "role as wanted",
            "side",
            f"floor(at / {bin_width}) as bin",
            "at",
        )
        .groupBy("row", "scope", "wanted", "side", "bin")
        .agg(*named(lowest="min(at)", highest="max(at)"))
    )
    role_cases = " ".join(
        f"when {literal(role)} then array({', '.join(map(literal, complements))})"
        for role, complements in COMPLEMENTARY_ROLES.items()
    )
    intervals_expr = (
        f"stack(2, 'before', start - {reach}, start, 'after', end, end + {reach})"
    )
    return (
        matches.where("not strong")
        .selectExpr("*", f"explode(case role {role_cases} end) as wanted")
        .selectExpr("*", f"{intervals_expr} as (side, low, high)")
        .selectExpr(
            "*",
            f"explode(sequence(floor(low / {bin_width}), floor(high / {bin_width}))) as bin",
        )
        .join(bin_bounds, ["row", "scope", "wanted", "side", "bin"])
        .where("lowest between low and high or highest between low and high")
        .select(*matches.columns)
        .distinct()
    )
