"""Detect each file's licence from its own text or from the nearest ancestor licence file.

Notices are matched to templates by the cosine similarity of sparse TF-IDF vectors over unigrams
and bigrams. IDF is computed from the templates only, so a file's match does not depend on what
else is scanned. Everything runs in Spark SQL, and each distinct notice is scored once.
A row-level prefilter discards text only when the template terms prove that it cannot reach the
similarity threshold, so few false candidates are materialized or shuffled.
"""

import re
from collections import Counter
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from skyloom.functions.sql import literal, named, struct
from skyloom.llm.licence_templates import (
    FALLBACKS,
    QUALIFIER_PATTERNS,
    UNKNOWN,
    VERSION_PATTERN,
    build_standard_templates,
)
from skyloom.llm.steps import (
    passthrough_columns,
    let,
    pack_columns,
    stored,
    tidy,
    unpack_columns,
)
from skyloom.operators.joins import lookup
from skyloom.runtime import parallelism

MIN_SIMILARITY = 0.6

_LICENCE_FILE_PATTERN = r"(?i)^(un)?(licen[sc]e|copying|copyright)([._-].*)?$"
# Copyright years and holders vary between files and do not identify the licence.
_COPYRIGHT_YEARS_PATTERN = r"(copyright|©|\(c\))[ ©(c)]{0,8}\d{4}[\d ,–-]*+"
_SEPARATOR_PATTERN = r"[|;,:/·•–—(]| - "
# Similarity scores are rounded, so their bounds need this tolerance.
_ROUNDING_TOLERANCE = 1e-6
_ADDED_COLUMNS = ("licence", "similarity", "licence_origin", "licence_path")


def scan_licences(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = MIN_SIMILARITY,
    keep: Sequence[str] = ("repo", "path"),
) -> DataFrame:
    """Return the `keep` columns and the detected licence for each (`repo`, `path`, `text`) row.

    Candidate notices are all lines and paragraphs of a text, with copyright holders removed, plus
    the full text of files named like LICENSE or COPYING. `templates` has `licence`, `text` and
    optionally `names`. A template with names only matches notices that contain one of them and have
    the same versions and `QUALIFIER_PATTERNS` matches. If only a version or qualifier mismatch
    prevents every template from matching, the licence is `UNKNOWN`.

    A file's `licence` comes from its most similar notice, with `FALLBACKS` ranked last, and its
    `licence_origin` is "own". Otherwise it is "inherited" from the recognised licence file in the
    same directory or the nearest ancestor directory within the repository.
    `licence_path` is the file that supplied the licence. Ties are broken alphabetically by licence,
    then path. All four columns are null if no licence is found, and replace same-named columns.

    Texts are never truncated, and null or empty texts have no notices. Rows with a null path
    inherit nothing, and rows with a null repository are treated as one repository. Duplicate rows
    get the same result, and empty input returns an empty DataFrame.
    """
    if templates is None:
        templates = build_standard_templates(files.sparkSession)
    passthrough = passthrough_columns(files, _ADDED_COLUMNS, keep)
    files = files.select(pack_columns(passthrough), "repo", "path", "text")
    detected = _with_detected_licences(files, templates, min_similarity)
    origin = "case when own is not null then 'own' when nearest is not null then 'inherited' end"
    return lookup(
        detected, _resolve_inherited_licences(detected), ["directory"], scatter_by="row"
    ).select(
        *unpack_columns(passthrough),
        *named(
            licence="coalesce(own, nearest.verdict).licence",
            similarity="coalesce(own, nearest.verdict).similarity",
            licence_origin=origin,
            licence_path="if(own is null, nearest.path, path)",
        ),
    )


@tidy
def _with_detected_licences(
    files: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    weights, n_templates = _compute_template_weights(templates)
    is_licence_file = (
        f"substring_index(path, '/', -1) rlike {literal(_LICENCE_FILE_PATTERN)}"
    )
    path_parts = "filter(split(path, '/'), step -> step not in ('', '.'))"
    path_parts = f"array_prepend({path_parts}, coalesce(string(repo), ''))"
    scanned = stored(
        files.selectExpr(
            "given",
            "monotonically_increasing_id() as row",
            "path",
            f"{is_licence_file} as is_licence_file",
            f"{let('steps', path_parts, 'slice(steps, 1, size(steps) - 1)')} as directory",
            f"{_extract_notices(is_licence_file, weights, n_templates, min_similarity)} as notices",
        )
    )
    notices = scanned.selectExpr("row", "explode(notices) as text").selectExpr(
        "*",
        f"struct(unhex(md5(text)) as digest, {_variant_hash('text')} as variant) as id",
    )
    distinct_notices = notices.select("id", "text").distinct()
    matches = _match_templates(distinct_notices, weights, n_templates, min_similarity)
    best_matches = (
        lookup(notices.drop("text"), matches, ["id"], "inner")
        .groupBy("row")
        .agg(*named(own=f"min({_match_sort_key()})"))
    )
    return scanned.drop("notices").join(best_matches, "row", "left")


def _match_sort_key() -> str:
    """Build a SQL struct that sorts the best licence match first."""
    tier_cases = " ".join(
        f"when licence in ({', '.join(map(literal, licences))}) then {tier}"
        for tier, licences in enumerate(FALLBACKS, 1)
    )
    return struct(
        tier=f"case {tier_cases} else 0 end",
        distance="1 - similarity",
        licence="licence",
        similarity="similarity",
    )


def _extract_notices(
    whole: str, weights: DataFrame, n_templates: int, min_similarity: float
) -> str:
    """Build SQL for the distinct lowercase notices in `text`, prefiltering before splitting."""
    min_squared_cosine = max(min_similarity - _ROUNDING_TOLERANCE, 0) ** 2
    terms = weights.selectExpr(
        "xxhash64(id) as template", "id.names", "term", "weight", "idf"
    )
    terms = sorted(terms.collect(), key=lambda row: (row.template, row.term))
    prefilter_pattern = _build_prefilter_pattern(
        _select_prefilter_terms(terms, min_squared_cosine)
    )
    idf_by_term = {row.term: row.idf for row in terms}

    def matches_prefilter(text: str) -> str:
        return f"{text} rlike {literal(prefilter_pattern)}"

    # A line with only comment markers ends a paragraph, but not the enclosing comment block.
    delimiters = (r"\n", r"\n[^\p{L}\p{N}\n]*\n", r"\n[ \t\r]*\n")
    chunks = " || ".join(
        f"split(lowered, {literal(delimiter)})" for delimiter in delimiters
    )
    chunks = f"array_distinct({chunks} || if({whole}, array(lowered), array()))"
    filtered_chunks = f"filter({chunks}, piece -> {matches_prefilter('piece')})"
    # The end of a holder's name is ambiguous, so emit one candidate per likely boundary.
    variants = ", ".join(
        _strip_copyright_holder("piece", end)
        for end in ("$", _SEPARATOR_PATTERN, prefilter_pattern)
    )
    variants = f"if(piece rlike {literal(_COPYRIGHT_YEARS_PATTERN)}, array({variants}), array(piece))"
    candidates = (
        f"array_distinct(flatten(transform({filtered_chunks}, piece -> {variants})))"
    )
    upper_bound = _squared_cosine_upper_bound(
        "notice", idf_by_term, _idf(n_templates, "0")
    )
    notices = f"filter({candidates}, notice -> {upper_bound} >= {min_squared_cosine}D)"
    notices = f"if({matches_prefilter('lowered')}, {notices}, array())"
    return let("lowered", _normalize_text("coalesce(text, '')"), notices)


def _select_prefilter_terms(terms: list[Row], min_squared_cosine: float) -> set[str]:
    """Select terms such that any notice reaching `min_squared_cosine` contains at least one.

    Cosine similarity is bounded by the norm of the template vector restricted to shared terms. For
    each template without names, terms are selected greedily until the uncovered weight falls below
    the threshold. Short words are common in any text, so their bigrams are preferred.
    """
    selected = {name for row in terms for name in row.names or ()}
    for _, rows in groupby(
        (row for row in terms if row.names is None), lambda row: row.template
    ):
        uncovered = [({row.term, *row.term.split()}, row.weight**2) for row in rows]
        while uncovered := [
            (ngrams, sq_weight)
            for ngrams, sq_weight in uncovered
            if selected.isdisjoint(ngrams)
        ]:
            if sum(sq_weight for _, sq_weight in uncovered) < min_squared_cosine:
                break
            gains = Counter()
            for ngrams, sq_weight in uncovered:
                gains.update(dict.fromkeys(ngrams, sq_weight))
            selected.add(
                max(gains, key=lambda term: (_estimate_rarity(term), gains[term], term))
            )
    return selected


def _estimate_rarity(term: str) -> int:
    words = term.split()
    return 2 if max(map(len, words)) > 4 else len(words) - 1


def _build_prefilter_pattern(terms: set[str]) -> str:
    """Build a regex matching `terms` at letter boundaries, grouped by first character for speed."""

    def build_suffix_pattern(term: str) -> str:
        return r"[^\p{L}\p{N}]*+".join(map(re.escape, term[1:].split(" ")))

    groups = [
        f"{first_char}(?:{'|'.join(map(build_suffix_pattern, group))})"
        for first_char, group in groupby(sorted(terms), lambda term: term[0])
    ]
    return rf"(?<!\p{{L}})(?:{'|'.join(groups) or '(?!)'})(?:(?<!\p{{L}})|(?!\p{{L}}))"


def _squared_cosine_upper_bound(
    text: str, idf_by_term: dict[str, float], unknown_idf: str
) -> str:
    """Build SQL for an upper bound on the template terms' share of the squared norm of `text`.

    This also bounds the squared cosine. Each occurrence of a known term adds at most 1.5 times its
    squared IDF to the squared norm, and each distinct unknown term adds at least its squared IDF.
    """
    # Map lookups are linear scans, so put the common terms first.
    sorted_idfs = sorted(
        idf_by_term.items(), key=lambda item: (len(item[0]), item[1])
    ) or [("", 0)]
    map_entries = ", ".join(
        f"{literal(term)}, {1.5 * idf**2}D" for term, idf in sorted_idfs
    )
    vocabulary = ", ".join(literal(term) for term, _ in sorted_idfs)
    known_sq_norm = (
        f"aggregate(known, 0D, (total, term) -> total + map({map_entries})[term])"
    )
    unknown_sq_norm = f"pow({unknown_idf}, 2) * size(array_except(terms, known))"
    ratio = let(
        "length", known_sq_norm, f"try_divide(length, length + {unknown_sq_norm})"
    )
    return let(
        "terms",
        _extract_terms(text),
        let("known", f"filter(terms, t -> t in ({vocabulary}))", ratio),
    )


def _normalize_text(text: str) -> str:
    return f"replace(lower({text}), 'licenc', 'licens')"


def _strip_copyright_holder(text: str, end: str = "$") -> str:
    """Build SQL that strips copyright years and holders, up to `end` or the end of the sentence."""
    holder_pattern = rf"{_COPYRIGHT_YEARS_PATTERN}[^\n.]*?(?={end}|[\n.]|$)"
    return f"regexp_replace({text}, {literal(holder_pattern)}, ' ')"


def _extract_terms(text: str) -> str:
    """Build SQL that tokenizes `text` into unigrams and bigrams."""
    words = rf"regexp_extract_all({text}, '[\\p{{L}}\\p{{N}}]+(?:\\.\\d+)?', 0)"
    bigrams = "transform(slice(words, 2, size(words)), (word, i) -> concat(words[i], ' ', word))"
    return let("words", words, f"words || {bigrams}")


def _variant_hash(text: str) -> str:
    """Build SQL that hashes the versions and `QUALIFIER_PATTERNS` matches in `text`."""
    versions = f"sort_array(array_distinct(regexp_extract_all({text}, {literal(VERSION_PATTERN)}, 1)))"
    return f"xxhash64({versions}, {', '.join(f'{text} rlike {literal(q)}' for q in QUALIFIER_PATTERNS)})"


def _compute_term_frequencies(texts: DataFrame) -> DataFrame:
    """Compute the sublinear term frequency `tf` per `id` for each term from `_extract_terms`."""
    return (
        texts.repartition(parallelism(texts.sparkSession), "id")
        .selectExpr("id", f"explode({_extract_terms('text')}) as term")
        .groupBy("id", "term")
        .agg(*named(tf="1 + ln(count(*))"))
    )


def _idf(n_templates: int, doc_frequency: str) -> str:
    return f"(1 + ln({1 + n_templates} / (1 + {doc_frequency})))"


def _compute_template_weights(templates: DataFrame) -> tuple[DataFrame, int]:
    """Return `idf` and L2-normalized `weight` per template `id` and `term`, and the template count."""
    names = (
        "names"
        if "names" in templates.columns
        else "cast(null as array<string>) as names"
    )
    templates = (
        templates.dropna(subset=["licence", "text"])
        .selectExpr(
            "licence",
            names,
            f"{_strip_copyright_holder(_normalize_text('text'))} as text",
        )
        .distinct()
        .select("*", *named(digest="xxhash64(text)", variant=_variant_hash("text")))
        .selectExpr("struct(licence, digest, names, variant) as id", "text")
    )
    n_templates = templates.count()
    idf = _idf(n_templates, "count(*) over (partition by term)")
    weights = (
        _compute_term_frequencies(templates)
        .selectExpr("id", "term", f"{idf} as idf", f"tf * {idf} as weight")
        .withColumn(
            "weight",
            F.expr("weight / sqrt(sum(weight * weight) over (partition by id))"),
        )
    )
    return stored(weights), n_templates


def _match_templates(
    notices: DataFrame, weights: DataFrame, n_templates: int, min_similarity: float
) -> DataFrame:
    """Return `licence` and `similarity` per notice `id` that passes the similarity and name checks."""
    postings = stored(
        weights.groupBy("term").agg(
            *named(postings="collect_list(struct(id as template, weight as share))")
        )
    )
    idf = _idf(n_templates, "coalesce(array_size(postings), 0)")
    terms = lookup(_compute_term_frequencies(notices), postings, ["term"]).selectExpr(
        "id", "term", "postings", f"tf * {idf} as weight"
    )
    # The row with a null template accumulates the notice's own squared norm.
    self_posting = "struct(null as template, weight as share)"
    has_name = "max(array_contains(template.names, term))"
    return (
        terms.selectExpr(
            "*", f"inline(coalesce(postings, array()) || array({self_posting}))"
        )
        .groupBy("id", "template")
        .agg(*named(product="sum(weight * share)", named=has_name))
        .selectExpr(
            "id",
            "template",
            "named",
            "template.names is not null and template.variant != id.variant as differs",
            "round(product / sqrt(max(if(template is null, product, 0)) over (partition by id)), 6)"
            " as similarity",
        )
        .where(
            f"template is not null and named is not false and similarity >= {min_similarity}"
        )
        .selectExpr(
            "*", f"if(differs, {literal(UNKNOWN)}, template.licence) as licence"
        )
        .groupBy("id")
        .agg(*named(best="min(struct(differs, -similarity, licence, similarity))"))
        .select("id", "best.licence", "best.similarity")
    )


def _resolve_inherited_licences(files: DataFrame) -> DataFrame:
    """Find the `nearest` recognised licence file at or above each `directory` that has one."""
    licensed_dirs = (
        files.where("is_licence_file and own is not null")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(*named(source="min(struct(own as verdict, path))"))
    )
    prefixes = "transform(directory, (step, i) -> slice(directory, 1, i + 1))"
    ancestors = files.select("directory").distinct()
    ancestors = ancestors.selectExpr("directory", f"explode({prefixes}) as ancestor")
    return (
        lookup(ancestors, licensed_dirs, ["ancestor"], "inner")
        .groupBy("directory")
        .agg(*named(nearest="max_by(source, size(ancestor))"))
    )
