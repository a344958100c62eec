"""Parse the eight delivered file types from numbered lines into typed rows."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from skyloom.functions import sphere, text
from skyloom.functions.sql import literal, named
from skyloom.operators.joins import lookup, matched
from skyloom.operators.ordered import (
    BLOCK_ROWS,
    RunningAggregate,
    with_running_aggregates,
)
from skyloom.schemas import SCHEMAS
from skyloom.sources.csv_records import parse_csv_records
from skyloom.sources.fixed_width import Field, parse_fixed_width_fields
from skyloom.sources.lines import Parsed, filter_lines_by_kind
from skyloom.sources.toml_tables import parse_toml_tables

# Layouts of the three fixed-width files, with inclusive start and end positions for each field.
CROSSWALK_LAYOUT = (
    Field("baily", 1, 4, "bigint", required=True),
    Field("ptolemy_mag", 38, 38, "int", required=True),
    Field("mag_qualifier", 39, 39),
    Field("hip", 41, 46, "bigint", required=True),
    Field("id_quality", 48, 48, "int", required=True),
)

# A ghost record is a catalogue number with no corresponding star; its position is blank.
_IS_GHOST = text.is_blank("substring(line, 76, 2)")
_IS_SOUTH = "substring(line, 84, 1) = '-'"
BRIGHT_STAR_LAYOUT = (
    Field("hr", 1, 4, "bigint", required=True),
    Field("name", 5, 14, keep_indent=True),
    Field("flamsteed", 5, 7),
    Field("bayer", 8, 10),
    Field("bayer_sup", 11, 11),
    Field("cst", 12, 14),
    Field("hd", 26, 31, "bigint"),
    Field("sao", 32, 37, "bigint"),
    Field("var_id", 52, 60),
    Field("ra_hours", 76, 77, "int", required=True, unless=_IS_GHOST),
    Field("ra_minutes", 78, 79, "int", required=True, unless=_IS_GHOST),
    Field("ra_seconds", 80, 83, "double", required=True, unless=_IS_GHOST),
    Field("dec_degrees", 85, 86, "int", required=True, unless=_IS_GHOST),
    Field("dec_minutes", 87, 88, "int", required=True, unless=_IS_GHOST),
    Field("dec_seconds", 89, 90, "int", required=True, unless=_IS_GHOST),
    Field("vmag", 103, 107, "double"),
    Field("vmag_code", 108, 108),
    Field("b_v", 110, 114, "double"),
    Field("sp_type", 128, 147),
    Field("pm_ra_arcsec", 149, 154, "double"),
    Field("pm_de_arcsec", 155, 160, "double"),
    Field("parallax_arcsec", 162, 166, "double"),
)

ASTROMETRY_KEY = Field("hip", 9, 14, "bigint", required=True)
ASTROMETRY_LAYOUT = (
    Field("vmag", 42, 46, "double"),
    Field("ra_deg", 52, 63, "double"),
    Field("dec_deg", 65, 76, "double"),
    Field("plx_mas", 80, 86, "double"),
    Field("pm_ra_mas_yr", 88, 95, "double"),
    Field("pm_de_mas_yr", 97, 104, "double"),
    Field("b_v", 246, 251, "double"),
    Field("hd", 391, 396, "bigint"),
)

# Section headers of a cluster file: positions, magnitudes, and an unused third section.
CLUSTER_SECTIONS = ("Part I:", "Part II:", "Part III:")

# Maps each output column to its CSV header in the proper-name export.
NAME_HEADERS = {
    "proper_name": "proper names",
    "designation": "Designation",
    "hip": "HIP",
    "bayer_id": "Bayer ID",
    "constellation": "Constellation",
    "origin": "Origin",
    "language": "Language",
    "adopted": "Date of Adoption",
}

# Keep a header row with an unclosed quote so it is reported like any other malformed record.
_AFTER_HEADER = "record_no > 0 or fields is null"
_UNCLOSED_QUOTE_CASE = "when fields is null then 'quote is not closed'"


def read_crosswalk(raw_lines: DataFrame) -> Parsed:
    """Parse the mapping from book entries to stars. HIP number 0 (no star) becomes null."""
    fields_df = parse_fixed_width_fields(
        filter_lines_by_kind(raw_lines, "crosswalk"), CROSSWALK_LAYOUT
    )
    return _to_parsed(
        fields_df,
        "baily",
        "nullif(hip, 0) as hip",
        "id_quality",
        "ptolemy_mag",
        "mag_qualifier",
    )


def read_bright_stars(raw_lines: DataFrame) -> Parsed:
    """Parse the bright-star catalogue, with positions in degrees (null for ghost records)."""
    fields_df = parse_fixed_width_fields(
        filter_lines_by_kind(raw_lines, "bright"), BRIGHT_STAR_LAYOUT
    )
    ra = sphere.ra_from_hours("ra_hours", "ra_minutes", "ra_seconds")
    dec = sphere.dec_from_degrees(
        _IS_SOUTH, "dec_degrees", "dec_minutes", "dec_seconds"
    )
    return _to_parsed(
        fields_df,
        "hr",
        "name",
        "flamsteed",
        "bayer",
        "bayer_sup",
        "cst",
        "hd",
        "sao",
        "var_id",
        f"{ra} as ra_deg_j2000",
        f"if(ra_hours is null, null, {dec}) as dec_deg_j2000",
        "vmag",
        "vmag_code",
        "b_v",
        "sp_type",
        "pm_ra_arcsec",
        "pm_de_arcsec",
        "parallax_arcsec",
        "ra_hours is null as is_ghost",
    )


def read_astrometry(raw_lines: DataFrame, crosswalk: DataFrame) -> Parsed:
    """Parse astrometry for the stars referenced by the same delivery's crosswalk.

    Other lines are ignored, even if malformed. Numeric fields are parsed before the join so that
    any shuffle moves narrow rows instead of the much wider raw lines.
    """
    keyed_df = parse_fixed_width_fields(
        filter_lines_by_kind(raw_lines, "astrometry"), [ASTROMETRY_KEY]
    )
    fields_df = parse_fixed_width_fields(Parsed(keyed_df).accepted, ASTROMETRY_LAYOUT)
    return _to_parsed(
        matched(fields_df, crosswalk, ["delivery_id", "hip"]),
        "hip",
        "ra_deg",
        "dec_deg",
        "plx_mas",
        "pm_ra_mas_yr",
        "pm_de_mas_yr",
        "vmag",
        "b_v",
        "hd",
    )


def read_cluster_lines(
    raw_lines: DataFrame, only: Collection[str] | None = None
) -> Parsed:
    """Parse the first two sections of each cluster file, filtered to the IDs in `only` if given."""
    section_cases = " ".join(
        f"when contains(line, {literal(marker)}) then {section_no}"
        for section_no, marker in enumerate(CLUSTER_SECTIONS, start=1)
    )
    lines_df = filter_lines_by_kind(raw_lines, "clusters").selectExpr(
        "*", f"case {section_cases} end as opens"
    )
    records_df = (
        with_running_aggregates(
            lines_df,
            ["delivery_id"],
            ["line_no"],
            f"line_no div {BLOCK_ROWS}",
            marker=RunningAggregate(
                "max", "if(opens is null, null, struct(line_no, opens))"
            ),
        )
        .selectExpr(
            "*",
            "marker.opens as section",
            f"{text.trim_to_null('substring(line, 1, 11)')} as cluster_id",
            f"{text.split_on_whitespace('substring(line, if(section = 1, 26, 12))')} as tokens",
        )
        .where(
            f"opens is null and section < 3 and {text.matches('cluster_id', '[A-Za-z]+ [0-9]+')}"
        )
    )
    if only is not None:
        records_df = records_df.where(records_df["cluster_id"].isin(list(only)))

    token_exprs = [f"get(tokens, {i})" for i in range(6)]
    numeric_exprs = [f"try_cast({token} as double)" for token in token_exprs]
    has_position = " and ".join(
        map(text.matches, token_exprs, [text.SIGNED, text.SIGNED, text.DECIMAL] * 2)
    )
    dec = sphere.dec_from_degrees(
        f"startswith({token_exprs[3]}, '-')", *numeric_exprs[3:]
    )
    error_expr = f"""case
        when section = 1 and ({has_position}) is not true then 'bad position'
        when section = 2 and not {text.matches(token_exprs[5], text.DECIMAL)} then 'bad number in vmag'
        end"""
    return _to_parsed(
        records_df.selectExpr("*", f"{error_expr} as problem"),
        "section",
        "cluster_id",
        f"{text.trim_to_null('substring(line, 12, 14)')} as name",
        f"{sphere.ra_from_hours(*numeric_exprs[:3])} as ra_deg_j2000",
        f"{dec} as dec_deg_j2000",
        f"{numeric_exprs[5]} as vmag",
    )


def merge_cluster_sections(records: DataFrame) -> DataFrame:
    """Return one row per cluster that has a position, using its last record in each section."""
    return (
        records.groupBy("delivery_id", "cluster_id")
        .agg(
            *named(
                place="""max_by(struct(name, ra_deg_j2000, dec_deg_j2000), line_no)
                    filter (where section = 1)""",
                vmag="max_by(vmag, line_no) filter (where section = 2)",
            )
        )
        .where("place is not null")
        .select("delivery_id", "cluster_id", "place.*", "vmag")
    )


def read_names(raw_lines: DataFrame) -> Parsed:
    """Parse the proper-name exports, resolving columns by header name.

    Field values are not validated. A record is rejected only if it has an unclosed quote.
    """
    records_df = parse_csv_records(filter_lines_by_kind(raw_lines, "names"))
    header_positions_df = (
        records_df.where("record_no = 0")
        .selectExpr("delivery_id", "posexplode(fields) as (place, header)")
        .groupBy("delivery_id")
        .agg(
            *named(
                **{
                    f"{column}_at": f"max(place) filter (where header = {literal(header)})"
                    for column, header in NAME_HEADERS.items()
                }
            )
        )
    )
    fields_df = lookup(
        records_df.where(_AFTER_HEADER), header_positions_df, ["delivery_id"]
    ).selectExpr(
        "delivery_id",
        "line_no",
        "record_no",
        f"case {_UNCLOSED_QUOTE_CASE} end as problem",
        *(
            f"{text.trim_to_null(f'get(fields, {column}_at)')} as {column}"
            for column in NAME_HEADERS
        ),
    )
    names_df = fields_df.selectExpr(
        "delivery_id",
        "line_no",
        "record_no",
        "proper_name",
        "designation",
        f"{text.parse_unsigned_int('hip')} as hip",
        f"{text.parse_unsigned_int(text.trim_to_null(text.after_prefix('designation', 'HR ')))} as hr",
        "bayer_id",
        "constellation",
        "origin",
        "language",
        "adopted",
        "problem",
    )
    return Parsed(names_df)


def read_entries(raw_lines: DataFrame) -> Parsed:
    """Parse the hand-edited book entries, preserving text fields verbatim."""
    column_exprs = {
        "baily": text.parse_unsigned_int("trim(get(fields, 0))", 9),
        "constellation": "get(fields, 1)",
        "member_type": "get(fields, 2)",
        "seq": f"cast({text.parse_unsigned_int('trim(get(fields, 3))', 9)} as int)",
        "latin": "get(fields, 4)",
        "english": "get(fields, 5)",
        "caption": "get(fields, 6)",
    }
    required = ("baily", "constellation", "member_type", "seq")
    return _read_csv(
        raw_lines,
        "entries",
        column_exprs,
        {name: f"{name} is null" for name in required},
    )


def read_placements(raw_lines: DataFrame) -> Parsed:
    """Parse the manual placements and derive their `kind`: anchor, cluster or reason only."""
    raw_anchor = text.trim_to_null("get(fields, 1)")
    column_exprs = {
        "baily": text.parse_unsigned_int(text.trim_to_null("get(fields, 0)")),
        "anchor_hr": text.parse_unsigned_int(raw_anchor),
        "cluster_id": text.trim_to_null("get(fields, 2)"),
        "note": "get(fields, 3)",
    }
    reject_conditions = {
        "baily": "baily is null",
        "anchor_hr": f"anchor_hr is null and {raw_anchor} is not null",
    }
    kind_expr = """case when anchor_hr is not null then 'anchor'
        when cluster_id is not null then 'cluster' else 'reason' end as kind"""
    return Parsed(
        _read_csv(
            raw_lines, "placements", column_exprs, reject_conditions
        ).rows.selectExpr("*", kind_expr)
    )


def read_figures(raw_lines: DataFrame) -> Parsed:
    """Parse the hand-edited figures into nested documents with the `figure_docs` schema."""
    return parse_toml_tables(
        filter_lines_by_kind(raw_lines, "figures"),
        "constellation",
        SCHEMAS["figure_docs"],
        optional={"constellation.stroke"},
    )


def _read_csv(
    raw_lines: DataFrame,
    file_kind: str,
    column_exprs: dict[str, str],
    reject_conditions: dict[str, str],
) -> Parsed:
    """Parse CSV records, checking the exact field count and each column's reject condition."""
    error_cases = " ".join(
        f"when {condition} then 'bad value in {name}'"
        for name, condition in reject_conditions.items()
    )
    records_df = (
        parse_csv_records(filter_lines_by_kind(raw_lines, file_kind))
        .where(_AFTER_HEADER)
        .select("*", *named(**column_exprs))
        .selectExpr(
            "*",
            f"""case {_UNCLOSED_QUOTE_CASE}
                when size(fields) != {len(column_exprs)}
                then concat('{len(column_exprs)} fields expected, not ', size(fields))
                {error_cases} end as problem""",
        )
    )
    return _to_parsed(records_df, "record_no", *column_exprs)


def _to_parsed(df: DataFrame, *columns: str) -> Parsed:
    return Parsed(df.selectExpr("delivery_id", "line_no", *columns, "problem"))
