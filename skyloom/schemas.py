"""Explicit schemas for all external input tables. Schema inference is never used."""

ASTROMETRY_VALUES = (
    "ra_deg",
    "dec_deg",
    "plx_mas",
    "pm_ra_mas_yr",
    "pm_de_mas_yr",
    "vmag",
    "b_v",
    "hd",
)

_MEASUREMENT_SCHEMA = """ra_deg double, dec_deg double, plx_mas double, pm_ra_mas_yr double,
    pm_de_mas_yr double, vmag double, b_v double, hd bigint"""

_COUNTS_SCHEMA = "delivery_id bigint, name string, n bigint"

SCHEMAS = {
    # Extracts of upstream catalogues.
    "crosswalk": "baily bigint, hip bigint, id_quality int, ptolemy_mag int, mag_qualifier string",
    "bright_stars": """hr bigint, name string, flamsteed string, bayer string, bayer_sup string,
        cst string, hd bigint, sao bigint, var_id string, ra_deg_j2000 double,
        dec_deg_j2000 double, vmag double, vmag_code string, b_v double, sp_type string,
        pm_ra_arcsec double, pm_de_arcsec double, parallax_arcsec double, is_ghost boolean""",
    "astrometry": f"hip bigint, {_MEASUREMENT_SCHEMA}",
    "star_names": """proper_name string, designation string, hip bigint, bayer_id string,
        constellation string, origin string, language string, adopted string""",
    "star_clusters": """cluster_id string, name string, ra_deg_j2000 double,
        dec_deg_j2000 double, vmag double""",
    # Manually curated tables.
    "book_entries": """baily bigint, constellation string, member_type string, seq int,
        latin string, english string, caption string""",
    "figure_docs": """code string, name_latin string, name_english string, stars_figure int,
        stars_unformed int, description string,
        stroke array<struct<name: string, comment: string, stars: array<int>>>""",
    "placements": "baily bigint, anchor_hr bigint, cluster_id string, note string",
    "greek_letters": "greek_seq bigint, abbr string, name string, letter string",
    "pinned_facts": """pin_id bigint, kind string, baily bigint, other_baily bigint, hip bigint,
        hr bigint, label string, min_vmag double, max_vmag double""",
    "delivery_pins": """delivery_id bigint, kind string, label string, n bigint, hr bigint,
        hip bigint, baily bigint, other_baily bigint, name string, min_vmag double,
        max_vmag double, min_ra double, max_ra double, min_dec double, max_dec double""",
    "seed_counts": _COUNTS_SCHEMA,
    "payload_counts": _COUNTS_SCHEMA,
    # Flattened figure documents.
    "constellations": """constellation string, name_latin string, name_english string,
        stars_figure int, stars_unformed int, description string""",
    "strokes": "constellation string, stroke_seq int, stroke string, comment string",
    "stroke_points": """constellation string, stroke_seq int, point_order int, seq int,
        stroke string, comment string""",
    # Feeds.
    "astrometry_revisions": f"""revision_id bigint, hip bigint, issued_at timestamp,
        received_at timestamp, is_withdrawn boolean, {_MEASUREMENT_SCHEMA}""",
    "raw_lines": "delivery_id bigint, file_kind string, line_no bigint, line string",
}
