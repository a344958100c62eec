"""Small synthetic star catalogue tables with a high rate of edge cases.

Keys are drawn from narrow ranges to force collisions, 10% of optional values are null,
and texts and coordinates are sampled from lists of known edge cases.
"""

import random
from datetime import UTC, datetime, timedelta

EDGE_CASE_TEXTS = [
    "plain",
    "",
    " ",
    "\t\N{NO-BREAK SPACE}",
    'a "quote", a comma',
    "two\nlines",
    "carriage\r\nreturn\r",
    "back\\slash\\",
    "null",
    "007",
    "  padded \N{EM SPACE} twice ",
    "é e\N{COMBINING ACUTE ACCENT} \N{GLOWING STAR}",
    "\N{FULLWIDTH LATIN SMALL LETTER Z}",
]
REGIONS = ["Tao", "tao", "Vuz", "Pay"]
CODES = ["Kawubeba", "kawubeba", "Pole", "Seam", "Wide", "Lost", "Bare"]
_SKY_PATCHES = [
    (0, 0, 3),
    (359, 40, 0.01),
    (120, 89, 2),
    (200, -30, 0.002),
    (180, 0, 90),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def choice_or_null(*values):
        return None if rng.random() < 0.1 else rng.choice(values)

    def randint_or_null(high: int):
        return choice_or_null(rng.randint(1, high))

    def random_position() -> tuple[float, float]:
        ra, dec, size = rng.choice(_SKY_PATCHES)
        return (ra + rng.uniform(-size, size)) % 360, dec + rng.uniform(-size, size) / 2

    def random_dirty_position() -> tuple[float | None, float | None]:
        ra, dec = random_position()
        return choice_or_null(*[ra] * 12, 360.0, ra + 360, ra - 360), choice_or_null(
            *[dec] * 12, dec + 100
        )

    def random_magnitude():
        return choice_or_null(
            1.5, 1.5, 6.5, -2.0, 14.0, 99.9, -9.0, *[round(rng.uniform(0, 9), 3)] * 7
        )

    def sample_keys(high: int, fraction: float) -> list[int]:
        return [
            key
            for key in [-3, 0, *range(1, high), 5_000_000_000]
            if rng.random() < fraction
        ]

    def make_measurement() -> dict:
        ra, dec = random_dirty_position()
        return {
            "ra_deg": ra,
            "dec_deg": dec,
            "plx_mas": choice_or_null(
                1.0, 0.99, 0.0, -0.0, -5.0, 20.0, rng.uniform(1, 90)
            ),
            "pm_ra_mas_yr": choice_or_null(0.0, rng.uniform(-900, 900)),
            "pm_de_mas_yr": choice_or_null(0.0, rng.uniform(-900, 900)),
            "vmag": random_magnitude(),
            "b_v": choice_or_null(0.125, 1.005, -0.005),
            "hd": randint_or_null(150),
        }

    def make_star(hr: int) -> dict:
        ra, dec = random_dirty_position()
        return {
            "hr": hr,
            "flamsteed": choice_or_null("1", "01", "61", None, None),
            "bayer": choice_or_null("Arv", "Bri", "Mo", "ARV", None, None),
            "bayer_sup": choice_or_null("1", "2", None),
            "cst": choice_or_null(*REGIONS),
            "hd": randint_or_null(150),
            "ra_deg_j2000": ra,
            "dec_deg_j2000": dec,
            "vmag": random_magnitude(),
            "b_v": choice_or_null(0.5, -0.125, 1.6),
            "sp_type": choice_or_null("K0III", "gG5IV:", "", "pec", "B2"),
            "parallax_arcsec": choice_or_null(0.001, 0.0009, 0.0, -0.01, 0.05, 0.05),
            "is_ghost": rng.random() < 0.1,
        }

    def make_star_name(i: int) -> dict:
        hr = rng.randint(0, 320)
        region = rng.choice(REGIONS)
        return {
            "proper_name": f"{rng.choice(['Name', 'name', ' Name'])} {i}",
            "designation": choice_or_null(
                *[f"HR {hr}"] * 4,
                f"HR  {hr} ",
                f"HR {hr}a",
                f"hr {hr}",
                f"HR {hr}\n",
                f"HD {hr}",
                "HR " + "9" * 19,
                f"* 61 {region}",
                f"* * 1 {region}x",
                "HR ",
            ),
            "hip": randint_or_null(220),
            "bayer_id": choice_or_null(
                f"β2 {region}",
                f"α {region} B",
                f"α7\t{region}",
                f"bri {region}",
                f"ARV1 {region}",
                f"mo {region}",
                "Mo",
                f"μ1 {region}",
                f"01 {region}",
                f" α {region}",
                "β1",
                "61 Ta",
            ),
            "origin": choice_or_null(*EDGE_CASE_TEXTS),
            "language": choice_or_null("Toluan", ""),
        }

    def make_stroke() -> dict | None:
        stars = [
            rng.choice([*range(1, 30), None])
            for _ in range(rng.choice([0, 1, 2, 5, 9, 14]))
        ]
        stars += stars[: rng.choice([0, 1])]
        return choice_or_null(
            {
                "name": choice_or_null("arm", "leg", "Arm"),
                "comment": choice_or_null(*EDGE_CASE_TEXTS),
                "stars": choice_or_null(stars),
            }
        )

    def make_revision(revision_id: int) -> dict:
        issued_at = datetime(2024, 1, 30, tzinfo=UTC) + timedelta(
            hours=6 * rng.randint(0, 12)
        )
        is_withdrawn = rng.random() < 0.2
        return {
            "revision_id": revision_id,
            "hip": rng.choice([1, rng.randint(1, 230), rng.randint(1, 230)]),
            "issued_at": issued_at,
            "received_at": issued_at
            + timedelta(hours=24, microseconds=rng.choice([-9, 0, 1])),
            "is_withdrawn": is_withdrawn,
            **({} if is_withdrawn else make_measurement()),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
        return rows

    return {
        "bright_stars": [make_star(hr) for hr in sample_keys(300, 0.95)],
        "astrometry": [
            {"hip": hip, **make_measurement()} for hip in sample_keys(200, 0.9)
        ],
        "crosswalk": [
            {
                "baily": baily,
                "hip": choice_or_null(None, *[rng.randint(1, 220)] * 6),
                "id_quality": rng.choice([1, 1, 2, 2, 3, 0, 7]),
                "ptolemy_mag": rng.choice([1, 2, 6, 7]),
                "mag_qualifier": choice_or_null("b", "f", None),
            }
            for baily in sample_keys(260, 0.93)
        ],
        "star_names": add_duplicates([make_star_name(i) for i in range(140)]),
        "star_clusters": [
            dict(
                zip(
                    ("ra_deg_j2000", "dec_deg_j2000"),
                    random_position() if i else (360.0, 95.0),
                )
            )
            | {"cluster_id": f"KQC {i}", "vmag": random_magnitude()}
            for i in range(12)
        ],
        "book_entries": [
            {
                "baily": baily,
                "constellation": rng.choice(CODES[:-1]),
                "member_type": rng.choice(
                    [*["figure"] * 9, "unformed", "Figure", "figure "]
                ),
                "seq": rng.randint(0, 26),
                **{
                    column: choice_or_null(*EDGE_CASE_TEXTS)
                    for column in ("latin", "english", "caption")
                },
            }
            for baily in sample_keys(260, 0.93)
        ],
        "figure_docs": [
            {
                "code": code,
                **{
                    column: choice_or_null(*EDGE_CASE_TEXTS)
                    for column in ("name_latin", "name_english", "description")
                },
                "stars_figure": randint_or_null(40),
                "stars_unformed": choice_or_null(0, 2, 3, 4),
                "stroke": choice_or_null([], *[[make_stroke() for _ in range(9)]] * 8),
            }
            for code in CODES
            if code != "Lost"
        ],
        "placements": add_duplicates(
            [
                {
                    "baily": rng.randint(1, 270),
                    "anchor_hr": choice_or_null(
                        None, randint_or_null(310), randint_or_null(310)
                    ),
                    "cluster_id": choice_or_null(
                        None, None, f"KQC {rng.randint(0, 13)}", "kqc 1"
                    ),
                    "note": choice_or_null(*EDGE_CASE_TEXTS),
                }
                for _ in range(300)
            ]
        ),
        "pinned_facts": [
            {
                "pin_id": pin_id,
                "kind": rng.choice(
                    ["unplaced", "name_gap", "shared", "star", "name", "cluster"]
                ),
                **{
                    column: randint_or_null(280)
                    for column in ("baily", "other_baily", "hr")
                },
                "hip": choice_or_null(None, randint_or_null(220)),
                "label": choice_or_null(
                    "Tao", f"KQC {rng.randint(0, 13)}", f"Name {rng.randint(0, 140)}"
                ),
                "min_vmag": choice_or_null(None, 1.5),
                "max_vmag": choice_or_null(None, 6.5),
            }
            for pin_id in range(300)
        ],
        "astrometry_revisions": add_duplicates(
            [make_revision(i) for i in rng.sample(range(999), 250)]
        ),
    }


def generate_corrupted_lines(raw_lines: list[dict], seed: int) -> list[dict]:
    """Return the deliveries plus copies with lines truncated, dropped, emptied or corrupted."""
    rng = random.Random(seed)
    lines = list(raw_lines)
    for copy_index, corruption_rate in enumerate((0.02, 0.4), start=1):
        for row in raw_lines:
            line = row["line"]
            if rng.random() < corruption_rate:
                pos = rng.randint(0, len(line))
                noise_char = rng.choice(
                    [*'x-+. 9,"\té', "\N{NO-BREAK SPACE}", "\N{ARABIC-INDIC DIGIT ONE}"]
                )
                line = rng.choice(
                    [
                        None,
                        "",
                        line[:pos],
                        *[line[:pos] + noise_char + line[pos + 1 :]] * 9,
                    ]
                )
            if line is not None:
                lines.append(
                    row
                    | {
                        "delivery_id": row["delivery_id"] + 1000 * copy_index,
                        "line": line,
                    }
                )
    rng.shuffle(lines)
    return lines
