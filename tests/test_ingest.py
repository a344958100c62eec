"""Tests for ingesting delivery files. All malformed lines in this module are synthetic."""

import csv
import gzip
import io
import random

import pytest

from skyloom.plans import ingest
from skyloom.queries import deliveries
from skyloom.schemas import SCHEMAS
from skyloom.sources.csv_records import parse_csv_records
from skyloom.sources.lines import LATIN_1_KINDS, read_delivery_files
from skyloom.sources.toml_tables import parse_toml_tables
from tests.awkward import EDGE_CASE_TEXTS
from tests.plain_deliveries import parse_csv_rows, parse_toml_documents
from tests.support import (
    assert_same_rows,
    make_fixed_width_line,
    make_df,
    settings,
    to_sorted_tuples,
)

DOCUMENT_TEMPLATE = """[[constellation]]
code = "C{}"
name_latin = "L"
name_english = "E"
stars_figure = 2
stars_unformed = 0
description = {}
[[constellation.stroke]]
name = "arm"
comment = ""
stars = [
  1, 2,
]
"""


def make_lines_df(spark, kind: str, files: dict[int, list[str]]):
    rows = [
        (delivery_id, kind, line_no, line)
        for delivery_id, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    random.Random(0).shuffle(rows)
    return make_df(spark, "raw_lines", rows)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (deliveries.ingest_name_export, "star_names"),
        (deliveries.load_entry_files, "book_entries"),
        (deliveries.load_placement_files, "placements"),
    ],
)
def test_csv_ingest_matches_standard_library(
    spark, awkward_dir, delivered, query, table
):
    expected = [
        (n, *row.values())
        for n, delivery in delivered.items()
        for row in delivery.tables[table]
    ]
    assert_same_rows(query(spark, awkward_dir), expected)


def test_toml_ingest_matches_standard_library(spark, awkward_dir, delivered):
    expected = [
        (
            *(delivery_id, doc_no, doc["code"], doc["name_latin"], doc["name_english"]),
            *(
                doc["stars_figure"],
                doc["stars_unformed"],
                " ".join(doc["description"].split()),
            ),
            len(doc["stroke"]),
            "|".join(stroke["name"] for stroke in doc["stroke"]),
            "|".join("-".join(map(str, stroke["stars"])) for stroke in doc["stroke"]),
        )
        for delivery_id, delivery in delivered.items()
        for doc_no, doc in enumerate(delivery.tables["figure_docs"], start=1)
    ]
    assert_same_rows(deliveries.ingest_figure_toml(spark, awkward_dir), expected)


@pytest.mark.parametrize("block_lines", [1, 3, 1000])
def test_csv_parsing_is_independent_of_block_boundaries(spark, block_lines):
    rng = random.Random(1)
    valid_csv = io.StringIO()
    csv.writer(valid_csv).writerows(
        [rng.choices(EDGE_CASE_TEXTS, k=rng.randint(1, 4)) for _ in range(60)]
    )
    files = {0: valid_csv.getvalue().split("\n")}
    for delivery_id in range(1, 80):
        files[delivery_id] = "".join(rng.choices('a,,""\n', k=40)).split("\n")

    result_df = parse_csv_records(
        make_lines_df(spark, "names", files), block_lines
    ).drop("line_no")
    expected = [
        (delivery_id, record_no, row and [value or None for value in row])
        for delivery_id, lines in files.items()
        for record_no, row in enumerate(parse_csv_rows(lines))
    ]
    assert_same_rows(result_df, expected)


def test_long_quoted_field_is_not_truncated(spark):
    note = 'say "so", ' * 40_000
    lines = [
        "baily,anchor_hr,cluster_id,note",
        '1,,,"{}"'.format(note.replace('"', '""')),
    ]
    parsed = ingest.read_placements(make_lines_df(spark, "placements", {1: lines}))
    assert to_sorted_tuples(parsed.accepted.select("note")) == [(note,)]


def test_chunked_toml_parsing_matches_whole_file_parsing(spark):
    valid_docs = [DOCUMENT_TEMPLATE.format(i, '"text"') for i in range(4)]
    embedded_headers = "\n[[constellation]]\n\n\n\n[[constellation]]\n"
    texts = [
        "".join(valid_docs),
        valid_docs[0]
        + DOCUMENT_TEMPLATE.format(8, f'"""{embedded_headers}"""')
        + DOCUMENT_TEMPLATE.format(9, f"'''{embedded_headers}'''"),
        valid_docs[0]
        + DOCUMENT_TEMPLATE.format(8, "'''never closed")
        + valid_docs[1]
        + valid_docs[2],
        valid_docs[0]
        + "[notes]\na = 1\n"
        + valid_docs[1]
        + valid_docs[2]
        + "[notes]\nb = 2\n",
        valid_docs[0]
        + "[notes.x]\na = 1\n"
        + valid_docs[1]
        + valid_docs[2]
        + "[notes.y]\nb = 2\n"
        + valid_docs[3],
        "constellation = []\n\n\n\n\n" + valid_docs[0],
        "".join(valid_docs) + DOCUMENT_TEMPLATE.format(8, "17"),
        valid_docs[0].replace("stars_figure = 2", "stars_figure = true")
        + valid_docs[1],
        "# nothing but a remark",
    ]
    files = {delivery_id: text.split("\n") for delivery_id, text in enumerate(texts)}
    parsed = parse_toml_tables(
        make_lines_df(spark, "figures", files),
        "constellation",
        SCHEMAS["figure_docs"],
        piece_lines=3,
    )
    expected_docs = {
        delivery_id: parse_toml_documents(lines) for delivery_id, lines in files.items()
    }
    assert_same_rows(
        parsed.accepted.select("delivery_id", "doc_no", "code", "description"),
        [
            (delivery_id, doc_no, doc["code"], doc["description"])
            for delivery_id, docs in expected_docs.items()
            for doc_no, doc in enumerate(docs or [], start=1)
        ],
    )
    reasons = dict(to_sorted_tuples(parsed.rejected.drop("line_no")))
    assert set(reasons) == {
        delivery_id for delivery_id, docs in expected_docs.items() if docs is None
    }
    assert reasons[6] == "constellation.description has the wrong type"


def test_parses_bright_star_lines_and_rejects_invalid_numbers(spark):
    star = {"hr": (4, "1"), "name": (6, "61Bri2Tao"), "place": (76, "132647.2-003000")}
    lines = [
        make_fixed_width_line(**star, vmag=(103, "+.012")),
        make_fixed_width_line(hr=(4, "2"), unread=(78, "junk")),
        make_fixed_width_line(**star, vmag=(103, "1e3")),
        make_fixed_width_line(**star)[:87],
        "",
        make_fixed_width_line(**star, vmag=(103, "1;")),
    ]
    parsed = ingest.read_bright_stars(make_lines_df(spark, "bright", {1: lines}))
    columns = (
        "name",
        "flamsteed",
        "bayer_sup",
        "ra_deg_j2000",
        "dec_deg_j2000",
        "vmag",
        "is_ghost",
    )
    assert_same_rows(
        parsed.accepted.select(*columns),
        [
            (" 61Bri2Tao", "61", "2", 201.696667, -0.5, 0.012, False),
            (*[None] * 6, True),
        ],
    )
    assert to_sorted_tuples(parsed.rejected) == [
        (1, 3, "bad number in vmag"),
        (1, 4, "bad number in dec_seconds"),
        (1, 5, "bad number in hr"),
        (1, 6, "bad number in vmag"),
    ]


def test_parses_and_merges_cluster_sections(spark):
    lines = [
        "Contents: PART I: places",
        " KQC 1                   01 00 00.0  +01 00 00.0",
        "Part I: places",
        " KQC 1      Old          02 00 00.0  +02 00 00.0",
        " KQC 1      Swarm        13 26 47.24 -47 28 46.5",
        " KQC 1      Cut          13 26",
        " KQC 2                   00 00 00    -00 30 00",
        " KQC 3                   00 00 00    -00 30 00",
        "Part II: light",
        " KQC 1      1 2 3 4 5 3.68",
        " KQC 1      1 2 3 4 5 bad",
        "Part III: motion",
        " KQC 2      1 2 3 4 5 9.99",
    ]
    parsed = ingest.read_cluster_lines(
        make_lines_df(spark, "clusters", {1: lines}), {"KQC 1", "KQC 2"}
    )
    assert_same_rows(
        ingest.merge_cluster_sections(parsed.accepted),
        [
            (1, "KQC 1", "Swarm", 201.696833, -47.479583, 3.68),
            (1, "KQC 2", None, 0.0, -0.5, None),
        ],
    )
    assert to_sorted_tuples(parsed.rejected.select("line_no")) == [(11,), (6,)]


def test_line_reading_is_independent_of_input_splits(spark, tmp_path, delivered):
    expected = []
    for delivery_id, delivery in sorted(delivered.items())[:3]:
        (tmp_path / str(delivery_id)).mkdir()
        (tmp_path / str(delivery_id) / "notes.txt").write_text(
            "not part of the delivery"
        )
        for kind, lines in delivery.files.items():
            lines = [*lines, "", "Étoile"]
            newline = "\r\n" if kind == "clusters" else "\n"
            content = (newline.join(lines) + newline).encode(
                "latin-1" if kind in LATIN_1_KINDS else "utf-8"
            )
            if kind == "bright":
                (tmp_path / str(delivery_id) / "bright.dat.gz").write_bytes(
                    gzip.compress(content)
                )
            else:
                (tmp_path / str(delivery_id) / f"{kind}.txt").write_bytes(content)
            lines[0] = lines[0].removeprefix("\N{BYTE ORDER MARK}")
            expected += [
                (delivery_id, kind, n, line) for n, line in enumerate(lines, start=1)
            ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert_same_rows(read_delivery_files(spark, str(tmp_path)), expected)


def test_files_of_other_kinds_are_not_opened(spark, tmp_path):
    for delivery_id in "12":
        (tmp_path / delivery_id).mkdir()
        (tmp_path / delivery_id / "figures.toml.gz").write_bytes(
            b"not gzip, so opening it would fail"
        )
    (tmp_path / "1/bright.dat").write_text("   1")
    assert deliveries.ingest_bright_stars(spark, str(tmp_path)).count() == 1
    grouped_violations = deliveries.source_violations(spark, str(tmp_path)).groupBy(
        "delivery_id", "problem"
    )
    assert to_sorted_tuples(grouped_violations.count()) == [
        (1, "missing_file", 4),
        (2, "missing_file", 5),
    ]
