"""Tests for quoted CSV fields spanning many blocks of lines. The unbalanced quotes are synthetic."""

import csv
import io

import pytest

from skyloom import cli
from skyloom.jobs.deliveries import load_curated_table, prepare_sources
from skyloom.operators.ordered import BLOCK_ROWS
from skyloom.plans import ingest
from skyloom.sources.csv_records import parse_csv_records
from skyloom.sources.published import read_published
from skyloom.sources.store import open_release
from tests.support import (
    assert_same_rows,
    make_df,
    settings,
    to_sorted_tuples,
    write_tables,
)

# Inside quotes, lines may be empty, end in CR, or look like records or quoted fields themselves.
LONG_TEXT = (
    "\n".join(['She said "so",', "", "1,Tao,figure,1,a,b,c\r", '"'] * 35_000) + "."
)
ENTRY_HEADER = [
    "baily",
    "constellation",
    "member_type",
    "seq",
    "latin",
    "english",
    "caption",
]
PLACEMENT_HEADER = ["baily", "anchor_hr", "cluster_id", "note"]


def to_csv_text(*rows: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    return buffer.getvalue()


def make_raw_line_rows(delivery_id: int, kind: str, lines: list[str]) -> list[tuple]:
    return [
        (delivery_id, kind, line_no, line)
        for line_no, line in enumerate(lines, start=1)
    ]


@pytest.mark.parametrize("block_lines", [1, 4, 1000])
def test_only_quotes_unclosed_at_eof_are_reported(spark, block_lines):
    lines = ["h", '"two', 'lines"', '"open', *["on"] * 30, 'at last"', "after"]
    files = {1: lines, 2: lines[:-2], 3: [*lines[:-2], 'closed","and open again', ""]}
    rows = [
        row
        for delivery_id, lines in files.items()
        for row in make_raw_line_rows(delivery_id, "names", lines)
    ]
    result_df = parse_csv_records(make_df(spark, "raw_lines", rows), block_lines).where(
        "record_no > 0"
    )
    assert_same_rows(
        result_df.select("delivery_id", "record_no", "line_no", "fields"),
        [
            *((delivery_id, 1, 2, ["two\nlines"]) for delivery_id in files),
            (1, 2, 4, ["open\n" + "on\n" * 30 + "at last"]),
            (1, 3, 36, ["after"]),
            (2, 2, 4, None),
            (3, 2, 4, None),
        ],
    )


@pytest.mark.parametrize(
    ("kind", "read"),
    [
        ("names", ingest.read_names),
        ("entries", ingest.read_entries),
        ("placements", ingest.read_placements),
    ],
)
def test_unclosed_quote_in_header_is_reported(spark, kind, read):
    parsed = read(
        make_df(spark, "raw_lines", make_raw_line_rows(1, kind, ['a,"b', "1,2", "3,4"]))
    )
    assert to_sorted_tuples(parsed.rows.select("line_no", "problem")) == [
        (1, "quote is not closed")
    ]


@pytest.mark.parametrize(
    ("table", "kind", "header", "start"),
    [
        ("book_entries", "entries", ENTRY_HEADER, ["Tao", "figure", 1, "una", "one"]),
        ("placements", "placements", PLACEMENT_HEADER, [7, ""]),
    ],
)
def test_curated_load_handles_field_spanning_multiple_blocks(
    spark, tmp_path, table, kind, header, start
):
    assert LONG_TEXT.count("\n") > 2 * BLOCK_ROWS
    texts = ["before", LONG_TEXT, "after"]
    content = to_csv_text(
        header, *([n, *start, text] for n, text in enumerate(texts, start=1))
    )
    for delivery_id, text in {1: content, 2: content.replace('."\n', ".\n")}.items():
        (tmp_path / f"in/{delivery_id}").mkdir(parents=True)
        (tmp_path / f"in/{delivery_id}/{kind}.csv").write_bytes(text.encode())

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300000"}):
        release = load_curated_table(spark, f"{tmp_path}/in", f"{tmp_path}/out", table)
    result_df = release.table(table).select("delivery_id", "record_no", header[-1])
    assert to_sorted_tuples(result_df) == [
        (1, 1, "before"),
        (1, 2, LONG_TEXT),
        (1, 3, "after"),
        (2, 1, "before"),
    ]
    assert to_sorted_tuples(release.table(f"rejected_{table}")) == [
        (2, 3, "quote is not closed")
    ]


def test_long_origin_is_published_and_unclosed_quote_rejects_delivery(
    spark, tmp_path, delivered
):
    valid_delivery = next(
        delivery for delivery in delivered.values() if not delivery.source_violations()
    )
    names_csv = to_csv_text(
        ["Origin", "proper names"], [LONG_TEXT, "Long"], ["brief", "Short"]
    )

    def write_delivery(dir_name: str, csv_text: str) -> str:
        files = valid_delivery.files | {"names": csv_text.split("\n")}
        rows = [
            row
            for kind, lines in files.items()
            for row in make_raw_line_rows(1, kind, lines)
        ]
        return write_tables(tmp_path / dir_name, raw_lines=rows)

    output_dir = str(tmp_path / "extracts")
    prepare_sources(spark, write_delivery("whole", names_csv), output_dir)
    assert (
        cli.main(
            [
                "prepare-sources",
                write_delivery("cut", names_csv[: names_csv.index('."')]),
                output_dir,
            ]
        )
        == 1
    )
    release = open_release(spark, output_dir)
    assert to_sorted_tuples(release.table("rejected")) == [
        (1, "names", 2, "quote is not closed")
    ]
    published_df = read_published(release, "star_names").select("proper_name", "origin")
    assert to_sorted_tuples(published_df) == [("Long", LONG_TEXT), ("Short", "brief")]
