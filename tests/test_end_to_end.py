"""Test the CLI end to end on a valid synthetic delivery, from raw files to the viewer payload."""

import gzip
import json
import shutil
from pathlib import Path

import pytest

from skyloom import cli
from skyloom.quality.columns import EXTRACTS
from skyloom.queries.deliveries import seed_violations
from skyloom.sources.published import read_published
from skyloom.sources.store import open_release
from skyloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_fixed_width_line,
    to_sorted_tuples,
    write_tables,
)

ENTRIES = """baily,constellation,member_type,seq,latin,english,caption
1,Kit,figure,1,Prima,The first,"At the tip, above"
2,Kit,figure,2,Secunda,The second,At the tail
3,Kit,figure,3,Nebulosa,The cloud,On the string
4,Kit,unformed,1,Ignota,The unknown,Beside the kite
"""
PLACEMENTS = "baily,anchor_hr,cluster_id,note\n3,,KQC 1,A swarm\n4,,,Never identified\n"
FIGURES = '''[[constellation]]
code = "Kit"
name_latin = "Milvus"
name_english = "The Kite"
stars_figure = 3
stars_unformed = 1
description = """
A kite on
its string."""

[[constellation.stroke]]
name = "outline"
comment = "A ring."
stars = [1, 2, 3, 1]
'''
CLUSTERS = """Part I: places
 KQC 1      Nuée         00 44 00.0  +00 00 00.0
Part II: light
 KQC 1      1 2 3 4 5 4.50
"""
NAMES = "\N{BYTE ORDER MARK}HIP,proper names,Bayer ID\n1,Ižmar,α Tao\n"
PINS = """pin_id,kind,baily,other_baily,hip,hr,label,min_vmag,max_vmag
1,unplaced,4,,,,,,
2,star,,,,1,Tao,1,2
3,name,,,1,,Ižmar,,
4,cluster,,,,,KQC 1,4,5
5,shared,1,1,1,,,,
"""


def write_delivery(folder: Path, **overrides: str) -> None:
    """Write the delivery's eight files, with optional content overrides by file kind."""
    crosswalk = [
        make_fixed_width_line(
            baily=(4, str(n)),
            mag=(38, "2"),
            hip=(46, str(n if n < 3 else 0)),
            grade=(48, "1"),
        )
        for n in (1, 2, 3, 4)
    ]
    bright = [
        make_fixed_width_line(
            hr=(4, f"{n}   Arv Tao"),
            hd=(31, n),
            at=(76, "004000.0+000000"),
            v=(103, f"{n}.50"),
        )
        for n in "12"
    ]
    astrometry = [
        make_fixed_width_line(
            hip=(14, n), ra=(52, ra), dec=(65, "+0.0"), plx=(80, f"{n}00"), hd=(396, n)
        )
        for n, ra in (("2", "12.0"), ("1", "10.0"), ("9", "not wanted"), ("1", "5.0"))
    ]
    files = {
        "crosswalk.dat": "\n".join(crosswalk).encode("ascii"),
        "bright.dat.gz": gzip.compress("\n".join([*bright, "   3"]).encode("latin-1")),
        "astrometry.dat": "\n".join(astrometry).encode("latin-1"),
        "clusters.dat": CLUSTERS.encode("latin-1"),
        "names.csv": NAMES.encode(),
        "entries.csv": ENTRIES.replace("\n", "\r\n").encode(),
        "placements.csv": PLACEMENTS.encode(),
        "figures.toml": FIGURES.encode(),
    }
    folder.mkdir(parents=True)
    for name, content in files.items():
        kind = name.partition(".")[0]
        (folder / name).write_bytes(
            overrides[kind].encode() if kind in overrides else content
        )


@pytest.fixture(scope="module")
def work(tmp_path_factory) -> Path:
    """Return a working directory with the published delivery and reference tables in `shared`."""
    work_dir = tmp_path_factory.mktemp("work")
    write_delivery(work_dir / "raw/7")
    run(work_dir, "prepare-sources {}/raw {}/extracts")
    run(work_dir, "build-seeds {}/raw {}/seeds")
    (work_dir / "shared").mkdir()
    alphabet = "greek_seq,abbr,name,letter\n1,Arv,a,α\n"
    (work_dir / "shared/greek_letters.csv").write_text(alphabet, "utf-8")
    (work_dir / "shared/pinned_facts.csv").write_text(PINS, "utf-8")
    return work_dir


def run(work_dir: Path, command: str, status: int = 0) -> None:
    assert cli.main([arg.format(work_dir) for arg in command.split()]) == status


def test_valid_delivery_passes_all_checks_and_exports_payload(work, capsys):
    delivery_args = "--delivery {}/extracts {}/seeds 7 {}/shared {}/warehouse"
    run(work, "build-warehouse " + delivery_args)
    run(
        work,
        "test-warehouse "
        + delivery_args
        + " {}/failed --ghosts 1 --min-names 1 --thorough",
    )
    run(
        work,
        "export-payload {}/warehouse {}/payload --expect members=4 --expect stroke_points=4",
    )
    run(work, "lookup {}/warehouse Kit figure 1")
    stdout = capsys.readouterr().out
    assert stdout.count(" pass|") == 17 and "At the tip, above" in stdout

    (document_path,) = work.glob("payload/constellations/*/*.json")
    assert json.loads(document_path.read_bytes()) == {
        "code": "Kit",
        "latin": "Milvus",
        "english": "The Kite",
        "n_figure": 3,
        "n_unformed": 1,
        "n_unplaced": 1,
        "description": "A kite on its string.",
        "view": {"ra": 11.0, "dec": 0.0, "fov": 12.0},
        "stats": {
            "brightest": "Ižmar",
            "brightest_v": 1.5,
            "nearest": "α Tao",
            "nearest_pc": 5.0,
            "farthest": "Ižmar",
            "farthest_pc": 10.0,
        },
        "strokes": [{"name": "outline", "comment": "A ring.", "seqs": [1, 2, 3, 1]}],
    }


@pytest.mark.parametrize("name", EXTRACTS)
def test_extract_matches_declared_schema(spark, work, tmp_path, name):
    (partition_dir,) = work.glob(f"extracts/csv/*/table={name}/delivery_id=7")
    shutil.copytree(partition_dir, tmp_path / f"{name}.csv")
    assert read_table(spark, str(tmp_path), name).collect()


def test_payload_is_updated_only_for_deliveries_that_pass_checks(spark, work):
    for delivery_id in "12":
        write_delivery(work / "first" / delivery_id)
    write_delivery(
        work / "second/1", entries=ENTRIES.replace("At the tail", "At the end")
    )
    # Add a second constellation whose only member is unplaced and has no placement note.
    figure_without_scene = (
        FIGURES.partition("\n\n")[0].replace("Kit", "Rod").replace("= 3", "= 0")
    )
    entries = ENTRIES.replace("At the tail", "").replace("4,Kit", "4,Rod")
    write_delivery(
        work / "second/2",
        entries=entries + "5,Kit,unformed,1,a,b,c",
        figures=FIGURES + figure_without_scene,
        placements="baily,anchor_hr,cluster_id,note\n3,,KQC 2,A swarm\n",
        names=NAMES + "1,Rival,α Tao\n",
    )
    run(work, "release-tested {}/first {}/out --alphabet-dir {}/shared")
    run(work, "release-tested {}/second {}/out --alphabet-dir {}/shared", status=1)

    check_results, payloads = (
        open_release(spark, f"{work}/out/{name}") for name in ("tests", "payloads")
    )
    assert to_sorted_tuples(check_results.table("verdicts")) == [
        (1, True, *[0] * 7),
        (2, False, 1, 1, 1, 2, 1, 1, 0),
    ]
    assert to_sorted_tuples(check_results.table("no_scene")) == [(2, "Rod")]
    tail_members = read_published(payloads, "members").where("baily = 2")
    assert to_sorted_tuples(tail_members.select("delivery_id", "caption")) == [
        (1, "At the end"),
        (2, "At the tail"),
    ]
    (manifest_path,) = work.glob(
        "out/payloads/json/*/table=manifest/delivery_id=2/*.json"
    )
    expected_counts = {
        "stars": 2,
        "members": 4,
        "constellations": 1,
        "strokes": 1,
        "stroke_points": 4,
    }
    assert json.loads(manifest_path.read_bytes())["counts"] == expected_counts


def test_pins_block_truncated_files(spark, work, capsys):
    passing_pins = [
        {"kind": "count", "label": "ghosts", "n": 1},
        {"kind": "min_names", "n": 1},
        {"kind": "star", "hr": 1, "label": "Tao", "min_vmag": 1.0, "max_vmag": 1.5},
        {"kind": "name", "label": "Ižmar", "hip": 1},
        {"kind": "cluster", "label": "KQC 1", "name": "Nuée", "min_vmag": 4.0}
        | {"min_ra": 10.9, "max_ra": 11.1, "max_dec": 0.0},
        {"kind": "shared", "baily": 1, "other_baily": 1, "hip": 1},
    ]
    overrides = [
        {"n": 0},
        {"n": 2},
        {"max_vmag": 1.4},
        {"hip": 2},
        {"min_vmag": None},
        {"baily": 2},
    ]
    failing_pins = [
        pin | override for pin, override in zip(passing_pins, overrides)
    ] + [{"kind": "misspelt"}]
    pins = {1: passing_pins, 2: passing_pins, 3: failing_pins}
    pin_rows = [
        pin | {"delivery_id": delivery_id}
        for delivery_id in pins
        for pin in pins[delivery_id]
    ]
    write_tables(work / "pins", delivery_pins=pin_rows)
    for delivery_id in "123":
        write_delivery(work / "whole" / delivery_id)
        write_delivery(
            work / "again" / delivery_id,
            names=NAMES.partition("\n")[0] if delivery_id == "2" else NAMES,
        )
    run(work, "prepare-sources {}/whole {}/pinned")
    run(work, "prepare-sources {}/again {}/pinned --pins-dir {}/pins", status=1)

    release = open_release(spark, f"{work}/pinned")
    assert_same_rows(
        release.table("failed_pins").select("delivery_id", "kind"),
        [(2, "min_names"), (2, "name"), *((3, pin["kind"]) for pin in failing_pins)],
    )
    assert to_sorted_tuples(
        release.table("summary").where("published").select("delivery_id")
    ) == [(1,)]
    assert read_published(release, "star_names", 2).first().proper_name == "Ižmar"
    assert "misspelt" in capsys.readouterr().out


def test_seed_violations_are_counted(spark, tmp_path):
    stroke_template = (
        '[[constellation.stroke]]\nname = "outline"\ncomment = ""\nstars = {}\n'
    )
    write_delivery(
        tmp_path / "1",
        entries=ENTRIES
        + "8,Kit,figure,5,,b,c\n9,Kit,figure,6, ,b,c\n9,Kit,Figure,1,a,b,c\ncut\n",
        figures=FIGURES
        + stroke_template.format([1])
        + stroke_template.format([77, 78]),
        placements=PLACEMENTS + "1,5,,\n2,5,,x\n40,,,x\n41,,,x\n42,,,x\n4,,,Twice\n",
    )
    assert_same_rows(
        seed_violations(spark, str(tmp_path)).drop("delivery_id"),
        [
            ("entries", "rejected_record", 1),
            ("entries", "numbering", 3),
            ("entries", "broken_sequence", 1),
            ("entries", "member_type", 1),
            ("entries", "blank_text", 2),
            ("figures", "declared_count", 1),
            ("figures", "undrawn_member", 2),
            ("figures", "too_short", 1),
            ("figures", "repeated_name", 2),
            ("figures", "stray_points", 1),
            ("placements", "blank_text", 1),
            ("placements", "single_anchor", 2),
            ("placements", "unknown_entry", 3),
            ("placements", "repeated_row", 1),
            ("placements", "several_non_anchor", 1),
        ],
    )


def test_query_on_checked_out_delivery_saves_full_result(work):
    run(work, "check-out {}/extracts {}/seeds {}/input --delivery-id 7")
    run(work, "query stroke_walks {}/input --save-to {}/walks --file-format csv")
    (csv_path,) = work.glob("walks/*.csv")
    assert csv_path.read_bytes() == (
        b"constellation,stroke_seq,stroke,walk,n_points,is_ring\nKit,1,outline,1-2-3-1,4,true\n"
    )


def test_check_out_fails_for_unpublished_delivery(work):
    run(work, "check-out {}/extracts {}/seeds {}/other --delivery-id 8", status=2)
