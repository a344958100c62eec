"""Test how many times a release scans its inputs, using synthetic deliveries."""

from pathlib import Path

import pytest

from skyloom.jobs.releases import release_deliveries
from skyloom.plans import ingest
from skyloom.quality.deliveries import CuratedFiles, UpstreamFiles
from skyloom.runtime import get_shared_dir
from skyloom.sources.lines import FILE_KINDS, read_deliveries
from tests.support import (
    find_file_scans,
    make_fixed_width_line,
    recorded_plans,
    to_sorted_tuples,
    write_tables,
)
from tests.test_certified_releases import write_deliveries, make_delivery

EDGE_CASE_LINES = [
    (
        1,
        "crosswalk",
        1,
        make_fixed_width_line(
            baily=(4, "1"), mag=(38, "3"), hip=(46, "7"), grade=(48, "1")
        ),
    ),
    (1, "crosswalk", 2, None),
    (1, "names", 1, "proper names,Designation"),
    *[(1, "names", 2, "Twin,HR 1")] * 2,
    (1, "names", 3, ""),
    (1, "clusters", 1, "Part I: places"),
    (1, "clusters", 2, "Heap 1"),
    (2, "entries", 1, "baily,constellation,member_type,seq,latin,english,caption"),
    (2, "entries", 2, "1,Aa,figure,1,una,one,star"),
    (2, "entries", 3, None),
    (2, "entries", None, "2,Aa,figure,2,duae,two,star"),
    (2, "figures", 1, "[[constellation]]"),
    (None, "crosswalk", 1, "no number"),
    (3, None, 1, "of no kind"),
    (4, "remarks", 1, "of an unknown kind"),
]


@pytest.mark.parametrize("rows", [EDGE_CASE_LINES, []], ids=["odd", "empty"])
def test_small_files_are_parsed_without_a_full_scan_per_file(spark, tmp_path, rows):
    input_dir = write_tables(tmp_path, raw_lines=rows)
    with recorded_plans(spark) as plans:
        upstream = UpstreamFiles.open(spark, input_dir)
        curated = CuratedFiles.open(spark, input_dir)

    raw_lines = read_deliveries(spark, input_dir)
    for parsed, reader in [
        (upstream.crosswalk, ingest.read_crosswalk),
        (upstream.name_records, ingest.read_names),
        (upstream.cluster_lines, ingest.read_cluster_lines),
        (curated.entries, ingest.read_entries),
        (curated.placements, ingest.read_placements),
        (curated.figures, ingest.read_figures),
    ]:
        assert to_sorted_tuples(parsed.rows) == to_sorted_tuples(reader(raw_lines).rows)
    for inventory in (upstream.inventory, curated.inventory):
        assert to_sorted_tuples(inventory.select("delivery_id")) == to_sorted_tuples(
            {row[:1] for row in rows}
        )
    assert len(find_file_scans(plans, r"raw_lines\.parquet.*line:string")) == 4
    assert not list(
        Path(get_shared_dir(spark).removeprefix("file:")).glob("skyloom-batch-*")
    )


def test_release_computes_name_matches_and_rejected_lines_once(spark, tmp_path):
    header = "proper names,Designation"
    overrides = {
        1: {"names": [header, "Twin,HR 1", "Twin,HR 1", "Starless,"]},
        2: {"names": [header, "One,HR 1", "Rival,HR 1"]},
        3: {"names": [header]},
        4: {"clusters": ["Part I: places", "Heap 1", "Heap 1"]},
        5: {"placements": ["baily,anchor_hr,cluster_id,note", ",,,no entry"]},
    }
    input_dir = write_deliveries(
        tmp_path / "in",
        {n: make_delivery("Old") | files for n, files in overrides.items()},
    )
    with recorded_plans(spark) as plans:
        release = release_deliveries(spark, input_dir, str(tmp_path / "out"))

    report = release.report().select(
        "delivery_id", "released", "n_repeated", "n_bad_links"
    )
    assert to_sorted_tuples(report) == [
        (1, True, 0, 0),
        (2, False, 1, 0),
        (3, True, 0, 0),
    ]
    extracts = release.build.extracts
    seeds = release.build.seeds
    assert to_sorted_tuples(extracts.table("violations")) == [
        (4, "clusters", "rejected_line", 2)
    ]
    assert to_sorted_tuples(seeds.table("violations")) == [
        (5, "placements", "rejected_record", 1)
    ]
    assert to_sorted_tuples(seeds.table("rejected")) == [
        (5, "placements", 2, "bad value in baily")
    ]
    assert sum("is_exact" in plan for plan in plans) == 1
    rejected_scan_pattern = r"IsNotNull\(problem\)\], ReadSchema: struct<delivery_id:bigint,(line_no|problem)"
    assert len(find_file_scans(plans, rejected_scan_pattern)) == len(FILE_KINDS)
