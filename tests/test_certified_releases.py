"""Test release validation against certified counts, using synthetic deliveries."""

from pathlib import Path

import pytest

from skyloom import cli
from skyloom.jobs import releases
from skyloom.jobs.deliveries import build_from_raw_files, publish_extracts
from skyloom.plans.sky import Sky
from skyloom.quality.certified import seed_counts, unmet_counts
from skyloom.quality.deliveries import UpstreamFiles
from skyloom.runtime import write_scratch_table
from skyloom.sources.published import read_published
from tests.support import (
    find_file_scans,
    make_fixed_width_line,
    make_df,
    physical_plan,
    recorded_plans,
    to_sorted_tuples,
    write_tables,
)

DOCUMENT_TEMPLATE = """[[constellation]]
code = "{code}"
name_latin = "Latin"
name_english = "{english}"
stars_figure = 2
stars_unformed = 0
description = "Two stars."
[[constellation.stroke]]
name = "line"
comment = "straight"
stars = {walk}"""


def make_delivery(
    english: str, n_stars=5, n_names=2, codes=("Aa", "Bb"), walk=(1, 2)
) -> dict:
    """Return a small delivery's lines by file kind, valid for any of these arguments."""
    star_ids = range(1, 5)
    crosswalk_fields = {"magnitude": (38, "3"), "grade": (48, "1")}
    astrometry_fields = {"vmag": (42, "3.0"), "dec": (65, "10.0"), "hd": (396, "9")}
    bright_fields = {
        "name": (12, "Tao"),
        "place": (76, "010000.0+100000"),
        "vmag": (103, "3.0"),
    }
    entries = [(code, seq) for code in codes for seq in (1, 2)]
    return {
        "crosswalk": [
            make_fixed_width_line(
                baily=(4, f"{n}"), hip=(46, f"{n}"), **crosswalk_fields
            )
            for n in star_ids
        ],
        "astrometry": [
            make_fixed_width_line(
                hip=(14, f"{n}"), ra=(52, f"{n}.0"), **astrometry_fields
            )
            for n in star_ids
        ],
        "bright": [
            make_fixed_width_line(hr=(4, f"{n + 1}"), **bright_fields)
            for n in range(n_stars)
        ],
        "clusters": ["Part I: places"],
        "names": [
            "proper names,Designation",
            *(f"Name {n},HR {n + 1}" for n in range(n_names)),
        ],
        "entries": [
            "baily,constellation,member_type,seq,latin,english,caption",
            *(
                f"{n},{code},figure,{seq},una,one,star"
                for n, (code, seq) in enumerate(entries, 1)
            ),
        ],
        "placements": ["baily,anchor_hr,cluster_id,note"],
        "figures": [
            line
            for code in codes
            for line in DOCUMENT_TEMPLATE.format(
                code=code, english=english, walk=list(walk)
            ).split("\n")
        ],
    }


def write_deliveries(folder: Path, deliveries: dict[int, dict]) -> str:
    rows = [
        (delivery_id, kind, line_no, line)
        for delivery_id, files in deliveries.items()
        for kind, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return write_tables(folder, raw_lines=rows)


def test_truncated_deliveries_are_blocked_and_keep_previous_payload(
    spark, tmp_path, monkeypatch, capsys
):
    overrides = {
        1: {},
        2: {"n_names": 3},
        3: {"n_names": 1, "n_stars": 4, "codes": ["Aa"]},
        4: {"codes": ["Aa"]},
        5: {"walk": [1, 2, 1]},
    }
    first_batch = write_deliveries(
        tmp_path / "first",
        {delivery_id: make_delivery("Old") for delivery_id in [*overrides, 6]},
    )
    second_batch = {
        delivery_id: make_delivery("New", **override)
        for delivery_id, override in overrides.items()
    }
    # Delivery 6 is not resent. Delivery 7 has no certified counts and is missing two book entries.
    second_batch = write_deliveries(
        tmp_path / "second", second_batch | {7: make_delivery("New", codes=["Aa"])}
    )
    output_dir = str(tmp_path / "out")
    certificate_dir = str(tmp_path / "certificate")

    def read_payload_files(delivery_ids: str) -> dict[Path, bytes]:
        paths = Path(output_dir).glob(
            f"payloads/json/*/*/delivery_id=[{delivery_ids}]/*.json"
        )
        return {path: path.read_bytes() for path in paths}

    run_release = releases.release_deliveries
    captured = []
    assert (
        run_release(spark, first_batch, output_dir)
        .outcomes()
        .where("stopped_at is not null")
        .isEmpty()
    )
    assert cli.main(["certify", output_dir, certificate_dir]) == 0
    before = read_payload_files("3456")
    monkeypatch.setattr(
        releases,
        "release_deliveries",
        lambda *args, **kwargs: captured.append(run_release(*args, **kwargs))
        or captured[0],
    )
    assert (
        cli.main(
            [
                "release-tested",
                second_batch,
                output_dir,
                "--certificate-dir",
                certificate_dir,
            ]
        )
        == 1
    )

    (release,) = captured
    assert to_sorted_tuples(release.outcomes()) == [
        (1, None, []),
        (2, None, []),
        (3, "sources", ["bright", "names"]),
        (4, "seeds", ["documents", "entries", "figure"]),
        (5, "payload", ["stroke_points"]),
        (6, "sources", ["bright", "crosswalk", "names"]),
        (7, "tests", []),
    ]
    assert to_sorted_tuples(release.unmet_counts().where("delivery_id in (4, 5)")) == [
        (4, "documents", 2, 1, "seeds"),
        (4, "entries", 4, 2, "seeds"),
        (4, "figure", 4, 2, "seeds"),
        (5, "stroke_points", 4, 6, "payload"),
    ]
    assert "|3|names|2|1|" in capsys.readouterr().out.replace(" ", "")
    assert before and read_payload_files("34567") == before
    assert to_sorted_tuples(
        release.report().where("released").select("delivery_id")
    ) == [(1,), (2,)]
    english_names = read_published(release.payloads, "constellations").select(
        "delivery_id", "english"
    )
    assert to_sorted_tuples(english_names.distinct()) == [
        (n, "New" if n < 3 else "Old") for n in range(1, 7)
    ]
    for stage, table, expected_count in (
        ("extracts", "star_names", 2),
        ("seeds", "book_entries", 4),
    ):
        published = read_published(getattr(release.build, stage), table, delivery_id=3)
        assert published.count() == expected_count


def test_rebuild_scans_only_current_run_files(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    first_batch = write_deliveries(
        tmp_path / "first",
        {delivery_id: make_delivery("Old") for delivery_id in (1, 2, 3)},
    )
    build_from_raw_files(spark, first_batch, output_dir)
    # Delivery 1 has a duplicate name, 2 is missing a file, 3 is not resent, and one has a null ID.
    with_duplicate_name = make_delivery("New") | {
        "names": ["proper names,Designation", "Twin,HR 2", "Twin,HR 1"]
    }
    second_batch = {
        1: with_duplicate_name,
        2: make_delivery("New") | {"clusters": []},
        None: make_delivery("New"),
    }
    with recorded_plans(spark) as plans:
        build = build_from_raw_files(
            spark, write_deliveries(tmp_path / "second", second_batch), output_dir
        )

    assert to_sorted_tuples(build.deliveries) == [(1,)]
    scenes = build.gold.table("scene_mart").select(
        "delivery_id", "constellation", "name_english"
    )
    assert to_sorted_tuples(scenes) == [(1, "Aa", "New"), (1, "Bb", "New")]
    assert to_sorted_tuples(
        build.sky.star_names.select("proper_name", "designation")
    ) == [("Twin", "HR 2")]
    assert build.sky.placements.isEmpty()
    assert read_published(build.extracts, "crosswalk").count() == 3 * 4
    assert len(find_file_scans(plans, "run=000002")) == 10 and not find_file_scans(
        plans, "run=000001"
    )
    assert (
        sum("seeds/summary" in plan and "extracts/summary" in plan for plan in plans)
        == 1
    )


def test_unmet_counts_handles_misspelt_null_and_duplicate_expectations(spark):
    actual_counts = make_df(spark, "seed_counts", [(1, "entries", 4)])
    certified_rows = [
        (1, "entries", 4),
        (1, "unformed", 0),
        (1, "figure", None),
        *[(1, "entires", 4)] * 2,
    ]
    unmet = unmet_counts(make_df(spark, "seed_counts", certified_rows), actual_counts)
    assert to_sorted_tuples(unmet) == [(1, "entires", 4, 0), (1, "figure", None, 0)]


def test_seed_counts_handle_nulls_and_duplicates_in_one_scan_per_table(spark):
    def materialize_table(columns: str, rows: list[tuple]):
        return write_scratch_table(
            make_df(spark, f"delivery_id bigint, {columns}", rows)
        )

    entries = [
        (1, "figure"),
        (1, "figure"),
        (1, None),
        (2, "other"),
        (None, "unformed"),
    ]
    book_entries = materialize_table("member_type string", entries)
    sky = Sky(
        {
            "book_entries": book_entries,
            "figure_docs": materialize_table("code string", []),
        }
    )
    expected = [(1, "entries", 3), (1, "figure", 2), (2, "entries", 1)]
    expected += [(None, "entries", 1), (None, "unformed", 1)]
    assert to_sorted_tuples(seed_counts(sky)) == to_sorted_tuples(expected)

    counts = seed_counts(
        sky, materialize_table("run string", [(2, "a"), (3, "a"), (3, "b")])
    )
    assert len(find_file_scans([physical_plan(counts)])) == 3
    zero_counts = [
        (n, name, 0) for n in (2, 3) for name in ("figure", "unformed", "documents")
    ]
    assert to_sorted_tuples(counts) == to_sorted_tuples(
        [*expected, *zero_counts, (3, "entries", 0)]
    )


def test_count_pins_add_one_scan_of_bright_stars(spark, tmp_path):
    upstream = UpstreamFiles.open(
        spark, write_deliveries(tmp_path / "in", {1: make_delivery("Old")})
    )
    stars_dir = Path(upstream.bright.rows.inputFiles()[0]).parent.name
    failing_pins = [
        *[(1, "count", "bright", 6)] * 2,
        (None, "min_names", None, 1),
        (1, None, None, 1),
    ]
    pins = make_df(spark, "delivery_pins", [*failing_pins, (1, "count", "ghosts", 0)])
    with recorded_plans(spark) as unpinned_plans:
        publish_extracts(upstream, str(tmp_path / "unpinned"))
    with recorded_plans(spark) as pinned_plans:
        release = publish_extracts(upstream, str(tmp_path / "pinned"), pins)

    assert to_sorted_tuples(
        release.table("failed_pins").select(pins.columns[:4])
    ) == to_sorted_tuples(failing_pins)
    assert to_sorted_tuples(release.table("unmet_counts")) == [
        (1, "bright", 6, 5),
        (None, "names", 1, 0),
    ]
    assert (
        len(find_file_scans(pinned_plans, stars_dir))
        == len(find_file_scans(unpinned_plans, stars_dir)) + 1
    )


def test_read_certificate_raises_when_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        releases.read_certificate(spark, str(tmp_path))
