"""Test the jobs that validate and publish deliveries."""

import csv
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from skyloom import cli
from skyloom.jobs import deliveries as jobs
from skyloom.jobs.payload import COUNTED_COLLECTIONS
from skyloom.jobs.releases import DeliveryRelease, release_deliveries
from skyloom.queries import deliveries as queries
from skyloom.queries.statements import load_statement
from skyloom.schemas import SCHEMAS
from skyloom.sources.published import read_published
from skyloom.sources.store import open_release
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    read_records,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def released(spark, awkward_dir, tmp_path_factory) -> DeliveryRelease:
    return release_deliveries(spark, awkward_dir, str(tmp_path_factory.mktemp("built")))


@pytest.fixture(scope="module")
def built(released) -> jobs.DeliveryBuild:
    return released.build


@pytest.fixture(scope="module")
def alone(delivered, awkward_dir):
    """Yield an isolated DuckDB database for each valid delivery, keyed by delivery ID."""
    connections = {}
    for delivery_id, delivery in delivered.items():
        if delivery.source_violations() or delivery.seed_problems():
            continue
        tables = delivery.tables | {
            "greek_letters": read_records(awkward_dir, "greek_letters")
        }
        for name, key in (("astrometry", "hip"), ("star_names", "proper_name")):
            tables[name] = {row[key]: row for row in reversed(tables[name])}.values()
        connections[delivery_id] = duckdb.connect()
        for name in SCHEMAS:
            connections[delivery_id].register(
                name, make_arrow_table(name, tables[name])
            )
    yield connections
    for connection in connections.values():
        connection.close()


def list_published_files(root: str, delivery_id: int, table: str = "*") -> list[Path]:
    return sorted(
        Path(root).glob(f"csv/*/table={table}/delivery_id={delivery_id}/*.csv")
    )


def test_source_violations(spark, awkward_dir, delivered):
    expected = [
        (delivery_id, *problem, n)
        for delivery_id, delivery in delivered.items()
        for problem, n in delivery.source_violations().items()
    ]
    assert len({row[1:3] for row in expected}) >= 12
    assert_same_rows(queries.source_violations(spark, awkward_dir), expected)


def test_seed_violations(spark, awkward_dir, delivered):
    expected = [
        (delivery_id, *problem)
        for delivery_id, delivery in delivered.items()
        for problem in delivery.seed_problems()
    ]
    assert len({row[1:] for row in expected}) >= 12
    assert_same_rows(queries.seed_violations(spark, awkward_dir).drop("n"), expected)


def test_rejected_records(spark, awkward_dir, delivered):
    expected = Counter()
    for delivery_id, delivery in delivered.items():
        expected.update(
            {(delivery_id, kind): n for kind, n in delivery.n_rejected.items() if n}
        )
        for (kind, problem), n in delivery.source_violations().items():
            if problem == "rejected_line":
                expected[delivery_id, kind] = n
    rejected = to_sorted_tuples(queries.rejected_records(spark, awkward_dir))
    assert Counter(row[:2] for row in rejected) == +expected


def test_extracts_summary(built, delivered):
    def build_expected_summary(delivery) -> tuple:
        if n_violations := sum(delivery.source_violations().values()):
            return False, n_violations, *[None] * 9
        crosswalk, stars, astrometry, clusters, names = (
            delivery.tables[name]
            for name in (
                "crosswalk",
                "bright_stars",
                "astrometry",
                "star_clusters",
                "star_names",
            )
        )
        return (
            *(True, 0, len(crosswalk), sum(row["hip"] is None for row in crosswalk)),
            *(len(stars), sum(star["is_ghost"] for star in stars), len(astrometry)),
            *(
                sum(row[column] is None for row in astrometry)
                for column in ("ra_deg", "hd")
            ),
            *(len(clusters), len(names)),
        )

    expected = [
        (delivery_id, *build_expected_summary(delivery))
        for delivery_id, delivery in delivered.items()
    ]
    assert_same_rows(built.extracts.table("summary"), expected)


def test_seeds_summary(built, delivered):
    def build_expected_summary(delivery) -> tuple:
        if delivery.seed_problems():
            return False, *[None] * 8
        documents = delivery.tables["figure_docs"]
        placements = delivery.tables["placements"]
        strokes = [stroke for document in documents for stroke in document["stroke"]]
        return (
            *(True, len(delivery.tables["book_entries"]), len(documents), len(strokes)),
            *(sum(len(stroke["stars"]) for stroke in strokes), len(placements)),
            *(
                len({row["baily"] for row in placements if row["kind"] == kind})
                for kind in ("anchor", "cluster", "reason")
            ),
        )

    expected = [
        (delivery_id, *build_expected_summary(delivery))
        for delivery_id, delivery in delivered.items()
    ]
    assert_same_rows(built.seeds.table("summary").drop("n_violations"), expected)


def test_only_valid_deliveries_are_published_and_files_match_input(built, delivered):
    for delivery_id, delivery in delivered.items():
        for release, violations in (
            (built.extracts, delivery.source_violations()),
            (built.seeds, delivery.seed_problems()),
        ):
            tables = {
                path.parts[-3]
                for path in list_published_files(release.root, delivery_id)
            }
            assert len(tables) == (0 if violations else 5)
        if not delivery.seed_problems():
            published_rows = []
            for path in list_published_files(
                built.seeds.root, delivery_id, "book_entries"
            ):
                with path.open(encoding="utf-8", newline="") as file:
                    published_rows += csv.DictReader(file)
            assert published_rows == [
                {
                    k: "" if v is None else str(v)
                    for k, v in entry.items()
                    if k != "record_no"
                }
                for entry in delivery.tables["book_entries"]
            ]


def test_each_delivery_is_built_in_isolation(built, alone):
    expected = {"member_mart": [], "scene_mart": [], "stroke_point_mart": []}
    for delivery_id, connection in alone.items():
        for name, rows in expected.items():
            rows += [
                (delivery_id, *row)
                for row in connection.sql(load_statement(name)).fetchall()
            ]
    assert len({row[0] for row in expected["scene_mart"]}) > 2
    for name, rows in expected.items():
        assert_same_rows(built.gold.table(name), rows)
    point_counts = Counter(row[:2] for row in expected["stroke_point_mart"])
    assert_same_rows(
        built.scenes().select("delivery_id", "constellation", "n_points"),
        [(*row[:2], point_counts[row[:2]]) for row in expected["scene_mart"]],
    )


def test_each_delivery_is_validated_and_exported_in_isolation(released, alone):
    def build_expected_report(connection) -> tuple:
        def count_rows(name: str, condition: str = "true") -> int:
            return len(connection.sql(load_statement(name)).filter(condition))

        failure_counts = (
            count_rows("check_required_values"),
            count_rows("check_unique_keys", "is_error"),
            count_rows("reconcile_key_sets"),
            count_rows("check_placements_resolve"),
            count_rows("member_mart", "not is_placed and placement_note is null"),
            len(connection.table("figure_docs")) - count_rows("scene_mart"),
            0,
        )
        payload_counts = {
            row[0]: row[1]
            for row in connection.sql(load_statement("export_payload")).fetchall()
        }
        passed = not any(failure_counts)
        return (
            passed,
            *failure_counts,
            *(payload_counts[name] if passed else None for name in COUNTED_COLLECTIONS),
        )

    assert_same_rows(
        released.report(),
        [
            (delivery_id, *build_expected_report(connection))
            for delivery_id, connection in alone.items()
        ],
    )


def test_exports_single_delivery_from_gold_tables(spark, built, tmp_path):
    delivery_id, n_members = (
        built.gold.table("member_mart").groupBy("delivery_id").count().first()
    )
    command = ["export-payload", built.gold.root, str(tmp_path)]
    assert cli.main(command) == 2
    assert cli.main([*command, "--delivery-id", str(delivery_id)]) == 0
    assert open_release(spark, str(tmp_path)).meta["counts"]["members"] == n_members


def test_rerun_replaces_valid_deliveries_and_keeps_previous_output_for_invalid_ones(
    spark, tmp_path, awkward_dir, delivered, capsys
):
    valid_id = next(
        delivery_id
        for delivery_id, delivery in delivered.items()
        if not delivery.source_violations()
    )
    lines = [
        row
        for row in read_records(awkward_dir, "raw_lines")
        if row["delivery_id"] == valid_id
    ]
    first_batch = [
        row | {"delivery_id": delivery_id} for row in lines for delivery_id in (1, 2, 3)
    ]
    # In the second batch, delivery 2 has no bright-star file and 3 has a header-only names file.
    second_batch = [
        row
        for row in first_batch
        if (row["delivery_id"], row["file_kind"]) != (2, "bright")
        and (
            (row["delivery_id"], row["file_kind"]) != (3, "names")
            or row["line_no"] == 1
        )
    ]
    output_dir = str(tmp_path / "out")

    def run_prepare_sources(name: str, raw_lines: list[dict]) -> int:
        input_dir = write_tables(tmp_path / name, raw_lines=raw_lines)
        return cli.main(["prepare-sources", input_dir, output_dir])

    assert run_prepare_sources("first", first_batch) == 0
    before = open_release(spark, output_dir)
    original_files = {
        path: path.read_bytes() for path in list_published_files(output_dir, 2)
    }
    assert run_prepare_sources("second", second_batch) == 1
    after = open_release(spark, output_dir)

    assert "missing_file" in capsys.readouterr().out
    assert {
        path: path.read_bytes() for path in list_published_files(output_dir, 2)
    } == original_files
    assert_same_rows(
        read_published(after, "bright_stars"), read_published(before, "bright_stars")
    )
    names = read_published(before, "star_names")
    assert not names.where("delivery_id = 3").isEmpty()
    assert_same_rows(
        read_published(after, "star_names"), names.where("delivery_id != 3")
    )
    assert (
        list_published_files(output_dir, 3, "star_names")[-1].read_text().count("\n")
        == 1
    )


def test_build_is_empty_when_no_delivery_is_valid(spark, tmp_path):
    input_dir = write_tables(tmp_path, raw_lines=[(1, "crosswalk", 1, "made-up junk")])
    assert queries.build_from_raw_files(spark, input_dir).isEmpty()


def test_load_overwrites_previous_load_and_reports_rejected_records(spark, tmp_path):
    lines = [
        "baily,anchor_hr,cluster_id,note",
        "1,7,,fine",
        "",
        "2,seven,,bad anchor",
        "3,,",
    ]
    rows = [
        (1, "placements", line_no, line) for line_no, line in enumerate(lines, start=1)
    ]
    input_dir = write_tables(tmp_path / "in", raw_lines=rows)
    output_dir = str(tmp_path / "out")
    jobs.load_curated_table(spark, input_dir, output_dir, "placements")
    assert cli.main(["load", "placements", input_dir, output_dir]) == 1
    release = open_release(spark, output_dir)
    assert to_sorted_tuples(release.table("placements")) == [
        (1, 1, 1, 7, None, "fine", "anchor")
    ]
    assert to_sorted_tuples(release.table("rejected_placements")) == [
        (1, 4, "bad value in anchor_hr"),
        (1, 5, "4 fields expected, not 3"),
    ]
