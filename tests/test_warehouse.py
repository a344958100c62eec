"""Tests for warehouse builds, restarts, data quality checks and exports."""

import csv
import json
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from skyloom import cli
from skyloom.jobs import payload, warehouse
from skyloom.plans.sky import Sky
from skyloom.quality.columns import EXTRACTS
from skyloom.quality.models import MODEL_CONSTRAINTS, check_model_constraints
from skyloom.queries.statements import load_statement
from skyloom.queries.warehouse import csv_extract_round_trip
from skyloom.sources.store import Draft, MissingTableError, Release, open_release
from skyloom.sources.tables import read_table, write_files, write_table
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    find_file_scans,
    make_df,
    physical_plan,
    recorded_plans,
    read_records,
    settings,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def built(spark, awkward_dir, tmp_path_factory) -> Release:
    root = str(tmp_path_factory.mktemp("warehouse"))
    assert cli.main(["build-warehouse", awkward_dir, root]) == 0
    return open_release(spark, root)


def read_json_lines(release: Release, name: str) -> list[str]:
    (part,) = release.tables[name]["parts"]
    files = sorted(Path(release.root, name, part).glob("*.json"))
    return [
        line
        for path in files
        for line in path.read_text(encoding="utf-8").split("\n")
        if line
    ]


def test_stored_gold_tables_match_reference_sql(built, awkward_dir):
    connection = connect_duckdb(awkward_dir)
    for name in warehouse.GOLD_TABLES:
        assert_same_rows(
            built.table(name), connection.sql(load_statement(name)).to_arrow_table()
        )


def test_extracts_can_be_read_directly_from_csv(spark, small_dir, tmp_path):
    for name in EXTRACTS:
        original_df = read_table(spark, small_dir, name)
        write_files(original_df, str(tmp_path / f"{name}.csv"), "csv")
        assert_same_rows(
            Sky.open(spark, str(tmp_path))[name], original_df.replace("", None)
        )


def test_csv_extract_with_mismatched_header_is_rejected(spark, tmp_path):
    (tmp_path / "crosswalk.csv").write_text(
        "hip,baily,id_quality,ptolemy_mag,mag_qualifier\n1,2,3,4,\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_table(spark, str(tmp_path), "crosswalk").collect()


def test_models_can_be_queried_as_views(built, awkward_dir, capsys):
    query = """select count(*) = count(b.baily) as whole
        from member_mart left join position_bridge b using (baily)"""
    assert cli.main(["sql", awkward_dir, built.root, query]) == 0
    assert "true" in capsys.readouterr().out


def test_member_lookup_is_parameterised_and_pushes_down_filters(built, capsys):
    member = built.table("member_mart").where("member_type = 'unformed'").first()
    matches_df = warehouse.find_members(
        built, member.constellation, "unformed", member.seq
    )
    assert member.baily in {row.baily for row in matches_df.collect()}
    matches_df.explain("formatted")
    assert f"EqualTo(seq,{member.seq})" in capsys.readouterr().out
    assert warehouse.find_members(built, "x' or '1' = '1", "figure", 1).isEmpty()


def test_member_files_are_sorted_by_key_without_range_partitioning(
    spark, tmp_path, monkeypatch
):
    plans, original_write = [], Draft.write

    def recording_write(draft, name, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(draft, name, df)

    monkeypatch.setattr(Draft, "write", recording_write)
    input_dir = write_tables(tmp_path / "in", **generate_edge_case_tables(1))
    root = str(tmp_path / "warehouse")
    members_df = warehouse.build_warehouse(
        spark, input_dir, root, ["member_mart"]
    ).table("member_mart")
    assert len(plans) == 1 and "rangepartitioning" not in plans[0]
    for path in members_df.inputFiles():
        keys_df = spark.read.parquet(path).select("constellation", "member_type", "seq")
        assert keys_df.collect() == keys_df.sort(*keys_df.columns).collect()


def test_restart_reuses_completed_tables_only_if_inputs_are_unchanged(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", **generate_edge_case_tables(1))
    root = tmp_path / "warehouse"
    tables = ("strokes", "stroke_points")
    warehouse.Build.start(spark, input_dir, str(root)).write("strokes")
    (completed_part,) = (root / "strokes").iterdir()
    # Simulate partial output from an interrupted write.
    incomplete_part = root / "stroke_points" / completed_part.name
    incomplete_part.mkdir(parents=True)
    (incomplete_part / "part-00000.parquet").write_bytes(b"PAR1")
    assert open_release(spark, str(root)).number == 0

    resumed = warehouse.build_warehouse(spark, input_dir, str(root), tables)
    assert resumed.tables["strokes"]["parts"] == [completed_part.name]
    assert_same_rows(
        resumed.table("stroke_points"), Sky.open(spark, input_dir).stroke_points
    )

    warehouse.Build.start(spark, input_dir, str(root)).write("strokes")
    write_tables(tmp_path / "in", **generate_edge_case_tables(2))
    rebuilt = warehouse.build_warehouse(spark, input_dir, str(root), tables)
    assert_same_rows(rebuilt.table("strokes"), Sky.open(spark, input_dir).strokes)
    diff_row = warehouse.compare_releases(resumed, rebuilt, ["strokes"]).first()
    assert diff_row.n_only_first > 0 and diff_row.n_only_second > 0


def test_compare_releases_counts_differences_and_scans_equal_tables_once(
    spark, tmp_path
):
    def publish_release(**tables: list[tuple]) -> Release:
        draft = open_release(spark, str(tmp_path)).replacement()
        for name, rows in tables.items():
            draft.write(name, make_df(spark, "k string, v double", rows))
        return draft.publish()

    rows = [("a", 1.0), ("a", 1.0), (None, None), ("", 2.0)]
    first = publish_release(equal=rows, empty=[], emptied=rows, changed=rows)
    changed_rows = [("a", 1.0), ("", 2.0 + 1e-12), *[(None, None)] * 3]
    second = publish_release(
        equal=rows[::-1], empty=[], emptied=[], changed=changed_rows
    )
    assert to_sorted_tuples(
        warehouse.compare_releases(first, second, first.tables)
    ) == [
        ("changed", 4, 5, 1, 2),
        ("emptied", 4, 0, 4, 0),
        ("empty", 0, 0, 0, 0),
        ("equal", 4, 4, 0, 0),
    ]
    with recorded_plans(spark) as plans:
        diff_df = warehouse.compare_releases(first, second, ["equal"])
    assert len(find_file_scans([*plans, physical_plan(diff_df)])) == 2


def test_build_is_independent_of_input_order_and_partitioning(
    spark, built, awkward_dir, tmp_path
):
    for name in warehouse.INPUT_TABLES:
        shuffled_df = (
            read_table(spark, awkward_dir, name)
            .repartition(3)
            .sortWithinPartitions(F.rand(1))
        )
        write_table(shuffled_df, str(tmp_path), name)
    rebuilt = warehouse.build_warehouse(
        spark, str(tmp_path), str(tmp_path / "warehouse")
    )
    diff_rows = warehouse.compare_releases(built, rebuilt).collect()
    assert all(
        row.n_first > 0 == row.n_only_first == row.n_only_second for row in diff_rows
    )


def test_data_tests_store_failing_rows_and_exit_nonzero(
    spark, built, awkward_dir, tmp_path
):
    assert cli.main(["test-warehouse", awkward_dir, built.root, str(tmp_path)]) == 1
    failures = open_release(spark, str(tmp_path))
    assert set(failures.tables) == set(warehouse.build_data_tests())
    expected = (
        connect_duckdb(awkward_dir)
        .sql(load_statement("check_stroke_rules"))
        .to_arrow_table()
    )
    assert_same_rows(failures.table("check_stroke_rules"), expected)


def test_data_test_error_does_not_abort_remaining_tests(built, awkward_dir, tmp_path):
    data_tests = {
        "broken": lambda sky: sky.star_mart.select("no_such_column"),
        "sound": lambda sky: sky.star_mart.where("name is null"),
    }
    results = warehouse.run_data_tests(built, awkward_dir, str(tmp_path), data_tests)
    assert to_sorted_tuples(results) == [
        ("broken", None, "error"),
        ("sound", 0, "pass"),
    ]


def test_model_constraint_checks_count_violations(built, awkward_dir):
    sky = warehouse.load_stored_sky(built, awkward_dir)
    expected = []
    for name, constraints in MODEL_CONSTRAINTS.items():
        pdf = sky[name].toPandas()
        counts = [
            ("not_null", column, pdf[column].isna().sum())
            for column in constraints.not_null
        ]
        for column, values in constraints.accepted.items():
            counts.append(
                ("accepted_values", column, (~pdf[column].dropna().isin(values)).sum())
            )
        for key in constraints.unique:
            counts.append(
                ("unique", ",".join(key), (pdf.groupby(list(key)).size() > 1).sum())
            )
        expected += [
            (name, kind, columns, int(n), not n) for kind, columns, n in counts
        ]
    assert sum(not row[-1] for row in expected) >= 4
    assert_same_rows(check_model_constraints(sky), expected)


def test_payload_is_compact_ordered_and_reproducible(spark, built, tmp_path):
    first = payload.export_payload(spark, built.root, str(tmp_path), title="Étoiles")
    stars, members, scenes = (
        [json.loads(line) for line in read_json_lines(first, name)]
        for name in payload.COLLECTIONS
    )
    assert [star["hr"] for star in stars] == sorted(star["hr"] for star in stars)
    assert [m["baily"] for m in members] == sorted(m["baily"] for m in members)
    codes = [scene["code"] for scene in scenes]
    assert codes == [
        code for code in dict.fromkeys(m["cst"] for m in members) if code in codes
    ]
    assert all(list(scene["view"]) == ["ra", "dec", "fov"] for scene in scenes)
    assert all(
        list(s) == ["name", "comment", "seqs"]
        for scene in scenes
        for s in scene["strokes"]
    )
    members_json = "".join(read_json_lines(first, "members"))
    assert (
        '"hip":null' in members_json
        and "β" in members_json
        and "\N{GLOWING STAR}" in members_json
    )

    manifest = json.loads(
        (tmp_path / "manifest-000001.json").read_text(encoding="utf-8")
    )["meta"]
    assert (manifest["schema_version"], manifest["title"]) == (1, "Étoiles")
    assert manifest["counts"]["stars"] == len(stars) and manifest["credits"]

    second = payload.export_payload(
        spark, built.root, str(tmp_path), manifest["counts"]
    )
    assert all(
        read_json_lines(second, name) == read_json_lines(first, name)
        for name in payload.COLLECTIONS
    )


def test_payload_is_not_written_on_count_mismatch(built, tmp_path, capsys):
    assert (
        cli.main(["export-payload", built.root, str(tmp_path), "--expect", "strokes=1"])
        == 1
    )
    assert "strokes: expected 1" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_payload_export_requires_built_warehouse(spark, tmp_path):
    with pytest.raises(MissingTableError, match="star_mart"):
        payload.export_payload(spark, str(tmp_path / "nowhere"), str(tmp_path / "out"))
    assert (
        cli.main(["build-warehouse", str(tmp_path / "nowhere"), str(tmp_path / "out")])
        == 2
    )


def test_csv_extract_is_globally_sorted_by_baily_number(spark, data_dir):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        file_uris = sorted(csv_extract_round_trip(spark, data_dir).inputFiles())
    baily_numbers = []
    for uri in file_uris:
        with open(urlparse(uri).path, encoding="utf-8", newline="") as file:
            baily_numbers += [int(record["baily"]) for record in csv.DictReader(file)]
    assert len(file_uris) > 1
    assert baily_numbers == sorted(
        entry["baily"] for entry in read_records(data_dir, "book_entries")
    )
