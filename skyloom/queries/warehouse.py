"""Queries that build, test, rebuild and export the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from skyloom.jobs import payload as payload_jobs
from skyloom.jobs import warehouse as jobs
from skyloom.plans import figures, marts, payload
from skyloom.plans.sky import Sky
from skyloom.quality.models import check_model_constraints
from skyloom.runtime import materialize, new_scratch_path
from skyloom.sources.store import Draft, Release, open_release


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six curated and four gold tables, register the models as views, and count rows."""
    warehouse = jobs.build_warehouse(
        spark, data_dir, new_scratch_path(spark, "warehouse")
    )
    jobs.register_views(jobs.load_stored_sky(warehouse, data_dir))
    return jobs.count_table_rows(warehouse)


def verify_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and return the result of each data test on its stored tables."""
    warehouse = jobs.build_warehouse(
        spark, data_dir, new_scratch_path(spark, "warehouse")
    )
    return jobs.run_data_tests(warehouse, data_dir, new_scratch_path(spark, "failures"))


def check_model_guarantees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold tables and count each model's key, column and label constraint violations."""
    warehouse = _build_release(spark, data_dir, *jobs.GOLD_TABLES)
    return check_model_constraints(jobs.load_stored_sky(warehouse, data_dir))


def rebuild_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: build, abort a rebuild halfway, restart it, and compare the two releases."""
    root = new_scratch_path(spark, "warehouse")
    original = jobs.build_warehouse(spark, data_dir, root, jobs.GOLD_TABLES)
    jobs.Build.start(spark, data_dir, root).write("star_mart", "member_mart")
    if open_release(spark, root) != original:
        raise RuntimeError("an unfinished build has changed the published warehouse")
    rebuilt = jobs.build_warehouse(spark, data_dir, root, jobs.GOLD_TABLES)
    return jobs.compare_releases(original, rebuilt)


def flatten_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the figure documents as three flat tables and return the stroke points."""
    warehouse = _build_release(
        spark, data_dir, "constellations", "strokes", "stroke_points"
    )
    return warehouse.table("stroke_points")


def csv_extract_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the book entries through CSV. Lossless except that empty strings become null."""
    entries = Sky.open(spark, data_dir).book_entries.orderBy("baily")
    return _create_draft_release(spark, "extract").write("book_entries", entries, "csv")


def star_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the backdrop mart: each real star with its preferred name, position and distance."""
    return _build_release(spark, data_dir, "star_mart").table("star_mart")


def member_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the member mart: one wide row per book entry, each attribute from its best source."""
    return _build_release(spark, data_dir, "member_mart").table("member_mart")


def scene_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scene mart: each scene's centre, field of view and extreme members."""
    return _build_release(spark, data_dir, "scene_mart").table("scene_mart")


def stroke_point_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stroke point mart: vertices with star identifiers, positions and magnitudes."""
    return _build_release(spark, data_dir, "stroke_point_mart").table(
        "stroke_point_mart"
    )


def member_lookup(
    spark: SparkSession,
    data_dir: str,
    constellation: str = "Kawubeba",
    member_type: str = "figure",
    seq: int = 8,
) -> DataFrame:
    """Build the member mart and look up book entries by natural key."""
    warehouse = _build_release(spark, data_dir, "member_mart")
    return jobs.find_members(warehouse, constellation, member_type, seq)


def export_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the viewer payload and verify its record counts against the manifest."""
    warehouse = _build_release(spark, data_dir, *jobs.GOLD_TABLES)
    exported = payload_jobs.export_payload(
        spark, warehouse.root, new_scratch_path(spark, "payload")
    )
    return payload_jobs.verify_payload(exported)


def export_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the backdrop stars to JSON and read them back."""
    records = payload.build_star_records(Sky.open(spark, data_dir).star_mart)
    return _create_draft_release(spark, "payload").write("stars", records, "json")


def export_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the book entries to JSON and read them back."""
    records = payload.build_member_records(Sky.open(spark, data_dir).member_mart)
    return _create_draft_release(spark, "payload").write("members", records, "json")


def export_scene_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the nested scene documents to JSON, read them back and flatten them."""
    sky = Sky.open(spark, data_dir)
    members = materialize(sky.member_mart.select(*marts.SCENE_INPUTS, "seq", "hr"))
    sky = sky.using(member_mart=members)
    documents = payload.build_scene_documents(
        sky.scene_mart, members, sky.stroke_point_mart
    )
    exported = _create_draft_release(spark, "payload").write(
        "constellations", payload.build_scene_records(documents), "json"
    )
    return exported.selectExpr(
        "* except (view, stats, strokes)",
        *(f"view.{field} as view_{field}" for field in ("ra", "dec", "fov")),
        "stats.*",
        *figures.stroke_summary_columns("strokes", "seqs"),
    )


def _create_draft_release(spark: SparkSession, label: str) -> Draft:
    return Release(spark, new_scratch_path(spark, label)).next()


def _build_release(spark: SparkSession, data_dir: str, *tables: str) -> Release:
    build = jobs.Build(
        Sky.open(spark, data_dir), _create_draft_release(spark, "warehouse")
    )
    return build.write(*tables).publish()
