"""Validate raw delivery files, publish them as CSV tables and build each delivery's gold tables.

Each delivery is a self-contained dataset. All deliveries are processed in one query plan, and any
that fails validation is excluded without blocking the others.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyloom.functions.sql import named
from skyloom.jobs.warehouse import GOLD_TABLES, INPUT_TABLES, Build
from skyloom.plans import figures, ingest
from skyloom.plans.sky import Sky
from skyloom.quality import certified
from skyloom.quality.deliveries import DELIVERY_KEY, CuratedFiles, UpstreamFiles
from skyloom.quality.delivery_pins import (
    as_violations,
    failed_pins,
    find_unmet_pinned_counts,
)
from skyloom.runtime import run_in_parallel, materialize, write_scratch_table, union_all
from skyloom.sources.lines import read_deliveries
from skyloom.sources.published import (
    DeliveryTable,
    newest_run,
    publish_by_delivery,
    read_published,
)
from skyloom.sources.store import Draft, Release, open_release
from skyloom.sources.tables import read_table, write_table

# Tables that can be loaded independently, mapped to their file kind and reader.
CURATED_READERS = {
    "book_entries": ("entries", ingest.read_entries),
    "placements": ("placements", ingest.read_placements),
}

# A valid delivery may contain duplicates of these keys. The first record in the file is kept.
_DEDUP_KEYS = {"astrometry": "hip", "star_names": "proper_name"}


def prepare_sources(
    spark: SparkSession, input_dir: str, output_dir: str, pins: DataFrame | None = None
) -> Release:
    """Publish the five upstream files of each valid delivery as CSV extracts.

    The release's `summary`, `violations` and `rejected` tables report on this run. If `pins` is
    given (see `quality.delivery_pins`), deliveries must also satisfy those checks. Failures go to
    `failed_pins`, and `unmet_counts` has the expected and actual values of failed count checks.
    """
    return publish_extracts(UpstreamFiles.open(spark, input_dir), output_dir, pins)


def build_seed_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    expected_counts: DataFrame | None = None,
) -> Release:
    """Publish the three curated files of each valid delivery as five flat CSV tables.

    The release's `summary`, `violations` and `rejected` tables report on this run. If
    `expected_counts` is given (see `quality.certified`), deliveries must also match those counts,
    and mismatches are listed in `unmet_counts`.
    """
    return _publish_seeds(
        CuratedFiles.open(spark, input_dir), output_dir, expected_counts
    )


def load_curated_table(
    spark: SparkSession, input_dir: str, output_dir: str, name: str
) -> Release:
    """Load `book_entries` or `placements` for all deliveries, replacing any previous load.

    Only column types are validated. Invalid records are written to `rejected_<name>`.
    """
    file_kind, reader = CURATED_READERS[name]
    parsed = reader(read_deliveries(spark, input_dir, file_kind)).materialized()
    draft = open_release(spark, output_dir).next()
    tables = {
        name: parsed.accepted.drop("line_no"),
        f"rejected_{name}": parsed.rejected,
    }
    run_in_parallel(
        spark, {table: partial(draft.write, table, df) for table, df in tables.items()}
    )
    return draft.publish()


@dataclass(frozen=True)
class DeliveryBuild:
    """Build result: each stage's release, the `deliveries` that were built and their `sky` models."""

    extracts: Release
    seeds: Release
    gold: Release
    deliveries: DataFrame
    sky: Sky

    def scenes(self) -> DataFrame:
        """Return a summary of every delivery's scenes, including their stroke point counts."""
        scene_key = [*DELIVERY_KEY, "constellation"]
        point_counts_df = (
            self.gold.table("stroke_point_mart").groupBy(*scene_key).count()
        )
        return (
            self.gold.table("scene_mart")
            .join(point_counts_df, scene_key, "left")
            .selectExpr(
                *scene_key,
                "view_ra_deg",
                "view_dec_deg",
                "fov_deg",
                "n_unplaced",
                "brightest_name",
                "brightest_vmag",
                "nearest_name",
                "nearest_pc",
                "coalesce(count, 0) as n_points",
            )
        )


def build_from_raw_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    alphabet_dir: str | None = None,
    source_pins: DataFrame | None = None,
    seed_counts: DataFrame | None = None,
) -> DeliveryBuild:
    """Run all stages, writing to `<output_dir>/extracts`, `/seeds` and `/gold`.

    The gold tables are built from the published CSV files of the deliveries that pass both
    validations in this run, including `source_pins` and `seed_counts`. `greek_letters` is shared
    and read from `alphabet_dir`, which defaults to `input_dir`.
    """
    greek_letters_df = read_table(spark, alphabet_dir or input_dir, "greek_letters")
    jobs = {
        "extracts": (prepare_sources, source_pins),
        "seeds": (build_seed_tables, seed_counts),
    }
    stages = {
        name: partial(job, spark, input_dir, f"{output_dir}/{name}", expectations_df)
        for name, (job, expectations_df) in jobs.items()
    }
    releases = run_in_parallel(spark, stages)
    valid_extracts_df, valid_seeds_df = (
        stage.table("summary").where("published") for stage in releases.values()
    )
    valid_ids_df = write_scratch_table(
        valid_extracts_df.select("delivery_id").join(
            valid_seeds_df, "delivery_id", "left_semi"
        )
    )

    def materialize_valid_rows(release: Release, name: str) -> DataFrame:
        return write_scratch_table(
            _read_deduplicated(release, name).join(
                valid_ids_df, "delivery_id", "left_semi"
            )
        )

    # Every valid delivery has just been published, so only the latest run needs to be read.
    tables = _read_published_tables(
        spark, map(newest_run, releases.values()), materialize_valid_rows
    )
    sky = Sky(tables | {"greek_letters": greek_letters_df}, scope=DELIVERY_KEY)
    # Materialize `name_claims` because the star names and their data tests all depend on it.
    sky = sky.using(name_claims=write_scratch_table(sky.name_claims))
    build = Build(sky, open_release(spark, f"{output_dir}/gold").replacement())
    gold = build.write(*GOLD_TABLES).publish()
    return DeliveryBuild(**releases, gold=gold, deliveries=valid_ids_df, sky=build.sky)


def open_delivery(
    spark: SparkSession,
    extracts_dir: str,
    seeds_dir: str,
    delivery_id: int,
    shared_dir: str | None = None,
) -> Sky:
    """Read one delivery's published files in place as warehouse inputs.

    `greek_letters` and `pinned_facts` are not part of any delivery and are read from `shared_dir`.
    """
    releases = [
        open_release(spark, directory) for directory in (extracts_dir, seeds_dir)
    ]
    for release in releases:
        release.require("deliveries")
    tables = _read_published_tables(
        spark, releases, partial(_read_deduplicated, delivery_id=delivery_id)
    )
    tables = {name: df.drop(*DELIVERY_KEY) for name, df in tables.items()}
    figure_tables = (
        tables[name] for name in ("constellations", "strokes", "stroke_points")
    )
    shared_sky = Sky.open(spark, shared_dir) if shared_dir else Sky()
    return shared_sky.using(**tables, figure_docs=figures.documents(*figure_tables))


def export_delivery(
    spark: SparkSession,
    extracts_dir: str,
    seeds_dir: str,
    delivery_id: int,
    output_dir: str,
) -> None:
    """Copy one delivery's published tables into `output_dir` as a standalone input directory."""
    sky = open_delivery(spark, extracts_dir, seeds_dir, delivery_id)
    table_names = (name for name in INPUT_TABLES if name != "greek_letters")
    run_in_parallel(
        spark,
        {
            name: partial(write_table, sky[name], output_dir, name)
            for name in table_names
        },
    )


def publish_extracts(
    files: UpstreamFiles, output_dir: str, pins: DataFrame | None = None
) -> Release:
    """Validate and publish already parsed upstream files. See `prepare_sources`."""
    sky = files.sky
    single_line_table = partial(DeliveryTable, line_breaks=False)
    line_cols = ["line_no"]
    tables = {
        "crosswalk": single_line_table(
            sky.crosswalk, "n_crosswalk", line_cols, line_cols
        ),
        "bright_stars": single_line_table(
            sky.bright_stars, "n_stars", line_cols, line_cols
        ),
        "astrometry": single_line_table(
            sky.astrometry, "n_astrometry", ["hip", *line_cols], line_cols
        ),
        "star_clusters": single_line_table(
            sky.star_clusters, "n_clusters", ["cluster_id"]
        ),
        "star_names": DeliveryTable(
            files.names, "n_names", ["record_no"], ["record_no", "hr"]
        ),
    }
    count_exprs = {
        "crosswalk": {"n_without_hip": "count_if(hip is null)"},
        "bright_stars": {"n_ghosts": "count_if(is_ghost)"},
        "astrometry": {
            "n_without_position": "count_if(ra_deg is null)",
            "n_without_hd": "count_if(hd is null)",
        },
    }
    draft = _create_draft(files, output_dir)
    violations_df = files.violations(draft.write("rejected", files.rejected))
    if pins is not None:
        actual_counts_df = write_scratch_table(certified.count_source_records(sky))
        failed_pins_df = draft.write(
            "failed_pins", failed_pins(pins, sky, actual_counts_df)
        )
        draft.write(
            "unmet_counts", find_unmet_pinned_counts(failed_pins_df, actual_counts_df)
        )
        violations_df = violations_df.unionByName(as_violations(failed_pins_df))
    return _validate_and_publish(draft, files, violations_df, tables, count_exprs)


def _publish_seeds(
    files: CuratedFiles, output_dir: str, expected_counts: DataFrame | None
) -> Release:
    # Include `doc_no` in the scope so the flattened tables preserve the source file order.
    sky = Sky({"figure_docs": files.figures.accepted}, scope=(*DELIVERY_KEY, "doc_no"))
    position_cols = ["record_no", "line_no"]
    doc_cols = ["doc_no"]
    tables = {
        "book_entries": DeliveryTable(
            files.entries.accepted, "n_entries", ["record_no"], position_cols
        ),
        "constellations": DeliveryTable(
            sky.constellations, "n_constellations", doc_cols, doc_cols
        ),
        "strokes": DeliveryTable(
            sky.strokes, "n_strokes", [*doc_cols, "stroke_seq"], doc_cols
        ),
        "stroke_points": DeliveryTable(
            sky.stroke_points.drop("stroke", "comment"),
            "n_points",
            [*doc_cols, "stroke_seq", "point_order"],
            doc_cols,
        ),
        "placements": DeliveryTable(
            files.placements.accepted,
            "n_placements",
            ["record_no"],
            [*position_cols, "kind"],
        ),
    }
    placement_kinds = {
        "n_anchored": "anchor",
        "n_from_cluster": "cluster",
        "n_reason": "reason",
    }
    count_exprs = {
        "placements": {
            column: f"count(distinct baily) filter (where kind = '{kind}')"
            for column, kind in placement_kinds.items()
        }
    }
    draft = _create_draft(files, output_dir)
    violations_df = files.violations(draft.write("rejected", files.rejected))
    if expected_counts is not None:
        mismatches_df = certified.unmet_counts(
            expected_counts, certified.seed_counts(files.sky)
        )
        mismatches_df = draft.write("unmet_counts", mismatches_df)
        violations_df = violations_df.unionByName(
            certified.as_seed_violations(mismatches_df)
        )
    return _validate_and_publish(draft, files, violations_df, tables, count_exprs)


def _create_draft(files: UpstreamFiles | CuratedFiles, output_dir: str) -> Draft:
    """Create a draft of the next release, dropping optional reports left by earlier runs."""
    draft = open_release(files.inventory.sparkSession, output_dir).next()
    for report in ("failed_pins", "unmet_counts"):
        draft.tables.pop(report, None)
    return draft


def _validate_and_publish(
    draft: Draft,
    files: UpstreamFiles | CuratedFiles,
    violations_df: DataFrame,
    tables: Mapping[str, DeliveryTable],
    count_exprs: Mapping[str, Mapping[str, str]],
) -> Release:
    """Determine every delivery's validation status, then publish the tables of those that pass."""
    tasks = {
        "violations": lambda: draft.write("violations", violations_df),
        "sizes": lambda: materialize(
            _count_by_delivery(files.inventory, tables, count_exprs)
        ),
    }
    reports = run_in_parallel(draft.spark, tasks)
    summary_df = draft.write(
        "summary", _summarize_deliveries(reports["sizes"], reports["violations"])
    )
    return publish_by_delivery(draft, tables, summary_df.where("published"))


def _count_by_delivery(
    inventory_df: DataFrame,
    tables: Mapping[str, DeliveryTable],
    count_exprs: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Return one row of counts per delivery and table, plus an ID-only row for each delivery."""
    table_counts = (
        table.rows.groupBy("delivery_id").agg(
            *named(**{table.count: "count(*)"}, **count_exprs.get(name, {}))
        )
        for name, table in tables.items()
    )
    return union_all(
        [inventory_df.select("delivery_id"), *table_counts], fill_missing=True
    )


def _summarize_deliveries(counts_df: DataFrame, violations_df: DataFrame) -> DataFrame:
    """Return each delivery's validation status, with its record counts if it passes."""
    is_valid = "count(problem) = 0"
    count_exprs = {
        name: f"if({is_valid}, coalesce(sum({name}), 0), null)"
        for name in counts_df.drop("delivery_id").columns
    }
    return (
        union_all([counts_df, violations_df], fill_missing=True)
        .groupBy("delivery_id")
        .agg(
            *named(
                published=is_valid, n_violations="coalesce(sum(n), 0)", **count_exprs
            )
        )
    )


def _read_published_tables(
    spark: SparkSession,
    releases: Iterable[Release],
    reader: Callable[[Release, str], DataFrame],
) -> dict[str, DataFrame]:
    """Read all tables of the releases and join the stroke labels back onto `stroke_points`."""
    tasks = {
        name: partial(reader, release, name)
        for release in releases
        for name in release.meta["schemas"]
    }
    tables = run_in_parallel(spark, tasks)
    join_keys = [*DELIVERY_KEY, *figures.STROKE_KEY]
    return tables | {
        "stroke_points": tables["stroke_points"].join(tables["strokes"], join_keys)
    }


def _read_deduplicated(
    release: Release, name: str, delivery_id: int | None = None
) -> DataFrame:
    """Read a published table, keeping the first record per key if it is in `_DEDUP_KEYS`."""
    if name not in _DEDUP_KEYS:
        return read_published(release, name, delivery_id)
    df = read_published(release, name, delivery_id, with_place=True)
    first_record = f"min_by(struct({', '.join(df.drop('place').columns)}), place)"
    grouped = df.groupBy(*DELIVERY_KEY, _DEDUP_KEYS[name])
    return grouped.agg(*named(record=first_record)).select("record.*")
