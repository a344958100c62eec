"""Release pipeline from raw files to viewer payloads, for deliveries that pass every stage."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.functions.sql import named
from skyloom.jobs import payload
from skyloom.jobs.deliveries import DeliveryBuild, build_from_raw_files
from skyloom.jobs.warehouse import DataTests
from skyloom.plans.sky import Sky
from skyloom.quality import certified, columns, models, pins
from skyloom.runtime import run_in_parallel, union_all
from skyloom.sources.published import read_published
from skyloom.sources.store import Release, open_release
from skyloom.sources.tables import read_table, write_table

STAGES = ("sources", "seeds", "tests", "payload")
CERTIFICATE_TABLES = {
    "source_pins": "delivery_pins",
    "seed_counts": "seed_counts",
    "payload_counts": "payload_counts",
}
RELEASE_TESTS: DataTests = {
    "required": columns.required_values,
    "repeated": lambda sky: columns.unique_keys(sky).where("is_error"),
    "unmatched": columns.key_sets,
    "bad_placements": pins.placements_resolve,
    "no_reason": models.unexplained_members,
    "no_scene": models.unframed_constellations,
    "bad_links": models.bad_links,
}


@dataclass(frozen=True)
class DeliveryRelease:
    """Outputs of a release run: the build, test results (failing rows, `verdicts`) and payloads."""

    build: DeliveryBuild
    tests: Release
    payloads: Release

    def report(self) -> DataFrame:
        """Return the test results, with record counts for each payload released by this run."""
        payload_counts = payload.count_delivery_payloads(self.payloads).selectExpr(
            "*", "true as released"
        )
        unmet_df = (
            _get_unmet_expectations(self.payloads)
            .select("delivery_id")
            .distinct()
            .selectExpr("*", "1 as unmet")
        )
        results_df = self.tests.table("verdicts").join(unmet_df, "delivery_id", "left")
        results_df = results_df.withColumn(
            "released", F.expr("released and unmet is null")
        )
        return results_df.drop("unmet").join(
            payload_counts, ["delivery_id", "released"], "left"
        )

    def unmet_counts(self) -> DataFrame:
        """Return this run's unmet certified counts: `name`, `expected`, `found` and `stage`."""
        stage_releases = {"sources": self.build.extracts, "seeds": self.build.seeds}
        return union_all(
            _get_unmet_expectations(release).selectExpr("*", f"'{stage}' as stage")
            for stage, release in (stage_releases | {"payload": self.payloads}).items()
        )

    def outcomes(self) -> DataFrame:
        """Return each delivery's first failed stage in `STAGES` as `stopped_at` (null if released).

        `failed_counts` lists the names of that stage's unmet counts, sorted alphabetically.
        """
        stage_results = {
            "sources": self.build.extracts.table("summary").select(
                "delivery_id", "published"
            ),
            "seeds": self.build.seeds.table("summary").select(
                "delivery_id", "published"
            ),
            "tests": self.tests.table("verdicts").select("delivery_id", "released"),
        }
        failure_dfs = [
            df.toDF("delivery_id", "passed").selectExpr(
                "*", f"if(passed, null, '{stage}') as stage"
            )
            for stage, df in stage_results.items()
        ]
        first_failed_stage = f"min_by(stage, array_position(array{STAGES}, stage))"
        unmet_names = f"filter(collect_set(struct(stage, name)), unmet -> unmet.stage = {first_failed_stage}).name"
        return (
            union_all([*failure_dfs, self.unmet_counts()], fill_missing=True)
            .groupBy("delivery_id")
            .agg(
                *named(
                    stopped_at=first_failed_stage,
                    failed_counts=f"sort_array(array_compact({unmet_names}))",
                )
            )
        )


def release_deliveries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    alphabet_dir: str | None = None,
    title: str = payload.DEFAULT_TITLE,
    credits: Sequence[str] = payload.DEFAULT_CREDITS,
    source_pins: DataFrame | None = None,
    seed_counts: DataFrame | None = None,
    payload_counts: DataFrame | None = None,
) -> DeliveryRelease:
    """Run `build_from_raw_files`, then test and export to `<output_dir>/tests` and `/payloads`.

    A delivery is released only if its files pass validation, its sources, linking models and
    stored gold tables pass every test, and it meets its certified counts: `source_pins` (see
    `quality.delivery_pins`), `seed_counts` and `payload_counts` (see `quality.certified`). Each
    stage validates before overwriting anything, and a failed delivery keeps its previous payload.
    """
    build = build_from_raw_files(
        spark, input_dir, output_dir, alphabet_dir, source_pins, seed_counts
    )
    test_results = _run_tests(build, open_release(spark, f"{output_dir}/tests"))
    passed_df = test_results.table("verdicts").where("released")
    payloads = payload.export_delivery_payloads(
        build.gold, passed_df, f"{output_dir}/payloads", title, credits, payload_counts
    )
    return DeliveryRelease(build, test_results, payloads)


def certify(spark: SparkSession, output_dir: str, certificate_dir: str) -> None:
    """Write the record counts of everything currently published in `output_dir` to a new folder.

    The resulting tables are regular inputs that curators may edit before the next edition.
    """
    extracts, seeds, payloads = (
        open_release(spark, f"{output_dir}/{stage}")
        for stage in ("extracts", "seeds", "payloads")
    )
    source_sky, seed_sky = (
        Sky(load=partial(read_published, release)) for release in (extracts, seeds)
    )
    seed_sky = seed_sky.using(figure_docs=read_published(seeds, "constellations"))
    source_counts = certified.count_source_records(
        source_sky, extracts.table("deliveries")
    )
    source_pins = source_counts.selectExpr(
        "delivery_id",
        "if(name = 'names', 'min_names', 'count') as kind",
        "nullif(name, 'names') as label",
        "n",
    )
    map_entries = ", ".join(f"'{name}', n_{name}" for name in certified.PAYLOAD_COUNTS)
    tables = {
        "source_pins": source_pins,
        "seed_counts": certified.seed_counts(seed_sky, seeds.table("deliveries")),
        "payload_counts": payload.count_delivery_payloads(payloads).selectExpr(
            "delivery_id", f"explode(map({map_entries})) as (name, n)"
        ),
    }
    tasks = {
        arg_name: partial(
            write_table, df, certificate_dir, CERTIFICATE_TABLES[arg_name]
        )
        for arg_name, df in tables.items()
    }
    run_in_parallel(spark, tasks)


def read_certificate(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the `CERTIFICATE_TABLES` present in `folder` as kwargs for `release_deliveries`."""
    tables = {}
    for arg_name, table_name in CERTIFICATE_TABLES.items():
        with suppress(FileNotFoundError):
            tables[arg_name] = read_table(spark, folder, table_name)
    if not tables:
        raise FileNotFoundError(
            f"{folder} holds none of {', '.join(CERTIFICATE_TABLES.values())}"
        )
    return tables


def _get_unmet_expectations(release: Release) -> DataFrame:
    if "unmet_counts" in release.tables:
        return release.table("unmet_counts")
    return release.spark.createDataFrame([], certified.UNMET_COUNTS_SCHEMA).limit(0)


def _run_tests(build: DeliveryBuild, earlier: Release) -> Release:
    draft, sky = earlier.replacement(), build.sky
    tasks = {
        name: partial(draft.write, name, test(sky))
        for name, test in RELEASE_TESTS.items()
    }
    failure_dfs = (
        failed_df.selectExpr("delivery_id", f"'{name}' as test")
        for name, failed_df in run_in_parallel(draft.spark, tasks).items()
    )
    count_exprs = {f"n_{name}": f"count_if(test = '{name}')" for name in RELEASE_TESTS}
    results_df = (
        union_all([build.deliveries, *failure_dfs], fill_missing=True)
        .groupBy("delivery_id")
        .agg(*named(released="count(test) = 0", **count_exprs))
    )
    draft.write("verdicts", results_df)
    return draft.publish(gold_release=build.gold.number)
