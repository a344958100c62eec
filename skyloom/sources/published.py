"""Publish and read CSV or JSON tables partitioned by delivery.

    <root>/<format>/run=<run>/table=<name>/delivery_id=<id>/part-*

Each run writes the deliveries that passed validation to its own folder. The release's `deliveries`
table maps each delivery to the run holding its current files, so all tables of a delivery are
updated atomically and those of a failed delivery are left unchanged.
"""

import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyloom.functions.sql import literal
from skyloom.runtime import run_in_parallel
from skyloom.sources.store import Draft, MissingTableError, Release
from skyloom.sources.tables import READ_OPTIONS, write_files

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_LOCK = threading.Lock()


@dataclass(frozen=True)
class DeliveryTable:
    """An output table's rows across all deliveries, with its write settings.

    `order` is the sort order of the files, and `unwritten` lists sort-only columns that are dropped
    before writing. `count` names the delivery summary column holding the table's row count. CSV
    files are splittable if their string values contain no `line_breaks`.
    """

    rows: DataFrame
    count: str
    order: Sequence[str]
    unwritten: Sequence[str] = ()
    line_breaks: bool = True

    @property
    def content(self) -> DataFrame:
        return self.rows.drop("delivery_id", *self.unwritten)


def publish_by_delivery(
    draft: Draft,
    tables: Mapping[str, DeliveryTable],
    passed_df: DataFrame,
    file_format: str = "csv",
) -> Release:
    """Write and publish the tables for the deliveries listed in the summary `passed_df`."""
    run_id = draft.new_part()
    run_dir = f"{draft.root}/{file_format}/run={run_id}"

    def write_delivery_table(name: str) -> None:
        table = tables[name]
        df = table.rows.join(passed_df, "delivery_id", "left_semi")
        df = df.sort("delivery_id", *table.order).drop(*table.unwritten)
        write_files(df, f"{run_dir}/table={name}", file_format, ["delivery_id"])

    index_df = passed_df.selectExpr("delivery_id", f"'{run_id}' as run")
    steps = {name: partial(write_delivery_table, name) for name in tables}
    steps["index"] = partial(draft.upsert, "deliveries", index_df, ["delivery_id"])
    index_df = run_in_parallel(draft.spark, steps)["index"]
    if file_format == "csv":
        _write_header_only_files(run_dir, tables, passed_df)
    referenced_runs = (
        index_df.select("run").distinct().collect() if "runs" in draft.meta else []
    )
    return draft.publish(
        file_format=file_format,
        runs=sorted({run_id, *(row.run for row in referenced_runs)}),
        schemas={name: table.content.schema.toDDL() for name, table in tables.items()},
        splittable=[name for name, table in tables.items() if not table.line_breaks],
    )


def read_published(
    release: Release,
    name: str,
    delivery_id: int | None = None,
    with_place: bool = False,
) -> DataFrame:
    """Read a published table's current rows in place, for all deliveries or a single one.

    `with_place` adds a `place` sort key that reproduces the write order within a delivery.
    """
    index_df = release.table("deliveries")
    file_format = release.meta.get("file_format", "csv")
    base_path, run_ids, subfolder = (
        f"{release.root}/{file_format}",
        release.meta["runs"],
        f"table={name}",
    )
    if delivery_id is not None:
        run_ids = [
            row.run
            for row in index_df.where(f"delivery_id = {delivery_id:d}").collect()
        ]
        subfolder += f"/delivery_id={delivery_id}"
    if not run_ids:
        raise MissingTableError(
            f"delivery {delivery_id} is not published in {release.root}"
        )
    reader = release.spark.read.options(**READ_OPTIONS[file_format], basePath=base_path)
    if name in release.meta.get("splittable", ()):
        reader = reader.option("multiLine", "false")
    schema = (
        f"{release.meta['schemas'][name]}, run string, table string, delivery_id bigint"
    )
    with _limit_listing_parallelism(release.spark):
        df = reader.load(
            [f"{base_path}/run={run_id}/{subfolder}" for run_id in run_ids],
            file_format,
            schema,
        )
    if with_place:
        split_columns = "_metadata.file_name, _metadata.file_block_start"
        df = df.selectExpr(
            "*", f"struct({split_columns}, monotonically_increasing_id()) as place"
        )
    if len(run_ids) > 1:
        df = df.join(index_df, ["delivery_id", "run"], "left_semi")
    return df.selectExpr("delivery_id", "* except (delivery_id, run, table)")


def newest_run(release: Release) -> Release:
    """Return a copy of the release that restricts `read_published` to the latest run's files.

    All files of that run are current. Run IDs sort by release number.
    """
    return replace(release, meta=release.meta | {"runs": [max(release.meta["runs"])]})


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Cap partition discovery at one task per core. By default Spark uses one per delivery."""
    with _LISTING_LOCK:
        original_value = spark.conf.get(_LISTING_PARALLELISM_KEY)
        spark.conf.set(
            _LISTING_PARALLELISM_KEY,
            min(int(original_value), spark.sparkContext.defaultParallelism),
        )
        try:
            yield
        finally:
            spark.conf.set(_LISTING_PARALLELISM_KEY, original_value)


def _write_header_only_files(
    run_dir: str, tables: Mapping[str, DeliveryTable], passed_df: DataFrame
) -> None:
    """Write a header-only CSV file for each empty (table, delivery) partition."""
    stack_args = ", ".join(
        f"'{name}', {table.count}, {literal(','.join(table.content.columns))}"
        for name, table in tables.items()
    )
    headers_df = passed_df.selectExpr(
        "delivery_id", f"stack({len(tables)}, {stack_args}) as (table, n_rows, header)"
    )
    writer = (
        headers_df.where("n_rows = 0")
        .drop("n_rows")
        .write.partitionBy("table", "delivery_id")
    )
    # The header is written as one field; a tab separator keeps its commas from triggering quoting.
    writer.csv(run_dir, mode="append", sep="\t", lineSep="\n")
