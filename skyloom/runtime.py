"""Intermediate results that survive executor loss, and other runtime helpers."""

import atexit
import shutil
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from skyloom.sources import files

# Paths of the scratch tables created in this thread's innermost `scratch_scope`.
_SCOPED_TABLES: ContextVar[list[str]] = ContextVar("scoped tables")
_COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    # Predicate pushdown only skips whole pages. By default a numeric page spans 20,000 rows,
    # so a single match reads the text columns for all of them.
    "parquet.page.row.count.limit": "1000",
}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share: `spark.checkpoint.dir`.

    Only a session that runs on a single machine may leave it unset. It gets a temporary one,
    which is removed when the process ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="skyloom-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/skyloom-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a reliable checkpoint so it can be reused without recomputation."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def write_scratch_table(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Write `rows` to a temporary Parquet table and read it back.

    The table is deleted by its `scratch_scope` cleanup function or on application exit.
    Loops use this instead of `materialize`: a checkpoint inherits its plan's size estimate, which
    compounds across iterations, whereas a table has an accurate size and a cheap row count.
    A `compact` table is slower to write but much smaller for text data.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.options(**(_COMPACT_PARQUET_OPTIONS if compact else {})).parquet(path)
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    _SCOPED_TABLES.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Yield a function that deletes the block's scratch tables. Call it after their last read."""
    paths = []

    def cleanup() -> None:
        while paths:
            _remove_scratch_dir(spark, paths.pop())

    token = _SCOPED_TABLES.set(paths)
    try:
        yield cleanup
    finally:
        _SCOPED_TABLES.reset(token)


@contextmanager
def staged(
    rows: DataFrame, spark: SparkSession, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Stage `rows` as a Parquet table, yield it as read by `spark`, and delete it on exit."""
    path = new_scratch_path(spark, "batch")
    rows.write.partitionBy(*partition_by).parquet(path)
    try:
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        _remove_scratch_dir(spark, path)


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for a CPU-bound step."""
    cores = spark.sparkContext.defaultParallelism
    if _is_local_mode(spark):
        return cores
    # The cluster may still be scaling up, so its current core count is only a lower bound.
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def run_in_parallel(
    spark: SparkSession, steps: Mapping[str, Callable[[], Any]]
) -> dict[str, Any]:
    """Run independent steps concurrently to keep the cluster busy, and return results by name."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union `dfs` by column name, optionally filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _remove_scratch_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
