"""Shared helpers for building the operators' query plans."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from skyloom.llm.arrays import batch_ranges_by_weight
from skyloom.operators.joins import lookup
from skyloom.runtime import scratch_scope, write_scratch_table

# Vectorised code uses dozens of bytes of memory per byte of text, so process text in small chunks.
_CHUNK_SIZE = 1 << 20
_ROW_OVERHEAD = 32
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_HASH_JOIN_THRESHOLD_CONF = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def stored(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Materialise `rows` in the shared scratch directory and clean up the resulting shuffle files."""
    with _temporary_conf(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return write_scratch_table(rows, compact)


def hash_joining(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transform so that the joins it executes use shuffled hash joins where safe.

    Spark skips the sort when no partition on the build side exceeds the advisory partition size.
    """

    @wraps(step)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        with _temporary_conf(
            spark, _HASH_JOIN_THRESHOLD_CONF, spark.conf.get(_PARTITION_SIZE_CONF)
        ):
            return step(rows, *args, **kwargs)

    return wrapper


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def tidy(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transform to materialise its result and delete its intermediate scratch tables."""

    @wraps(step)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        with scratch_scope(rows.sparkSession) as cleanup:
            result = step(rows, *args, **kwargs)
        result = stored(result)
        cleanup()
        return result

    return wrapper


def column(name: str) -> Column:
    """Reference a column by its exact name, quoting any special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def passthrough_columns(
    rows: DataFrame, added_cols: Sequence[str], keep: Sequence[str] | None = None
) -> list[str]:
    """Return the columns in `keep` (default: all), excluding those replaced by `added_cols`."""
    return [
        name
        for name in (rows.columns if keep is None else keep)
        if name.lower() not in added_cols
    ]


def pack_columns(names: Sequence[str]) -> Column:
    """Pack the caller's columns into a `given` struct to avoid collisions with internal columns."""
    # Parquet does not support empty structs.
    return (F.struct(*map(column, names)) if names else F.lit(0)).alias("given")


def unpack_columns(names: Sequence[str]) -> list[Column]:
    """Return the column expressions that reverse `pack_columns`."""
    return [F.col("given")[name].alias(name) for name in names]


def pack_metadata(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and a `given` struct of every column except `text`."""
    return docs.select(
        "doc_id",
        "text",
        pack_columns([name for name in docs.columns if name != "text"]),
    )


def unpack_metadata(names: Sequence[str]) -> list[Column]:
    """Return the column expressions that reverse `pack_metadata`, in the order of `names`."""
    return [
        F.col(name) if name == "text" else F.col("given")[name].alias(name)
        for name in names
    ]


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is null or not in `excluded_df`.

    The ids are materialised first, so Spark knows their size and can avoid shuffling the text when
    there are few of them.
    """
    excluded_ids = stored(excluded_df.select("doc_id").distinct())
    packed_df = docs.select("doc_id", pack_columns(docs.columns))
    return lookup(
        packed_df, excluded_ids, ["doc_id"], "left_anti", scatter_by="given.text"
    ).select("given.*")


def let(name: str, value: str, body: str) -> str:
    """Build a SQL expression that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def iter_chunk_ranges(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Yield index ranges of about a million bytes or list elements, never splitting a value."""
    sizes = (
        values.value_lengths()
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return batch_ranges_by_weight(
        sizes.fill_null(0).to_numpy() + _ROW_OVERHEAD, _CHUNK_SIZE
    )


def derive_columns(
    rows: DataFrame,
    source_col: str,
    compute: Callable[[pa.Array], Sequence],
    added_schema: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Apply `compute` to `source_col` and append its output to the passthrough columns.

    `added_schema` declares the new columns as DDL. No shuffle is needed. Invalid UTF-8 bytes in a
    string source column are replaced with U+FFFD.
    """
    new_fields = StructType.fromDDL(added_schema)
    passthrough_cols = passthrough_columns(rows, new_fields.names, keep)
    input_cols = (
        passthrough_cols
        if source_col in passthrough_cols
        else [*passthrough_cols, source_col]
    )
    input_df = rows.select(*map(column, input_cols))
    if isinstance(input_df.schema[source_col].dataType, StringType):
        input_df = input_df.withColumn(source_col, F.make_valid_utf8(source_col))
    output_schema = StructType(
        [*input_df.schema.fields[: len(passthrough_cols)], *new_fields]
    ).toNullable()
    output_cols = output_schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in iter_chunk_ranges(batch[source_col]):
                chunk = batch[start:stop]
                yield pa.record_batch(
                    [
                        *chunk.columns[: len(passthrough_cols)],
                        *compute(chunk[source_col]),
                    ],
                    output_cols,
                )

    return input_df.mapInArrow(process_partition, output_schema)
