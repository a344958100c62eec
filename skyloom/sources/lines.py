"""Read delivery files as numbered lines: `delivery_id`, `file_kind`, `line_no` and `line`."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyloom.functions.sql import named
from skyloom.functions.text import extract_or_null
from skyloom.operators.joins import lookup
from skyloom.runtime import materialize, parallelism, write_scratch_table
from skyloom.sources import files
from skyloom.sources.tables import read_table

# File kinds in a delivery, grouped by encoding. ASCII files are read as Latin-1, its superset.
LATIN_1_KINDS = ("crosswalk", "bright", "astrometry", "clusters")
CSV_KINDS = ("names", "entries", "placements")
FILE_KINDS = (*LATIN_1_KINDS, *CSV_KINDS, "figures")

_FILE_PATH_PATTERN = rf"[/=]([0-9]{{1,18}})/({'|'.join(FILE_KINDS)})(?:\.[^/]*)?\z"
_FILE_COLUMNS = (
    f"cast({extract_or_null('_metadata.file_path', _FILE_PATH_PATTERN, 1)} as bigint) as delivery_id",
    f"{extract_or_null('_metadata.file_path', _FILE_PATH_PATTERN, 2)} as file_kind",
)


@dataclass(frozen=True)
class Parsed:
    """Parser output containing both accepted and rejected rows.

    Every row has a `delivery_id`, a `line_no` and a `problem`, which is null for accepted rows.
    """

    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.rows.where("problem is null").drop("problem")

    @property
    def rejected(self) -> DataFrame:
        return self.rows.where("problem is not null").select(
            "delivery_id", "line_no", "problem"
        )

    def materialized(self) -> "Parsed":
        """Write to a scratch table so parsing runs once and downstream reads can prune columns."""
        return Parsed(write_scratch_table(self.rows))


def filter_lines_by_kind(raw_lines_df: DataFrame, file_kind: str) -> DataFrame:
    return raw_lines_df.where(f"file_kind = '{file_kind}'").drop("file_kind")


def read_deliveries(spark: SparkSession, folder: str, *file_kinds: str) -> DataFrame:
    """Read lines from `raw_lines.parquet` in `folder`, falling back to the delivery files.

    If given, `file_kinds` limits which files are opened. It does not apply to the table, which
    must be filtered with `filter_lines_by_kind`.
    """
    if _has_line_table(spark, folder):
        return read_table(spark, folder, "raw_lines")
    return read_delivery_files(spark, folder, file_kinds or FILE_KINDS)


def build_delivery_inventory(
    raw_lines_df: DataFrame, folder: str | None = None
) -> DataFrame:
    """Return one row per `delivery_id` with the file `kinds` present in its lines.

    If the source `folder` is given, also include deliveries for which no file was read.
    """
    spark = raw_lines_df.sparkSession
    inventory_df = raw_lines_df.select("delivery_id", "file_kind")
    if folder and not _has_line_table(spark, folder):
        files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
        delivery_files_df = files_df.selectExpr(*_FILE_COLUMNS).where(
            "file_kind is not null"
        )
        inventory_df = inventory_df.unionByName(
            delivery_files_df.select("delivery_id"), allowMissingColumns=True
        )
    return inventory_df.groupBy("delivery_id").agg(
        *named(kinds="collect_set(file_kind)")
    )


def read_delivery_files(
    spark: SparkSession, folder: str, file_kinds: Sequence[str] = FILE_KINDS
) -> DataFrame:
    """Number and decode the lines of `<folder>/<delivery id>/<file kind>[.<extension>][.gz]`.

    Large files are read in multiple splits. Lines are numbered within each split, then offset by
    the line counts of the preceding splits. A byte order mark is excluded from the first line.
    """
    file_glob = "{" + ",".join(f"{kind},{kind}.*" for kind in file_kinds) + "}"
    raw_df = spark.read.text(
        folder, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=file_glob
    )
    raw_df = raw_df.selectExpr(
        *_FILE_COLUMNS,
        "_metadata.file_name",
        "_metadata.file_block_start as split_start",
        "monotonically_increasing_id() as position",
        "value",
    )
    # Positions depend on the input splits, so materialize them before they are used twice.
    # A gzipped file is a single split, so repartition to parallelize downstream stages.
    repartitioned_df = raw_df.where("file_kind is not null").repartition(
        parallelism(spark), "position"
    )
    raw_df = materialize(repartitioned_df)
    split_keys = ["delivery_id", "file_kind", "file_name", "split_start"]
    offsets_df = (
        raw_df.groupBy(*split_keys)
        .agg(*named(n_lines="count(*)", last_position="max(position)"))
        .selectExpr(
            *split_keys,
            """sum(n_lines) over (partition by delivery_id, file_kind
                order by file_name, split_start) - last_position as offset""",
        )
    )
    decode_expr = f"""if(file_kind in {LATIN_1_KINDS},
        decode(cast(value as binary), 'ISO-8859-1'), make_valid_utf8(value))"""
    # In CSV a carriage return may be part of a quoted field, so leave it for the CSV parser.
    line_expr = rf"if(file_kind in {CSV_KINDS}, {decode_expr}, regexp_replace({decode_expr}, r'\r\z', ''))"
    return lookup(raw_df, offsets_df, split_keys, "inner").selectExpr(
        "delivery_id",
        "file_kind",
        "position + offset as line_no",
        f"{line_expr} as line",
    )


def _has_line_table(spark: SparkSession, folder: str) -> bool:
    return files.exists(spark, f"{folder}/raw_lines.parquet")
