"""Read and write Parquet, CSV and JSON Lines tables. Reads always use an explicit schema."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from skyloom import __version__
from skyloom.schemas import SCHEMAS
from skyloom.sources import files

# CSV dialect: header, UTF-8, LF, minimal quoting, doubled inner quotes, null as an empty field.
_CSV_OPTIONS = {
    "header": "true",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {
    "parquet": {},
    # A multiline CSV file is not splittable and is read by a single task, so cap its row count.
    "csv": _CSV_OPTIONS | {"emptyValue": "", "maxRecordsPerFile": "1000000"},
    "json": {"ignoreNullFields": "false"},
}
READ_OPTIONS = {
    "parquet": {},
    "csv": _CSV_OPTIONS
    | {"multiLine": "true", "mode": "FAILFAST", "enforceSchema": "false"},
    "json": {"mode": "FAILFAST"},
}


def write_files(
    rows: DataFrame, path: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    """Write `rows` to a new folder, preserving row order within and across files."""
    writer = rows.write.format(file_format).options(**WRITE_OPTIONS[file_format])
    (writer.partitionBy(*partition_by) if partition_by else writer).save(path)


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    file_format: str,
    schema: StructType | str,
) -> DataFrame:
    """Read files in place, failing on malformed records or a mismatched CSV header."""
    reader = spark.read.format(file_format).options(**READ_OPTIONS[file_format])
    if file_format == "csv":
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        has_string_columns = any(
            isinstance(field.dataType, StringType) for field in parsed_schema
        )
        reader = reader.option("multiLine", has_string_columns)
    return reader.schema(schema).load(list(paths))


def find_table(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Return the path and format of `<name>.parquet` or `<name>.csv` (a file or a folder)."""
    for file_format in ("parquet", "csv"):
        path = f"{folder}/{name}.{file_format}"
        if files.exists(spark, path):
            return path, file_format
    raise FileNotFoundError(f"{folder} holds neither {name}.parquet nor {name}.csv")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table from `folder` using its declared schema."""
    path, file_format = find_table(spark, folder, name)
    return read_files(spark, [path], file_format, SCHEMAS[name])


def write_table(rows: DataFrame, folder: str, name: str) -> None:
    """Write a new input table to `folder`, conforming it to its declared schema."""
    write_files(
        rows.to(StructType.fromDDL(SCHEMAS[name])),
        f"{folder}/{name}.parquet",
        "parquet",
    )


def fingerprint_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> str:
    """Hash the library version and the path, size and mtime of each file in the named tables."""
    reader = spark.read.option("recursiveFileLookup", "true").format("binaryFile")
    files_df = reader.load([find_table(spark, folder, name)[0] for name in names])
    hash_expr = f"xxhash64(path, length, modificationTime, '{__version__}')"
    (digest,) = files_df.selectExpr(f"bit_xor({hash_expr})").first()
    return f"{(digest or 0) % 2**64:016x}"
