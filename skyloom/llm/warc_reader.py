"""Read WARC archives in parallel from arbitrary byte ranges, without an index.

A payload may contain bytes that look like a record, so a task that starts mid-file cannot trust
the first magic bytes it finds. Each task therefore only lists candidate records, each with the
offset at which the next record would start. The real records are those reachable along this chain
from the start of the file, and pointer jumping finds them in a logarithmic number of passes.

Tasks open files with PyArrow, which supports shared filesystems, HDFS and common object stores.
"""

import io
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from skyloom.llm.steps import stored
from skyloom.llm.warc_records import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    Record,
    payload_digest,
    read_record,
)
from skyloom.operators.joins import lookup
from skyloom.runtime import parallelism

SPLIT_BYTES = 8 << 20

_SPLITS_PER_TASK = 16
_CANDIDATE_SCHEMA = pa.schema(
    {"path": pa.string()}
    | dict.fromkeys(["size", "offset", "successor", "exit"], pa.int64())
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` and `size` of the .warc and .warc.gz files in `folder`."""
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    files = reader.format("binaryFile").load(folder)
    return files.selectExpr("_metadata.file_path as path", "length as size")


def read_archives(
    archives: DataFrame, with_payloads: bool = True, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read one row per record from the files that `archives` lists by `path` and `size`.

    `payload_bytes` and `payload_digest` are computed from the bytes read; `payload` is null unless
    `with_payloads` is set. A record may be longer than a split. Files ending in .gz must have one
    gzip member per record. If a file's record chain breaks, one row with `record_type` "damaged"
    reports the offset, and the rest of that file is skipped. Empty files and rows with nulls
    produce no records, and a file that is listed twice is read once.
    """
    archives = (
        archives.select("path", "size")
        .where("path is not null and size > 0")
        .distinct()
    )
    n_splits = f"ceil(size / {split_bytes})"
    total_splits, max_splits = archives.selectExpr(
        f"sum({n_splits})", f"max({n_splits})"
    ).first()
    n_tasks = max(
        parallelism(archives.sparkSession), (total_splits or 0) // _SPLITS_PER_TASK
    )
    splits = archives.selectExpr(
        "*", f"explode(sequence(0L, size - 1, {split_bytes}L)) as start"
    )
    scan = partial(_find_candidates, split_bytes)
    candidates = splits.repartition(n_tasks).mapInArrow(
        scan, from_arrow_schema(_CANDIDATE_SCHEMA)
    )
    start_offsets = _find_split_start_offsets(
        archives, stored(candidates), max_splits or 1
    )
    read = partial(_read_splits, split_bytes, with_payloads)
    return start_offsets.repartition(n_tasks).mapInArrow(
        read, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns and `refers_to` page id from the referenced response.

    These columns are null for a revisit whose response is not in `records`.
    """
    records = stored(records)
    payload_cols = ["payload_bytes", "payload_digest", "payload"]
    revisits = records.where("record_type = 'revisit'").drop(*payload_cols)
    responses = (
        records.where("record_type = 'response'")
        .selectExpr("record_id as refers_to_id", "page_id as refers_to", *payload_cols)
        .join(revisits.select("refers_to_id").distinct(), "refers_to_id", "left_semi")
        .dropDuplicates(["refers_to_id"])
    )
    resolved = lookup(revisits, responses, ["refers_to_id"], scatter_by="record_id")
    non_revisits = records.where("record_type is distinct from 'revisit'")
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _find_split_start_offsets(
    archives: DataFrame, candidates: DataFrame, max_splits: int
) -> DataFrame:
    """Find the first `offset` in each split that is reachable from the start of its file.

    Each pass marks the targets of the offsets reached so far and doubles every pointer's jump.
    Only offsets that a split's chains exit to are included, which is about one per split.
    """
    key_cols = ["path", "size", "offset"]
    targets = candidates.where("exit < size").selectExpr(
        "path", "size", "exit as offset"
    )
    chain = (
        archives.selectExpr("path", "size", "0L as offset")
        .unionByName(targets.distinct())
        .join(candidates, key_cols, "left")
        .selectExpr(*key_cols, "exit as target", "offset = 0 as reached")
    )
    for _ in range((max_splits - 1).bit_length()):
        chain = stored(chain)
        marked = chain.where("reached").selectExpr(
            "path", "target as offset", "true as marked"
        )
        next_hops = chain.selectExpr("path", "offset as target", "target as further")
        chain = (
            chain.join(marked.distinct(), ["path", "offset"], "left")
            .join(next_hops, ["path", "target"], "left")
            .selectExpr(
                *key_cols,
                "further as target",
                "reached or marked is not null as reached",
            )
        )
    return chain.where("reached").select(*key_cols)


@contextmanager
def _open_archive(path: str) -> Iterator[BinaryIO]:
    fs, fs_path = FileSystem.from_uri(path)
    with io.BufferedReader(fs.open_input_file(fs_path), 1 << 20) as file:
        yield file


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())


def _find_candidates(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidate records with their `successor` and their chain's `exit` from the split."""
    for path, size, start in _rows(batches):
        compressed = path.endswith(".gz")
        magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
        successors, exits = {}, {}
        with _open_archive(path) as file:
            file.seek(start)
            buffer = file.read(split_bytes + len(magic) - 1)
            pos = len(buffer)
            while (pos := buffer.rfind(magic, 0, pos)) >= 0:
                if record := read_record(
                    file, size, start + pos, compressed, with_block=False
                ):
                    next_offset = successors[start + pos] = record.successor
                    exits_split = next_offset >= start + split_bytes
                    exits[start + pos] = (
                        next_offset if exits_split else exits.get(next_offset)
                    )
        file_cols = [[path] * len(exits), [size] * len(exits)]
        offset_cols = map(list, (successors, successors.values(), exits.values()))
        yield pa.record_batch([*file_cols, *offset_cols], _CANDIDATE_SCHEMA)


def _read_splits(
    split_bytes: int, with_payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path, size, offset in _rows(batches):
        stop = min((offset // split_bytes + 1) * split_bytes, size)
        rows = []
        with _open_archive(path) as file:
            while offset < stop:
                record = read_record(file, size, offset, path.endswith(".gz"))
                values = (
                    _record_to_row(record, with_payloads)
                    if record
                    else {"record_type": "damaged"}
                )
                rows.append({"path": path, "offset": offset} | values)
                offset = record.successor if record else stop
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(record: Record, with_payload: bool) -> dict:
    fields, payload = record.fields, record.payload
    page_id = fields.get("page-id", "")
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to_id": fields.get("warc-refers-to"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "payload_bytes": len(payload),
        "payload_digest": payload_digest(payload),
        "payload": payload if with_payload else None,
    }
