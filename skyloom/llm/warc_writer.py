"""Write web pages as WARC archives with deduplicated payloads."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from skyloom.functions.sql import named
from skyloom.llm.steps import iter_chunk_ranges, stored
from skyloom.llm.warc_records import format_record, payload_digest
from skyloom.operators.joins import lookup
from skyloom.sources import files

MAX_FILE_BYTES = 1 << 30

_MANIFEST_SCHEMA = "path string, size long, n_records long"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
# Reserved URI characters and "%" have special meaning, so they are not percent-encoded.
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compressed: bool = True,
    max_file_bytes: int = MAX_FILE_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new folder and return the manifest.

    The payload is the full HTML in UTF-8, or empty if null. Among pages with identical payloads of
    at least `min_revisit_bytes`, the one with the highest id is written as a response and the rest
    as revisits that refer to it. Duplicate rows produce duplicate records, different payloads with
    the same id are handled independently, and a row with a null id is always a response. A missing
    URL is written as "about:blank". Other columns are ignored, and empty input writes no archives.

    Each task attempt writes its own files, and the manifest lists only those from committed
    attempts, so a lost executor cannot duplicate or truncate a record.
    """
    spark = pages.sparkSession
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    payloads = pages.selectExpr(
        "bigint(page_id) as page_id", "url", "binary(coalesce(html, '')) as payload"
    ).selectExpr("*", "unhex(sha2(payload, 256)) as digest")
    eligible = payloads.where(
        f"page_id is not null and length(payload) >= {min_revisit_bytes}"
    )
    digests = stored(eligible.select("page_id", "digest"))
    responses = (
        digests.groupBy("digest")
        .agg(*named(original="max(page_id)", lowest="min(page_id)"))
        .where("lowest < original")
    )
    revisits = stored(
        lookup(digests, responses, ["digest"], "inner")
        .where("page_id < original")
        .select("page_id", "digest", "original")
        .distinct()
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    folder_uri = fs.makeQualified(hadoop_path).toUri().toASCIIString()
    write = partial(_write_files, folder_uri, date, compressed, max_file_bytes)
    fs.mkdirs(hadoop_path)
    records = lookup(payloads, revisits, ["page_id", "digest"], scatter_by="url").drop(
        "digest"
    )
    records.mapInArrow(write, _MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")
    return read_archive_manifest(spark, folder)


def read_archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return `path`, `size` and `n_records` for each file `write_archives` committed in `folder`."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def _write_files(
    folder: str,
    date: str,
    compressed: bool,
    max_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records = (
        format_record(*_build_page_record(date, **page), compressed)
        for batch in batches
        for start, stop in iter_chunk_ranges(batch["payload"])
        for page in batch[start:stop].to_pylist()
    )
    for first_record in records:
        path = f"{folder}/{uuid.uuid4().hex}.warc{'.gz' if compressed else ''}"
        fs, fs_path = FileSystem.from_uri(path)
        size = n_records = 0
        with fs.open_output_stream(
            fs_path, compression=None, buffer_size=1 << 20
        ) as file:
            for record in chain([first_record], records):
                size, n_records = size + file.write(record), n_records + 1
                if size >= max_bytes:
                    break
        yield pa.record_batch(
            {"path": [path], "size": [size], "n_records": [n_records]}
        )


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> tuple[dict[str, str], bytes]:
    digest = payload_digest(payload)

    def build_record_id(page_key: int | str | None) -> str:
        return (
            f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_key!r}/{digest}').urn}>"
        )

    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": build_record_id(url if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields["Page-ID"] = str(page_id)
    header = _HTTP_HEADER.format(len(payload)).encode()
    if original is None:
        return fields, header + payload
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(original),
    }
    return fields | revisit_fields, header
