import base64
import gzip
import hashlib
import random

import pytest

from skyloom.llm.warc_reader import list_archives, read_archives, resolve_revisits
from skyloom.llm.warc_writer import write_archives
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import assert_same_rows, make_df

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(block: bytes) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type:\r\n resource\r\nContent-Length: %d\r\n\r\n" % len(
        block
    )
    return header + block + b"\r\n\r\n"


@pytest.mark.parametrize("compressed", [False, True])
def test_round_trip_with_revisits(spark, tmp_path, compressed):
    long_text = generate_text(random.Random(1), 150_000)
    nested_warc = make_warc_record(b"inner").decode() * 200
    pages = [
        (1, "http://example.com/ä b\r\nX: y", "same 𝄞", 9),
        (9, None, "same 𝄞", None),
        *[(4, "http://example.com", "same 𝄞", 9)] * 2,
        (-2, None, None, 3),
        (3, None, "", None),
        (None, None, "same 𝄞", None),
        (5, None, long_text, None),
        (6, None, nested_warc, None),
    ]
    pages_df = add_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, [page[:3] for page in pages]),
        "payload",
        "original",
    )
    archives_df = write_archives(
        pages_df.coalesce(1), f"{tmp_path}/a b", 0, compressed, 100_000
    )
    assert archives_df.count() == 2
    records_df = resolve_revisits(read_archives(archives_df, split_bytes=70_000))

    def make_expected_row(page_id, _, html, refers_to):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if refers_to else "response"
        return page_id, record_type, refers_to, len(payload), digest, payload

    columns = [
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    ]
    assert_same_rows(
        records_df.select(*columns), [make_expected_row(*page) for page in pages]
    )
    assert (
        records_df.where("page_id = 1").first().url
        == "http://example.com/%C3%A4%20b%0D%0AX:%20y"
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, f"{tmp_path}/a b")


def test_reads_only_top_level_records(spark, tmp_path):
    rng = random.Random(2)
    # Payloads with embedded archives, plus one whose inner and outer records end at the same byte.
    tricky_payloads = [
        make_warc_record(b"x") * 9,
        make_warc_record(make_warc_record(b"deep") * 3),
        make_warc_record(b"tail")[:-4],
        b"WARC/1.1\r\n",
    ]
    tricky_payloads += [gzip.compress(make_warc_record(b"member")) * 4, b""]
    blocks = [rng.choice(tricky_payloads) for _ in range(24)]
    uncompressed = [make_warc_record(block) for block in blocks]
    files = {
        "a.warc": uncompressed,
        "b.warc.gz": [
            gzip.compress(record, compresslevel=0) for record in uncompressed
        ],
    }
    expected = []
    for filename, records in files.items():
        (tmp_path / filename).write_bytes(b"".join(records))
        offsets = [sum(map(len, records[:i])) for i in range(len(records))]
        expected += [
            (filename, offset, "resource", block)
            for offset, block in zip(offsets, blocks)
        ]
    # Deliberately truncated, corrupt and empty files.
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record(b"ok") + make_warc_record(tricky_payloads[0])[:-20]
    )
    (tmp_path / "junk.warc.gz").write_bytes(b"junk")
    (tmp_path / "empty.warc").touch()
    expected += [
        ("cut.warc", 0, "resource", b"ok"),
        ("junk.warc.gz", 0, "damaged", None),
    ]
    expected += [("cut.warc", len(make_warc_record(b"ok")), "damaged", None)]

    archives_df = list_archives(spark, str(tmp_path))
    records_df = read_archives(archives_df.union(archives_df), split_bytes=151)
    filename = "substring_index(path, '/', -1)"
    assert_same_rows(
        records_df.selectExpr(filename, "offset", "record_type", "payload"), expected
    )


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(i, None, "x" * (4 + i // 2)) for i in range(4)]
    )
    records_df = read_archives(
        write_archives(pages_df, f"{tmp_path}/out", min_revisit_bytes=5)
    )
    assert_same_rows(
        records_df.where("record_type = 'revisit'").select("page_id"), [(2,)]
    )


def test_preserves_distinct_payloads_with_duplicate_page_ids(spark, tmp_path):
    rows = [
        (1, "old", 2),
        (1, "new", 3),
        (1, "own", None),
        (2, "old", None),
        (3, "new", None),
    ]
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(page_id, None, html) for page_id, html, _ in rows]
    )
    records_df = resolve_revisits(
        read_archives(write_archives(pages_df, f"{tmp_path}/out"))
    )
    assert_same_rows(
        records_df.selectExpr("page_id", "string(payload)", "refers_to"), rows
    )


def test_handles_empty_input(spark, tmp_path):
    archives_df = write_archives(make_df(spark, PAGES_SCHEMA, []), f"{tmp_path}/out")
    assert resolve_revisits(read_archives(archives_df)).count() == 0
