"""Serialise and parse WARC records (ISO 28500), uncompressed or as one gzip member each."""

import base64
import hashlib
import io
import re
import zlib
from typing import BinaryIO, NamedTuple

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_BLANK_LINE = b"\r\n\r\n"
_GZIP = 16 + zlib.MAX_WBITS
_VERSION_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")


class Record(NamedTuple):
    """Header fields keyed by lowercase name, the content block, and the next record's offset."""

    fields: dict[str, str]
    block: bytes | None
    successor: int

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header removed."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: dict[str, str], block: bytes, compressed: bool) -> bytes:
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    record = f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
    record += block + _BLANK_LINE
    return zlib.compress(record, zlib.Z_BEST_SPEED, _GZIP) if compressed else record


def read_record(
    file: BinaryIO, size: int, offset: int, compressed: bool, with_block: bool = True
) -> Record | None:
    """Read the record at `offset` in a file of `size` bytes; return None if it is malformed."""
    file.seek(offset)
    if not compressed:
        return _parse_record(file, size, with_block)
    decompressor = zlib.decompressobj(_GZIP)
    content = io.BytesIO()
    try:
        while not decompressor.eof and (chunk := file.read(io.DEFAULT_BUFFER_SIZE)):
            content.write(decompressor.decompress(chunk))
            if not PLAIN_MAGIC.startswith(content.getbuffer()[: len(PLAIN_MAGIC)]):
                return None
    except zlib.error:
        return None
    decompressed_size = content.tell()
    content.seek(0)
    record = (
        _parse_record(content, decompressed_size, with_block)
        if decompressor.eof
        else None
    )
    if not record or record.successor != decompressed_size:
        return None
    return record._replace(successor=file.tell() - len(decompressor.unused_data))


def _parse_record(file: BinaryIO, size: int, with_block: bool) -> Record | None:
    if not _VERSION_PATTERN.fullmatch(file.readline(16)):
        return None
    fields, name = {}, None
    while (line := file.readline().decode(errors="replace")) != "\r\n":
        if not line.endswith("\r\n"):
            return None
        if name and line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
            continue
        name, colon, value = line.partition(":")
        if not colon:
            return None
        name = name.lower()
        fields[name] = value.strip()
    if not _LENGTH_PATTERN.fullmatch(fields.get("content-length", "")):
        return None
    length = int(fields["content-length"])
    end = file.tell() + length
    if end + len(_BLANK_LINE) > size:
        return None
    block = file.read(length) if with_block else None
    file.seek(end)
    if file.read(len(_BLANK_LINE)) != _BLANK_LINE:
        return None
    return Record(fields, block, end + len(_BLANK_LINE))
