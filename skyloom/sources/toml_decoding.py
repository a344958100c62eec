"""Executor-side TOML parsing: decode each chunk of text into typed tables."""

import tomllib
from collections.abc import Collection, Iterator

import pyarrow as pa

from skyloom.runtime import register_module_by_value

register_module_by_value(__name__)

_MULTILINE_STRING_DELIMITERS = ('"""', "'''")


def decode_pieces(
    batches: Iterator[pa.RecordBatch],
    table: str,
    optional: Collection[str],
    result: pa.StructType,
) -> Iterator[pa.RecordBatch]:
    """Replace the `text` column with a `decoded` struct of type `result`."""
    tables_type = result.field("tables").type
    for batch in batches:
        chunks = zip(batch["text"].to_pylist(), batch["is_last"].to_pylist())
        decoded = [
            _decode_chunk(text, is_last, table, tables_type, optional)
            for text, is_last in chunks
        ]
        yield batch.drop_columns(["text"]).append_column(
            "decoded", pa.array(decoded, result)
        )


def _decode_chunk(
    text: str, is_last: bool, table: str, tables_type: pa.ListType, optional
) -> dict:
    """Decode a chunk and record its cross-chunk dependencies.

    `needs` lists what to look for in later chunks: the delimiter of an unterminated string, or
    top-level keys they may extend. `offers` lists the delimiters and top-level keys in this chunk,
    to be matched against the `needs` of earlier chunks.
    """
    delimiters = [
        delimiter for delimiter in _MULTILINE_STRING_DELIMITERS if delimiter in text
    ]
    try:
        # Append the next chunk's opening header to check that it is valid after this chunk.
        document = tomllib.loads(text if is_last else f"{text}\n[[{table}]]")
        tables = document.pop(table, [])
        tables = _conform_to_schema(
            tables if is_last else tables[:-1], tables_type, table, optional
        )
    except (ValueError, RecursionError) as error:
        message = str(error)
        is_unterminated = message.endswith("(at end of document)")
        missing_delimiters = (
            ["'''" if "'''" in message else '"""'] if is_unterminated else []
        )
        return {
            "tables": [],
            "problem": message,
            "needs": missing_delimiters,
            "offers": delimiters,
        }
    top_level_keys = [f"key {key}" for key in document]
    return {
        "tables": tables,
        "problem": None,
        "needs": top_level_keys,
        "offers": delimiters + top_level_keys,
    }


def _conform_to_schema(
    value, data_type: pa.DataType, path: str, optional: Collection[str]
):
    """Project `value` onto the declared fields; raise on a missing required field or wrong type."""
    if value is None:
        if path in optional:
            return None
        raise ValueError(f"{path} is missing")
    if pa.types.is_struct(data_type) and type(value) is dict:
        return {
            field.name: _conform_to_schema(
                value.get(field.name), field.type, f"{path}.{field.name}", optional
            )
            for field in data_type
        }
    if pa.types.is_list(data_type) and type(value) is list:
        return [
            _conform_to_schema(item, data_type.value_type, path, optional)
            for item in value
        ]
    if type(value) is str and pa.types.is_string(data_type):
        return value
    if type(value) is int and pa.types.is_integer(data_type):
        if -(2 ** (data_type.bit_width - 1)) <= value < 2 ** (data_type.bit_width - 1):
            return value
    raise ValueError(f"{path} has the wrong type")
