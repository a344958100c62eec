"""Parse a TOML array of tables from numbered lines.

Large files are split before table headers into chunks that are decoded in parallel. Split points
are speculative: an apparent header may be inside a multi-line string, and two chunks may define the
same top-level key. Decoding detects these cases, and only the affected chunks are merged and
decoded again, so the result matches decoding the whole file at once.
"""

import re
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructType

from skyloom.functions.sql import literal, named
from skyloom.operators.ordered import concat_ordered
from skyloom.runtime import parallelism, write_scratch_table
from skyloom.sources.lines import Parsed
from skyloom.sources.toml_decoding import decode_pieces

CHUNK_LINES = 4096

_PRECEDING_ROWS_FRAME = "rows between unbounded preceding and 1 preceding"


def parse_toml_tables(
    lines_df: DataFrame,
    table: str,
    schema: str,
    optional: Collection[str] = (),
    piece_lines: int = CHUNK_LINES,
) -> Parsed:
    """Parse each `[[table]]` in each delivery's file into a row of `schema`, numbered by `doc_no`.

    Every field is required except the dotted paths in `optional`. A file that is invalid TOML or
    does not match the schema produces a single rejected row and no accepted rows.
    """
    lines_df = lines_df.selectExpr("*", f"line_no div {piece_lines} as block")
    header_pattern = literal(rf"\A[ \t]*\[\[[ \t]*{re.escape(table)}[ \t]*\]\]")
    splits_df = lines_df.groupBy("delivery_id", "block").agg(
        *named(
            cut=f"min(line_no) filter (where block > 0 and line rlike {header_pattern})"
        )
    )
    table_schema = StructType.fromDDL(schema)

    def split_and_decode(
        splits_df: DataFrame, chunk_keys_df: DataFrame | None = None
    ) -> DataFrame:
        return write_scratch_table(
            _decode_chunks(
                _split_into_chunks(lines_df, splits_df, chunk_keys_df),
                table,
                table_schema,
                optional,
            )
        )

    chunks_df = split_and_decode(splits_df)
    while not chunks_df.where("not is_last and size(needs) > 0").isEmpty():
        invalid_splits_df = write_scratch_table(_find_invalid_splits(chunks_df))
        if invalid_splits_df.isEmpty():
            break
        splits_df = write_scratch_table(
            splits_df.join(invalid_splits_df, "delivery_id", "left_semi")
            .join(invalid_splits_df, ["delivery_id", "cut"], "left")
            .selectExpr("delivery_id", "block", "if(joins is null, cut, null) as cut")
        )
        stale_df = invalid_splits_df.selectExpr(
            "delivery_id", "explode(array(joins, cut)) as piece"
        )
        chunks_df = chunks_df.join(stale_df, stale_df.columns, "left_anti").unionByName(
            split_and_decode(splits_df, stale_df)
        )
    return Parsed(_assign_doc_numbers(chunks_df))


def _split_into_chunks(
    lines_df: DataFrame, splits_df: DataFrame, chunk_keys_df: DataFrame | None
) -> DataFrame:
    """Concatenate lines between split points into `text`, keyed by first line number (`piece`)."""
    bounds_df = splits_df.selectExpr(
        "*",
        f"max(cut) over (partition by delivery_id order by block {_PRECEDING_ROWS_FRAME}) as earlier_cut",
        "max(cut) over (partition by delivery_id) as last_cut",
    )
    chunk_start_expr = "if(line_no >= cut, cut, earlier_cut)"
    lines_df = lines_df.join(bounds_df, ["delivery_id", "block"]).selectExpr(
        "*",
        f"coalesce({chunk_start_expr}, 1) as piece",
        f"{chunk_start_expr} <=> last_cut as is_last",
    )
    if chunk_keys_df is not None:
        lines_df = lines_df.join(chunk_keys_df, chunk_keys_df.columns, "left_semi")
    return (
        lines_df.repartition(parallelism(lines_df.sparkSession), "delivery_id", "piece")
        .groupBy("delivery_id", "piece", "is_last")
        .agg(*named(text=concat_ordered("line", "\n", ["line_no"])))
    )


def _decode_chunks(
    chunks_df: DataFrame, table: str, table_schema: StructType, optional
) -> DataFrame:
    decoded_schema = (
        StructType()
        .add("tables", ArrayType(table_schema))
        .add("problem", StringType())
        .add("needs", ArrayType(StringType()))
        .add("offers", ArrayType(StringType()))
    )
    decode = partial(
        decode_pieces,
        table=table,
        optional=optional,
        result=to_arrow_type(decoded_schema),
    )
    output_schema = StructType(chunks_df.drop("text").schema.fields[:]).add(
        "decoded", decoded_schema
    )
    return chunks_df.mapInArrow(decode, output_schema).select(
        "delivery_id", "piece", "is_last", "decoded.*"
    )


def _find_invalid_splits(chunks_df: DataFrame) -> DataFrame:
    """Find split points between a chunk and the next one whose `offers` match its `needs`.

    For each split point, `joins` identifies the earlier chunk to merge into.
    """
    dependencies_df = chunks_df.selectExpr(
        "*", "explode_outer(array_union(needs, offers)) as tie"
    ).selectExpr(
        "delivery_id",
        "piece",
        f"""if(array_contains(needs, tie), min(if(array_contains(offers, tie), piece, null))
            over (partition by delivery_id, tie order by piece desc {_PRECEDING_ROWS_FRAME}), null) as reach""",
    )
    return (
        dependencies_df.groupBy("delivery_id", "piece")
        .agg(*named(reach="max(reach)"))
        .selectExpr(
            "delivery_id",
            "piece as cut",
            f"""max(reach) over (partition by delivery_id order by piece {_PRECEDING_ROWS_FRAME}) >= piece
                as is_wrong""",
        )
        .selectExpr(
            "*",
            f"""max(if(is_wrong, null, cut)) over (partition by delivery_id order by cut {_PRECEDING_ROWS_FRAME})
                as joins""",
        )
        .where("is_wrong")
    )


def _assign_doc_numbers(chunks_df: DataFrame) -> DataFrame:
    """Return the numbered tables of each error-free file and the first error of each other file."""
    offsets_df = chunks_df.selectExpr(
        "delivery_id",
        "piece",
        f"sum(size(tables)) over (partition by delivery_id order by piece {_PRECEDING_ROWS_FRAME}) as earlier",
        "count(problem) over (partition by delivery_id) as n_problems",
    )
    accepted_df = (
        chunks_df.join(offsets_df.where("n_problems = 0"), ["delivery_id", "piece"])
        .selectExpr(
            "delivery_id",
            "piece",
            "earlier",
            "posexplode(tables) as (position, content)",
        )
        .selectExpr(
            "delivery_id",
            "piece as line_no",
            "cast(coalesce(earlier, 0) + position + 1 as int) as doc_no",
            "content.*",
        )
    )
    rejected_df = (
        chunks_df.where("problem is not null")
        .groupBy("delivery_id")
        .agg(*named(line_no="min(piece)", problem="min_by(problem, piece)"))
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)
