"""Order-dependent operations that avoid sorting an entire group in a single task."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.functions.sql import literal, named, struct
from skyloom.runtime import write_scratch_table

BLOCK_ROWS = 65_536

# SQL templates that merge a within-block running aggregate with the aggregate of other blocks.
_MERGE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "bit_xor": "coalesce({}, 0) ^ coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


@dataclass(frozen=True)
class RunningAggregate:
    """A running `sum`, `bit_xor`, `min` or `max` of `value`, excluding the current row.

    Aggregates the preceding rows, or the following rows if `after` is set.
    """

    function: str
    value: str
    after: bool = False


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: str,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group of non-null `keys`, or globally if `keys` is empty.

    `block` is an expression that must be non-decreasing in `order` and split each group into
    blocks of bounded size. Rows are sorted only within their block; every other block contributes
    a single pre-aggregated row.
    """
    df = df.selectExpr("*", f"{block} as _block")
    block_keys = [*keys, "_block"]

    def over_clause(
        partition_cols: Sequence[str], order_cols: Sequence[str], spec: RunningAggregate
    ) -> str:
        partition_by = (
            f"partition by {', '.join(partition_cols)}" if partition_cols else ""
        )
        order_by = ", ".join(
            f"{column} {'desc' if spec.after else 'asc'}" for column in order_cols
        )
        frame = "rows between unbounded preceding and 1 preceding"
        return f"over ({partition_by} order by {order_by} {frame})"

    agg_exprs = {
        f"_{name}": f"{spec.function}({spec.value})"
        for name, spec in aggregates.items()
    }
    cross_block_aggs = (
        df.groupBy(*block_keys)
        .agg(*named(**agg_exprs))
        .selectExpr(
            *block_keys,
            *(
                f"{spec.function}(_{name}) {over_clause(keys, ['_block'], spec)} as _{name}"
                for name, spec in aggregates.items()
            ),
        )
    )
    merged_exprs = (
        _MERGE_TEMPLATES[spec.function].format(
            f"{agg_exprs[f'_{name}']} {over_clause(block_keys, order, spec)}",
            f"_{name}",
        )
        + f" as {name}"
        for name, spec in aggregates.items()
    )
    joined = df.join(cross_block_aggs, block_keys)
    return joined.selectExpr("*", *merged_exprs).drop("_block", *agg_exprs)


def with_row_index(df: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """Return `df` with a zero-based index `place` by the `order` expressions, and its row count.

    Rows are counted per sorted partition, and only those counts are collected to the driver.
    """
    sort_keys = {f"_key_{i}": key for i, key in enumerate(order)}
    sorted_df = df.select("*", *named(**sort_keys)).sort(*sort_keys).drop(*sort_keys)
    sorted_df = write_scratch_table(
        sorted_df.withColumn("place", F.monotonically_increasing_id())
    )
    # The upper bits hold the partition ID; the lower 33 hold the row index within the partition.
    partition_id = F.shiftright("place", 33).cast("int")
    local_index = F.col("place") % 2**33
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    counts = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0) + 1)
    )
    *offsets, row_count = accumulate(counts, initial=0)
    offsets_col = F.expr(f"array({', '.join(f'{n}L' for n in offsets)})")
    return (
        sorted_df.withColumn("place", offsets_col[partition_id] + local_index),
        row_count,
    )


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], k: int, rank_col: str
) -> DataFrame:
    """Return the first `k` rows of each group, with a one-based row number in `rank_col`.

    Spark also applies the limit map-side, so each task shuffles at most `k` rows per group.
    """
    row_number = f"row_number() over (partition by {', '.join(keys)} order by {', '.join(order)})"
    return df.selectExpr("*", f"{row_number} as {rank_col}").where(f"{rank_col} <= {k}")


def collect_ordered(value: str, order: Sequence[str], where: str = "true") -> str:
    """Build a SQL aggregate that collects `value` into an array sorted by `order`.

    Use only for groups of bounded size.
    """
    item = struct(
        **{f"order_{i}": column for i, column in enumerate(order)}, value=value
    )
    return f"sort_array(collect_list({item}) filter (where {where})).value"


def concat_ordered(
    value: str, separator: str, order: Sequence[str], where: str = "true"
) -> str:
    """Build a SQL aggregate that concatenates non-null strings in order (empty if none)."""
    return f"array_join({collect_ordered(value, order, where)}, {literal(separator)})"


def pair_consecutive_rows(
    df: DataFrame, keys: Sequence[str], position: str, fields: Sequence[str]
) -> DataFrame:
    """Pair the row at each `position` (`start`) with the row at the next position (`end`).

    Positions must be unique within a group, and rows are not paired across a missing position.
    Each row is exploded into its two pairs, which distributes a long sequence across all tasks.
    """
    endpoints = df.selectExpr(
        *keys,
        *fields,
        f"posexplode(array({position}, {position} - 1)) as (is_end, {position})",
    )
    start, end = (
        struct(
            **{
                field: f"max({field}) filter (where is_end = {is_end})"
                for field in fields
            }
        )
        for is_end in (0, 1)
    )
    pairs = endpoints.groupBy(*keys, position).agg(
        *named(n_ends="count(*)", start=start, end=end)
    )
    return pairs.where("n_ends = 2").drop("n_ends")
