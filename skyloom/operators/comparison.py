"""Checksum-based comparison of two table versions. Equal tables are scanned only once each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from skyloom.functions.sql import named
from skyloom.runtime import materialize

_NUM_BUCKETS = 16_384


def compute_bucket_checksums(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compute 64-bit checksums over a fixed number of hash buckets, scanning each table once.

    Each bucket has row counts `n_first` and `n_second`, and `disagrees` flags a checksum mismatch.
    """
    columns, _, _ = _classify_columns(first)
    # xxhash64 skips nulls, so hash null flags too. Sum its 32-bit halves to avoid overflow.
    row_hash = (
        f"xxhash64({', '.join(f'{column}, {column} is null' for column in columns)})"
    )
    return materialize(
        _union_with_buckets(first, second)
        .selectExpr("_bucket", "_weight", f"{row_hash} as digest")
        .groupBy("_bucket")
        .agg(
            *named(
                n_first="count_if(_weight > 0)",
                n_second="count_if(_weight < 0)",
                high="sum(_weight * shiftright(digest, 32))",
                low="sum(_weight * shiftright(shiftleft(digest, 32), 32))",
            )
        )
        .selectExpr(
            "_bucket", "n_first", "n_second", "high != 0 or low != 0 as disagrees"
        )
    )


def diff_rows(
    first: DataFrame,
    second: DataFrame,
    tolerance: float = 1e-9,
    checksums: DataFrame | None = None,
) -> DataFrame:
    """Return the rows found in only one table, with `only_in` set to `first` or `second`.

    Duplicates are counted, nulls compare equal, and doubles may differ by `tolerance`. Only rows
    in buckets with mismatched checksums are shuffled and compared. Pass `checksums` to reuse the
    result of `compute_bucket_checksums`.
    """
    columns, exact_cols, double_cols = _classify_columns(first)
    if checksums is None:
        checksums = compute_bucket_checksums(first, second)
    mismatched_buckets = checksums.where("disagrees").select("_bucket")
    if mismatched_buckets.isEmpty():
        return first.selectExpr("*", "'first' as only_in").limit(0)
    diff_df = (
        _union_with_buckets(first, second)
        .join(F.broadcast(mismatched_buckets), "_bucket", "left_semi")
        .groupBy(*columns)
        .agg(*named(_weight="sum(_weight)"))
        .where("_weight != 0")
        .selectExpr(
            *columns,
            "if(_weight > 0, 'first', 'second') as only_in",
            "explode(sequence(1, abs(_weight))) as _copy",
        )
    )
    return _drop_pairs_within_tolerance(
        diff_df, exact_cols, double_cols, tolerance
    ).select(*columns, "only_in")


def _classify_columns(table: DataFrame) -> tuple[list[str], list[str], list[str]]:
    """Return the quoted names of all columns, the exact-match columns and the double columns."""
    columns = [f"`{name}`" for name in table.columns]
    double_cols = [
        f"`{field.name}`" for field in table.schema if field.dataType == DoubleType()
    ]
    return (
        columns,
        [column for column in columns if column not in double_cols],
        double_cols,
    )


def _union_with_buckets(first: DataFrame, second: DataFrame) -> DataFrame:
    _, exact_cols, _ = _classify_columns(first)
    return (
        first.selectExpr("*", "1 as _weight")
        .unionByName(second.selectExpr("*", "-1 as _weight"))
        .selectExpr(
            "*", f"pmod(hash({', '.join(exact_cols) or 0}), {_NUM_BUCKETS}) as _bucket"
        )
    )


def _drop_pairs_within_tolerance(
    diff_df: DataFrame, exact_cols: list[str], double_cols: list[str], tolerance: float
) -> DataFrame:
    """Pair rows that match on `exact_cols` in sort order and drop the pairs within `tolerance`."""
    partition_clause = f"partition by {', '.join([*exact_cols, 'only_in'])}"
    rank = f"row_number() over ({partition_clause} order by {', '.join([*double_cols, '_copy'])})"
    pair_window = f"over (partition by {', '.join([*exact_cols, '_place'])})"
    match_conditions = [f"count(*) {pair_window} = 2"]
    for column in double_cols:
        abs_diff = (
            f"coalesce(max({column}) {pair_window} - min({column}) {pair_window}, 0)"
        )
        match_conditions += [
            f"count({column}) {pair_window} != 1",
            f"{abs_diff} <= {tolerance}",
        ]
    return (
        diff_df.selectExpr("*", f"{rank} as _place")
        .selectExpr("*", f"{' and '.join(match_conditions)} as _is_near")
        .where("not _is_near")
    )
