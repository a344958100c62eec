"""Many-to-one joins that tolerate skew from hot keys and null keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    scatter_by: str | None = None,
) -> DataFrame:
    """Join `rows` to a lookup `table` that has one row per join key. Null keys never match.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle, which is not true of a table just grouped by the key. Adding the key's hash to the join
    keys forces that shuffle. If `scatter_by` is given, null-key rows are salted with its hash so
    they do not all land in one partition. A table that turns out to be small is still broadcast.
    """
    for key in keys:
        left = rows.schema[key].dataType
        right = table.schema[key].dataType
        if left.simpleString() != right.simpleString():
            raise TypeError(
                f"key {key} is {left.simpleString()} here, {right.simpleString()} there"
            )
    key_hash = salted_hash = f"hash({', '.join(keys)})"
    if scatter_by:
        has_null_key = " or ".join(f"{key} is null" for key in keys)
        salted_hash = f"if({has_null_key}, hash({scatter_by}), {key_hash})"
    return (
        rows.withColumn("_spread", F.expr(salted_hash))
        .join(table.withColumn("_spread", F.expr(key_hash)), [*keys, "_spread"], how)
        .drop("_spread")
    )


def matched(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key exists in `other` (left semi join)."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is null or missing from `other`."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_anti")


def flag_matches(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    flag: str,
    scatter_by: str | None = None,
) -> DataFrame:
    """Add a boolean column `flag` indicating whether the row's join key exists in `other`."""
    other_keys = other.select(*keys).distinct().selectExpr("*", f"true as {flag}")
    flagged = lookup(rows, other_keys, keys, scatter_by=scatter_by)
    return flagged.withColumn(flag, F.expr(f"{flag} is not null"))
