"""Assign rows to named shards using Maglev consistent hashing.

Each shard's name determines its preference order over the slots of a prime-sized lookup table.
Shards claim their next preferred free slot in round-robin order (Eisenbud et al., "Maglev", 2016).
Their slot counts differ by at most one, and adding or removing a shard remaps few other slots.
"""

from collections.abc import Iterable, Mapping
from itertools import count, cycle, islice
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skyloom.llm.steps import passthrough_columns, column

TABLE_SIZE = 65_537
# The lookup table is broadcast, so its size is capped regardless of the row count.
MAX_TABLE_SIZE = 2_000_000

# Shard names, or a mapping from name to weight (slots claimed per round).
Shards = Iterable[str] | Mapping[str, int]


def build_lookup_table(shards: Shards, table_size: int = TABLE_SIZE) -> list[str]:
    """Build the slot-to-shard lookup table. The result is independent of the order of `shards`."""
    weights = dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
    if not 2 <= table_size <= MAX_TABLE_SIZE or not _is_prime(table_size):
        raise ValueError(f"table_size must be a prime below {MAX_TABLE_SIZE}")
    if not weights or min(weights.values()) < 1 or sum(weights.values()) > table_size:
        raise ValueError("the shards' weights must be positive and fit in the table")
    preferences = {name: _slot_permutation(name, table_size) for name in weights}
    fill_order = [name for name in sorted(weights) for _ in range(weights[name])]
    table = [None] * table_size
    for name in islice(cycle(fill_order), table_size):
        table[next(slot for slot in preferences[name] if table[slot] is None)] = name
    return table


def assign_shards(
    df: DataFrame, key_col: str, shards: Shards, table_size: int = TABLE_SIZE
) -> DataFrame:
    """Add or replace the `slot` and `shard` columns, without a shuffle.

    Keys are hashed as strings, so 7 and "7" go to the same shard, as do duplicate rows. Rows with a
    null key are hashed on all their values to avoid skew. Empty input gives empty output.
    """
    input_cols = [column(name) for name in passthrough_columns(df, ["slot", "shard"])]
    hash_key = F.coalesce(
        column(key_col).cast("string"), F.to_json(F.struct(*input_cols))
    )
    hashed_df = df.select(
        *input_cols, F.pmod(F.xxhash64(hash_key), F.lit(table_size)).alias("slot")
    )
    return _join_shard_lookup(
        hashed_df, build_lookup_table(shards, table_size), "shard"
    )


def find_rows_to_move(
    sharded_df: DataFrame, shards: Shards, table_size: int = TABLE_SIZE
) -> DataFrame:
    """Return the `assign_shards` rows that move under a new set of shards, with their `new_shard`."""
    table = build_lookup_table(shards, table_size)
    return _join_shard_lookup(sharded_df.drop("new_shard"), table, "new_shard").where(
        "new_shard != shard"
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by shard to a new directory, splitting large shards across tasks."""
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)


def _join_shard_lookup(df: DataFrame, table: list[str], shard_col: str) -> DataFrame:
    lookup_df = df.sparkSession.createDataFrame(
        pa.table({"slot": range(len(table)), shard_col: table})
    )
    return df.join(F.broadcast(lookup_df), "slot", "left").select(
        *map(column, df.columns), shard_col
    )


def _slot_permutation(shard_name: str, table_size: int) -> Iterable[int]:
    """Generate a shard's slot preferences. The table size is prime, so any step visits every slot."""
    offset = xxh64_intdigest(shard_name.encode(), seed=1) % table_size
    step = xxh64_intdigest(shard_name.encode(), seed=2) % (table_size - 1) + 1
    return (position % table_size for position in count(offset, step))


def _is_prime(number: int) -> bool:
    return all(number % divisor for divisor in range(2, isqrt(number) + 1))
