"""Flat summaries of operator results, with digests for comparing runs."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from skyloom.functions.sql import literal, named
from skyloom.llm.prefix_trie import PrefixTrie
from skyloom.operators.ordered import BLOCK_ROWS

_ROWS_PER_BATCH = 10_000


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Report each node's counts (one token per byte) and a digest of conversations ending there."""
    key_expr = "concat_ws(':', node.high, node.low) as key"
    digests = _compute_id_digests(trie.ends().selectExpr(key_expr, "conv_id as id"))
    nodes = trie.nodes().selectExpr("*", key_expr).join(digests, "key", "left")
    return nodes.selectExpr(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_bytes as saved_tokens",
        "coalesce(sha256, sha2('', 256)) as ends_sha256",
    )


def build_periodic_run_report(runs_df: DataFrame) -> DataFrame:
    """Report the most repeated run (first on ties) and digests per `find_periodic_runs` row."""
    has_more_repeats = "run.length * best.period > best.length * run.period"
    best_run_expr = f"aggregate(runs, get(runs, 0), (best, run) -> if({has_more_repeats}, run, best))"
    run_lines_expr = r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    whitespace_pattern = literal(r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]")
    normalised_expr = (
        f"trim(regexp_replace(coalesce(collapsed, ''), {whitespace_pattern}, ' '))"
    )
    return runs_df.selectExpr(
        "doc_id", "runs", "collapsed", f"{best_run_expr} as best"
    ).selectExpr(
        "doc_id",
        "bigint(size(runs)) as n_runs",
        "best.*",
        "1000 * best.length div best.period as exponent_milli",
        f"sha2(array_join({run_lines_expr}, ''), 256) as runs_sha256",
        f"sha2({normalised_expr}, 256) as collapsed_sha256",
    )


def _compute_id_digests(members: DataFrame) -> DataFrame:
    """Compute the `sha256` of each `key`'s comma-separated `id` values, in ascending order.

    Only the hashing is sequential: id ranges are serialised in parallel and streamed into the hash.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for key, blocks in groupby(rows, lambda row: row["key"]):
            digest = hashlib.sha256()
            for i, block in enumerate(blocks):
                digest.update(b"," * bool(i) + block["ids"].encode())
            yield {"key": key, "sha256": digest.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_digests(batches), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows))

    return (
        members.groupBy("key", *named(block=f"id div {BLOCK_ROWS}"))
        .agg(*named(ids="array_join(sort_array(collect_list(id)), ',')"))
        .repartition("key")
        .sortWithinPartitions("key", "block")
        .mapInArrow(hash_partition, "key string, sha256 string")
    )
