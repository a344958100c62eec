"""Count the tokens in each document without encoding the full text.

A text's tokens are the subword pieces of its pre-tokens, and a corpus has far fewer distinct
pre-tokens than occurrences. Each distinct pre-token is therefore encoded once, and its piece count
is joined to the per-text pre-token frequencies. The most frequent pre-tokens would skew that join,
so their counts are looked up map-side and only the remaining frequencies are shuffled.
"""

import json
import os
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyloom.functions.sql import named
from skyloom.llm.arrays import to_list_array, sizes_to_offsets
from skyloom.llm.pre_tokens import PreTokenizer
from skyloom.llm.steps import (
    passthrough_columns,
    derive_columns,
    iter_chunk_ranges,
    pack_columns,
    stored,
    tidy,
    unpack_columns,
)
from skyloom.operators.joins import lookup
from skyloom.runtime import parallelism

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# Limits on pre-token count and size that keep the map-side lookup table under 12 MB.
N_COMMON = 1 << 18
_MAX_COMMON_BYTES = 32

_CHUNKS_PER_BATCH = 32
_PRE_TOKENS_PER_BATCH = 1024


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a byte-level tokenizer, by default `DEFAULT_TOKENIZER_FILE` in $TOKENIZER_DIR.

    Raises ValueError if it normalises text or uses other splitting rules, as counts would be wrong.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    config = json.loads(tokenizer.to_str())
    required_settings = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        config["normalizer"]
        or config["model"].get("dropout")
        or not required_settings.items() <= (config["pre_tokenizer"] or {}).items()
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@tidy
def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    keep: Sequence[str] = ("doc_id",),
    n_common: int = N_COMMON,
) -> DataFrame:
    """Return the `keep` columns and `n_tokens`, the token count of each row's full `text`.

    BOS and EOS tokens are not counted, and an added token inside a text counts as one. Null or
    empty text has zero tokens. Rows are counted independently of their ids, so duplicate rows get
    the same count and empty input gives empty output. An existing `n_tokens` column is replaced.
    Counts do not depend on `n_common` or on ties between equally frequent pre-tokens.
    """
    keep_cols = passthrough_columns(docs, ["n_tokens"], keep)
    vocabulary = stored(build_pre_token_vocabulary(docs, tokenizer))
    short_vocab = vocabulary.where(f"octet_length(pre_token) <= {_MAX_COMMON_BYTES}")
    common_vocab = (
        _select_most_frequent(short_vocab, n_common)
        .select("pre_token", "n_pieces")
        .toArrow()
    )
    doc_counts = _count_pre_tokens(
        docs.select(pack_columns(keep_cols), "text"),
        _build_pre_tokenizer(tokenizer),
        common_vocab,
    )
    doc_counts = stored(doc_counts.withColumn("row", F.monotonically_increasing_id()))
    rare_counts = (
        lookup(
            doc_counts.selectExpr("row", "inline(rare)"),
            vocabulary,
            ["pre_token"],
            "inner",
        )
        .groupBy("row")
        .agg(*named(n_rare="sum(frequency * n_pieces)"))
    )
    total = named(n_tokens="n_common + coalesce(n_rare, 0)")
    return doc_counts.join(rare_counts, "row", "left").select(
        *unpack_columns(keep_cols), *total
    )


def build_pre_token_vocabulary(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct `pre_token` with its frequency `n_uses` and token count `n_pieces`."""
    pre_tokenizer = _build_pre_tokenizer(tokenizer)

    def count_chunk(texts: pa.Array) -> pa.Table:
        words = pre_tokenizer.split(texts)
        return pa.table({"pre_token": words.vocabulary, "n": np.bincount(words.codes)})

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        columns = (batch["text"] for batch in batches)
        counts = (
            count_chunk(texts[a:b])
            for texts in columns
            for a, b in iter_chunk_ranges(texts)
        )
        for tables in batched(counts, _CHUNKS_PER_BATCH):
            grouped = pa.concat_tables(tables).group_by("pre_token", use_threads=False)
            yield from grouped.aggregate([("n", "sum")]).select(
                ["pre_token", "n_sum"]
            ).to_batches()

    def count_pieces(pre_tokens: pa.Array) -> list[np.ndarray]:
        encodings = (
            tokenizer.encode(batch, is_pretokenized=True, add_special_tokens=False)
            for batch in batched(pre_tokens.to_pylist(), _PRE_TOKENS_PER_BATCH)
        )
        return [
            np.concatenate([np.bincount(encoding.word_ids) for encoding in encodings])
        ]

    frequencies = (
        docs.selectExpr("make_valid_utf8(text) as text")
        .mapInArrow(count_occurrences, "pre_token string, n_sum long")
        .repartition(parallelism(docs.sparkSession), "pre_token")
        .groupBy("pre_token")
        .agg(*named(n_uses="sum(n_sum)"))
    )
    return derive_columns(frequencies, "pre_token", count_pieces, "n_pieces long")


def _build_pre_tokenizer(tokenizer: Tokenizer) -> PreTokenizer:
    return PreTokenizer(
        [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    )


def _select_most_frequent(vocabulary: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` top rows, taking whole frequency buckets to avoid a global sort."""
    bucketed = vocabulary.withColumn("class", F.expr("floor(4 * log2(n_uses))"))
    sizes = sorted(bucketed.groupBy("class").count().collect(), reverse=True)
    n_buckets = np.searchsorted(np.cumsum([size for _, size in sizes]), limit, "right")
    return bucketed.where(
        F.col("class").isin([bucket for bucket, _ in sizes[:n_buckets]])
    )


def _count_pre_tokens(
    df: DataFrame, pre_tokenizer: PreTokenizer, common_vocab: pa.Table
) -> DataFrame:
    """Return each row's `n_common` tokens from `common_vocab` and `rare` pre-token frequencies."""

    def count_chunk(texts: pa.Array) -> list[pa.Array]:
        words = pre_tokenizer.split(texts)
        n_pieces = common_vocab["n_pieces"].take(
            pc.index_in(words.vocabulary, common_vocab["pre_token"])
        )
        n_pieces = n_pieces.fill_null(0).to_numpy().take(words.codes)
        rare_idx = np.flatnonzero(n_pieces == 0)
        text_idx = np.searchsorted(words.offsets, rare_idx, "right") - 1
        pairs, frequencies = np.unique(
            text_idx << 32 | words.codes[rare_idx], return_counts=True
        )
        fields = [words.vocabulary.take(pairs & 0xFFFFFFFF), frequencies]
        rare = pa.StructArray.from_arrays(fields, ["pre_token", "frequency"])
        offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
        return [
            np.diff(sizes_to_offsets(n_pieces)[words.offsets]),
            to_list_array(offsets, rare),
        ]

    counts_schema = (
        "n_common long, rare array<struct<pre_token string, frequency long>>"
    )
    return derive_columns(df, "text", count_chunk, counts_schema, ["given"])
