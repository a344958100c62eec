import os
import random
from collections import Counter
from itertools import pairwise
from sys import maxunicode

import pyarrow as pa
import pytest

from skyloom.llm import queries
from skyloom.llm.pre_tokens import PreTokenizer
from skyloom.llm.token_counts import (
    count_tokens,
    load_tokenizer,
    build_pre_token_vocabulary,
)
from tests.llm.support import documents, generate_text, add_conflicting_columns
from tests.support import assert_same_rows, read_records

TEXT_FRAGMENTS = [
    *"  ''\n\t\r\x1c\x85\xa0 stmdSé7²!<|山𝄞́\0",
    "re",
    "ll",
    "ve",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


def reference_token_count(tokenizer, text: str | None) -> int:
    return len(tokenizer.encode(text or "", add_special_tokens=False))


def generate_edge_case_texts(seed: int, n_texts: int) -> list[str]:
    """Generate random texts from fragments that have special tokenization rules."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12)))
        for _ in range(n_texts)
    ]


def test_pre_tokens_match_reference_tokenizer(tokenizer):
    unicode_sample = "".join(
        map(chr, [*range(0, 0xD800, 7), *range(0xE000, maxunicode, 97)])
    )
    texts = [*generate_edge_case_texts(1, 20_000), unicode_sample]
    pre_tokens = PreTokenizer().split(pa.array(texts))
    actual = pre_tokens.vocabulary.take(pre_tokens.codes).to_pylist()
    for text, (start, stop) in zip(texts, pairwise(pre_tokens.offsets), strict=True):
        spans = [span for _, span in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        assert actual[start:stop] == [text[a:b] for a, b in spans]


@pytest.mark.parametrize(
    "n_common", [0, 50, 10**6], ids=["all joined", "mixed", "all sent"]
)
def test_token_counts_match_reference_tokenizer(spark, tokenizer, n_common):
    texts = generate_edge_case_texts(2, 3000)
    counts_df = count_tokens(
        documents(spark, enumerate(texts)), tokenizer, n_common=n_common
    )
    assert_same_rows(
        counts_df,
        [(i, reference_token_count(tokenizer, text)) for i, text in enumerate(texts)],
    )


def test_vocabulary_has_one_row_per_pre_token(spark, tokenizer):
    texts = [f" {generate_text(random.Random(seed), 300)}" for seed in range(20)]
    frequencies = Counter(f" {word}" for text in texts for word in text.split())
    vocabulary_df = build_pre_token_vocabulary(
        documents(spark, enumerate(texts)).repartition(4), tokenizer
    )
    assert_same_rows(
        vocabulary_df,
        [
            (word, n, reference_token_count(tokenizer, word))
            for word, n in frequencies.items()
        ],
    )


def test_handles_edge_case_rows(spark, tokenizer):
    long_text = generate_text(random.Random(3), 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (3, "but not this"),
        (None, "no id"),
    ]
    rows += [
        (4, long_text),
        (5, long_text[:200_000].replace(" ", "")),
        (6, " " * 50_000),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "n_tokens", "row", "rare", "given"
    )
    assert_same_rows(
        count_tokens(docs_df, tokenizer, keep=docs_df.columns),
        [
            (*row, "mine", "mine", "mine", reference_token_count(tokenizer, row[1]))
            for row in rows
        ],
    )
    assert_same_rows(
        count_tokens(documents(spark, rows[:2]), tokenizer, keep=[]), [(0,), (0,)]
    )
    assert count_tokens(documents(spark, []), tokenizer).count() == 0


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_document_token_counts_on_sample_corpus(spark, data_dir, tokenizer):
    texts = {doc["doc_id"]: doc["text"] for doc in read_records(data_dir, "documents")}
    counts = {
        doc_id: reference_token_count(tokenizer, text) for doc_id, text in texts.items()
    }
    assert_same_rows(
        queries.document_token_counts(spark, data_dir),
        [
            (doc_id, len(texts[doc_id].encode()), n, n > 512)
            for doc_id, n in counts.items()
        ],
    )
