"""Queries that run each operator on its full input table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from skyloom.functions.sql import named
from skyloom.llm.decontamination import flag_contaminated, split_question_answer
from skyloom.llm.language import identify_languages, train_language_model
from skyloom.llm.licences import scan_licences
from skyloom.llm.line_dedup import remove_duplicate_lines
from skyloom.llm.minhash import SimilarityConfig
from skyloom.llm.near_dedup import find_near_duplicate_groups
from skyloom.llm.quality_rules import apply_quality_rules, learn_quality_rules
from skyloom.llm.secrets import scan_secrets
from skyloom.llm.sentence_pieces import encode_pieces, load_piece_model
from skyloom.llm.sharding import assign_shards
from skyloom.llm.tables import read_corpus_table
from skyloom.llm.token_counts import count_tokens, load_tokenizer
from skyloom.llm.warc_reader import read_archives, resolve_revisits
from skyloom.llm.warc_writer import write_archives
from skyloom.runtime import new_scratch_path

N_SHARDS = 256
TOKEN_LIMIT = 512


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a slot and a shard to each document."""
    shards = [f"shard-{i:04d}" for i in range(N_SHARDS)]
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", shards
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_duplicate_lines(docs.select("doc_id", "text"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% similarity threshold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=3, min_percent=85)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "*", "crc32(string(doc_id)) % 4 = 2 as held_out"
    )
    model = train_language_model(docs.where("not held_out"))
    return identify_languages(docs, model, keep=["doc_id", "held_out"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and filter result, using rules learned from the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    rules = learn_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated_df = apply_quality_rules(docs, rules, keep=["doc_id"])
    return evaluated_df.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and read back each page's record."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archives = write_archives(pages, new_scratch_path(spark, "archives"))
    records = resolve_revisits(read_archives(archives, with_payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def stated_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence each document declares. Documents have no paths, so none is inherited."""
    docs = read_corpus_table(spark, data_dir, "documents")
    files = docs.selectExpr("doc_id", "source as repo", "string(null) as path", "text")
    return scan_licences(files, keep=["doc_id"]).select(
        "doc_id", "licence", "similarity"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document and check that its token ids decode to the original text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_pieces(docs, load_piece_model(), verify=True, keep=["doc_id"])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the strong findings."""

    def format_spans(findings_expr: str) -> str:
        spans_expr = (
            f"transform({findings_expr}, f -> concat_ws(':', f.kind, f.start, f.end))"
        )
        return f"array_join({spans_expr}, ',')"

    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(findings, f -> f.kind = '{kind}')))"
        for kind in ("assign", "access", "hex")
    }
    strong_spans = format_spans("filter(findings, f -> f.strong)")
    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *named(
            **count_exprs,
            base_sha256=f"sha2({strong_spans}, 256)",
            spans=format_spans("findings"),
        ),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document with the benchmark items that contaminate it."""
    items = split_question_answer(read_corpus_table(spark, data_dir, "benchmark"))
    return flag_contaminated(read_corpus_table(spark, data_dir, "documents"), items)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents over `TOKEN_LIMIT`."""
    docs = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "*", "bigint(coalesce(octet_length(text), 0)) as n_bytes"
    )
    counts_df = count_tokens(docs, load_tokenizer(), keep=["doc_id", "n_bytes"])
    return counts_df.selectExpr("*", f"n_tokens > {TOKEN_LIMIT} as over_limit")
