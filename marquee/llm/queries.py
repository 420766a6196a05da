"""Queries that run each corpus operator on a full input table and report its results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from marquee.functions.sql import named, is_in
from marquee.llm.chunks import get_tokenizer_path
from marquee.llm.decontamination import find_contamination
from marquee.llm.frames import repartition_for_parallelism
from marquee.llm.html_text import extract_main_text
from marquee.llm.jaccard import JaccardJoin
from marquee.llm.likelihood import score_documents, train_masked_model
from marquee.llm.packing import pack_documents
from marquee.llm.passages import remove_duplicate_passages
from marquee.llm.quality import apply_quality_rules
from marquee.llm.secret_scan import (
    KNOWN_KINDS,
    find_secrets,
    generate_labelled_samples,
    train_randomness_model,
)
from marquee.llm.token_counts import max_prefix_length, with_prefix_counts

COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet input table with enough partitions to use the cluster's parallelism."""
    return repartition_for_parallelism(
        spark.read.parquet(f"{input_dir}/{table_name}.parquet")
    )


def deduplicated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that have a near-duplicate in an earlier document."""
    deduplicated_df = remove_duplicate_passages(
        read_table(spark, input_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id", "shares_passage", "n_removed_words", "removed", "text"
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and report the matching items."""
    benchmark_df = spark.read.parquet(f"{input_dir}/benchmark.parquet")
    return find_contamination(
        read_table(spark, input_dir, "documents"), benchmark_df
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(concat_ws(',', item_ids), 256) AS items_sha256",
        "contaminated",
        "matches",
    )


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality, repetition and boilerplate metrics and its ``kept`` flag."""
    return apply_quality_rules(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return each piece's position."""
    docs = read_table(spark, input_dir, "documents")
    return pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )


def secret_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, with counts and a digest of known kinds."""
    docs = read_table(spark, input_dir, "documents")
    scanned_df = find_secrets(
        docs,
        train_randomness_model(generate_labelled_samples(docs)),
        whole_matches=True,
    )

    def filter_by_kind(*kinds: str) -> str:
        return f"filter(secrets, span -> {is_in('span.kind', kinds)})"

    def format_spans(spans: str) -> str:
        return f"concat_ws(',', transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)))"

    return scanned_df.selectExpr(
        "doc_id",
        *named(
            **{
                f"n_{kind}": f"bigint(size({filter_by_kind(kind)}))"
                for kind in KNOWN_KINDS
            },
            base_sha256=f"sha2({format_spans(filter_by_kind(*KNOWN_KINDS))}, 256)",
            spans=format_spans("secrets"),
        ),
    )


def document_likelihoods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked model trained on the whole corpus."""
    docs = read_table(spark, input_dir, "documents")
    scored_df = score_documents(docs, train_masked_model(docs))
    return scored_df.select("doc_id", "n_tokens", "log_likelihood", "perplexity")


def document_token_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's tokens and the code points that fit in a 2,048-token context."""
    docs = read_table(spark, input_dir, "documents")
    return with_prefix_counts(docs, get_tokenizer_path(COUNTING_TOKENIZER)).select(
        "doc_id",
        expr("bigint(coalesce(octet_length(text), 0))").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        max_prefix_length(CONTEXT_TOKENS).alias("chars_within_limit"),
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(read_table(spark, input_dir, "pages"))
    return extracted_df.select("page_id", "url", "text", "n_chars")


def near_duplicate_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's connected component at 85% Jaccard similarity on 4-word shingles."""
    jaccard_join = JaccardJoin(
        read_table(spark, input_dir, "documents"), shingle_words=4, similarity=0.85
    )
    return jaccard_join.components().select("doc_id", "n_shingles", "component_id")
