"""Queries that run each operator on a full table in a data directory and summarize each row."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, importance, mixing, quality_rules, url_filter, warc
from tallyhouse.llm.jaccard_join import jaccard_join
from tallyhouse.llm.pretokens import TokenizerFile
from tallyhouse.llm.rows import let
from tallyhouse.llm.substring_dedup import remove_repeats
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.url_filter import UrlRule
from tallyhouse.llm.words import words
from tallyhouse.runtime import scratch_folder

ENCODING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

# Weights are assigned to sources round-robin. The total budget is 1.5x the corpus, up to 2 epochs.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MAX_EPOCHS = 2

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> TokenizerFile:
    """Load a tokenizer from ``tokenizer_dir`` (default: the TOKENIZER_DIR environment variable)."""
    return TokenizerFile.read(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def archived_pages(
    spark: SparkSession, data_dir: str, warc_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back and return each page's record metadata."""
    warc_dir = warc_dir or scratch_folder(spark)
    warc.write_warc(read(spark, data_dir, "pages"), warc_dir)
    return warc.index_pages(warc.read_warc(spark, warc_dir)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    weights = mixing.round_robin_weights(docs, SOURCE_WEIGHTS)
    return mixing.allocate_word_budgets(docs, weights, MIX_SCALE, MAX_EPOCHS).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and decoded text."""
    tokenizer = tokenizer_file(ENCODING_TOKENIZER, tokenizer_dir)
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return jaccard_join(read(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, treating its source as its host."""
    return quality_rules.evaluate_documents(read(spark, data_dir, "documents")).select(
        "doc_id",
        *quality_rules.MEASURES,
        "base_failed",
        "kept",
        "rule_failed",
        "host_failure_rate",
        "host_blocked",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its host's quality failure rate."""
    pages = read(spark, data_dir, "pages")
    labels = url_filter.label_by_content(pages)
    return url_filter.filter_urls(
        pages.select("page_id", "url"), labels, URL_RULES
    ).drop("url")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    tokenizer = tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir)
    token_counts = count_tokens(read(spark, data_dir, "documents"), tokenizer)
    return token_counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether resampling for quality selects it."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return importance.select_quality(docs, read(spark, data_dir, "labels")).drop("text")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and a digest of what remains."""
    deduplicated = remove_repeats(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    retained_summary = let(
        words(F.col("text")),
        lambda tokens: F.struct(
            F.size(tokens).alias("words"),
            F.sha2(F.concat_ws(" ", tokens), 256).alias("sha256"),
        ),
    )
    return deduplicated.withColumn("kept", retained_summary).selectExpr(
        "doc_id",
        "kept.words + n_removed AS n_words",
        "n_removed",
        "kept.sha256 AS kept_sha256",
    )
