"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage consumes the previous stage's output. Results are checkpointed to Parquet between stages,
so an executor failure only requires recomputing the lost tasks of the current stage.

The first stage drops null and blank texts, and the second drops duplicate rows. All stages accept
empty input, and all but the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, importance, mixing, queries
from tallyhouse.llm.batches import limit_arrow_batch_size
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.rows import pack, unpack, with_text
from tallyhouse.llm.substring_dedup import remove_repeats
from tallyhouse.llm.words import NON_SPACE
from tallyhouse.runtime import scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling, using documents labelled good as the target distribution."""
    limit_arrow_batch_size(spark)
    scored = importance.select_quality(
        _pack_input_rows(docs), queries.read(spark, sf_dir, "labels")
    )
    return _unpack_input_rows(scored.filter("kept"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each cluster."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate substrings, keeping the first occurrence, and drop documents left blank."""
    limit_arrow_batch_size(spark)
    deduplicated = _unpack_input_rows(remove_repeats(_pack_input_rows(docs)))
    return with_text(deduplicated, F.col("text")).filter(F.col("text").rlike(NON_SPACE))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target word share. Copies keep the original id."""
    weights = mixing.round_robin_weights(docs, queries.SOURCE_WEIGHTS)
    mixed = mixing.mix(
        _pack_input_rows(docs), weights, queries.MIX_SCALE, queries.MAX_EPOCHS
    )
    return with_text(_unpack_input_rows(mixed), F.col("text"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, replacing ``text`` with token ``ids`` and the count ``n_tokens``."""
    limit_arrow_batch_size(spark)
    encoded = bpe.encode(docs, queries.tokenizer_file(queries.ENCODING_TOKENIZER))
    return encoded.drop("text").withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each to a new subdirectory of ``output_dir``."""
    output_dir = output_dir or scratch_folder(spark)
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _pack_input_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and pack the original row in a struct to avoid name collisions."""
    packed = pack(docs, **{name: F.col(name) for name in ("doc_id", "source", "text")})
    return packed.withColumn("row", F.col("row").withField("text", F.lit("")))


def _unpack_input_rows(result: DataFrame) -> DataFrame:
    """Restore the original columns, taking ``text`` from the operator's output."""
    return unpack(
        result.withColumn("row", F.col("row").withField("text", F.col("text")))
    )
