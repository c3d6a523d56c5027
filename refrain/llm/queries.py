"""Predefined queries over a directory containing the Parquet tables ``documents``, ``labels`` and ``benchmark``."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.llm import (
    byte_pairs,
    decontamination,
    language_model,
    licenses,
    near_duplicates,
    quality,
    sharding,
    token_counts,
)
from refrain.plans.materialize import scratch_path
from refrain.plans.parallel import repartition_small_input
from refrain.sources.readers import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence families that each document declares."""
    return licenses.detect_licenses(
        repartition_small_input(read(spark, data_dir)),
        licenses.train(licenses.build_default_examples(spark)),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on 90% of the corpus."""
    is_training = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    _, scores = language_model.train_and_score(
        repartition_small_input(read(spark, data_dir)), is_training
    )
    return scores


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify document quality, using ``source`` as the host and ``lang`` as the path."""
    return quality.classify(
        read(spark, data_dir),
        read(spark, data_dir, "labels"),
        F.col("source"),
        F.col("lang"),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, and select one document to keep per cluster."""
    return near_duplicates.find_duplicates(read(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect documents that contain a benchmark passage."""
    return decontamination.detect_contamination(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the documents as shards of at most 64 MiB of text, and return each document's shard and size."""
    written = sharding.write_shards(
        read(spark, data_dir), output_path or scratch_path(spark, "shards")
    )
    n_bytes = F.coalesce(F.octet_length("text").cast("bigint"), F.lit(0))
    return written.select("doc_id", "shard", n_bytes.alias("n_bytes"))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents too long for a 2,048-token context window."""
    counter = token_counts.TokenCounter(
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    return token_counts.count_tokens(
        repartition_small_input(read(spark, data_dir)), counter
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests for auditing both steps."""
    vocabulary = byte_pairs.Vocabulary.read(
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    decoded = byte_pairs.encode(
        repartition_small_input(read(spark, data_dir)),
        vocabulary,
        packed=True,
        round_trip=True,
    )
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return decoded.select("doc_id", "n_tokens", *digests)
