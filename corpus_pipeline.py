"""Convert raw documents to training tokens: filter by quality, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the Parquet tables
``documents``, ``labels`` and ``benchmark``. The first three stages filter rows and leave all columns unchanged.

The first stage drops null, empty and blank texts, and the second removes duplicate rows. Nulls in other
columns, extra columns and long texts pass through. Empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.llm import byte_pairs, decontamination, near_duplicates, quality
from refrain.llm.queries import BYTE_TOKENIZER, read, resolve_tokenizer_path
from refrain.plans.materialize import stage, temporary_scratch
from refrain.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are classified as low quality or contain no words. Classifier ties are kept."""
    return quality.filter_high_quality(
        docs, read(spark, sf_dir, "labels"), host=F.col("source"), path=F.col("lang")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row in each group of exact or near duplicates. Texts with no words form one group."""
    return near_duplicates.drop_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark passage. Null and empty texts are kept."""
    return decontamination.decontaminate(docs, read(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and the token ``ids`` for each row. Null and empty texts have no tokens.

    The ids are also decoded, so consumers can verify the round trip against the source text with ``decoded_sha256``.
    """
    vocabulary = byte_pairs.Vocabulary.read(resolve_tokenizer_path(BYTE_TOKENIZER))
    decoded = byte_pairs.encode(docs, vocabulary, round_trip=True)
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result in the shared scratch directory."""
    docs = read(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args, spark = parser.parse_args(), build_session()
    with temporary_scratch(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
