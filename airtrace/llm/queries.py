"""Corpus queries over a directory with `documents`, `labels` and `pages` Parquet tables.

Vocabularies are loaded from `$TOKENIZER_DIR`. Output files are written to the scratch directory.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from airtrace.llm.band_fitting import fit_bands
from airtrace.llm.byte_pairs import encode_documents, load_ranks
from airtrace.llm.compression_bands import evaluate_documents
from airtrace.llm.corpus import (
    load_counting_rules,
    quality_holdout,
    train_quality_model,
    read_corpus_table,
    toxicity_holdout,
    train_toxicity_model,
)
from airtrace.llm.jaccard_join import SimilarityConfig, find_similarity_components
from airtrace.llm.length_buckets import batch_documents
from airtrace.llm.neighbour_quality import QUALITY_THRESHOLD, score_quality
from airtrace.llm.pretokens import tokenizer_file
from airtrace.llm.token_counts import count_tokens
from airtrace.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity
from airtrace.llm.training_order import write_training_order
from airtrace.llm.web_archives import read_archive, write_archive
from airtrace.session import new_scratch_dir

ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 512


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shuffled token shards and return the sequence index."""
    docs = read_corpus_table(spark, data_dir, "documents")
    ranks = load_ranks(tokenizer_file(ENCODING_VOCABULARY))
    return write_training_order(docs, ranks, new_scratch_dir(spark), key="epoch-1")


def neighbour_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's k-NN quality score, prediction and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = score_quality(docs, train_quality_model(spark, data_dir))
    return _to_predictions(scores, quality_holdout(), QUALITY_THRESHOLD)


def seekable_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC bundles, read them back and return each page's record metadata."""
    archive_dir = new_scratch_dir(spark)
    write_archive(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    return read_archive(spark, archive_dir).selectExpr(
        "page_id",
        "coalesce(length(payload), payload_bytes) AS payload_bytes",
        "coalesce(sha2(payload, 256), payload_digest) AS payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `CONTEXT_TOKENS`."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), load_counting_rules()
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def byte_pair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through BPE and return digests of its ids and decoded bytes."""
    ranks = load_ranks(tokenizer_file(ENCODING_VOCABULARY))
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_documents(docs, ranks, round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length bucket, batch and position of each document sequence."""
    return batch_documents(
        read_corpus_table(spark, data_dir, "documents"), load_counting_rules()
    )


def compression_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's compression-distance toxicity score, prediction and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, train_toxicity_model(spark, data_dir))
    return _to_predictions(scores, toxicity_holdout(), TOXICITY_THRESHOLD)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_similarity_components(docs, SimilarityConfig(words=4, threshold=0.85))


def compression_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, compression ratios and filter decision."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return evaluate_documents(docs, fit_bands(docs))


def _to_predictions(
    scores: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", is_holdout.alias("held_out"), "score", predicted)
