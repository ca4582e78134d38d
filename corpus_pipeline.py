"""Turn raw documents into training batches: quality and toxicity filters, deduplication, packing.

Each stage takes a session, the previous stage's output, and the corpus directory, whose labelled
documents are used to train the two filters. Every stage but the last returns a subset of its input
rows unchanged. The quality stage drops null and empty texts. If they are passed directly to later
stages, the toxicity and deduplication stages keep them, and packing assigns each a batch position.
See the operators' docstrings for the handling of long texts, ties, duplicate rows and null IDs.
Empty input produces no batches.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from airtrace.llm.corpus import (
    load_counting_rules,
    train_quality_model,
    read_corpus_table,
    train_toxicity_model,
)
from airtrace.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from airtrace.llm.length_buckets import batch_documents
from airtrace.llm.neighbour_quality import keep_good
from airtrace.llm.storage import materialize_if_absent
from airtrace.llm.toxicity import drop_toxic
from airtrace.session import build_session, new_scratch_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose nearest labelled neighbours are mostly labelled good."""
    return keep_good(docs, train_quality_model(spark, sf_dir))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that compress significantly better with the toxic dictionary."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID from each group of exact and near duplicates."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, threshold=0.8))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document sequence a length bucket and a position in a batch."""
    return batch_documents(docs, load_counting_rules())


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the corpus in `sf_dir` and return the batches.

    Each stage's result is written to `output/NAME` as Parquet and read back by the next stage.
    Rerunning with the same `output` skips completed stages. Defaults to a new scratch directory.
    """
    output = output or new_scratch_dir(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = materialize_if_absent(
            spark, f"{output}/{stage_name}", stage_fn, docs, sf_dir
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn a corpus into training batches.")
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus, arguments.output)
