"""Collect a size-limited sample of labelled documents for training a classifier."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, row_number, xxhash64

from airtrace.llm.arrays import to_utf8_bytes
from airtrace.llm.storage import materialize


@dataclass(frozen=True)
class SampleSize:
    """Maximum number of `documents` and total `text_bytes` to sample per label."""

    documents: int = 4096
    text_bytes: int = 12 << 20


@dataclass(frozen=True)
class TrainingExamples:
    """Untruncated texts with their labels and sample weights.

    A weight is the number of labelled documents that the example represents.
    """

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string modulo `n_folds` is `fold`; false for null."""
    remainder = crc32(col("doc_id").cast("string").cast("binary")) % n_folds
    return remainder.eqNullSafe(fold)


def collect_examples(
    docs: DataFrame, labels: DataFrame, sample_size: SampleSize
) -> TrainingExamples:
    """Sample documents by id hash, given `labels` with a `doc_id` and a `label` of 0 or 1.

    Other label values, null ids and ids with conflicting labels are dropped. Duplicate ids are
    resolved by keeping the text that sorts first. The sample is independent of input partitioning.
    """
    id_hash = xxhash64("doc_id").alias("lot")
    doc_labels = (
        labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(avg("label").alias("label"))
    )
    label_counts = dict(
        doc_labels.filter(col("label").isin(0, 1)).groupBy("label").count().collect()
    )
    negatives, positives = (
        doc_labels.filter(col("label") == label)
        .orderBy(id_hash, "doc_id")
        .limit(sample_size.documents)
        for label in (0, 1)
    )
    candidates = materialize(
        docs.select(col("doc_id").cast("long"), "text")
        .join(broadcast(negatives.union(positives)), "doc_id")
        .select("doc_id", col("label").cast("int"), to_utf8_bytes("text").alias("text"))
        .withColumn(
            "copy", row_number().over(Window.partitionBy("doc_id").orderBy("text"))
        )
        .filter("copy = 1")
    )
    doc_sizes = candidates.select(
        id_hash, "doc_id", "label", F.length("text")
    ).collect()
    selected_ids = pa.table(
        {
            "doc_id": pa.array(
                _select_within_budget(sorted(doc_sizes), sample_size.text_bytes),
                pa.int64(),
            )
        }
    )
    sample = candidates.join(
        broadcast(docs.sparkSession.createDataFrame(selected_ids)), "doc_id"
    )
    sample = sample.select(id_hash, "label", "text").toArrow().sort_by("lot")
    sample_labels = sample["label"].to_numpy()
    class_weights = [
        label_counts.get(label, 0) / max(1, np.sum(sample_labels == label))
        for label in (0, 1)
    ]
    return TrainingExamples(
        sample["text"].combine_chunks(),
        sample_labels,
        np.array(class_weights)[sample_labels],
    )


def _select_within_budget(doc_sizes: list[tuple], max_bytes: int) -> list[int]:
    """Greedily select, in order, the ids of documents that fit their label's byte budget."""
    remaining_bytes = [max_bytes, max_bytes]
    selected_ids = []
    for _, doc_id, label, length in doc_sizes:
        if length <= remaining_bytes[label]:
            remaining_bytes[label] -= length
            selected_ids.append(doc_id)
    return selected_ids
