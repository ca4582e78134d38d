"""Batch sequences by length, using bucket boundaries that minimise padding."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from airtrace.llm.arrays import lengths_to_offsets
from airtrace.llm.running_totals import with_prefix_sum
from airtrace.llm.storage import materialize
from airtrace.llm.token_counts import MergeRules, token_count


@dataclass(frozen=True)
class BatchingConfig:
    """Upper limits on sequence length, tokens per padded batch and number of buckets."""

    max_length: int = 4096
    batch_tokens: int = 65536
    buckets: int = 32
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.max_length <= self.batch_tokens or self.buckets < 1:
            raise ValueError(
                "A batch must hold the longest sequence, and there must be a bucket"
            )


def batch_documents(
    docs: DataFrame, rules: MergeRules, config: BatchingConfig = BatchingConfig()
) -> DataFrame:
    """Run `plan_batches` on each text's token count plus one for the end-of-text token.

    A null or empty text therefore becomes a one-token sequence.
    """
    lengths = docs.select("doc_id", (token_count("text", rules) + 1).alias("n_tokens"))
    return plan_batches(lengths, config)


def plan_batches(
    lengths: DataFrame, config: BatchingConfig = BatchingConfig()
) -> DataFrame:
    """Assign rows of `doc_id` and `n_tokens` to batches, returning one row per sequence.

    Rows longer than `max_length` are split into multiple sequences rather than truncated. Each has
    a `segment` index and covers `n_tokens` starting at `first_token`. A sequence is padded to the
    `padded_length` of its `bucket` and placed at `position` in batch `batch_id`. Batch ids are
    consecutive from 0, and only the last batch in each bucket may be partial.

    The order within a bucket is deterministic and depends only on the seed and the row values.
    Duplicate rows are each assigned a position, and null ids are allowed. A null or negative length
    is treated as 0 and still gets a position. Extra columns are ignored, and empty input gives an
    empty result.
    """
    sequences = materialize(_split_into_sequences(lengths, config))
    histogram = dict(sequences.groupBy(greatest("n_tokens", lit(1))).count().collect())
    limits = optimal_bucket_limits(histogram, config.buckets)
    exceeded_limits = F.filter(
        lit(limits).cast("array<long>"), lambda limit: limit < col("n_tokens")
    )
    bucketed = sequences.withColumns(
        {
            "bucket": size(exceeded_limits),
            "lot": xxhash64(lit(config.seed), "doc_id", "segment"),
        }
    )
    sort_cols = ["bucket", "lot", "doc_id", "segment", "n_tokens", "row"]
    ranked, _ = with_prefix_sum(bucketed, "rank", lit(1), sort_cols)
    buckets = lengths.sparkSession.createDataFrame(
        _build_bucket_table(limits, histogram, config)
    )
    return ranked.join(broadcast(buckets), "bucket").selectExpr(
        "doc_id",
        "segment",
        f"segment * {config.max_length}L AS first_token",
        "n_tokens",
        "bucket",
        "padded_length",
        "first_batch + (rank - first_rank) DIV batch_size AS batch_id",
        "int((rank - first_rank) % batch_size) AS position",
    )


def optimal_bucket_limits(histogram: Mapping[int, int], max_buckets: int) -> list[int]:
    """Return up to `max_buckets` ascending padded lengths that minimise total padded tokens.

    Uses dynamic programming: `cost[k, j]` is the minimum total for the `j` shortest lengths in `k`
    buckets. Ties are broken in favour of the wider last bucket.
    """
    lengths = np.array(sorted(histogram), np.int64)
    cumulative_counts = lengths_to_offsets(
        [histogram[length] for length in lengths.tolist()]
    )
    max_buckets = min(max_buckets, len(lengths))
    cost = np.full((max_buckets + 1, len(lengths) + 1), 2**62)
    cost[:, 0] = 0
    split_points = np.zeros_like(cost)
    for end, length in enumerate(lengths, start=1):
        candidate_costs = cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        split_points[1:, end] = candidate_costs.argmin(axis=1)
        cost[1:, end] = candidate_costs[np.arange(max_buckets), split_points[1:, end]]
    limits, end = [], len(lengths)
    while end:
        limits.append(int(lengths[end - 1]))
        end = split_points[max_buckets + 1 - len(limits), end]
    return limits[::-1]


def _split_into_sequences(lengths: DataFrame, config: BatchingConfig) -> DataFrame:
    total_tokens = greatest(col("n_tokens").cast("long"), lit(0))
    max_length = lit(config.max_length)
    start_offsets = sequence(lit(0), greatest(total_tokens - 1, lit(0)), max_length)
    return lengths.select(
        "doc_id", total_tokens.alias("total"), posexplode(start_offsets)
    ).select(
        "doc_id",
        col("pos").alias("segment"),
        least(col("total") - col("col"), max_length).alias("n_tokens"),
        # A unique tiebreaker lets range partitioning split identical rows, avoiding skew.
        monotonically_increasing_id().alias("row"),
    )


def _build_bucket_table(
    limits: list[int], histogram: Mapping[int, int], config: BatchingConfig
) -> pa.Table:
    padded_lengths = np.array(limits, np.int64)
    bucket_sizes = np.zeros(len(limits), np.int64)
    np.add.at(
        bucket_sizes,
        np.searchsorted(padded_lengths, list(histogram)),
        list(histogram.values()),
    )
    batch_sizes = config.batch_tokens // padded_lengths
    return pa.table(
        {
            "bucket": np.arange(len(limits), dtype=np.int32),
            "padded_length": padded_lengths,
            "batch_size": batch_sizes,
            "first_rank": lengths_to_offsets(bucket_sizes)[:-1],
            "first_batch": lengths_to_offsets(-(-bucket_sizes // batch_sizes))[:-1],
        }
    )
