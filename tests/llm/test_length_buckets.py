"""Tests for length-bucketed batching, with bucket limits checked against exhaustive search."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtrace.llm import queries
from airtrace.llm.length_buckets import (
    BatchingConfig,
    batch_documents,
    plan_batches,
    optimal_bucket_limits,
)
from tests.llm.corpora import sort_rows, documents, edge_case_rows

SMALL_BATCHING = BatchingConfig(max_length=50, batch_tokens=200, buckets=4)
DOC_LENGTHS = [
    *((doc_id, doc_id * 37 % 130) for doc_id in range(300)),
    *[(7, 13)] * 150,
    *((None, 20), (1000, None), (1001, -5), (1002, 50), (1003, 51), (1004, 5000)),
]


def count_padded_tokens(histogram, limits):
    return sum(
        n * min(x for x in limits if x >= length) for length, n in histogram.items()
    )


def assert_valid_batches(rows, config):
    histogram = Counter(max(1, row.n_tokens) for row in rows)
    limits = optimal_bucket_limits(histogram, config.buckets)
    assert sum(row.padded_length for row in rows) == count_padded_tokens(
        histogram, limits
    )
    batches = defaultdict(list)
    for row in rows:
        assert row.n_tokens <= row.padded_length == limits[row.bucket]
        batches[row.batch_id, row.bucket].append(row.position)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, bucket), positions in batches.items():
        assert sorted(positions) == list(range(len(positions)))
        free_slots = config.batch_tokens // limits[bucket] - len(positions)
        assert free_slots == 0 or (
            free_slots > 0 and (batch_id + 1, bucket) not in batches
        )


@settings(deadline=None)
@given(
    histogram=st.dictionaries(
        st.integers(1, 60), st.integers(1, 10**12), min_size=1, max_size=9
    ),
    buckets=st.integers(1, 5),
)
def test_bucket_limits_minimize_padding(histogram, buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = (
        boundaries
        for size in range(buckets)
        for boundaries in combinations(shorter_lengths, size)
    )
    min_padded_tokens = min(
        count_padded_tokens(histogram, (*boundaries, max_length))
        for boundaries in candidates
    )
    limits = optimal_bucket_limits(histogram, buckets)
    assert (
        len(limits) <= buckets
        and count_padded_tokens(histogram, limits) == min_padded_tokens
    )


def test_assigns_each_token_once_regardless_of_partitioning(spark):
    lengths_df = spark.createDataFrame(DOC_LENGTHS, "doc_id long, n_tokens long")
    rows, repartitioned_rows = (
        plan_batches(lengths_df.repartition(n), SMALL_BATCHING).collect()
        for n in (1, 5)
    )
    assert sort_rows(rows) == sort_rows(repartitioned_rows)
    assert_valid_batches(rows, SMALL_BATCHING)
    expected = (
        (doc_id, offset // 50, offset, min(50, total - offset))
        for doc_id, length in DOC_LENGTHS
        for total in [max(0, length or 0)]
        for offset in range(0, max(1, total), 50)
    )
    assert sort_rows(row[:4] for row in rows) == sort_rows(expected)


def test_batches_edge_case_rows_without_losing_tokens(spark, rules, library_count):
    rows = batch_documents(documents(spark, edge_case_rows()), rules).collect()
    assert_valid_batches(rows, BatchingConfig())
    assert sum(row.segment == 0 for row in rows) == len(edge_case_rows())
    assert sum(row.n_tokens for row in rows) == sum(
        library_count(t) + 1 for _, t in edge_case_rows()
    )


def test_empty_input_produces_no_batches(spark, rules):
    assert sort_rows(batch_documents(documents(spark, []), rules)) == []


def test_config_rejects_batch_tokens_below_max_length():
    with pytest.raises(ValueError, match="longest"):
        BatchingConfig(max_length=100, batch_tokens=99)


def test_length_buckets_query_has_low_padding_overhead(spark, corpus):
    rows = queries.length_buckets(spark, corpus).collect()
    assert_valid_batches(rows, BatchingConfig())
    assert sum(row.padded_length for row in rows) < 1.06 * sum(
        row.n_tokens for row in rows
    )
