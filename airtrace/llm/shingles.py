"""Convert documents to word shingle sets, pruned to the shingles a similarity join needs.

Each shingle is identified by a 64-bit hash, called a *token*. Most tokens occur in only one
document, so they contribute to a set's size but not to any intersection. They are found by
computing the document frequency of every token in the corpus:

1. Materialize the texts once, in compressed blocks of bounded size.
2. Pre-aggregate token counts per block and shuffle them, packed, to hash-range buckets. Even a
   token that occurs in a third of all documents is thus shuffled only once per block.
3. Sum the counts in each bucket and join the totals back to the blocks.

Counts are keyed by a truncated token hash (the `cells` column). Collisions overestimate a count,
which adds a little work downstream but causes no false negatives.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from airtrace.llm.arrays import (
    lengths_to_offsets,
    flatten,
    positions_in_row,
    row_indices,
    row_sums,
    mix64,
    iter_slices,
    unflatten,
    to_utf8_bytes,
)
from airtrace.llm.storage import materialize
from airtrace.llm.words import hash_strings, lower_case, split_words
from airtrace.session import get_shuffle_partitions

SET_ID_BYTES = 16

_BLOCK_BYTES = 4 << 20
_TEXT_BYTES_PER_BUCKET = 8 << 20
_COUNTS_SCHEMA = "block long, bucket int, cells binary, counts binary"
_TOTALS_SCHEMA = "block long, bucket int, totals binary"
_PROFILES_SCHEMA = "doc_id long, text_hash long, n_shingles long, set_id binary, shared binary, family long"


def text_hash() -> Column:
    """Return a hash of `text`, used to distinguish rows with the same `doc_id`."""
    return xxhash64("text").alias("text_hash")


def build_shingle_profiles(
    docs: DataFrame, words: int, threshold: Fraction
) -> DataFrame:
    """Return a materialized table with one shingle profile per document.

    `n_shingles` is the size of the shingle set and `set_id` is its digest, null for an empty set.
    `shared` lists the tokens that also occur in other documents, rarest first, and `family` is a
    MinHash that similar sets tend to have in common. Both are null unless the set shares enough
    tokens to reach `threshold`.
    """
    texts = docs.select(
        col("doc_id").cast("long"), text_hash(), to_utf8_bytes("text").alias("text")
    )
    blocks = texts.mapInArrow(_pack_blocks, "n_bytes long, rows binary")
    blocks = materialize(blocks.withColumn("block", monotonically_increasing_id()))
    n_bytes = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    buckets = n_partitions * (1 + n_bytes // (n_partitions * _TEXT_BYTES_PER_BUCKET))
    totals = (
        blocks.mapInArrow(partial(_count_block_tokens, words, buckets), _COUNTS_SCHEMA)
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_sum_bucket_counts, _TOTALS_SCHEMA)
    )

    def build_profiles(block: pa.Table, block_totals: pa.Table) -> pa.Table:
        return _profile_block(
            _unpack_block(block["rows"][0]), block_totals, words, buckets, threshold
        )

    cogrouped = blocks.groupBy("block").cogroup(totals.groupBy("block"))
    return materialize(cogrouped.applyInArrow(build_profiles, _PROFILES_SCHEMA))


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct tokens of each text in ascending order, as a ragged array.

    ASCII letters are lowercased and words are split on whitespace. A text with fewer than
    `shingle_size` words yields one shingle of all its words; a text without words yields none.
    """
    words = split_words(lower_case(texts))
    hashes = np.append(
        hash_strings(words.spellings)[words.codes], np.zeros(shingle_size, np.uint64)
    )
    n_words = np.diff(words.bounds)
    offsets = lengths_to_offsets(np.maximum(n_words - shingle_size + 1, n_words > 0))
    rows = row_indices(offsets)
    starts = words.bounds[rows] + positions_in_row(offsets)
    text_lengths = n_words[rows]
    tokens = np.zeros(len(rows), np.uint64)
    for i in range(shingle_size):
        tokens = mix64(tokens + hashes[i:][starts] * (i < text_lengths))
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    is_first = np.ones(len(tokens), bool)
    is_first[1:] = (tokens[1:] != tokens[:-1]) | (rows[1:] != rows[:-1])
    return tokens[is_first], lengths_to_offsets(row_sums(is_first, offsets))


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        for rows in iter_slices(batch["text"], _BLOCK_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch[rows])
            packed = sink.getvalue().to_pybytes()
            yield pa.record_batch(
                {"n_bytes": [batch["text"][rows].nbytes], "rows": [packed]}
            )


def _unpack_block(block: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(block.as_py()).read_next_batch()


def _token_bucket_keys(tokens: np.ndarray, buckets: int) -> np.ndarray:
    """Pack each token's bucket id (high 32 bits) and truncated hash (low 32 bits) into a key."""
    return ((tokens >> 32) * np.uint64(buckets) >> 32 << 32) | (tokens & 0xFFFFFFFF)


def _count_block_tokens(
    words: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, packed_rows in zip(batch["block"], batch["rows"], strict=True):
            tokens, _ = shingle_sets(_unpack_block(packed_rows)["text"], words)
            keys, counts = np.unique(
                _token_bucket_keys(tokens, buckets), return_counts=True
            )
            bucket_ids, bucket_sizes = np.unique(keys >> 32, return_counts=True)
            yield pa.record_batch(
                {
                    "block": pa.repeat(block_id, len(bucket_ids)),
                    "bucket": bucket_ids.astype(np.int32),
                    "cells": unflatten(
                        keys.astype(np.uint32), lengths_to_offsets(bucket_sizes)
                    ),
                    "counts": unflatten(
                        counts.astype(np.uint32), lengths_to_offsets(bucket_sizes)
                    ),
                }
            )


def _unpack_uint32(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten(packed.combine_chunks())
    return data.view(np.uint32), offsets // 4


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    keys, offsets = _unpack_uint32(bucket["cells"])
    _, inverse = np.unique(keys, return_inverse=True)
    totals = np.minimum(
        np.bincount(inverse, _unpack_uint32(bucket["counts"])[0]), 2**32 - 1
    )
    packed_totals = unflatten(totals.astype(np.uint32)[inverse], offsets)
    return bucket.select(["block", "bucket"]).append_column("totals", packed_totals)


def _profile_block(
    docs: pa.RecordBatch,
    block_totals: pa.Table,
    words: int,
    buckets: int,
    threshold: Fraction,
) -> pa.Table:
    tokens, offsets = shingle_sets(docs["text"], words)
    _, inverse = np.unique(_token_bucket_keys(tokens, buckets), return_inverse=True)
    doc_freq = _unpack_uint32(block_totals.sort_by("bucket")["totals"])[0][inverse]
    sizes = np.diff(offsets)
    n_shared = row_sums(doc_freq > 1, offsets)
    is_candidate = (sizes > 0) & (
        n_shared * threshold.denominator >= sizes * threshold.numerator
    )
    shared_tokens = [None] * len(docs)
    minhashes = np.zeros(len(docs), np.uint64)
    for row in np.flatnonzero(is_candidate):
        doc_slice = slice(offsets[row], offsets[row + 1])
        order = np.argsort(doc_freq[doc_slice], kind="stable")[-n_shared[row] :]
        shared_tokens[row] = tokens[doc_slice][order].tobytes()
        minhashes[row] = _family_minhash(
            tokens[doc_slice][order], doc_freq[doc_slice][order]
        )
    set_ids = [
        xxhash.xxh3_128_digest(tokens[start:end]) if end > start else None
        for start, end in pairwise(offsets.tolist())
    ]
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "text_hash": docs["text_hash"],
            "n_shingles": sizes,
            "set_id": pa.array(set_ids, pa.binary()),
            "shared": pa.array(shared_tokens, pa.binary()),
            "family": pa.array(minhashes.view(np.int64), mask=~is_candidate),
        }
    )


def _family_minhash(tokens: np.ndarray, doc_freq: np.ndarray) -> np.uint64:
    """Return a MinHash of the tokens whose document frequency is within 2x of the set's median.

    This excludes frequent boilerplate, which would group unrelated documents, and rare tokens from
    small edits, which would separate near-duplicates.
    """
    median = int(doc_freq[len(doc_freq) // 2])
    return tokens[(doc_freq >= median / 2) & (doc_freq <= median * 2.0)].min()
