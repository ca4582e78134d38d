"""Write a corpus as fixed-length token sequences, pre-shuffled for training.

Documents are concatenated into one stream in ID order, each followed by an end token. The stream is
split into sequences, a keyed permutation assigns each a slot, and each range of slots is a shard.

Tokens go through one Spark shuffle and the texts through none. The first pass only counts tokens
and writes a small file per input partition with its documents' start offsets in the stream, so the
second pass can route every chunk directly to its shard.
"""

import hashlib
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright, xxhash64

from airtrace.llm.arrays import (
    apply_kernel,
    lengths_to_offsets,
    flatten,
    positions_in_row,
    row_indices,
    row_sums,
    iter_slices,
    unflatten,
    to_utf8_bytes,
)
from airtrace.llm.byte_pairs import Encoder, Ranks
from airtrace.llm.pretokens import BATCH_BYTES, unicode_splitter
from airtrace.llm.running_totals import with_prefix_sum
from airtrace.llm.storage import (
    resolve_filesystem,
    create_empty_folder,
    publish,
    materialize,
)
from airtrace.llm.token_shards import Manifest, shard_folder, shard_name
from airtrace.session import new_scratch_dir, session_defaults, get_shuffle_partitions

# `monotonically_increasing_id` stores the partition ID above this many low-order bits.
_ROW_BITS = 33
_DETERMINISTIC_PLAN_NODES = {"Project", "Filter", "Relation", "LocalRelation", "Range"}
_PIECES_SCHEMA = "shard int, slot long, first_token int, doc_id long, tokens binary"
_INDEX_SCHEMA = (
    "slot long, sequence long, shard int, byte_offset long, n_tokens long, doc_ids array<long>, "
    "tokens_sha256 string"
)


def write_training_order(
    docs: DataFrame,
    ranks: Ranks,
    folder: str,
    key: str,
    sequence_tokens: int = 2048,
    shard_sequences: int = 4096,
) -> DataFrame:
    """Write the shards and their index to a new `folder`, and return the index.

    The index has one row per `slot`: the `sequence` index in the stream, its `shard` and
    `byte_offset`, `n_tokens` excluding padding, the `doc_ids` it contains, and `tokens_sha256` of
    the stored bytes. The files depend only on the input rows and arguments, not on partitioning.

    The end token is the first ID after the vocabulary, and also pads the stream's last sequence.
    A null or empty text produces only an end token; a long text spans multiple sequences. Null IDs
    sort first, ties on ID are broken by text hash, and duplicate rows are preserved. Other columns
    are ignored. Empty input produces a manifest and no shards.
    """
    if sequence_tokens < 1 or shard_sequences < 1:
        raise ValueError("Sequences and shards can't be empty")
    spark = docs.sparkSession
    create_empty_folder(folder)
    create_empty_folder(shard_folder(folder))
    encoder = Encoder(ranks, unicode_splitter())
    end_token = max(ranks.values()) + 1
    # Pin the parallelism, or input partitioning would vary with the number of live executors.
    parallelism = str(spark.sparkContext.defaultParallelism)
    with session_defaults(spark, {"spark.sql.leafNodeDefaultParallelism": parallelism}):
        indexed_docs = _with_stable_row_id(
            docs.select(col("doc_id").cast("long"), to_utf8_bytes("text").alias("text"))
        )
        offsets_folder = new_scratch_dir(spark)
        n_tokens = _write_start_offsets(indexed_docs, encoder, offsets_folder)
        manifest = Manifest(n_tokens, sequence_tokens, shard_sequences, end_token, key)

        def write_shard(chunks: pa.Table) -> pa.Table:
            return _write_shard(folder, manifest, chunks)

        index = materialize(
            indexed_docs.mapInArrow(
                partial(_encode_and_split, encoder, offsets_folder, manifest),
                _PIECES_SCHEMA,
            )
            .repartitionById(
                max(1, min(manifest.n_shards, get_shuffle_partitions(spark))), "shard"
            )
            .groupBy("shard")
            .applyInArrow(write_shard, _INDEX_SCHEMA),
            f"{folder}/index",
        )
    manifest.write(folder)
    return index


def _with_stable_row_id(docs: DataFrame) -> DataFrame:
    """Add a `row` ID column that is stable across both passes.

    A plain scan is deterministic; any other plan is materialized first.
    """
    plan = docs._jdf.queryExecution().optimizedPlan().treeString()
    if (
        not set(re.findall(r"^\W*(\w+)", plan, re.MULTILINE))
        <= _DETERMINISTIC_PLAN_NODES
    ):
        docs = materialize(docs)
    return docs.withColumn("row", monotonically_increasing_id())


def _write_start_offsets(indexed_docs: DataFrame, encoder: Encoder, folder: str) -> int:
    """Write each row's start offset in the stream, by input partition; return the token count."""
    n_tokens = apply_kernel(encoder.lengths, col("text"), "long", BATCH_BYTES) + 1
    sizes = indexed_docs.select(
        "doc_id", xxhash64("text").alias("hash"), "row", n_tokens.alias("size")
    )
    sort_keys = ["doc_id", "hash", "row"]
    with_offsets, total_tokens = with_prefix_sum(
        materialize(sizes), "start", col("size"), sort_keys
    )
    offsets = with_offsets.select(
        shiftright("row", _ROW_BITS).alias("source"), "row", "start", "size"
    )
    offsets.repartition("source").write.partitionBy("source").parquet(folder)
    return total_tokens


def _encode_and_split(
    encoder: Encoder,
    offsets_folder: str,
    manifest: Manifest,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_filesystem(offsets_folder)
    partition_spans = None
    for batch in batches:
        partition_ids, row_positions = np.divmod(
            batch["row"].to_numpy(), 1 << _ROW_BITS
        )
        if partition_spans is None:
            partition_spans = pq.read_table(
                f"{path}/source={partition_ids[0]}", filesystem=fs
            ).sort_by("row")
        for rows in iter_slices(batch["text"], BATCH_BYTES):
            doc_spans = partition_spans.take(row_positions[rows])
            token_ids, offsets = encoder.ids(batch["text"][rows])
            if not np.array_equal(np.diff(offsets) + 1, doc_spans["size"].to_numpy()):
                raise RuntimeError("The documents changed between the two passes")
            tokens = np.insert(
                token_ids.astype(manifest.token_type), offsets[1:], manifest.end_token
            )
            yield _split_at_sequence_boundaries(
                batch["doc_id"][rows], tokens, doc_spans, manifest
            )


def _split_at_sequence_boundaries(
    doc_ids: pa.Array, tokens: np.ndarray, doc_spans: pa.Table, manifest: Manifest
) -> pa.RecordBatch:
    """Split each document's tokens into chunks at sequence boundaries."""
    seq_len = manifest.sequence_tokens
    starts = doc_spans["start"].to_numpy()
    sizes = doc_spans["size"].to_numpy()
    offsets = lengths_to_offsets(
        (starts + sizes - 1) // seq_len - starts // seq_len + 1
    )
    doc_indices = row_indices(offsets)
    sequences = starts[doc_indices] // seq_len + positions_in_row(offsets)
    chunk_starts = np.maximum(starts[doc_indices], sequences * seq_len)
    chunk_ends = np.minimum((starts + sizes)[doc_indices], (sequences + 1) * seq_len)
    slots = manifest.order.forward(sequences)
    return pa.record_batch(
        {
            "shard": (slots // manifest.shard_sequences).astype(np.int32),
            "slot": slots,
            "first_token": (chunk_starts % seq_len).astype(np.int32),
            "doc_id": doc_ids.take(doc_indices),
            "tokens": unflatten(tokens, lengths_to_offsets(chunk_ends - chunk_starts)),
        }
    )


def _write_shard(folder: str, manifest: Manifest, chunks: pa.Table) -> pa.Table:
    """Check that the chunks fill the shard exactly, then publish it. Retries are idempotent."""
    chunks = chunks.sort_by([("slot", "ascending"), ("first_token", "ascending")])
    shard = chunks["shard"][0].as_py()
    seq_len = manifest.sequence_tokens
    start_slot = shard * manifest.shard_sequences
    slot_boundaries = np.arange(
        start_slot, min(start_slot + manifest.shard_sequences, manifest.n_sequences) + 1
    )
    slots = slot_boundaries[:-1]
    offsets = np.searchsorted(chunks["slot"].to_numpy(), slot_boundaries)
    sequences = manifest.order.backward(slots)
    n_tokens = np.minimum(seq_len, manifest.n_tokens - sequences * seq_len)
    data, byte_offsets = flatten(chunks["tokens"].combine_chunks())
    if np.any(
        row_sums(np.diff(byte_offsets), offsets)
        != n_tokens * manifest.token_type.itemsize
    ):
        raise RuntimeError(f"The pieces of shard {shard} don't fill it")
    padded_tokens = np.full(
        (len(slots), seq_len), manifest.end_token, manifest.token_type
    )
    padded_tokens[np.arange(seq_len) < n_tokens[:, None]] = data.view(
        manifest.token_type
    )
    with publish(shard_folder(folder), shard_name(shard)) as file:
        file.write(padded_tokens.data)
    return pa.table(
        {
            "slot": slots,
            "sequence": sequences,
            "shard": np.full(len(slots), shard, np.int32),
            "byte_offset": (slots - start_slot) * manifest.stride,
            "n_tokens": n_tokens,
            "doc_ids": pa.ListArray.from_arrays(
                offsets, chunks["doc_id"].combine_chunks()
            ),
            "tokens_sha256": [
                hashlib.sha256(sequence).hexdigest() for sequence in padded_tokens
            ],
        }
    )
