"""Byte-level BPE encoding and decoding, using a token ranks file.

Token ids are *packed* into a binary value of little-endian unsigned 32-bit integers. Unpack them
with `numpy.frombuffer(value, ID_TYPE)`.
"""

import base64
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from airtrace.llm.arrays import (
    apply_kernel,
    as_list,
    flatten,
    row_sums,
    iter_slices,
    unflatten,
    to_utf8_bytes,
)
from airtrace.llm.merge_trees import merge_pretoken_batch, merge_pretoken, tree_height
from airtrace.llm.pretokens import (
    BATCH_BYTES,
    MERGE_BYTES,
    PairRanks,
    PreTokenizer,
    unicode_splitter,
)

ID_TYPE = np.dtype("<u4")

# With fewer pre-tokens of the same tree height, a plain loop is faster than the vectorized merge.
_MIN_VECTORIZED_PRETOKENS = 24

Ranks = Mapping[bytes, int]


def load_ranks(path: str) -> Ranks:
    """Load a `.tiktoken` file, where each line has a Base64-encoded token and its rank."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some bytes")
    return ranks


def encode(text: Column | str, ranks: Ranks) -> Column:
    """Encode text as packed token ids. Special tokens are treated as ordinary text."""
    return apply_kernel(
        Encoder(ranks, unicode_splitter()), to_utf8_bytes(text), "binary", BATCH_BYTES
    )


def decode(ids: Column | str, ranks: Ranks) -> Column:
    """Decode packed token ids to bytes. Null gives empty bytes; an unknown id fails the job."""
    kernel = partial(_decode, _tokens_by_id(ranks))
    return apply_kernel(kernel, coalesce(ids, lit(b"")), "binary")


def encode_documents(
    docs: DataFrame, ranks: Ranks, round_trip: bool = False
) -> DataFrame:
    """Return `doc_id`, `n_tokens` and packed `ids` for each row, in one pass without a shuffle.

    With `round_trip`, also add a `decoded` column with the ids decoded back to bytes. Among pairs
    of equal rank, the leftmost is merged first. Null and empty texts produce no ids, and long texts
    are not truncated. Duplicate rows are preserved, extra columns are ignored, and empty input
    gives an empty result.
    """
    encoder = Encoder(ranks, unicode_splitter())

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for input_slice in iter_slices(batch["text"], BATCH_BYTES):
                doc_ids = batch["doc_id"][input_slice]
                ids = encoder(batch["text"][input_slice])
                n_tokens = np.diff(flatten(ids)[1]) // ID_TYPE.itemsize
                for output_slice in iter_slices(ids):
                    columns = {
                        "doc_id": doc_ids[output_slice],
                        "n_tokens": n_tokens[output_slice],
                        "ids": ids[output_slice],
                    }
                    if round_trip:
                        columns["decoded"] = encoder.decode(ids[output_slice])
                    yield pa.record_batch(columns)

    texts = docs.select(col("doc_id").cast("long"), to_utf8_bytes("text").alias("text"))
    schema = "doc_id long, n_tokens long, ids binary"
    return texts.mapInArrow(
        encode_batches, f"{schema}, decoded binary" if round_trip else schema
    )


class Encoder:
    """BPE encoder for Arrow arrays, used as the kernel of `encode`."""

    def __init__(self, ranks: Ranks, pretokenizer: PreTokenizer):
        self._split = pretokenizer
        self._ranks = ranks
        self._pair_ranks = _pair_ranks(ranks)
        self._tokens = _tokens_by_id(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        return unflatten(*self.ids(texts))

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids as a ragged array of flat values and per-text offsets."""
        pretokens = self._split(texts)
        packed, offsets = flatten(
            self._encode(pretokens.spellings).take(pretokens.codes)
        )
        return packed.view(ID_TYPE), offsets[pretokens.bounds] // ID_TYPE.itemsize

    def lengths(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        pretokens = self._split(texts)
        sizes = pc.binary_length(self._encode(pretokens.spellings)).to_numpy()
        return pa.array(
            row_sums(sizes[pretokens.codes], pretokens.bounds) // ID_TYPE.itemsize
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        return _decode(self._tokens, ids)

    def _encode(self, pretokens: pa.Array) -> pa.Array:
        """Return the packed ids of each pre-token, skipping merges for those in the vocabulary."""
        vocab_ids = pc.index_in(pretokens, self._tokens).fill_null(-1).to_numpy()
        heights = np.where(
            vocab_ids < 0, tree_height(pc.binary_length(pretokens).to_numpy()), 0
        )
        single_token_ids = vocab_ids[vocab_ids >= 0].astype(ID_TYPE)
        parts = [unflatten(single_token_ids, np.arange(len(single_token_ids) + 1))]
        for height in np.unique(heights[heights > 0]):
            same_height = pretokens.filter(heights == height)
            parts += [
                self._merge(same_height[rows])
                for rows in iter_slices(same_height, MERGE_BYTES)
            ]
        inverse_order = np.empty(len(heights), np.int64)
        inverse_order[np.argsort(heights, kind="stable")] = np.arange(len(heights))
        return pa.concat_arrays(parts).take(inverse_order)

    def _merge(self, pretokens: pa.Array) -> pa.Array:
        if len(pretokens) < _MIN_VECTORIZED_PRETOKENS:
            merged = (
                merge_pretoken(pretoken, self._ranks) for pretoken in as_list(pretokens)
            )
            return pa.array(
                [np.array(ids, ID_TYPE).tobytes() for ids in merged], pa.binary()
            )
        data, offsets = flatten(pretokens)
        ids, offsets = merge_pretoken_batch(
            self._byte_ids[data], offsets, self._pair_ranks
        )
        return unflatten(ids.astype(ID_TYPE), offsets)


def _tokens_by_id(ranks: Ranks) -> pa.Array:
    by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(map(by_id.get, range(max(by_id) + 1)), pa.binary())


def _pair_ranks(ranks: Ranks) -> PairRanks:
    """Map each token pair whose concatenation is in the vocabulary to the merged token's rank."""
    return PairRanks(
        {
            (ranks[token[:split_at]], ranks[token[split_at:]]): rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
    )


def _decode(tokens: pa.Array, packed: pa.Array) -> pa.Array:
    data, offsets = flatten(packed)
    if np.any(offsets % ID_TYPE.itemsize):
        raise ValueError("Packed ids must have four bytes each")
    ids = data.view(ID_TYPE)
    if (
        ids.max(initial=0) >= len(tokens)
        or (decoded_tokens := tokens.take(ids)).null_count
    ):
        raise ValueError("An id is not in the vocabulary")
    text, token_offsets = flatten(decoded_tokens)
    return unflatten(text, token_offsets[offsets // ID_TYPE.itemsize])
