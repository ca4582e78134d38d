"""On-disk layout and readers for shards of token sequences in training order.

A folder contains `manifest.json`, which is written last, and the files `shards/NNNNNNNN.bin`.
Shards have no header and store fixed-length sequences as little-endian integers. A sequence's
*slot* is its position in the training order; dividing it by the shard size gives file and offset.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airtrace.llm.feistel import Permutation
from airtrace.llm.storage import open_file, publish

_MANIFEST_FILE = "manifest.json"


@dataclass(frozen=True)
class Manifest:
    """Metadata needed to read the shards. The stream of `n_tokens` is padded with `end_token`."""

    n_tokens: int
    sequence_tokens: int
    shard_sequences: int
    end_token: int
    key: str

    @classmethod
    def read(cls, folder: str) -> "Manifest":
        with open_file(f"{folder}/{_MANIFEST_FILE}") as file:
            return cls(**json.loads(file.read()))

    def write(self, folder: str) -> None:
        with publish(folder, _MANIFEST_FILE) as file:
            file.write(json.dumps(asdict(self), indent=2).encode())

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_tokens)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def token_type(self) -> np.dtype:
        return np.dtype("<u2" if self.end_token < 2**16 else "<u4")

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_tokens * self.token_type.itemsize

    @property
    def order(self) -> Permutation:
        """The permutation that maps a sequence's index in the token stream to its slot."""
        return Permutation(self.n_sequences, self.key)


def shard_folder(folder: str) -> str:
    return f"{folder}/shards"


def shard_name(shard: int) -> str:
    return f"{shard:08d}.bin"


def read_batches(
    folder: str, start_slot: int = 0, size: int = 256
) -> Iterator[np.ndarray]:
    """Yield sequences in order from `start_slot`, in batches of `size`; the last may be smaller.

    To resume training, pass the number of sequences already consumed. This costs a single seek.
    """
    manifest = Manifest.read(folder)
    for start in range(start_slot, manifest.n_sequences, size):
        yield _read_slots(
            folder, manifest, start, min(start + size, manifest.n_sequences)
        )


def scan_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored sequence: its `slot`, `sequence` index in the stream and `tokens`."""
    manifest = Manifest.read(folder)
    shards = spark.range(manifest.n_shards, numPartitions=max(1, manifest.n_shards))
    schema = "slot long, sequence long, tokens array<int>"
    return shards.mapInArrow(partial(_scan_shards, folder, manifest), schema)


def _read_slots(folder: str, manifest: Manifest, start: int, end: int) -> np.ndarray:
    data = bytearray()
    while start < end:
        shard, index_in_shard = divmod(start, manifest.shard_sequences)
        count = min(end - start, manifest.shard_sequences - index_in_shard)
        with open_file(f"{shard_folder(folder)}/{shard_name(shard)}") as file:
            chunk = file.read_at(
                count * manifest.stride, index_in_shard * manifest.stride
            )
        if len(chunk) != count * manifest.stride:
            raise EOFError(f"Shard {shard} in {folder} is cut short")
        data += chunk
        start += count
    return np.frombuffer(data, manifest.token_type).reshape(
        -1, manifest.sequence_tokens
    )


def _scan_shards(
    folder: str, manifest: Manifest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch["id"].to_pylist():
            start = shard * manifest.shard_sequences
            slots = np.arange(
                start, min(start + manifest.shard_sequences, manifest.n_sequences)
            )
            tokens = _read_slots(folder, manifest, start, start + len(slots))
            offsets = np.arange(0, tokens.size + 1, manifest.sequence_tokens)
            token_lists = pa.ListArray.from_arrays(
                offsets, tokens.ravel().astype(np.int32)
            )
            yield pa.record_batch(
                {
                    "slot": slots,
                    "sequence": manifest.order.backward(slots),
                    "tokens": token_lists,
                }
            )
