"""Tests for the Feistel permutation and lossless sharding of the token stream."""

import hashlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from airtrace.llm import queries
from airtrace.llm.feistel import Permutation
from airtrace.llm.token_shards import Manifest, read_batches, scan_sequences
from airtrace.llm.training_order import write_training_order
from tests.llm.corpora import (
    sort_rows,
    make_document_table,
    documents,
    edge_case_rows,
    prose,
)

ROWS = [*edge_case_rows(), *((100 + n, prose(n, n)) for n in range(60))]


def write(docs, ranks, output_dir, key="test"):
    return write_training_order(
        docs, ranks, str(output_dir), key, 256, shard_sequences=150
    )


def read_shard_bytes(output_dir):
    return [path.read_bytes() for path in sorted(Path(output_dir, "shards").iterdir())]


@pytest.fixture(scope="module")
def written(spark, ranks, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("shards")
    index = write(documents(spark, ROWS).orderBy("text"), ranks, output_dir)
    return str(output_dir), index.orderBy("slot").collect()


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 65537])
def test_permutation_is_bijective(size):
    permutation = Permutation(size, "key")
    slots = permutation.forward(range(size))
    assert sorted(slots) == list(range(size))
    assert permutation.backward(slots).tolist() == list(range(size))


def test_permutation_is_well_shuffled_and_depends_on_key():
    slots, other_slots = (
        Permutation(10_000, key).forward(range(10_000)) for key in ("one", "other")
    )
    for a, b in (
        (np.arange(10_000), slots),
        (slots[1:], slots[:-1]),
        (slots, other_slots),
    ):
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.04


def test_permutation_handles_large_range_without_lookup_table():
    permutation = Permutation(10**15, "key")
    values = [0, 7, 10**15 - 1]
    assert permutation.backward(permutation.forward(values)).tolist() == values
    with pytest.raises(ValueError, match="range"):
        permutation.forward([10**15])


def test_shards_contain_each_document_once_in_doc_id_order(spark, written, library_ids):
    output_dir, _ = written
    manifest = Manifest.read(output_dir)
    sequences = scan_sequences(spark, output_dir).orderBy("sequence").collect()
    stream = np.concatenate([row.tokens for row in sequences])
    assert set(stream[manifest.n_tokens - 1 :]) == {manifest.end_token}
    stream = stream[: manifest.n_tokens]
    end_offsets = np.flatnonzero(stream == manifest.end_token) + 1
    doc_tokens = [part[:-1].tolist() for part in np.split(stream, end_offsets[:-1])]
    doc_ids = sorted((doc_id for doc_id, _ in ROWS), key=lambda i: (i is not None, i))
    assert sort_rows(zip(doc_ids, doc_tokens, strict=True)) == sort_rows(
        (i, library_ids(text)) for i, text in ROWS
    )


def test_index_has_correct_byte_offset_for_each_slot(written):
    output_dir, index = written
    shards = read_shard_bytes(output_dir)
    assert [row.slot for row in index] == list(
        range(Manifest.read(output_dir).n_sequences)
    )
    assert len(shards) > 3 and {len(shard) for shard in shards[:-1]} == {150 * 512}
    for row in index:
        sequence_bytes = shards[row.shard][row.byte_offset :][:512]
        assert hashlib.sha256(sequence_bytes).hexdigest() == row.tokens_sha256
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        doc_id for doc_id, _ in ROWS
    }


@pytest.mark.parametrize("consumed", [0, 1, 149, 150, 400])
def test_reader_resumes_from_any_slot(written, consumed):
    resumed = b"".join(
        batch.tobytes() for batch in read_batches(written[0], consumed, size=64)
    )
    assert resumed == b"".join(read_shard_bytes(written[0]))[consumed * 512 :]


def test_shards_are_independent_of_input_order_and_partitioning(
    spark, ranks, written, tmp_path
):
    (tmp_path / "input").mkdir()
    for part in range(5):
        pq.write_table(
            make_document_table(ROWS[::-1][part::5]),
            tmp_path / "input" / f"{part}.parquet",
        )
    write(spark.read.parquet(str(tmp_path / "input")), ranks, tmp_path / "output")
    assert read_shard_bytes(tmp_path / "output") == read_shard_bytes(written[0])


def test_empty_input_writes_no_shards_and_existing_output_is_rejected(
    spark, ranks, tmp_path
):
    assert write(documents(spark, []), ranks, tmp_path).count() == 0
    assert (
        list(read_batches(str(tmp_path)))
        == sort_rows(scan_sequences(spark, str(tmp_path)))
        == []
    )
    with pytest.raises(FileExistsError):
        write(documents(spark, []), ranks, tmp_path)


def test_training_order_query_preserves_token_count(
    spark, corpus, corpus_rows, library_ids
):
    total_tokens = sum(
        row.n_tokens for row in queries.training_order(spark, corpus).collect()
    )
    assert total_tokens == sum(len(library_ids(text)) + 1 for _, text in corpus_rows)
