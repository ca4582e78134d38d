"""Tests for WARC bundles: round trips, the file format and random access to records."""

import io
import struct
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard

from airtrace.llm import queries
from airtrace.llm.seekable import SeekableReader, SeekableWriter
from airtrace.llm.web_archives import (
    BundleConfig,
    fetch_records,
    read_archive,
    write_archive,
)
from airtrace.statements import load_statement
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import sort_rows, make_document_table, edge_case_rows, prose

CRAWL_TIME = datetime(2025, 3, 11, 12, tzinfo=UTC)
# Synthetic content, used as a page body and in a URL to test for WARC record injection.
FAKE_WARC_RECORDS = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n" * 3
)
ROWS = [
    *edge_case_rows(),
    (20, FAKE_WARC_RECORDS),
    *((30 + n, "x" * (99 + n % 2)) for n in range(4)),
    *((40 + n, "é" * 50) for n in range(2)),
    *((100 + n, f"<p>{prose(n % 40)}</p>") for n in range(120)),
]


def make_page_table(rows):
    urls = [
        [None, "", f"http://example.com/é {FAKE_WARC_RECORDS}"][(i or 0) % 3]
        for i, _ in rows
    ]
    table = make_document_table(rows).rename_columns(
        {"doc_id": "page_id", "text": "html"}
    )
    return table.append_column("url", pa.array(urls, pa.string()))


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("archive"))
    pages = spark.createDataFrame(make_page_table(ROWS)).repartition(3)
    config = BundleConfig(frame_bytes=4000, bundle_bytes=20_000)
    return archive_dir, write_archive(pages, archive_dir, CRAWL_TIME, config).collect()


def test_pages_round_trip_and_large_payloads_are_deduplicated(spark, archive):
    records = {row.record_id: row for row in read_archive(spark, archive[0]).collect()}
    restored = (
        (r.page_id, records[r.refers_to_record or i].payload)
        for i, r in records.items()
    )
    assert sort_rows(restored) == sort_rows(
        (page_id, (html or "").encode()) for page_id, html in ROWS
    )
    large_payloads = [
        r.payload for r in records.values() if r.payload and len(r.payload) >= 100
    ]
    assert len(large_payloads) == len(set(large_payloads))
    assert not any(
        character.isspace() for record in records.values() for character in record.url
    )


def test_bundles_follow_seekable_format_and_index_locates_records(archive):
    archive_dir, index = archive
    frames = {}
    for path in Path(archive_dir, "bundles").iterdir():
        data, offset = path.read_bytes(), 0
        n_frames, flags, magic = struct.unpack("<IBI", data[-9:])
        assert (flags, magic) == (0, 0x8F92EAB1)
        frames[path.name] = []
        for compressed_size, decompressed_size in struct.iter_unpack(
            "<II", data[-9 - 8 * n_frames : -9]
        ):
            frames[path.name].append(
                zstandard.decompress(data[offset : offset + compressed_size])
            )
            assert len(frames[path.name][-1]) == decompressed_size
            offset += compressed_size
        assert struct.unpack_from("<II", data, offset) == (0x184D2A5E, 8 * n_frames + 9)
        reader = zstandard.ZstdDecompressor().stream_reader(
            data, read_across_frames=True
        )
        assert reader.read() == b"".join(frames[path.name])
    assert len(frames) > 3 and max(map(len, frames.values())) > 3
    for entry in index:
        record = frames[entry.bundle][entry.frame][entry.offset :][: entry.length]
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        assert (
            f"Record-ID: <{entry.record_id}>\r\nWARC-Date: 2025-03-11T12:00:00Z"
            in header.decode()
        )
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))


def test_fetches_records_by_id(spark, archive):
    archive_dir, index = archive
    ids = [entry.record_id for entry in index[::9]]
    lookup_df = spark.createDataFrame(
        zip([*ids, *ids, "urn:uuid:unknown", None]), "record_id string"
    )
    records_df = read_archive(spark, archive_dir)
    assert sort_rows(fetch_records(lookup_df, archive_dir)) == sort_rows(
        records_df[records_df.record_id.isin(ids)]
    )


def test_reader_isolates_corrupt_frame_and_rejects_truncated_file():
    file = io.BytesIO()
    writer = SeekableWriter(file, frame_bytes=10)
    assert [writer.add(record) for record in (b"first", b"again", b"2")] == [
        (0, 0),
        (0, 5),
        (1, 0),
    ]
    writer.finish()
    # Deliberately corrupt the first frame.
    reader = SeekableReader(io.BytesIO(file.getvalue().replace(b"first", b"worst")))
    assert reader.frame(1) == b"2"
    with pytest.raises(zstandard.ZstdError):
        reader.frame(0)
    for truncated in (file.getvalue()[:-1], file.getvalue()[1:], b""):
        with pytest.raises(ValueError, match="seek table"):
            SeekableReader(io.BytesIO(truncated))


def test_existing_output_is_rejected(spark, archive):
    with pytest.raises(FileExistsError):
        write_archive(
            spark.createDataFrame(make_page_table(ROWS)), archive[0], CRAWL_TIME
        )


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize(
    "rows", [[], ROWS + [(3, prose(3))] * 10_001], ids=["empty", "crowded"]
)
def test_revisit_records_match_sql_reference(spark, tmp_path, rows):
    pq.write_table(make_page_table(rows), tmp_path / "pages.parquet")
    result_df = queries.seekable_archive(spark, str(tmp_path)).drop("record_id")
    assert_same_rows(result_df, run_sql(load_statement("archived_pages"), tmp_path))


def test_seekable_archive_query_matches_sql_reference(spark, corpus):
    result_df = queries.seekable_archive(spark, corpus).drop("record_id")
    assert_same_rows(result_df, run_sql(load_statement("archived_pages"), corpus))
