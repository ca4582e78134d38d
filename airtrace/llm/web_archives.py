"""Store web pages in WARC bundles that support random access to individual records.

An archive is a folder with `bundles/*.warc.zst` in the Zstandard seekable format, and a Parquet
`index` mapping each `record_id` to its `bundle`, `frame`, and `offset` and `length` in that frame.
The index is committed last and all reads go through it, so readers never see a partial write.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    length,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from airtrace.llm.arrays import to_utf8_bytes
from airtrace.llm.seekable import SeekableReader, SeekableWriter
from airtrace.llm.storage import create_empty_folder, open_file, publish, materialize
from airtrace.llm.warc import (
    Capture,
    parse_record,
    build_response_record,
    build_revisit_record,
)
from airtrace.operators.joins import lookup_join
from airtrace.session import get_shuffle_partitions

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)
_COPIES_PER_ROW = 10_000
_ROWS_PER_SLICE = 256


@dataclass(frozen=True)
class BundleConfig:
    """Uncompressed frame and bundle sizes, and the minimum payload size for deduplication."""

    frame_bytes: int = 1 << 20
    bundle_bytes: int = 256 << 20
    revisit_from_bytes: int = 100


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    config: BundleConfig = BundleConfig(),
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new `folder` and return the index.

    Payloads of at least `config.revisit_from_bytes` are deduplicated: the page with the smallest
    `page_id` becomes a response record and the rest become revisit records. Null IDs sort last,
    ties are broken by URL, and a duplicate row revisits its first copy. Record IDs are unique.

    A null `html` becomes an empty payload, a null or empty `url` becomes `about:blank`, and a page
    larger than a frame gets its own frame. Other columns are ignored. Empty input produces an
    empty index and no bundles.
    """
    create_empty_folder(folder)
    create_empty_folder(_bundle_folder(folder))
    page_id = col("page_id").cast("long")
    page_key = struct(
        page_id.isNull().alias("no_id"),
        page_id.alias("page_id"),
        make_valid_utf8("url").alias("url"),
    )
    pages = pages.select(
        page_key.alias("page"), to_utf8_bytes("html").alias("payload")
    ).withColumns({"digest": sha2("payload", 256), "payload_bytes": length("payload")})
    is_large = col("payload_bytes") >= config.revisit_from_bytes
    records = _deduplicate_payloads(pages.where(is_large)).unionByName(
        _small_and_revisit_records(
            pages.withColumn("payload", when(~is_large, col("payload")))
        ),
        allowMissingColumns=True,
    )
    warc_date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(_write_bundles, folder, warc_date, config)
    return materialize(
        records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)),
        f"{folder}/index",
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records, locating frames through each bundle's seek table.

    Revisit records have no `payload`, but keep its size and digest, and identify the original
    page in `refers_to`.
    """
    bundles = (
        read_index(spark, folder).where("frame = 0 AND offset = 0").select("bundle")
    )
    repartitioned = bundles.repartition(get_shuffle_partitions(spark))
    return repartitioned.mapInArrow(
        partial(_read_bundles, folder), from_arrow_schema(_RECORDS_SCHEMA)
    )


def fetch_records(record_ids: DataFrame, folder: str) -> DataFrame:
    """Fetch the record for each distinct `record_id`, reading only the frames that contain them."""
    spark = record_ids.sparkSession
    entries = read_index(spark, folder).join(
        record_ids.select("record_id").distinct(), "record_id"
    )
    sorted_entries = entries.repartition("bundle").sortWithinPartitions(
        "bundle", "frame"
    )
    return sorted_entries.mapInArrow(
        partial(_read_indexed_records, folder), from_arrow_schema(_RECORDS_SCHEMA)
    )


def _deduplicate_payloads(large_pages: DataFrame) -> DataFrame:
    """Keep the first page per payload digest. Each task deduplicates locally before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("page"))
    deduplicated = large_pages.withColumn("place", row_number).where("place = 1")
    return deduplicated.drop("place").withColumn("copy", lit(0).cast("long"))


def _small_and_revisit_records(pages: DataFrame) -> DataFrame:
    """Return rows for small pages, and for revisits along with their `original` page.

    Large payloads must already be set to null in `pages`.
    """
    page_counts = materialize(pages.groupBy(*pages.columns).count())
    originals = (
        page_counts.where("payload IS NULL")
        .groupBy("digest")
        .agg(F.min("page").alias("original"), F.sum("count").alias("n_rows"))
        .where("n_rows > 1")
        .drop("n_rows")
    )
    last_copy = col("count") - 1
    chunk_end = least(col("run") + _COPIES_PER_ROW - 1, last_copy)
    return (
        lookup_join(page_counts, materialize(originals), ["digest"], "left")
        .where("payload IS NOT NULL OR original IS NOT NULL")
        .withColumn("run", explode(sequence(lit(0), last_copy, lit(_COPIES_PER_ROW))))
        .repartition("digest", "page", "run")
        .sortWithinPartitions("digest", "page", "run")
        .withColumn("copy", explode(sequence("run", chunk_end)))
        .where("original IS NULL OR page <> original OR copy > 0")
        .drop("count", "run")
    )


def _bundle_folder(folder: str) -> str:
    return f"{folder}/bundles"


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_SLICE):
            yield from batch.slice(offset, _ROWS_PER_SLICE).to_pylist()


def _write_bundles(
    folder: str, warc_date: str, config: BundleConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's rows to bundles and yield their index entries.

    The input is sorted, so task retries are idempotent: they publish identical files.
    """
    records = (_serialize_record(row, warc_date) for row in _iter_rows(batches))
    for bundle_number, first_record in enumerate(records):
        bundle = f"{TaskContext.get().partitionId():06d}-{bundle_number:04d}.warc.zst"
        entries, bytes_written = [], 0
        with publish(_bundle_folder(folder), bundle) as file:
            writer = SeekableWriter(file, config.frame_bytes)
            for capture, record in chain([first_record], records):
                location = writer.add(record)
                entries.append(
                    (capture.record_id, capture.page_id, bundle, *location, len(record))
                )
                bytes_written += len(record)
                if bytes_written >= config.bundle_bytes:
                    break
            writer.finish()
        yield pa.record_batch(list(zip(*entries, strict=True)), schema=_INDEX_SCHEMA)


def _serialize_record(row: dict, warc_date: str) -> tuple[Capture, bytes]:
    capture = Capture(
        row["page"]["page_id"], row["page"]["url"], row["digest"], row["copy"]
    )
    if row["original"] is None:
        return capture, build_response_record(capture, warc_date, row["payload"])
    original = Capture(
        row["original"]["page_id"], row["original"]["url"], row["digest"]
    )
    return capture, build_revisit_record(
        capture, warc_date, row["payload_bytes"], original
    )


def _read_bundles(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        with open_file(f"{_bundle_folder(folder)}/{row['bundle']}") as file:
            reader = SeekableReader(file)
            for frame in range(len(reader)):
                content, offset, records = reader.frame(frame), 0, []
                while offset < len(content):
                    record, offset = parse_record(content, offset)
                    records.append(record)
                yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)


def _read_indexed_records(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for bundle, bundle_entries in groupby(_iter_rows(batches), itemgetter("bundle")):
        with open_file(f"{_bundle_folder(folder)}/{bundle}") as file:
            reader = SeekableReader(file)
            for frame, frame_entries in groupby(bundle_entries, itemgetter("frame")):
                content = reader.frame(frame)
                records = [
                    parse_record(content, entry["offset"])[0] for entry in frame_entries
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)
