"""Compact the raw table's small appended files into fewer, larger files."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from airtrace.quality.checks import DataQualityError
from airtrace.sources.catalog import Catalog
from airtrace.sources.loads import Load
from airtrace.sources.readers import StreamConsumer, list_consumers
from airtrace.sources.tables import RAW

SMALL_FILE_BYTES = 16 * 1024 * 1024
TARGET_FILE_BYTES = 256 * 1024 * 1024

# Minimum parallelism per date partition, as long as each task gets at least `_SPLIT_BYTES`.
_MIN_TASKS = 8
_SPLIT_BYTES = 4 * 1024 * 1024

# Publish a long history in several loads so that an interruption loses little work.
_DATES_PER_LOAD = 31


def compact_raw(catalog: Catalog) -> list[str]:
    """Compact ingest date partitions whose file count can be at least halved; return their dates.

    Only files already processed by every stream consumer of the raw table are compacted, and those
    consumers skip the new files. The new files replace only their source files, and only if the
    checksums match, so ingestion can continue during compaction and after an interruption. The old
    files are retained.
    """
    # Finish publishing any interrupted run before counting files.
    Load(catalog, "compact_raw").publish_sealed()
    consumers = list_consumers(catalog, RAW)
    dates = [
        date
        for date in catalog.partitions(RAW)
        if _get_target_file_count(
            *catalog.files.usage(catalog.partition_folder(RAW, date))
        )
    ]
    return [
        date
        for start in range(0, len(dates), _DATES_PER_LOAD)
        for date in _compact(catalog, dates[start : start + _DATES_PER_LOAD], consumers)
    ]


def _compact(
    catalog: Catalog, dates: list[str], consumers: list[StreamConsumer]
) -> list[str]:
    sizes_by_date = {date: catalog.file_sizes(RAW, date) for date in dates}
    consumed_files = {
        file for file_sizes in sizes_by_date.values() for file in file_sizes
    }
    for consumer in consumers:
        consumed_files = {
            file
            for file, is_done in consumer.status(list(consumed_files)).items()
            if is_done
        }

    compacted_by_date, replaced_files = {}, []
    for date, file_sizes in sizes_by_date.items():
        files = sorted(consumed_files.intersection(file_sizes))
        if target_count := _get_target_file_count(
            len(files), sum(map(file_sizes.get, files))
        ):
            # Each task reads files from one date and writes one file, so no shuffle is needed.
            compacted_by_date[date] = catalog.read_files(RAW, files).coalesce(
                target_count
            )
            replaced_files += files
    if compacted_by_date:
        skip_markers = {consumer.mark: lit(True) for consumer in consumers}
        with Load(catalog, "compact_raw") as load:
            compacted_df = reduce(DataFrame.unionByName, compacted_by_date.values())
            load.replace_files(
                RAW, replaced_files, compacted_df.withColumns(skip_markers)
            )
            if _compute_checksum(load.staged(RAW)) != _compute_checksum(
                catalog.read_files(RAW, replaced_files)
            ):
                raise DataQualityError(
                    "The compacted files don't hold the rows of the raw table"
                )
            if list_consumers(catalog, RAW) != consumers:
                raise DataQualityError(
                    "A new stream has begun to read the raw table; compact again"
                )
    return list(compacted_by_date)


def _get_target_file_count(num_files: int, total_bytes: int) -> int | None:
    """Return the target file count for `total_bytes`, or None if compaction isn't worthwhile."""
    target = max(
        1,
        math.ceil(total_bytes / TARGET_FILE_BYTES),
        min(_MIN_TASKS, total_bytes // _SPLIT_BYTES),
    )
    return (
        target
        if num_files >= 2 * target and total_bytes < num_files * SMALL_FILE_BYTES
        else None
    )


def _compute_checksum(df: DataFrame) -> tuple:
    """Return an order-independent checksum: the row count and the sum of the row hashes."""
    # Spark's hashes skip nulls, so null flags are needed to detect a value in the wrong column.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in df.columns)
    hash_sum = f"sum(CAST(xxhash64({hash_inputs}) AS DECIMAL(28)))"
    return tuple(df.selectExpr("count(*)", hash_sum).first())
