"""Track which files of a table each stream has consumed, based on Spark's checkpoints.

Jobs that rewrite files use this to prevent streams from reprocessing rows. Streams use it to split
their backlog at load boundaries.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, input_file_name

from airtrace.operators.joins import lookup_join
from airtrace.sources.catalog import READ_BY_PREFIX, Catalog, relative_file_path
from airtrace.sources.tables import Table

# Spark includes the same UUID in the name of every file produced by a single write.
_LOAD_ID_EXPR = r"regexp_extract(file, '/part-\\d+-([0-9a-f-]{36})') AS load"


class UncommittedBatchError(RuntimeError):
    """Raised on an attempt to rewrite a file in an uncommitted batch that a stream must retry."""


@dataclass(frozen=True)
class StreamConsumer:
    """A streaming job named `job` that consumes `table`."""

    catalog: Catalog
    table: Table
    job: str

    @property
    def mark(self) -> str:
        """Name of the marker column that flags rewritten rows this stream has already consumed."""
        return f"{READ_BY_PREFIX}{self.job}"

    def register(self) -> None:
        self.catalog.files.make_folder(f"{self._folder}/reads={self.table.name}")

    def status(self, files: Sequence[str]) -> dict[str, bool]:
        """Map each of `files` in the stream's source log to whether its batch is committed."""
        files_df = self.catalog.spark.createDataFrame(
            pa.table({"file": pa.array(files, pa.string())})
        )
        return dict(self._taken().join(files_df, "file", "left_semi").collect())

    def backlog(self, batch_bytes: int) -> list[str | None]:
        """Return glob patterns that split the unprocessed files into ordered steps of whole loads.

        Each step holds at most `batch_bytes`, or a single load. The last pattern is None and covers
        all remaining files. Files not written by Spark have no load ID, so a backlog that contains
        any is not split.
        """
        loads = self._unread_loads()
        if not all(row.load for row in loads):
            return [None]
        steps, remaining_bytes = [], 0
        for row in loads:
            # An uncommitted batch must be retried with all of its files.
            if not steps or (row.size > remaining_bytes and not row.is_begun):
                steps.append([])
                remaining_bytes = batch_bytes
            steps[-1].append(row.load)
            remaining_bytes -= row.size
        return [*(f"*{{{','.join(step)}}}*" for step in steps[:-1]), None]

    @property
    def _folder(self) -> str:
        return self.catalog.job_folder(self.job)

    def _unread_loads(self) -> list:
        files_df = self.catalog.spark.read.load(
            self.catalog.path(self.table), "binaryFile", recursiveFileLookup=True
        )
        return (
            files_df.withColumn("file", relative_file_path("path"))
            .join(self._taken(), "file", "left")
            .filter("is_done IS NOT TRUE")
            .groupBy(expr(_LOAD_ID_EXPR))
            .agg(
                F.sum("length").alias("size"),
                F.max("modificationTime").alias("written"),
                expr("count(is_done) > 0 AS is_begun"),
            )
            .orderBy(desc("is_begun"), "written")
            .collect()
        )

    def _taken(self) -> DataFrame:
        """Return each `file` in the checkpoint's source log, with `is_done` true if committed."""
        fs = self.catalog.files
        source_log_dir = f"{self._folder}/sources/0"
        commit_ids = list(
            map(int, filter(str.isdigit, fs.children(f"{self._folder}/commits")))
        )
        committed_offset = -1
        if commit_ids:
            offset_log = fs.read_text(f"{self._folder}/offsets/{max(commit_ids)}")
            committed_offset = json.loads(offset_log.splitlines()[-1])["logOffset"]
        fs.make_folder(source_log_dir)
        entries_df = self.catalog.spark.read.json(
            source_log_dir, "path STRING, batchId BIGINT"
        ).dropna()
        is_committed = (col("batchId") <= committed_offset).alias("is_done")
        return entries_df.select(
            relative_file_path("path").alias("file"), is_committed
        ).distinct()


def list_consumers(catalog: Catalog, table: Table) -> list[StreamConsumer]:
    """Return every stream that has ever been started on `table`."""
    paths = catalog.files.matching(f"{catalog.job_folder('*')}/reads={table.name}")
    return [StreamConsumer(catalog, table, path.split("/")[-2]) for path in paths]


def read_for_rewriting(
    catalog: Catalog, table: Table, files: Sequence[str]
) -> DataFrame:
    """Read `files`, adding marker columns so that streams skip rows they have already consumed."""
    markers = {}
    for consumer in list_consumers(catalog, table) if files else []:
        commit_status = consumer.status(files)
        if not all(commit_status.values()):
            raise UncommittedBatchError(
                f"Let {consumer.job} catch up before {table.name} is rewritten"
            )
        markers[consumer.mark] = pa.array(map(commit_status.get, files), pa.bool_())
    df = catalog.read_files(table, files, markers)
    if not markers:
        return df
    file_markers = pa.table(
        {"file": files, **{f"file{marker}": flags for marker, flags in markers.items()}}
    )
    df = df.withColumn("file", relative_file_path(input_file_name()))
    return lookup_join(
        df, catalog.spark.createDataFrame(file_markers), ["file"]
    ).select(
        *table.columns,
        *(coalesce(marker, f"file{marker}").alias(marker) for marker in markers),
    )
