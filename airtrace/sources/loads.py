"""Write-audit-publish (WAP) table writes that neither lose nor duplicate rows.

A load writes all its output to a staging directory, where the job can read and validate it. A
single rename then commits (seals) the load, and further renames move its files into the tables. A
failure before the commit leaves the tables unchanged; after it, the job's next load finishes
publishing.

Nothing is deleted. Previous versions stay in their table, and replaced files are archived in the
catalog's `_replaced` directory. Concurrent writers to a table are safe only if all are append-only.
"""

import uuid
from collections.abc import Sequence
from itertools import permutations
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr, input_file_name, lit, when

from airtrace.functions.time import MINUTE, floor_time, utc_date
from airtrace.operators.joins import lookup_join
from airtrace.session import materialize, session_defaults
from airtrace.sources.catalog import READ_BY_PREFIX, Catalog, relative_file_path
from airtrace.sources.tables import Table

_WRITE_SETTINGS = {
    # Spark's default timestamp encoding has no statistics, which prevents data skipping by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Concurrent writers avoid a sort in tasks that write to only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


class SideOutput(NamedTuple):
    """Routes rows matching `condition` to another table in the same pass over the data.

    That table must have the same `dated_by` column as the main table.
    """

    table: Table
    condition: Column


def cluster_by_time(
    df: DataFrame, table: Table, seconds: int = 10 * MINUTE
) -> DataFrame:
    """Rebalance rows by time bucket before a write that spans many date partitions.

    Otherwise every task would write a small file to every partition. Spark splits skewed buckets.
    """
    bucketed_df = df.withColumn("_period", floor_time(table.dated_by, seconds))
    return bucketed_df.hint("rebalance", "_period").drop("_period")


def find_files_with_keys(scan_df: DataFrame, keys_df: DataFrame) -> list[str]:
    """Return the files in a table scan that contain at least one key from `keys_df`."""
    file_keys_df = scan_df.select(
        *keys_df.columns, relative_file_path(input_file_name()).alias("file")
    )
    matched_df = lookup_join(file_keys_df, keys_df, keys_df.columns, "left_semi")
    return [row.file for row in matched_df.select("file").distinct().collect()]


def recover_loads(catalog: Catalog, table: Table, mode: str = "*") -> None:
    """Finish publishing any job's interrupted loads to `table`, optionally filtered by `mode`."""
    sealed_glob = f"{catalog.job_folder('*')}/sealed/*/{mode}/table={table.name}"
    for job in sorted(
        {path.split("/")[-5] for path in catalog.files.matching(sealed_glob)}
    ):
        Load(catalog, job).publish_sealed()


class Load:
    """A staged write to one or more tables, published when its `with` block exits without error.

    Streams name each load after its batch ID and check `is_published` to detect retries.
    """

    def __init__(self, catalog: Catalog, job: str, batch_id: int | None = None):
        self.catalog = catalog
        self.job = job
        self.batch_id = batch_id
        self._files = catalog.files
        self._folder = catalog.job_folder(job)
        attempt_id = uuid.uuid4().hex
        self._name = attempt_id if batch_id is None else f"batch-{batch_id}"
        self._staging = f"{self._folder}/staged/{attempt_id}"
        self._has_output = False

    def __enter__(self) -> Self:
        self.publish_sealed()
        return self

    def __exit__(self, exc_type, *_) -> None:
        if exc_type is None and self._has_output:
            self._files.move(self._staging, f"{self._folder}/sealed/{self._name}")
            self.publish_sealed()

    @property
    def is_published(self) -> bool:
        return self._files.exists(f"{self._folder}/published/{self._name}")

    def append(
        self, table: Table, df: DataFrame, side_output: SideOutput | None = None
    ) -> int:
        """Append rows to a date-partitioned table and return the row count.

        The table is created by the first non-empty write.
        """
        return self._write("append", table, df, side_output)

    def insert_new(self, table: Table, df: DataFrame) -> int:
        """Append only the rows whose keys are not already in a date-partitioned table."""
        if self.catalog.exists(table):
            df = materialize(df)
        existing_df = self.catalog.read_period(table, df.select(table.dated_by))
        return self.append(table, df.join(existing_df, list(table.key), "left_anti"))

    def replace_dates(
        self,
        table: Table,
        df: DataFrame,
        side_output: SideOutput | None = None,
        extra_dates: Sequence[str] = (),
    ) -> int:
        """Overwrite only the date partitions present in `df` or listed in `extra_dates`.

        With a side output, these are overwritten in both tables, even if one receives no rows.
        """
        row_count = self._write("replace", table, df, side_output)
        for date in extra_dates:
            staging_dir = self._staged_folder("replace", table)
            self._files.make_folder(f"{staging_dir}/{table.partition_column}={date}")
        if side_output:
            staging_dirs = [
                self._staged_folder("replace", target)
                for target in (table, side_output.table)
            ]
            for source_dir, target_dir in permutations(staging_dirs):
                for date in self._files.children(source_dir):
                    self._files.make_folder(f"{target_dir}/{date}")
        return row_count

    def replace_files(self, table: Table, files: Sequence[str], df: DataFrame) -> int:
        """Append rows to a date-partitioned table, then archive `files`, keeping all others."""
        if files:
            manifest_path = (
                f"{self._staged_folder('retire', table)}/_{uuid.uuid4().hex}"
            )
            self._files.write_text(manifest_path, "\n".join(files))
        return self.append(table, df)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert rows by key, rewriting only the files that contain a matching key.

        Unchanged rows from those files are written separately from the incoming rows, which are
        more likely to be updated next, so an unchanged row is rarely copied twice.
        """
        df = df.selectExpr(*table.columns)
        matched_files = []
        if self.catalog.partitions(table):
            df = materialize(df)
            keys_df = df.select(*table.key)
            candidates_df = self.catalog.read_period(table, df.select(table.dated_by))
            if matched_files := find_files_with_keys(candidates_df, keys_df):
                existing_df = self.catalog.read_files(table, matched_files)
                df = df.unionByName(
                    lookup_join(existing_df, keys_df, table.key, "left_anti")
                )
        self.replace_files(table, matched_files, df)

    def overwrite(self, table: Table, df: DataFrame) -> int:
        """Write a new full snapshot of a versioned table."""
        row_count = self._write("overwrite", table, df, None)
        # An empty write creates no directory, but must still produce a new version.
        self._files.make_folder(self._staged_folder("overwrite", table))
        return row_count

    def staged(self, table: Table) -> DataFrame:
        """Return this load's staged rows for `table`, readable until the `with` block exits."""
        staging_dirs = [
            self._staged_folder(mode, table)
            for mode in self._files.children(self._staging)
        ]
        return self.catalog.scan(table, *filter(self._files.exists, staging_dirs))

    def publish_sealed(self) -> None:
        """Move the files of committed loads into their tables. Safe to retry after any failure."""
        publishers = {
            "append": self._add_files,
            "replace": self._swap_dates,
            "overwrite": self._add_version,
            "retire": self._retire_files,
        }
        for load_name in self._files.children(f"{self._folder}/sealed"):
            sealed_dir = f"{self._folder}/sealed/{load_name}"
            for mode in self._files.children(sealed_dir):
                for table_dir in self._files.children(f"{sealed_dir}/{mode}", "table="):
                    publishers[mode](
                        f"{sealed_dir}/{mode}/{table_dir}",
                        table_dir.removeprefix("table="),
                    )
            self._files.move(sealed_dir, f"{self._folder}/published/{load_name}")

    def _staged_folder(self, mode: str, table: Table) -> str:
        return f"{self._staging}/{mode}/table={table.name}"

    def _write(
        self, mode: str, table: Table, df: DataFrame, side_output: SideOutput | None
    ) -> int:
        targets = [table, side_output.table] if side_output else [table]
        for target in targets:
            if target in self.catalog.mounts:
                raise PermissionError(f"{target.name} is mounted read-only")
            if (mode == "overwrite") != (target.dated_by is None):
                raise ValueError(f"The layout of {target.name} does not allow {mode}")

        columns = list(
            dict.fromkeys(name for target in targets for name in target.columns)
        )
        columns += [name for name in df.columns if name.startswith(READ_BY_PREFIX)]
        partition_cols = {"table": lit(table.name)}
        if side_output:
            partition_cols["table"] = when(
                side_output.condition, side_output.table.name
            ).otherwise(table.name)
        if table.dated_by:
            partition_cols[table.partition_column] = utc_date(table.dated_by)

        observation = Observation()
        output_df = df.withColumns(partition_cols).selectExpr(*columns, *partition_cols)
        output_df = output_df.observe(
            observation, expr(f"count_if(`table` = '{table.name}') AS rows")
        )
        with session_defaults(df.sparkSession, _WRITE_SETTINGS):
            output_df.write.mode("append").partitionBy(*partition_cols).parquet(
                f"{self._staging}/{mode}"
            )
        self._has_output = True
        return observation.get["rows"]

    def _add_files(self, source_dir: str, table_name: str) -> None:
        target_dir = self.catalog.folder(table_name)
        for partition in self._files.children(source_dir):
            if not self._files.exists(f"{target_dir}/{partition}"):
                self._files.move(
                    f"{source_dir}/{partition}", f"{target_dir}/{partition}"
                )
            files = self._files.children(f"{source_dir}/{partition}", "part-")
            self._files.move_each(
                files, f"{source_dir}/{partition}", f"{target_dir}/{partition}"
            )

    def _swap_dates(self, source_dir: str, table_name: str) -> None:
        target_dir = self.catalog.folder(table_name)
        archive_dir = f"{self.catalog.root}/_replaced/{table_name}/{uuid.uuid4().hex}"
        for partition in self._files.children(source_dir):
            if self._files.exists(f"{target_dir}/{partition}"):
                self._files.move(
                    f"{target_dir}/{partition}", f"{archive_dir}/{partition}"
                )
            self._files.move(f"{source_dir}/{partition}", f"{target_dir}/{partition}")

    def _retire_files(self, source_dir: str, table_name: str) -> None:
        target_dir = self.catalog.folder(table_name)
        for manifest in self._files.children(source_dir, "_"):
            archive_dir = f"{self.catalog.root}/_replaced/{table_name}/{manifest.removeprefix('_')}"
            manifest_files = self._files.read_text(
                f"{source_dir}/{manifest}"
            ).splitlines()
            remaining_files = {
                file
                for file in manifest_files
                if self._files.exists(f"{target_dir}/{file}")
            }
            self._files.move_each(remaining_files, target_dir, archive_dir)

    def _add_version(self, source_dir: str, table_name: str) -> None:
        target_dir = self.catalog.folder(table_name)
        versions = self._files.children(target_dir, "version=")
        latest_version = max(
            (int(name.removeprefix("version=")) for name in versions), default=0
        )
        self._files.move(source_dir, f"{target_dir}/version={latest_version + 1}")
