"""File-based catalog: a root directory that holds a deployment's tables and job state."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index, unix_micros
from pyspark.sql.types import DateType

from airtrace.functions.time import MICROS_PER_SECOND, utc_date
from airtrace.schemas import BOOLEAN, struct
from airtrace.sources.dates import Dates
from airtrace.sources.files import Files
from airtrace.sources.tables import RAW, TABLES, Table

# Rewritten files get a marker column (this prefix + job name) per stream that has read them.
READ_BY_PREFIX = "_read_by_"


class TableNotFoundError(LookupError):
    """Raised when a job requires a table that has not been written yet."""


class DailyTimeRanges(NamedTuple):
    """The min and max timestamp per UTC date, in epoch microseconds."""

    spans: Mapping[str, tuple[int, int]]

    @classmethod
    def of(cls, timestamps: DataFrame) -> Self:
        """Compute the ranges of a single-column DataFrame. Collects one row per date."""
        micros = unix_micros("time")
        date = utc_date("time").cast("string")
        ranges = (
            timestamps.toDF("time")
            .dropna()
            .groupBy(date)
            .agg(F.min(micros), F.max(micros))
        )
        return cls({day: (start, end) for day, start, end in ranges.collect()})


class Catalog:
    """Reads the tables under `root`. Writes go through `airtrace.sources.loads.Load`.

    `mounts` maps tables to external Parquet files or directories. Mounted tables are read-only.
    """

    def __init__(
        self, spark: SparkSession, root: str, mounts: Mapping[Table, str] | None = None
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.mounts = dict(mounts or {})
        self.files = Files(spark, self.root)

    def path(self, table: Table) -> str:
        return self.mounts.get(table) or self.folder(table.name)

    def folder(self, table_name: str) -> str:
        return f"{self.root}/{table_name.replace('.', '/')}"

    def partition_folder(self, table: Table, date_or_version: str | int) -> str:
        return f"{self.path(table)}/{table.partition_column}={date_or_version}"

    def job_folder(self, job: str) -> str:
        """Return the directory that holds a job's streaming checkpoint and loads."""
        return f"{self.root}/_jobs/{job}"

    def exists(self, table: Table) -> bool:
        if table in self.mounts:
            return Files(self.spark, self.path(table)).exists(self.path(table))
        if table.dated_by is None:
            return bool(self.versions(table))
        return self.files.exists(self.path(table))

    def create(self, table: Table) -> None:
        """Create a date-partitioned table's directory if it does not exist."""
        if table not in self.mounts:
            self.files.make_folder(self.path(table))

    def partitions(self, table: Table) -> list[str]:
        """List the table's partition values (dates or versions)."""
        prefix = f"{table.partition_column}="
        return [
            name.removeprefix(prefix)
            for name in self.files.children(self.path(table), prefix)
        ]

    def versions(self, table: Table) -> list[int]:
        """List the stored versions of a versioned table, oldest first."""
        return sorted(int(version) for version in self.partitions(table))

    def newest_path(self, table: Table) -> str:
        """Return an existing table's data path, using the latest version if it is versioned."""
        if table.dated_by or table in self.mounts:
            return self.path(table)
        return self.partition_folder(table, self.versions(table)[-1])

    def read(self, table: Table, version: int | None = None) -> DataFrame:
        """Read a table. For a versioned table, read `version`, which defaults to the latest."""
        if not self.exists(table):
            raise TableNotFoundError(
                f"{table.name} does not exist at {self.path(table)}"
            )
        if version is None:
            return self.scan(table, self.newest_path(table))
        return self.scan(table, self.partition_folder(table, version))

    def read_or_empty(self, table: Table) -> DataFrame:
        return self.read(table) if self.exists(table) else self.empty(table)

    def read_events(self, table: Table, dates: Dates | None) -> DataFrame:
        """Read a date-partitioned table, filtered by event time to `dates` if given."""
        if dates is None:
            return self.read(table)
        start, end = dates.epoch_seconds
        if table is RAW:
            # Raw is partitioned by ingest date and rows can arrive late: only file stats can prune.
            return self.read(RAW).filter(
                f"time_position >= {start}D AND time_position < {end}D"
            )
        if table in self.mounts or not self.exists(table):
            time_col = table.dated_by
            return self.read(table).filter(
                f"{time_col} >= timestamp_seconds({start}) AND {time_col} < timestamp_seconds({end})"
            )
        return self.read_dates(
            table, [date for date in self.partitions(table) if date in dates]
        )

    def read_period(
        self, table: Table, times: DataFrame | DailyTimeRanges, margin_seconds: int = 0
    ) -> DataFrame:
        """Read a date-partitioned table over the range of a single-column timestamp DataFrame.

        Merges use this to avoid a full scan: other date partitions are pruned, as are files outside
        the range of `times`. `margin_seconds` widens the range within the selected partitions.
        """
        if not self.exists(table):
            return self.empty(table)
        ranges = (
            times if isinstance(times, DailyTimeRanges) else DailyTimeRanges.of(times)
        ).spans
        dates = (
            ranges
            if table in self.mounts
            else sorted(ranges.keys() & self.partitions(table))
        )
        if not dates:
            return self.empty(table)
        df = self.read(table) if table in self.mounts else self.read_dates(table, dates)
        start = (
            min(ranges[date][0] for date in dates) - margin_seconds * MICROS_PER_SECOND
        )
        end = (
            max(ranges[date][1] for date in dates) + margin_seconds * MICROS_PER_SECOND
        )
        return df.filter(
            f"{table.dated_by} BETWEEN timestamp_micros({start}) AND timestamp_micros({end})"
        )

    def read_dates(self, table: Table, dates: list[str]) -> DataFrame:
        """Read the given date partitions (YYYY-MM-DD), which must exist."""
        return self.scan(table, *(self.partition_folder(table, date) for date in dates))

    def file_sizes(self, table: Table, date: str) -> dict[str, int]:
        """Return a date partition's file sizes in bytes, keyed by `relative_file_path`."""
        sizes = self.files.sizes(self.partition_folder(table, date), "part-")
        return {
            f"{table.partition_column}={date}/{name}": size
            for name, size in sizes.items()
        }

    def read_files(
        self, table: Table, files: Iterable[str], marker_cols: Iterable[str] = ()
    ) -> DataFrame:
        """Read `files` of a date-partitioned table, with the given `READ_BY_PREFIX` columns."""
        with_markers = Table(
            table.name, struct(table.schema, **dict.fromkeys(marker_cols, BOOLEAN))
        )
        return self.scan(
            with_markers, *(f"{self.path(table)}/{file}" for file in files)
        )

    def stream(
        self,
        table: Table,
        resuming_job: str | None = None,
        options: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Read a date-partitioned table as a stream that picks up newly appended files.

        Pass a job's name as `resuming_job` to skip rewritten rows that it has already read.
        """
        self.create(table)
        marker_col = f"{READ_BY_PREFIX}{resuming_job or ''}"
        return (
            self.spark.readStream.schema(struct(table.schema, **{marker_col: BOOLEAN}))
            .options(recursiveFileLookup=True, **(options or {}))
            .parquet(as_stream_source(self.spark, self.path(table)))
            .filter(f"{marker_col} IS NULL")
            .drop(marker_col)
        )

    def create_views(self) -> list[str]:
        """Register the existing tables as temp views, e.g. `gold.last_seen` as `gold_last_seen`.

        Date-partitioned tables also expose `event_date` or `ingest_date` for partition pruning.
        """
        views = {
            name.replace(".", "_"): t for name, t in TABLES.items() if self.exists(t)
        }
        for view, table in views.items():
            if table.dated_by and table not in self.mounts:
                schema = struct(table.schema, **{table.partition_column: DateType()})
                df = self.spark.read.schema(schema).parquet(self.path(table))
            else:
                df = self.read(table)
            df.createOrReplaceTempView(view)
        return sorted(views)

    def scan(self, table: Table, *paths: str) -> DataFrame:
        """Read the Parquet files at `paths` with the table's declared schema."""
        if not paths:
            return self.empty(table)
        return self.spark.read.schema(table.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def empty(self, table: Table) -> DataFrame:
        """Return an empty DataFrame that lets Spark optimize away joins and unions with it."""
        columns = [
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            for f in table.schema
        ]
        return self.spark.range(1).selectExpr(*columns).filter("false")


def relative_file_path(path: Column | str) -> Column:
    """Return a file's path relative to its table: the partition directory and file name."""
    return substring_index(path, "/", -2)


def as_stream_source(spark: SparkSession, path: str) -> str:
    """Convert a single-file `path` to a glob: Spark's file streams reject a plain file path."""
    if not Files(spark, path).is_file(path):
        return path
    directory, _, name = path.rpartition("/")
    return f"{directory or '.'}/{{{name}}}"
