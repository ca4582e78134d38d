"""Helpers for reading and writing tables and files on storage shared by all executors."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession

from airtrace.session import new_scratch_dir, session_settings
from airtrace.sources.files import Files

_SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def materialize(df: DataFrame, directory: str | None = None) -> DataFrame:
    """Write `df` to Parquet and read it back, using the shared scratch directory by default.

    The table survives executor loss, so upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    directory = directory or new_scratch_dir(spark)
    with session_settings(spark, _SHUFFLE_CLEANUP):
        df.write.parquet(directory, compression="zstd")
    return spark.read.schema(df.schema).parquet(directory)


def materialize_if_absent(
    spark: SparkSession,
    directory: str,
    compute: Callable[..., DataFrame],
    *args: object,
) -> DataFrame:
    """Read the table in `directory`, first building it with `compute(spark, *args)` if missing."""
    files = Files(spark, directory)
    if not files.exists(directory):
        staging_dir = f"{directory}.draft-{uuid.uuid4().hex}"
        materialize(compute(spark, *args), staging_dir)
        files.move(staging_dir, directory)
    return spark.read.parquet(directory)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI or absolute path to a filesystem and the path within it."""
    return FileSystem.from_uri(uri)


def create_empty_folder(directory: str) -> None:
    """Create `directory`, raising `FileExistsError` if it exists and is not empty."""
    fs, path = resolve_filesystem(directory)
    if fs.get_file_info(FileSelector(path, allow_not_found=True)):
        raise FileExistsError(f"{directory} is not empty")
    fs.create_dir(path)


def open_file(uri: str) -> pa.NativeFile:
    fs, path = resolve_filesystem(uri)
    return fs.open_input_file(path)


@contextmanager
def publish(directory: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to `name` once the write completes.

    A failed task leaves at most a hidden temporary file, which retries do not touch.
    """
    fs, path = resolve_filesystem(directory)
    temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, f"{path}/{name}")
