"""File and directory operations for tables, on any file system that Spark can write to."""

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import SparkSession

# Renames are I/O-bound, so run several concurrently.
_CONCURRENT_MOVES = 16


class Files:
    """Wrapper around the Hadoop `FileSystem` for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._streams = getattr(spark._jvm, "org.apache.hadoop.io.IOUtils")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def children(self, directory: str, prefix: str = "") -> list[str]:
        """List the sorted names in `directory` that start with `prefix`; empty if it is missing."""
        if not self.exists(directory):
            return []
        statuses = self._system.listStatus(self._path(directory))
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if name.startswith(prefix))

    def sizes(self, directory: str, prefix: str) -> dict[str, int]:
        """Return the size in bytes of each file in `directory` whose name starts with `prefix`."""
        statuses = self._system.globStatus(self._path(f"{directory}/{prefix}*"))
        return {status.getPath().getName(): status.getLen() for status in statuses}

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern))
        return sorted(status.getPath().toString() for status in statuses)

    def usage(self, directory: str) -> tuple[int, int]:
        """Return the number of files under `directory` and their total size in bytes."""
        summary = self._system.getContentSummary(self._path(directory))
        return summary.getFileCount(), summary.getLength()

    def make_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return self._streams.readFullyToByteArray(stream).decode()

    def write_text(self, path: str, text: str) -> None:
        """Create a small file, which must not exist yet."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not exist yet."""
        target_path = self._path(target)
        if self._system.exists(target_path):
            raise FileExistsError(target)
        self._system.mkdirs(target_path.getParent())
        if not self._system.rename(self._path(source), target_path):
            raise OSError(f"Could not move {source} to {target}")

    def move_each(self, names: Iterable[str], source: str, target: str) -> None:
        """Move the named files from one directory to another concurrently, in no guaranteed order.

        If a move fails, its error is raised after all in-flight moves have finished.
        """
        with ThreadPoolExecutor(_CONCURRENT_MOVES) as pool:
            list(
                pool.map(
                    lambda name: self.move(f"{source}/{name}", f"{target}/{name}"),
                    names,
                )
            )
