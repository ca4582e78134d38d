"""The landing zone where a poller writes the feed's responses."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from airtrace.schemas import SNAPSHOT
from airtrace.sources.catalog import as_stream_source

FORMATS = ("parquet", "jsonl", "body")


@dataclass(frozen=True)
class Landing:
    """Reads landed snapshots as rows of `snapshot_id`, `fetched_at` and `body`.

    `parquet` and `jsonl` files hold any number of rows. A `body` file holds one raw response;
    `snapshot_id` is a hash of its path and `fetched_at` is its modification time.
    """

    path: str
    format: str = "parquet"

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(
                f"The landing format must be one of {FORMATS}, not {self.format}"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._snapshots(spark.read, self.path)

    def stream(
        self, spark: SparkSession, options: Mapping[str, object] | None = None
    ) -> DataFrame:
        reader = spark.readStream.options(**(options or {}))
        return self._snapshots(reader, as_stream_source(spark, self.path))

    def _snapshots(
        self, reader: DataFrameReader | DataStreamReader, path: str
    ) -> DataFrame:
        reader = reader.option("recursiveFileLookup", True)
        modified_at = "_metadata.file_modification_time"
        if self.format == "parquet":
            return reader.schema(SNAPSHOT).parquet(path)
        if self.format == "jsonl":
            # Keep a malformed JSON line as `body`, so it is handled as a corrupt record downstream.
            json_reader = reader.schema(f"{SNAPSHOT.toDDL()}, broken_line STRING")
            return json_reader.json(
                path, columnNameOfCorruptRecord="broken_line"
            ).selectExpr(
                "coalesce(snapshot_id, xxhash64(_metadata.file_path, body, broken_line))"
                " AS snapshot_id",
                f"coalesce(fetched_at, {modified_at}) AS fetched_at",
                "coalesce(body, broken_line) AS body",
            )
        return reader.text(path, wholetext=True).selectExpr(
            "xxhash64(_metadata.file_path) AS snapshot_id",
            f"{modified_at} AS fetched_at",
            "value AS body",
        )
