"""Run streaming jobs that publish each micro-batch to a catalog exactly once."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from airtrace.session import (
    SHUFFLE_PARTITIONS_SETTING,
    get_batch_bytes,
    session_defaults,
    session_settings,
    get_shuffle_partitions,
)
from airtrace.sources.catalog import Catalog
from airtrace.sources.files import Files
from airtrace.sources.landing import Landing
from airtrace.sources.loads import Load, recover_loads
from airtrace.sources.readers import StreamConsumer
from airtrace.sources.tables import Table

log = logging.getLogger(__name__)

_STREAM_SETTINGS = {
    # Keep state off-heap in RocksDB and checkpoint only its changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming source, a transformation, and a writer for each output micro-batch.

    `name` identifies the job's checkpoint. Every action on a batch rereads its files, so a `write`
    that uses it more than once should materialize it first. Spark commits one state store per
    shuffle partition per batch, so jobs with little state should set `max_state_stores`.
    `in_any_order` declares that the result does not depend on how rows are split into batches.
    """

    name: str
    source: Table | Landing
    write: Callable[[DataFrame, Load], object]
    transform: Callable[[DataFrame], DataFrame] = lambda df: df
    max_state_stores: int | None = None
    in_any_order: bool = False

    def start(
        self,
        catalog: Catalog,
        every_seconds: int | None = None,
        batch_files: int | None = None,
        step: str | None = None,
    ) -> StreamingQuery:
        """Start the query. Without `every_seconds`, it processes all available data and stops.

        `step` is a glob pattern from `steps` that restricts the query to part of its backlog.
        Alternatively, `batch_files` limits the number of files per batch. Files within a load are
        not ordered by time, so `batch_files` requires `in_any_order`.
        """
        if batch_files and not self.in_any_order:
            raise ValueError(
                f"{self.name} depends on order, and can only be cut between loads"
            )
        options = {"maxFilesPerTrigger": batch_files, "pathGlobFilter": step}
        options = {name: value for name, value in options.items() if value}

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_catalog = Catalog(batch_df.sparkSession, catalog.root, catalog.mounts)
            with Load(batch_catalog, self.name, batch_id) as load:
                if load.is_published:
                    # Already published, but the batch must still run to update the state store.
                    batch_df.write.format("noop").mode("append").save()
                else:
                    self.write(batch_df, load)

        trigger = {"availableNow": True}
        if every_seconds is not None:
            trigger = {"processingTime": f"{every_seconds} seconds"}
        spark = catalog.spark
        num_partitions = get_shuffle_partitions(catalog.spark)
        shuffle_conf = {
            SHUFFLE_PARTITIONS_SETTING: str(
                min(num_partitions, self.max_state_stores or num_partitions)
            )
        }
        with session_defaults(spark, _STREAM_SETTINGS), session_settings(
            spark, shuffle_conf
        ):
            return (
                self.transform(self._read(catalog, options))
                .writeStream.foreachBatch(publish_batch)
                .option("checkpointLocation", catalog.job_folder(self.name))
                .trigger(**trigger)
                .start()
            )

    def has_run(self, catalog: Catalog) -> bool:
        """Return whether the job has committed at least one batch in this catalog."""
        return bool(catalog.files.children(f"{catalog.job_folder(self.name)}/commits"))

    def steps(self, catalog: Catalog) -> list[str | None]:
        """Split the backlog into steps that must run sequentially.

        Each step is a group of whole loads totalling roughly the batch size. Order-independent
        jobs get a single step, which Spark splits into batches itself.
        """
        if self.in_any_order:
            return [None]
        recover_loads(catalog, self.source, "retire")
        max_bytes = get_batch_bytes(catalog.spark)
        path = catalog.path(self.source)
        if (
            not catalog.exists(self.source)
            or Files(catalog.spark, path).usage(path)[1] <= max_bytes
        ):
            return [None]
        return StreamConsumer(catalog, self.source, self.name).backlog(max_bytes)

    def _read(self, catalog: Catalog, options: dict[str, object]) -> DataFrame:
        if self.in_any_order and not options:
            options = {"maxBytesPerTrigger": get_batch_bytes(catalog.spark)}
        if isinstance(self.source, Landing):
            return self.source.stream(catalog.spark, options)
        StreamConsumer(catalog, self.source, self.name).register()
        # An interrupted rewrite would expose duplicate rows from both the old and the new files.
        recover_loads(catalog, self.source, "retire")
        return catalog.stream(
            self.source, self.name if self.has_run(catalog) else None, options
        )


def run_until_caught_up(
    catalog: Catalog, *jobs: StreamJob, batch_files: int | None = None
) -> None:
    """Run the jobs concurrently until all have caught up. If one fails, stop the rest and raise.

    A large backlog is committed incrementally, so a failure loses at most one batch of work.
    """
    backlogs = ([(job, step) for step in job.steps(catalog)] for job in jobs)
    for job_steps in zip_longest(*backlogs):
        active_queries = []
        try:
            for job, step in filter(None, job_steps):
                active_queries.append(
                    (job, job.start(catalog, batch_files=batch_files, step=step))
                )
            for job, query in active_queries:
                query.awaitTermination()
                _log_progress(job, query.recentProgress)
        finally:
            for _, query in active_queries:
                query.stop()


def run_continuously(
    catalog: Catalog, job: StreamJob, every_seconds: int, batch_files: int | None = None
) -> None:
    """Process the backlog, then trigger a batch every `every_seconds` until the query stops."""
    run_until_caught_up(catalog, job, batch_files=batch_files)
    query, last_logged_ts = job.start(catalog, every_seconds, batch_files), ""
    while not query.awaitTermination(max(1, every_seconds)):
        if batches := [
            batch for batch in query.recentProgress if batch.timestamp > last_logged_ts
        ]:
            _log_progress(job, batches)
            last_logged_ts = batches[-1].timestamp


def _log_progress(job: StreamJob, batches: list[StreamingQueryProgress]) -> None:
    log.info(
        "%s scanned %d rows", job.name, sum(batch.numInputRows for batch in batches)
    )
    state_operators = (
        operator for batch in batches for operator in batch.stateOperators
    )
    if dropped_count := sum(
        operator.numRowsDroppedByWatermark for operator in state_operators
    ):
        log.warning("%s dropped %d updates that came too late", job.name, dropped_count)
