"""Spark session setup, configuration, and checkpointing of intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
BROADCAST_ROWS_SETTING = "spark.airtrace.broadcastRows"
TASK_ROWS_SETTING = "spark.airtrace.taskRows"
BATCH_BYTES_SETTING = "spark.airtrace.batchBytes"

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Without this, a long-running stream accumulates checkpoints from every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("airtrace")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows that a join may broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, "1000000"))


def task_rows(spark: SparkSession) -> int:
    """Return the row count up to which a window or join never splits a key across tasks."""
    return int(spark.conf.get(TASK_ROWS_SETTING, "25000"))


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size, in bytes, that a stream uses to process a backlog."""
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(64 * 2**30)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings`, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Temporarily apply only the `settings` that are not already set on the session."""
    unset_names = [name for name in settings if spark.conf.get(name, None) is None]
    return session_settings(spark, {name: settings[name] for name in unset_names})


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder on the shared storage named by `spark.checkpoint.dir`.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        base_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if base_dir is None and not context.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(base_dir or tempfile.mkdtemp(prefix="airtrace-"))
    return context.getCheckpointDir()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch directory path that all executors can access."""
    return f"{get_checkpoint_dir(spark)}/airtrace-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage, so it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_files(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet. Use this instead of `materialize` for iterative self-joins.

    A checkpoint keeps the plan's size estimate. Each self-join squares that number, until the
    multiplication alone takes the planner hours. Parquet resets the estimate to the actual size.
    """
    scratch_dir = new_scratch_dir(df.sparkSession)
    df.write.parquet(scratch_dir)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir)
