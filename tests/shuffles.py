"""Collect shuffle write metrics for the Spark jobs run inside a `with` block."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

_JOB_GROUP_PROPERTY = "spark.jobGroup.id"


@dataclass
class ShuffleMetrics:
    rows: int = 0
    bytes: int = 0


@contextmanager
def counting_shuffles(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Yield shuffle write metrics, which are populated when the block exits."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = ShuffleMetrics()
    sc.setLocalProperty(_JOB_GROUP_PROPERTY, job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty(_JOB_GROUP_PROPERTY, None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Spark evicts skipped stages from the status store first. They wrote no shuffle data.
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        stage_data = jvm_sc.statusStore().lastStageAttempt(stage_id)
        metrics.rows += stage_data.shuffleWriteRecords()
        metrics.bytes += stage_data.shuffleWriteBytes()
