"""Tests that file-writing jobs are idempotent when tasks fail and are retried."""

import subprocess
import sys
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

from pyspark import TaskContext

from airtrace import build_session
from airtrace.llm import training_order, web_archives
from airtrace.llm.storage import publish
from tests.llm.corpora import documents, prose

MAX_TASK_ATTEMPTS = 3


def publish_at_last(directory, name):
    """Fail the first task attempt before the file is committed, and the second just after."""
    attempt = TaskContext.get().attemptNumber()
    with publish(directory, name) as file:
        yield file
        assert attempt > 0
    assert attempt == MAX_TASK_ATTEMPTS - 1


def write_with_and_without_failures(output_dir):
    """Write shards and bundles twice. Runs in a subprocess, as task retries need a dedicated session."""
    spark_conf = {
        "spark.checkpoint.dir": output_dir,
        "spark.sql.shuffle.partitions": "2",
    }
    spark = build_session(f"local[2,{MAX_TASK_ATTEMPTS}]", spark_conf)
    docs = documents(spark, ((doc_id, prose(doc_id % 30)) for doc_id in range(40)))
    pages = docs.selectExpr("doc_id AS page_id", "'' AS url", "text AS html")
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for run, publish_fn in (
        ("calm", publish),
        ("rough", contextmanager(publish_at_last)),
    ):
        training_order.publish = web_archives.publish = publish_fn
        training_order.write_training_order(
            docs, byte_ranks, f"{output_dir}/{run}/a", "key", 64, 200
        )
        web_archives.write_archive(
            pages, f"{output_dir}/{run}/b", datetime(2025, 3, 11, tzinfo=UTC)
        )


def test_retried_tasks_write_identical_shards_and_bundles(tmp_path):
    command = [sys.executable, "-m", __name__, str(tmp_path)]
    subprocess.run(command, cwd=Path(__file__).parents[2], check=True, timeout=600)
    for pattern in ("*.bin", "*.warc.zst"):
        baseline_files, retried_files = (
            {path.name: path.read_bytes() for path in (tmp_path / run).rglob(pattern)}
            for run in ("calm", "rough")
        )
        assert len(baseline_files) > 1 and retried_files == baseline_files
    assert any((tmp_path / "rough").rglob(".draft-*"))


if __name__ == "__main__":
    write_with_and_without_failures(sys.argv[1])
