"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from airtrace import Catalog, build_session
from airtrace.session import BROADCAST_ROWS_SETTING, TASK_ROWS_SETTING, session_settings
from tests.awkward import write_edge_case_dataset, write_empty_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # UTC+5:45, so any dependence on the session time zone shows up in hours and dates.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


class Datasets(dict):
    """Dataset directories by name. Datasets not generated by the tests are in `$TEST_DATA_DIR`."""

    def __missing__(self, name: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False
            )
        return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def datasets(tmp_path_factory) -> Datasets:
    return Datasets(
        awkward=str(write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))),
        empty=str(write_empty_dataset(tmp_path_factory.mktemp("empty"))),
    )


@pytest.fixture
def catalog(spark, tmp_path) -> Catalog:
    return Catalog(spark, str(tmp_path / "catalog"))


@pytest.fixture
def tight_limits(spark):
    """Lower the row limits so small tables exercise hot-key slicing and shuffle joins."""
    with session_settings(
        spark, {TASK_ROWS_SETTING: "10", BROADCAST_ROWS_SETTING: "2"}
    ):
        yield
