"""Test the refresh with safeguards enabled, across multiple batches and injected failures."""

import pytest
from pyspark.errors import StreamingQueryException

from airtrace import cli
from airtrace.functions.time import DAY
from airtrace.plans.workflow import refresh_silver
from airtrace.sources import tables
from airtrace.sources.tables import RAW, SILVER
from airtrace.streaming.safeguards import STRICT_SAFEGUARDS
from tests.failures import stop_after_publishing, stop_after_seal
from tests.rows import JFK_POSITION, append, make_raw_row, values

FIRST_BATCH = [
    *[make_raw_row("repeated", 0, 10)] * 2,
    make_raw_row("future", 611, 10),
    make_raw_row("at the limit", 610, 10),
    make_raw_row("refused", 2000, 2000, velocity=-1.0),
    make_raw_row("comes again", 1500, 2000),
]
SECOND_BATCH = [
    make_raw_row("same arrival", 11, 2000, batch_id=7),
    make_raw_row("late", 1400, 2060, velocity=-1.0),
    make_raw_row("comes again", 1500, 2060),
]


def test_each_safeguard_removes_and_counts_its_rows(catalog):
    for rows, inject_fault in (
        (FIRST_BATCH, stop_after_seal),
        (SECOND_BATCH, stop_after_publishing),
    ):
        append(catalog, RAW, rows)
        with pytest.raises(StreamingQueryException), inject_fault("silver_stream"):
            refresh_silver(catalog, STRICT_SAFEGUARDS)
        refresh_silver(catalog, STRICT_SAFEGUARDS)

    assert values(catalog.read(SILVER), "icao24", "ingest_ts") == [
        ("at the limit", 10),
        ("comes again", 2060),
        ("repeated", 10),
        ("same arrival", 2000),
    ]
    quarantined = values(catalog.read(tables.QUARANTINE), "icao24", "failed_rules")
    assert quarantined == [("future", ["time_position_not_future"])]
    rejected_df = catalog.read(tables.REJECTED_LOADS)
    assert values(rejected_df, *rejected_df.columns) == [
        (2000, 2000, 2, ["velocity_nonneg"])
    ]
    totals = (
        catalog.read(tables.STREAM_COUNTS).groupBy("outcome").sum("row_count").collect()
    )
    assert dict(totals) == {
        "repeated": 1,
        "quarantined": 1,
        "late": 1,
        "refused": 2,
        "written": 4,
    }


def test_max_future_prevents_future_report_from_stalling_congestion(catalog):
    for event_times in ([0, 365 * DAY], [60, 900]):
        append(
            catalog,
            RAW,
            [
                make_raw_row("a", seconds, 900, **JFK_POSITION)
                for seconds in event_times
            ],
        )
        cli.main(["job", "refresh", "--catalog", catalog.root, "--max-future", "600"])
    assert values(catalog.read(tables.CONGESTION), "window_start") == [0, 60]
