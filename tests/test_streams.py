"""Test streaming jobs across multiple micro-batches: restarts, retries, late data, state size."""

from contextlib import nullcontext
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from airtrace import Catalog, Landing
from airtrace.functions.time import DAY
from airtrace.quality.events import Origin
from airtrace.session import (
    BATCH_BYTES_SETTING,
    SHUFFLE_PARTITIONS_SETTING,
    session_settings,
    get_shuffle_partitions,
)
from airtrace.sources import tables
from airtrace.sources.datasets import export_path
from airtrace.sources.tables import RAW, SILVER
from airtrace.statements import load_statement
from airtrace.streaming import layers, products, tracks, zones
from airtrace.streaming.jobs import run_until_caught_up
from airtrace.streaming.queries import stream_dedup, stream_ingest
from tests.comparison import assert_same_rows, run_sql
from tests.failures import stop_after_publishing, stop_after_seal, stop_before_seal
from tests.rows import (
    JFK_POSITION,
    append,
    write_landing_file,
    make_raw_row,
    make_report,
    make_snapshot,
    values,
)

ORIGIN = Origin("tests")

# The fault injected into the first attempt at each input batch; nullcontext injects none.
FAULT_INJECTORS = (
    stop_after_publishing,
    nullcontext,
    stop_before_seal,
    stop_after_seal,
)


def run_with_injected_faults(
    spark, catalog_dir, data_dir, source, order_column, *stages
) -> Catalog:
    """Append a table in batches. After each, run every stage's streams, restarting failed ones."""
    mounts = {
        table: export_path(data_dir, table) for table in (tables.AIRPORTS, tables.ZONES)
    }
    catalog = Catalog(spark, str(catalog_dir), mounts)
    rows = pq.read_table(export_path(data_dir, source)).to_pylist()
    times = sorted({row[order_column] for row in rows})
    boundaries = [
        len(times) * i // len(FAULT_INJECTORS) for i in range(len(FAULT_INJECTORS) + 1)
    ]
    for (start, stop), inject_fault in zip(
        pairwise(boundaries), FAULT_INJECTORS, strict=True
    ):
        append(
            catalog,
            source,
            (r for r in rows if times[start] <= r[order_column] <= times[stop - 1]),
        )
        for jobs in stages:
            if inject_fault is not nullcontext:
                with inject_fault():
                    for query in [job.start(catalog) for job in jobs]:
                        with pytest.raises(StreamingQueryException, match="Stopped"):
                            query.awaitTermination()
            run_until_caught_up(catalog, *jobs)
    return catalog


@pytest.fixture(scope="module")
def streamed(spark, datasets, tmp_path_factory):
    """Stream the "awkward" dataset in three different orders and return a catalog for each."""

    def run_streams(*args):
        catalog_dir = tmp_path_factory.mktemp("streamed")
        return run_with_injected_faults(spark, catalog_dir, datasets["awkward"], *args)

    raw_jobs = [
        layers.bronze_stream(ORIGIN, hourly_counts=True),
        layers.punctual_stream(),
    ]
    order_independent_jobs = [
        products.last_seen_stream(),
        products.current_flights_stream(),
        products.anomaly_stream(),
        products.touched_features_stream(),
    ]
    time_ordered_jobs = [
        products.congestion_stream(),
        products.closed_features_stream(),
        tracks.legs_stream(),
        tracks.signal_loss_stream(),
        tracks.crossings_stream(),
        tracks.anomaly_context_stream(),
        zones.zone_stream(),
    ]
    return {
        "raw": run_streams(RAW, "ingest_ts", raw_jobs, [layers.silver_stream(ORIGIN)]),
        "by_arrival": run_streams(SILVER, "ingest_ts", order_independent_jobs),
        "by_time": run_streams(SILVER, "time_position", time_ordered_jobs),
    }


def test_logged_rule_outcomes_count_each_row_exactly_once(streamed, datasets):
    expectations_df = (
        streamed["raw"].read(tables.EVENT_LOG).selectExpr("inline(expectations)")
    )
    totals_df = (
        expectations_df.groupBy("dataset", "name").sum().toDF(*expectations_df.columns)
    )
    assert_same_rows(
        totals_df, run_sql(load_statement("expectation_metrics"), datasets["awkward"])
    )


def test_stored_on_time_rows_match_reported_counts(streamed):
    stored_df = streamed["raw"].read(tables.ON_TIME_STATES).groupBy("ingest_ts").count()
    reported_df = streamed["raw"].read(tables.ARRIVALS).filter("kept_rows > 0")
    assert values(stored_df, "ingest_ts", "count") == values(
        reported_df, "ingest_ts", "kept_rows"
    )


def test_anomaly_context_state_retains_only_last_15_minutes(streamed):
    times = values(streamed["by_time"].read(tables.RECENT_REPORTS), "time_position")
    assert times[-1] - times[0] <= 900


def test_congestion_window_accepts_late_reports_until_closed(catalog, caplog):
    for batch in ([0, 659], [30], [660], [45, 61]):
        append(
            catalog,
            SILVER,
            [make_report("a", seconds, **JFK_POSITION) for seconds in batch],
        )
        append(catalog, SILVER, [make_report("far from any box", 9000 + batch[0])])
        run_until_caught_up(catalog, products.congestion_stream())
    assert values(catalog.read(tables.CONGESTION), "window_start", "flight_count") == [
        (0, 2)
    ]
    assert "congestion_stream dropped 1 updates that came too late" in caplog.messages


def test_state_is_evicted_for_closed_windows_and_legs(catalog):
    reports = [make_report(f"a{i}", 60 * i, **JFK_POSITION) for i in range(20)]
    append(catalog, SILVER, [*reports, make_report("last", 9000, **JFK_POSITION)])
    for job in (products.congestion_stream(), products.closed_features_stream()):
        query = job.start(catalog)
        query.awaitTermination()
        assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    run_until_caught_up(catalog, tracks.legs_stream(), tracks.signal_loss_stream())
    for state_table in (tables.OPEN_LEGS, tables.PENDING_ALERTS):
        assert values(catalog.read(state_table), "icao24") == ["last"]


def test_legs_and_alerts_handle_far_future_timestamps(catalog):
    offset = 300 * 365 * DAY
    append(
        catalog,
        SILVER,
        [make_report("a", offset + seconds) for seconds in (0, 60, 2000, 9000)],
    )
    run_until_caught_up(catalog, tracks.legs_stream(), tracks.signal_loss_stream())
    end_times = [offset + 60, offset + 2000]
    assert values(catalog.read(tables.FLIGHT_LEGS), "end_ts") == end_times
    assert values(catalog.read(tables.SIGNAL_LOSSES), "last_seen_ts") == end_times


def test_late_report_within_watermark_merges_two_open_legs(catalog):
    for batch in ([0, 1000], [500], [9000]):
        append(catalog, SILVER, [make_report("a", seconds) for seconds in batch])
        run_until_caught_up(catalog, tracks.legs_stream())
    legs = values(
        catalog.read(tables.FLIGHT_LEGS), "start_ts", "end_ts", "position_count"
    )
    assert legs == [(0, 1000, 3)]


def test_congestion_state_stores_are_capped_at_airport_count(spark, catalog):
    append(catalog, SILVER, [make_report("a", 0, **JFK_POSITION)])
    with session_settings(spark, {SHUFFLE_PARTITIONS_SETTING: "4000"}):
        query = products.congestion_stream().start(catalog)
        assert get_shuffle_partitions(spark) == 4000
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numStateStoreInstances == 4


def test_leg_closes_at_20_minutes_and_alert_fires_just_after(catalog):
    alerts = []
    for batch in (
        [make_report("a", 0), make_report("clock", 1200)],
        [make_report("clock", 1200.000001)],
    ):
        append(catalog, SILVER, batch)
        run_until_caught_up(catalog, tracks.legs_stream(), tracks.signal_loss_stream())
        assert values(catalog.read(tables.FLIGHT_LEGS), "icao24") == ["a"]
        alerts.append(values(catalog.read_or_empty(tables.SIGNAL_LOSSES), "icao24"))
    assert alerts == [[], ["a"]]


def test_watermark_persists_across_batch_without_valid_rows(catalog):
    for row in (
        make_raw_row("a", 1000, 1000),
        make_raw_row(None, 0, 1060),
        make_raw_row("late", 400, 1120),
    ):
        append(catalog, RAW, [row])
        run_until_caught_up(catalog, layers.punctual_stream())
    arrivals = values(
        catalog.read(tables.ARRIVALS), "ingest_ts", "cutoff_ts", "late_rows"
    )
    assert arrivals == [(1000, None, 0), (1120, 400, 1)]


def test_batches_of_only_duplicate_or_invalid_rows_add_nothing_to_silver(catalog):
    for row in (
        make_raw_row("a", 0),
        make_raw_row("a", 0),
        make_raw_row("a", 0, time_position=1e300),
    ):
        append(catalog, RAW, [row])
    for job in (layers.bronze_stream(ORIGIN), layers.silver_stream(ORIGIN)):
        with session_settings(catalog.spark, {BATCH_BYTES_SETTING: "1"}):
            run_until_caught_up(catalog, job)
    assert values(catalog.read(SILVER), "icao24") == ["a"]
    assert len(set(values(catalog.read(tables.EVENT_LOG), "event_id"))) == 2 * 3


def test_dedup_emits_each_key_once_and_evicts_expired_keys(catalog):
    for batch in ([0, 0, 100], [100, 700], [0, 50, 100, 101, 700]):
        append(catalog, RAW, [make_raw_row("a", seconds) for seconds in batch])
        run_until_caught_up(catalog, layers.dedup_stream())
    assert values(catalog.read(tables.DISTINCT_POSITIONS), "time_position") == [
        0,
        100,
        101,
        700,
    ]
    assert values(catalog.read(tables.RECENT_KEYS), "time_position") == [101, 700]


def test_dedup_of_backlog_emits_one_input_row_per_key(spark, datasets):
    columns = tables.DISTINCT_POSITIONS.columns
    valid_df = spark.createDataFrame(
        run_sql(load_statement("usable_states"), datasets["awkward"])
    )
    input_rows = set(
        values(
            valid_df.withColumn("time_position", valid_df.time_position_ts), *columns
        )
    )
    output_rows = values(stream_dedup(spark, datasets["awkward"]), *columns)
    assert set(output_rows) <= input_rows
    assert [row[:2] for row in output_rows] == sorted({row[:2] for row in input_rows})


def test_landed_files_are_ingested_exactly_once_when_batch_is_retried(
    catalog, tmp_path
):
    landing = write_landing_file(
        tmp_path / "landing",
        make_snapshot(1, 60, make_raw_row("a", 0), make_raw_row("b", 0)),
    )
    job = layers.ingest_stream(landing)
    with pytest.raises(StreamingQueryException), stop_after_publishing():
        run_until_caught_up(catalog, job)
    write_landing_file(
        tmp_path / "landing", {**make_snapshot(2, 120), "body": "no feed today"}
    )
    write_landing_file(
        tmp_path / "landing", make_snapshot(3, 180, make_raw_row("c", 0))
    )
    run_until_caught_up(catalog, job)
    rows = values(
        catalog.read(RAW), "icao24", "snapshot_id", "vector_index", "batch_id"
    )
    assert rows == [("a", 1, 0, 0), ("b", 1, 1, 0), ("c", 3, 0, 1)]
    assert values(catalog.read(tables.CORRUPT_SNAPSHOTS), "snapshot_id") == [2]


def test_running_stream_ingests_new_files_as_they_land(catalog, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = layers.ingest_stream(Landing(str(landing_dir), "body")).start(
        catalog, every_seconds=0
    )
    try:
        for name in ("a", "b"):
            (tmp_path / name).write_text(f'{{"states": [["{name}"]]}}')
            (tmp_path / name).rename(landing_dir / name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(catalog.read(RAW), "icao24", "batch_id") == [("a", 0), ("b", 1)]
