"""Tests for batch job output on reruns, missing input and invalid input."""

from contextlib import nullcontext, suppress
from itertools import count
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException

from airtrace import Catalog
from airtrace.functions.time import DAY
from airtrace.ml.features import flight_features
from airtrace.plans import compaction, features, flights, governance, traffic
from airtrace.plans.health import check_tables
from airtrace.plans.queries import dq_publish
from airtrace.plans.workflow import refresh_silver
from airtrace.products.congestion import MAJOR_AIRPORTS
from airtrace.quality.checks import DataQualityError
from airtrace.quality.events import Origin
from airtrace.schemas import RAW_STATE
from airtrace.sources import tables
from airtrace.sources.loads import Load
from airtrace.sources.tables import CURRENT_FLIGHTS, FEATURES, RAW, SILVER
from airtrace.streaming.jobs import run_until_caught_up
from airtrace.streaming.layers import bronze_stream
from tests.comparison import assert_same_rows, run_sql
from tests.failures import Stopped, match_nth_move, stop_at_move, stop_before_seal
from tests.rows import (
    JFK_POSITION,
    append,
    at,
    list_data_files,
    frame,
    make_raw_row,
    make_report,
    values,
)


def test_refresh_preserves_current_flights_when_silver_is_missing_or_empty(
    spark, catalog
):
    flights.upsert_current_flights(catalog, frame(spark, [make_report("a", 0)]))
    assert flights.refresh_current_flights(catalog) == 0
    catalog.files.make_folder(catalog.path(SILVER))
    assert flights.refresh_current_flights(catalog) == 0
    assert values(catalog.read(CURRENT_FLIGHTS), "icao24") == ["a"]

    append(catalog, SILVER, [make_report("b", 0), make_report("b", 1)])
    assert flights.refresh_current_flights(catalog) == 1
    assert values(
        flights.current_flights_changes(catalog, since=1), "icao24", "change_type"
    ) == [
        ("a", "delete"),
        ("b", "insert"),
    ]


def test_upsert_updates_current_flight_only_for_strictly_newer_report(spark, catalog):
    existing_rows = [
        make_report(icao24, 10) for icao24 in ("equal", "newer", "older", "silent")
    ]
    update_times = {"equal": 10, "newer": 11, "older": 9, "unknown": 0}
    updates = [
        make_report(icao24, seconds, velocity=None)
        for icao24, seconds in update_times.items()
    ]
    for rows in (existing_rows, updates, updates):
        flights.upsert_current_flights(catalog, frame(spark, rows))
    changes_df = flights.current_flights_changes(catalog, since=1, until=2)
    assert values(changes_df, "icao24", "change_type", "velocity") == [
        ("newer", "update_postimage", None),
        ("newer", "update_preimage", 200.0),
        ("unknown", "insert", None),
    ]
    assert flights.current_flights_changes(catalog, since=2).isEmpty()


def test_feature_upsert_matches_full_refresh(spark, catalog):
    existing_rows = [
        make_report("a", 0),
        make_report("a", 299),
        make_report("a", 300),
        make_report("b", 0),
        make_report("b", -1),
    ]
    new_rows = [make_report("a", 150, velocity=50.0), make_report("c", 600)]
    append(catalog, SILVER, existing_rows)
    assert features.refresh_features(catalog) == features.refresh_features(catalog) == 4

    updates_df = frame(spark, [*new_rows, make_report("b", 0, velocity=999.0)])
    changes_df = features.upsert_features(catalog, updates_df)
    assert values(changes_df, *changes_df.columns) == [
        ("a", 0, "updated"),
        ("c", 600, "inserted"),
    ]
    assert features.upsert_features(catalog, updates_df).isEmpty()
    assert_same_rows(
        catalog.read(FEATURES), flight_features(frame(spark, existing_rows + new_rows))
    )


def test_congestion_backfill_replaces_only_recomputed_windows(catalog):
    append(catalog, RAW, [make_raw_row("a", 0, **JFK_POSITION)])
    unrelated_window = {"window_start": at(600), "airport": "JFK", "flight_count": 7}
    append(catalog, tables.CONGESTION, [unrelated_window])
    traffic.backfill_congestion(catalog)
    append(catalog, RAW, [make_raw_row("late", 59, DAY, **JFK_POSITION)])
    traffic.backfill_congestion(catalog)
    window_counts = values(
        catalog.read(tables.CONGESTION), "window_start", "flight_count"
    )
    assert window_counts == [(0, 2), (600, 7)]


@pytest.mark.parametrize(("limits", "shuffled"), [(None, 4), ("tight_limits", 5)])
def test_congestion_backfill_shuffles_only_keys_seen_in_a_bounding_box(
    catalog, request, limits, shuffled
):
    if limits:
        request.getfixturevalue(limits)
    inside_rows = [
        make_raw_row("a", seconds, 60, **JFK_POSITION) for seconds in range(3)
    ]
    outside_rows = [
        make_raw_row("a", 0, 10),
        make_raw_row("a", 9),
        *(make_raw_row("far", n) for n in range(50)),
    ]
    append(catalog, RAW, inside_rows + outside_rows)
    assert (
        traffic.prefilter_by_boxes(catalog.read(RAW), MAJOR_AIRPORTS).count()
        == shuffled
    )
    traffic.backfill_congestion(catalog)
    assert values(catalog.read(tables.CONGESTION), "flight_count") == [2]


def test_logged_rule_outcomes_are_published_exactly_once(catalog):
    append(catalog, RAW, [make_raw_row("a", 0), make_raw_row(None, 0)])
    for _ in range(2):
        governance.log_rule_outcomes(catalog)
        assert governance.publish_quality_results(catalog) == 2
        assert governance.publish_quality_results(catalog) == 0
    assert values(catalog.read(tables.DQ_RESULTS), "catalog") == [catalog.root] * 4
    assert not catalog.exists(tables.LAYER_COUNTS)


def test_dq_publish_returns_distinct_events_with_expectations(spark, datasets):
    expected_sql = """
        SELECT DISTINCT event_id, origin.update_id, origin.pipeline_id, event_time AS event_ts,
            expectations
        FROM event_log WHERE event_type = 'flow_progress' AND expectations IS NOT NULL"""
    results_df = dq_publish(spark, datasets["awkward"])
    audit_columns = ("published_ts", "catalog")
    assert_same_rows(
        results_df.drop(*audit_columns), run_sql(expected_sql, datasets["awkward"])
    )
    assert results_df.select(*audit_columns).dropna().distinct().count() == 1


def test_layer_counts_are_published_when_event_log_is_missing(catalog):
    append(catalog, RAW, [make_raw_row(None, 0)] * 3)
    catalog.files.make_folder(catalog.path(SILVER))
    governance.publish_quality_results(catalog)
    counts_df = catalog.read(tables.LAYER_COUNTS)
    expected = {RAW.name: 3, SILVER.name: 0, CURRENT_FLIGHTS.name: -1}
    assert dict(values(counts_df, "layer", "row_count")) == expected
    assert len(set(values(counts_df, "published_ts"))) == 1


def test_publish_layer_counts_raises_on_unreadable_layer(catalog):
    catalog.files.make_folder(catalog.path(RAW))
    Path(catalog.path(RAW), "part-0.parquet").write_text(
        "deliberately not a Parquet file"
    )
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        governance.publish_layer_counts(catalog)


@pytest.fixture
def fragments(catalog):
    """Write three small files to each of two raw date partitions and return the table's rows."""
    for seconds in range(3):
        append(
            catalog,
            RAW,
            [
                make_raw_row("a", seconds),
                make_raw_row("a", -60),
                make_raw_row(None, -60),
            ],
        )
    return catalog.read(RAW).toArrow()


@pytest.mark.parametrize("move", [0, 2, 3])
def test_interrupted_compaction_loses_no_rows(catalog, fragments, move):
    with pytest.raises(Stopped), stop_at_move(match_nth_move(move)):
        compaction.compact_raw(catalog)
    append(catalog, RAW, [make_raw_row("new", 9)])
    compaction.compact_raw(catalog)
    assert_same_rows(catalog.read(RAW).filter("NOT (icao24 <=> 'new')"), fragments)
    assert catalog.read(RAW).count() == len(fragments) + 1
    assert len(list_data_files(catalog.path(RAW))) == 2
    assert compaction.compact_raw(catalog) == []


def test_rows_appended_after_interrupted_compaction_reach_raw_and_bronze_exactly_once(
    spark, tmp_path
):
    bronze_job = bronze_stream(Origin("tests"))
    for move_index in count():
        catalog = Catalog(spark, str(tmp_path / str(move_index)))
        for icao24 in ("a", "b"):
            append(catalog, RAW, [make_raw_row(icao24, 0)])
        if move_index % 2:
            run_until_caught_up(catalog, bronze_job)
        with suppress(Stopped), stop_at_move(match_nth_move(move_index)):
            compaction.compact_raw(catalog)
            break
        append(catalog, RAW, [make_raw_row("new", 1)])
        run_until_caught_up(catalog, bronze_job)
        compaction.compact_raw(catalog)
        run_until_caught_up(catalog, bronze_job)
        for table in (RAW, tables.BRONZE):
            assert values(catalog.read(table), "icao24") == ["a", "b", "new"]
        assert len(list_data_files(catalog.path(RAW))) == 1
    assert move_index == 5


def test_compaction_that_modifies_rows_is_not_published(
    catalog, fragments, monkeypatch
):
    original_append = Load.append
    monkeypatch.setattr(
        Load,
        "append",
        lambda load, table, df: original_append(load, table, df.fillna("filled")),
    )
    with pytest.raises(DataQualityError):
        compaction.compact_raw(catalog)
    assert_same_rows(catalog.read(RAW), fragments)


@pytest.mark.parametrize("first_run", [nullcontext, stop_before_seal])
def test_compaction_does_not_duplicate_rows_in_bronze(catalog, fragments, first_run):
    with suppress(StreamingQueryException), first_run():
        refresh_silver(catalog)
    append(catalog, RAW, [make_raw_row("before", 10)])
    compaction.compact_raw(catalog)
    append(catalog, RAW, [make_raw_row("after", 20)])
    refresh_silver(catalog)
    assert values(catalog.read(tables.BRONZE), "icao24") == [
        *["a"] * 6,
        "after",
        "before",
    ]
