"""Tests for reading and writing catalog tables, including recovery from interrupted jobs."""

from itertools import count

import pytest

from airtrace import Catalog
from airtrace.functions.time import DAY
from airtrace.sources.catalog import TableNotFoundError
from airtrace.sources.loads import Load
from airtrace.sources.tables import ANOMALY_FEED, CURRENT_FLIGHTS, SILVER
from tests.failures import Stopped, match_nth_move, stop_at_move
from tests.rows import append, list_data_files, frame, make_report, values


def reports(spark, *keys):
    return frame(spark, (make_report(*key) for key in keys)).coalesce(1)


def test_missing_table_raises_on_read_but_not_on_read_or_empty(catalog):
    with pytest.raises(TableNotFoundError, match=SILVER.name):
        catalog.read(SILVER)
    assert catalog.read_or_empty(SILVER).columns == SILVER.columns
    assert catalog.read_or_empty(SILVER).isEmpty()


def test_append_partitions_by_utc_date(catalog):
    append(catalog, SILVER, [make_report("a", -1e-6), make_report("a", 0)])
    append(catalog, SILVER, [make_report("a", DAY - 1e-6)])
    assert catalog.partitions(SILVER) == ["2025-03-10", "2025-03-11"]
    assert values(catalog.read_dates(SILVER, ["2025-03-11"]), "time_position") == [
        0,
        DAY - 1e-6,
    ]


def test_read_period_prunes_other_date_partitions(spark, catalog):
    append(
        catalog,
        SILVER,
        [make_report("a", seconds) for seconds in (-5, 10, 20, 30, 40, DAY)],
    )
    times_df = reports(spark, ("b", 20), ("b", 30), ("b", 9 * DAY)).select(
        "time_position"
    )
    period_df = catalog.read_period(SILVER, times_df)
    assert values(period_df, "time_position") == [20, 30]
    assert all("2025-03-11" in path for path in period_df.inputFiles())


def test_sql_views_prune_partitions_by_date(spark, catalog, capsys):
    append(catalog, SILVER, [make_report("yesterday", -5), make_report("today", 5)])
    catalog.files.make_folder(catalog.path(ANOMALY_FEED))
    assert catalog.create_views() == ["gold_anomaly_feed", "silver_clean_states"]
    today_df = spark.sql(
        "SELECT icao24 FROM silver_clean_states WHERE event_date = '2025-03-11'"
    )
    assert values(today_df, "icao24") == ["today"]
    today_df.explain("formatted")
    assert "PartitionFilters: [isnotnull(event_date" in capsys.readouterr().out


def test_upsert_rewrites_only_files_with_matched_rows(spark, catalog):
    append(catalog, SILVER, [make_report("a", -5), make_report("b", 6)])
    untouched_files = list_data_files(catalog.path(SILVER))
    append(catalog, SILVER, [make_report("a", 5), make_report("b", 5)])
    with Load(catalog, "merge") as load:
        load.upsert(
            SILVER,
            frame(spark, [make_report("a", 5, velocity=1.0), make_report("c", -5)]),
        )
    assert values(catalog.read(SILVER), "icao24", "time_position", "velocity") == [
        ("a", -5, 200.0),
        ("a", 5, 1.0),
        ("b", 5, 200.0),
        ("b", 6, 200.0),
        ("c", -5, 200.0),
    ]
    assert untouched_files < list_data_files(catalog.path(SILVER))


def test_overwrite_creates_new_version_even_when_empty(spark, catalog):
    for keys in ([("a", 0)], [("b", 0)], []):
        with Load(catalog, "refresh") as load:
            assert load.overwrite(CURRENT_FLIGHTS, reports(spark, *keys)) == len(keys)
    assert catalog.versions(CURRENT_FLIGHTS) == [1, 2, 3]
    assert catalog.read(CURRENT_FLIGHTS).isEmpty()
    assert values(catalog.read(CURRENT_FLIGHTS, 2), "icao24") == ["b"]


def test_staged_rows_are_readable_and_not_published_when_validation_fails(
    spark, catalog
):
    with pytest.raises(Stopped), Load(catalog, "checked") as load:
        load.append(SILVER, reports(spark, ("a", 0)))
        assert values(load.staged(SILVER), "icao24") == ["a"]
        raise Stopped
    Load(catalog, "checked").publish_sealed()
    assert not catalog.exists(SILVER)


def test_load_is_atomic_when_interrupted_at_any_file_move(spark, tmp_path):
    target_tables = (SILVER, ANOMALY_FEED, CURRENT_FLIGHTS)

    def write_tables(catalog, icao24):
        df = reports(spark, (icao24, -5), (icao24, 5))
        with Load(catalog, "job") as load:
            load.replace_dates(SILVER, df)
            load.append(ANOMALY_FEED, df)
            load.overwrite(CURRENT_FLIGHTS, df)

    expected_before = [["first"] * 2] * 3
    expected_after = [["second"] * 2, ["first"] * 2 + ["second"] * 2, ["second"] * 2]
    for move_index in count():
        catalog = Catalog(spark, str(tmp_path / str(move_index)))
        write_tables(catalog, "first")
        try:
            with stop_at_move(match_nth_move(move_index)):
                write_tables(catalog, "second")
            break
        except Stopped:
            Load(catalog, "job").publish_sealed()
        actual = [values(catalog.read(table), "icao24") for table in target_tables]
        assert actual == (expected_before if move_index == 0 else expected_after)
    assert move_index > len(target_tables)


def test_rejects_incompatible_write_modes_and_writes_to_external_tables(
    spark, catalog, tmp_path
):
    df = reports(spark, ("a", 0))
    with pytest.raises(ValueError, match="layout"):
        Load(catalog, "job").overwrite(SILVER, df)
    with pytest.raises(ValueError, match="layout"):
        Load(catalog, "job").append(CURRENT_FLIGHTS, df)
    with pytest.raises(PermissionError):
        Load(Catalog(spark, catalog.root, {SILVER: str(tmp_path)}), "job").append(
            SILVER, df
        )
