"""End-to-end tests from landing snapshots to gold tables, through the Python API and the CLI."""

import pytest
from pyspark.errors import StreamingQueryException

from airtrace import cli
from airtrace.plans.health import check_tables
from airtrace.plans.workflow import run_workflow
from airtrace.quality.checks import DataQualityError
from airtrace.sources import tables
from airtrace.sources.datasets import export_path
from airtrace.statements import load_statement
from tests.comparison import assert_same_rows, run_sql
from tests.failures import Stopped, stop_after_seal
from tests.rows import (
    JFK_POSITION,
    append,
    list_data_files,
    write_landing_file,
    make_raw_row,
    make_report,
    make_snapshot,
    values,
)

FIRST = make_snapshot(
    1,
    60,
    make_raw_row("a", 10, **JFK_POSITION),
    make_raw_row("b", 20, velocity=-1),
    make_raw_row(None, 0),
)
SECOND_SNAPSHOT = make_snapshot(
    2,
    960,
    make_raw_row("a", 10, velocity=500.0),
    make_raw_row("a", 30, velocity=450.0),
    make_raw_row("b", 20),
    make_raw_row("c", 900, **JFK_POSITION),
)


def list_files_by_table(catalog):
    return {
        name: list_data_files(catalog.path(table))
        for name, table in tables.TABLES.items()
    }


def assert_both_snapshots_ingested(catalog):
    def read_columns(table, *columns):
        return values(catalog.read(table), *columns)

    assert len(read_columns(tables.RAW, "icao24")) == 7
    assert len(read_columns(tables.BRONZE, "icao24")) == 6
    assert read_columns(tables.SILVER, "icao24", "time_position") == [
        ("a", 10),
        ("a", 30),
        ("c", 900),
    ]
    for table in (tables.CURRENT_FLIGHTS, tables.LAST_SEEN):
        assert read_columns(table, "icao24", "time_position") == [("a", 30), ("c", 900)]
    assert read_columns(tables.ANOMALY_FEED, "velocity") == [450.0]
    assert read_columns(tables.CONGESTION, "window_start", "flight_count") == [(0, 1)]
    assert read_columns(tables.FEATURES, "icao24", "avg_velocity") == [
        ("a", 325.0),
        ("c", 200.0),
    ]
    expectations_df = catalog.read(tables.DQ_RESULTS).selectExpr("inline(expectations)")
    failures = values(expectations_df.filter("failed > 0"), "name", "failed")
    assert failures == [("icao24_not_null", 1), ("velocity_nonneg", 1)]


def test_workflow_ingests_only_new_snapshots(catalog, tmp_path):
    for snapshot in (FIRST, SECOND_SNAPSHOT):
        landing = write_landing_file(tmp_path / "landing", snapshot)
        run_workflow(catalog, landing)
    assert_both_snapshots_ingested(catalog)

    files_before = list_files_by_table(catalog)
    run_workflow(catalog, landing)
    assert list_files_by_table(catalog) == files_before
    assert set(values(check_tables(catalog), "violations")) == {0}


def test_workflow_stops_at_failed_stage_and_resumes_on_rerun(catalog, tmp_path):
    landing = write_landing_file(tmp_path / "landing", FIRST, SECOND_SNAPSHOT)
    downstream_table_by_stage = {
        "ingest_stream": tables.BRONZE,
        "bronze_stream": tables.SILVER,
        "silver_stream": tables.LAST_SEEN,
        "current_flights_stream": tables.DQ_RESULTS,
        "publish_quality_results": tables.DQ_RESULTS,
    }
    for stage, downstream_table in downstream_table_by_stage.items():
        with pytest.raises((StreamingQueryException, Stopped)), stop_after_seal(stage):
            run_workflow(catalog, landing)
        assert not catalog.exists(downstream_table)
    run_workflow(catalog, landing)
    assert_both_snapshots_ingested(catalog)


def test_cli_runs_jobs_streams_and_sql(spark, catalog, tmp_path, capsys):
    landing = write_landing_file(tmp_path / "landing", FIRST, SECOND_SNAPSHOT)
    for command in (
        ["stream", "ingest", "--landing", landing.path],
        ["job", "refresh"],
        ["job", "current-flights"],
        ["job", "features"],
        ["job", "publish-quality"],
        ["sql", "SELECT max(velocity) FROM gold_current_flights"],
    ):
        cli.main([*command, "--catalog", catalog.root])
    assert_both_snapshots_ingested(catalog)
    assert "450.0" in capsys.readouterr().out


def test_merge_job_updates_silver_and_downstream_tables(spark, catalog, datasets):
    source_path = export_path(datasets["sf0.001"], tables.RAW)
    cli.main(["job", "merge", "--catalog", catalog.root, "--source", source_path])
    silver_df = catalog.read(tables.SILVER)
    assert_same_rows(
        silver_df, run_sql(load_statement("cleaned_states"), datasets["sf0.001"])
    )
    assert (
        sum(values(catalog.read(tables.FEATURES), "position_count"))
        == silver_df.count()
    )
    aircraft_ids = sorted(set(values(silver_df, "icao24")))
    assert values(catalog.read(tables.CURRENT_FLIGHTS), "icao24") == aircraft_ids


def test_query_runs_on_imported_catalog_tables(spark, datasets, catalog):
    data_dir = datasets["sf0.001"]
    output_path = f"{catalog.root}-result"
    for table in (tables.SILVER, tables.AIRPORTS) * 2:
        import_args = ["--table", table.name, "--source", export_path(data_dir, table)]
        cli.main(["job", "import", "--catalog", catalog.root, *import_args])
    cli.main(
        ["query", "airport_visits", "--data", catalog.root, "--output", output_path]
    )
    assert_same_rows(
        spark.read.parquet(output_path),
        run_sql(load_statement("airport_visits"), data_dir),
    )


def test_strict_check_raises_and_still_logs_violation(catalog):
    append(catalog, tables.SILVER, [make_report("a", 0)] * 2)
    cli.main(["job", "check", "--catalog", catalog.root])
    with pytest.raises(DataQualityError, match="unique_key"):
        cli.main(["job", "check", "--catalog", catalog.root, "--strict"])
    assert sum(values(catalog.read(tables.TABLE_CHECKS), "violations")) == 2


def test_cli_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["job", "ingest", "--catalog", "anywhere"])
    assert "required: --landing" in capsys.readouterr().err
