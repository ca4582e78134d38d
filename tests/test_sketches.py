"""Test that sketch estimates stay within their error bounds of the exact values."""

import math

import pytest

from airtrace.plans.queries import approx_active_aircraft
from airtrace.products.traffic import estimate_active_aircraft, aircraft_sketches
from tests.comparison import run_sql
from tests.rows import collect_records, values


@pytest.fixture(params=["sf0.1", "awkward"])
def folder(datasets, request):
    return datasets[request.param]


def index_by_key(rows, *key_columns):
    rows_by_key = {tuple(row[name] for name in key_columns): row for row in rows}
    assert len(rows_by_key) == len(rows) > 0
    return rows_by_key


def test_active_aircraft_estimate_is_within_tolerance_at_every_cube_level(
    spark, folder
):
    sql = """
        SELECT origin_country, hour_start, count(*) AS reports, count(DISTINCT icao24) AS aircraft
        FROM (SELECT *, date_trunc('hour', time_position) AS hour_start FROM stored_states)
        GROUP BY CUBE (origin_country, hour_start)"""
    key_columns = ("origin_country", "hour_start")
    exact = index_by_key(run_sql(sql, folder).to_pylist(), *key_columns)
    estimated = index_by_key(
        collect_records(approx_active_aircraft(spark, folder)), *key_columns
    )
    assert estimated.keys() == exact.keys()
    for group_key, row in estimated.items():
        assert row["report_count"] == exact[group_key]["reports"]
        assert row["active_flights"] == pytest.approx(
            exact[group_key]["aircraft"], rel=0.05, abs=2
        )


def test_sketches_have_bounded_size_and_count_distinct_aircraft_across_hours(spark):
    reports_df = spark.range(600_000).selectExpr(
        "string(id % 200000) AS icao24",
        "'Testland' AS origin_country",
        "timestamp_seconds(id DIV 200000 * 3600) AS time_position",
    )
    sketches_df = aircraft_sketches(reports_df)
    assert max(map(len, values(sketches_df, "sketch"))) < 20_000
    assert values(
        estimate_active_aircraft(sketches_df), "active_flights"
    ) == pytest.approx([200_000] * 8, 0.03)
