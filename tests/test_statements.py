"""Test that each query with a SQL equivalent matches DuckDB's result for that statement."""

import re
from pathlib import Path

import pytest

from airtrace.cli import discover_queries
from airtrace.schemas import RAW_STATE, REPORT
from airtrace.statements import load_statement, list_statement_names
from tests.comparison import assert_same_rows, run_sql

QUERIES = discover_queries()
QUERY_GUIDE_PATH = Path(__file__).parents[1] / "docs" / "queries.md"

# Each query maps to the SQL statement of the same name unless overridden here.
STATEMENTS_BY_QUERY = {
    name: name for name in QUERIES if name in list_statement_names()
} | {
    "airport_congestion": "congestion_per_minute",
    "bronze_refresh": "bronze_states",
    "current_flights_refresh": "current_flights",
    "dedup_states": "first_arrivals",
    "flight_features_refresh": "flight_features",
    "near_airport": "near_major_airports",
    "silver_refresh": "cleaned_states",
    "stream_airport_congestion": "closed_congestion",
    "stream_airport_crossings": "airport_crossings",
    "stream_anomaly_context": "anomaly_context",
    "stream_anomaly_feed": "anomaly_feed",
    "stream_current_flights": "current_flights",
    "stream_expectation_metrics": "hourly_rule_counts",
    "stream_flight_features": "closed_features",
    "stream_flight_legs": "closed_legs",
    "stream_last_seen": "last_seen",
    "stream_late_data_drop": "late_rows_per_arrival",
    "stream_signal_loss": "signal_losses",
    "stream_zone_congestion": "closed_zone_congestion",
}

# Queries whose plan changes when a key is skewed or a lookup table is too large to broadcast.
SIZE_DEPENDENT_QUERIES = (
    "aircraft_utilization",
    "airport_congestion_backfill",
    "airport_movements",
    "airport_visits",
    "anomaly_episodes",
    "congestion_peaks",
    "country_check",
    "discover_airfields",
    "dq_regressions",
    "emergency_squawks",
    "flight_legs",
    "holding_patterns",
    "nearest_airport",
    "position_jumps",
    "route_matrix",
    "speed_outliers",
    "stream_airport_crossings",
    "stream_anomaly_context",
    "stream_late_data_drop",
    "strict_refresh",
    "track_resample",
    "zone_congestion",
    "zone_enrich",
)

EMPTY_INPUT_ROW_COUNTS = {
    "expectation_metrics": 7,
    "layer_row_counts": 3,
    "medallion_refresh": 5,
    "schema_check": 37,
    "table_checks": 5,
}


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_table_plan_matches_reference_sql(spark, datasets, name):
    expected = run_sql(load_statement(STATEMENTS_BY_QUERY[name]), datasets["awkward"])
    assert_same_rows(QUERIES[name](spark, datasets["awkward"]), expected)


@pytest.fixture(scope="module", params=sorted(QUERIES))
def run_on_empty_tables(spark, datasets, request):
    """Return a query's name and its result on the empty dataset."""
    return request.param, QUERIES[request.param](spark, datasets["empty"])


def test_query_runs_on_empty_tables(run_on_empty_tables):
    name, result_df = run_on_empty_tables
    assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.skipif(
    not QUERY_GUIDE_PATH.exists(), reason="the documentation is not part of this copy"
)
def test_query_columns_match_documentation(run_on_empty_tables):
    name, result_df = run_on_empty_tables
    entry = re.search(
        rf"^\| `{name}` \|.*\| (.*) \|$",
        QUERY_GUIDE_PATH.read_text("utf-8"),
        re.MULTILINE,
    )
    documented_columns = entry[1]
    for shorthand, schema in {"*report*": REPORT, "*raw row*": RAW_STATE}.items():
        documented_columns = documented_columns.replace(
            shorthand, ", ".join(schema.fieldNames())
        )
    assert documented_columns.split(", ") == result_df.columns
