"""Test row-level quality rules, the cleaning steps that apply them, and table-level checks."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from airtrace.layers.cleaning import drop_exact_duplicates, to_bronze, to_silver
from airtrace.quality import checks, rules
from airtrace.quality.queries import schema_check
from airtrace.schemas import (
    LONG,
    RAW_STATE,
    REPORT_KEY,
    STRING,
    TIMESTAMP,
    with_required_fields,
    struct,
)
from tests.comparison import assert_same_rows
from tests.rows import at, frame, make_raw_row, make_report, values


def raw(spark, *rows):
    return frame(spark, rows, RAW_STATE)


def test_bronze_requires_icao24_country_and_positive_time(spark):
    df = raw(
        spark,
        make_raw_row("", 0.25, origin_country=""),
        make_raw_row("beyond", 0, time_position=1e300),
        make_raw_row(None, 0),
        make_raw_row("stateless", 0, origin_country=None),
        *(make_raw_row("untimed", 0, time_position=time) for time in (None, 0.0, -1.0)),
    )
    assert values(to_bronze(df), "icao24", "time_position_ts") == [
        ("", 0.25),
        ("beyond", None),
    ]


def test_silver_range_bounds_are_inclusive(spark):
    valid_cases = [
        {"longitude": 180.0, "latitude": -90.0},
        {"longitude": -180.0, "latitude": 90.0},
        {"baro_altitude": -1000.0, "velocity": 0.0},
        {"baro_altitude": None, "velocity": None},
    ]
    invalid_cases = [
        {"longitude": 180.001},
        {"latitude": None},
        {"baro_altitude": -1000.5},
        {"velocity": -0.5},
        {"time_position": float("nan")},
    ]
    df = raw(
        spark,
        *(
            make_raw_row("a", n, **case)
            for n, case in enumerate(valid_cases + invalid_cases)
        ),
    )
    assert values(to_silver(df), "time_position") == list(range(len(valid_cases)))


def test_silver_deduplicates_by_first_arrival_before_validation(spark):
    df = raw(
        spark,
        make_raw_row("earliest", 0, 20, velocity=1.0),
        make_raw_row("earliest", 0, 10, velocity=2.0),
        make_raw_row("tied", 0, 10, velocity=3.0),
        make_raw_row("tied", 0, 10, velocity=None),
        make_raw_row("spoilt", 0, 10, velocity=-1.0),
        make_raw_row("spoilt", 0, 20),
    )
    assert values(to_silver(df), "icao24", "velocity") == [
        ("earliest", 2.0),
        ("tied", None),
    ]


def test_exact_duplicates_are_dropped_only_within_a_load(spark):
    duplicate_row = make_raw_row("a", 0, 10)
    deduplicated_df = drop_exact_duplicates(
        raw(
            spark,
            duplicate_row,
            duplicate_row,
            make_raw_row("a", 0, 10, sensors=[]),
            make_raw_row("a", 0, 20),
        )
    )
    assert values(deduplicated_df, "batch_id", "sensors") == [
        (10, None),
        (10, []),
        (20, None),
    ]
    assert_same_rows(drop_exact_duplicates(deduplicated_df), deduplicated_df)


def test_rules_accept_sql_strings_or_columns_and_treat_null_as_failure(spark):
    custom_rules = {"slow": "velocity < 100", "low": col("baro_altitude") < 100}
    df = frame(
        spark,
        [
            make_report("both", 0, velocity=None),
            make_report("neither", 0, velocity=1.0, baro_altitude=1.0),
            make_report("one", 0, velocity=1.0, baro_altitude=None),
        ],
    )
    assert values(rules.drop_invalid_rows(df, custom_rules), "icao24") == ["neither"]
    assert values(
        rules.with_failed_rules(df, custom_rules), "icao24", "failed_rules"
    ) == [
        ("both", ["slow", "low"]),
        ("neither", None),
        ("one", ["low"]),
    ]
    counts_df = rules.count_rule_outcomes(df, custom_rules, "own")
    assert values(counts_df, "name", "passed", "failed") == [
        ("low", 1, 2),
        ("slow", 2, 1),
    ]


def test_violation_raises_even_when_query_reads_no_columns(spark):
    df = raw(spark, make_raw_row("a", 0), make_raw_row("b", 0, latitude=91.0))
    with pytest.raises(SparkRuntimeException, match="latitude_range"):
        rules.fail_on_violation(df, rules.SILVER_RULES).count()


def test_require_unique_supports_any_key(spark):
    df = frame(spark, [make_report("abc123", 0), make_report("abc123", 1)])
    checks.require_unique(df, REPORT_KEY)
    with pytest.raises(checks.DataQualityError, match="abc123"):
        checks.require_unique(df, ["icao24"])


def test_window_misalignment_is_detected_to_the_microsecond(spark):
    window_starts = (
        {"window_start": at(seconds)} for seconds in (-60, -1, 0, 1e-6, 61)
    )
    misaligned_df = checks.find_misaligned_windows(
        frame(spark, window_starts, struct(window_start=TIMESTAMP))
    )
    assert values(misaligned_df, "window_start", "offset_seconds") == [
        (-1, 59),
        (1e-6, 0),
        (61, 1),
    ]


def test_schema_report_lists_first_problem_per_column(spark):
    declared_schema = struct(gone=LONG, changed=LONG, holed=STRING, optional=STRING)
    actual_schema = struct(
        changed=STRING, holed=STRING, optional=STRING, **{"new`.one": LONG}
    )
    df = frame(spark, [{"holed": ""}, {}], actual_schema)
    result_df = checks.schema_report(
        df, with_required_fields(declared_schema, "changed", "holed"), "table"
    )
    assert values(
        result_df, "column_name", "expected_type", "actual_type", "null_count", "status"
    ) == [
        ("changed", "bigint", "string", 2, "wrong_type"),
        ("gone", "bigint", None, None, "missing"),
        ("holed", "string", "string", 1, "has_nulls"),
        ("new`.one", None, "bigint", 2, "unexpected"),
        ("optional", "string", "string", 2, "ok"),
    ]


def test_schema_check_flags_raw_rows_but_not_reports(spark, datasets):
    problems_df = schema_check(spark, datasets["awkward"]).filter("status <> 'ok'")
    assert set(values(problems_df, "table_name")) == {"raw_states"}
    assert dict(values(problems_df, "column_name", "status")) == {
        "icao24": "has_nulls",
        **dict.fromkeys(["time_position", "last_contact"], "wrong_type"),
        **dict.fromkeys(["sensors", "source_time", "batch_id"], "unexpected"),
    }
