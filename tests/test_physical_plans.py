"""Test the physical plans: scans, shuffles, and the absence of Python UDFs."""

import io
import re
from contextlib import redirect_stdout
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import explode, lit, sequence, spark_partition_id

from airtrace.airspace.zones import with_zone
from airtrace.cli import discover_queries
from airtrace.layers.cleaning import (
    first_arrivals,
    deduplicate_by_period,
    to_bronze,
    to_silver,
)
from airtrace.layers.snapshots import extract_state_vectors
from airtrace.ml.features import flight_features
from airtrace.operators.joins import lookup_join
from airtrace.products.flights import current_flights
from airtrace.schemas import ZONE
from airtrace.session import (
    CHECKPOINT_SETTING,
    get_checkpoint_dir,
    new_scratch_dir,
    session_settings,
)
from airtrace.sources.datasets import get_snapshot_landing, read_raw, read_reports
from airtrace.sources.tables import SILVER
from tests.comparison import assert_same_rows
from tests.rows import frame, make_report, values

QUERIES = discover_queries()

# Number of shuffles in each query's plan when no key is skewed.
EXPECTED_SHUFFLE_COUNTS = {
    "anomaly_feed": 0,
    "near_airport": 0,
    "zone_enrich": 0,
    "nearest_airport": 0,
    "last_seen": 1,
    "airport_congestion": 1,
    "exact_dedup": 1,
    "flight_legs": 1,
    "anomaly_episodes": 1,
    "aircraft_utilization": 1,
    "position_jumps": 1,
    "track_resample": 1,
    "track_smoothing": 1,
}


@pytest.fixture
def folder(datasets):
    return datasets["sf0.001"]


def get_physical_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def steps(df) -> list[str]:
    """Return the physical plan's operator names, ordered from the scan to the result."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def get_scan_detail(df, name: str) -> str:
    return re.search(rf"^{name}: (.*)", get_physical_plan(df), re.MULTILINE)[1]


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_query_has_expected_shuffle_count(spark, folder, name):
    operators = steps(QUERIES[name](spark, folder))
    assert operators.count("Exchange") == EXPECTED_SHUFFLE_COUNTS[name]
    assert not any(
        re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", operator)
        for operator in operators
    )


def test_backfill_deduplicates_and_clusters_reports_in_one_shuffle(spark, folder):
    deduplicated_df = deduplicate_by_period(to_bronze(read_raw(spark, folder)))
    assert steps(deduplicated_df).count("Exchange") == 1


def test_backfill_splits_skewed_period_and_deduplicates_hot_key_before_shuffle(
    spark, folder, tight_limits
):
    bronze_df = to_bronze(read_raw(spark, folder))
    duplicates_df = (
        bronze_df.orderBy("time_position_ts", "icao24", "ingest_ts")
        .limit(1)
        .withColumn("velocity", explode(sequence(lit(1), lit(1000))))
    )
    skewed_df = spark.createDataFrame(bronze_df.union(duplicates_df).toArrow())
    deduplicated_df = deduplicate_by_period(skewed_df, seconds=10**9)
    assert_same_rows(deduplicated_df, first_arrivals(skewed_df).toArrow())
    assert "Partial" in get_physical_plan(deduplicated_df)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = [
            size
            for _, size in deduplicated_df.groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_decoding_parses_each_body_once_without_shuffle(spark, folder):
    vectors_df = extract_state_vectors(get_snapshot_landing(folder).read(spark))
    assert "Exchange" not in steps(vectors_df)
    assert get_physical_plan(vectors_df).count("from_json(StructField(bodies") == 1


def test_duplicate_and_stale_reports_are_pruned_before_shuffle(spark, folder):
    for df in (
        to_silver(read_raw(spark, folder)),
        current_flights(read_reports(spark, folder)),
    ):
        operators = steps(df)
        assert operators.count("Exchange") == 1
        assert "WindowGroupLimit" in operators[: operators.index("Exchange")]


def test_filters_are_pushed_down_to_scan(spark, folder):
    expected_filters = {
        "anomaly_feed": "GreaterThan(baro_altitude,15000.0)",
        "airport_congestion": "GreaterThanOrEqual(latitude,40.6)",
        "dedup_states": "GreaterThan(time_position,0.0)",
        "dq_rule_trend": "EqualTo(event_type,flow_progress)",
    }
    for name, condition in expected_filters.items():
        assert condition in get_scan_detail(
            QUERIES[name](spark, folder), "PushedFilters"
        )


def test_feature_scan_is_pruned_to_five_columns(spark, folder):
    schema = get_scan_detail(flight_features(read_reports(spark, folder)), "ReadSchema")
    assert schema.count(":") == 5


@pytest.mark.usefixtures("tight_limits")
def test_lookup_is_broadcast_only_within_limit(spark):
    small_plan, large_plan = (
        steps(lookup_join(spark.range(9), spark.range(n), ["id"])) for n in (2, 3)
    )
    assert "BroadcastHashJoin" in small_plan
    assert "BroadcastExchange" not in large_plan


def test_continent_sized_zone_needs_no_shuffle(spark):
    ring = [{"lon": lon, "lat": lat} for lon, lat in [(-170, -60), (170, -60), (0, 80)]]
    zones_df = frame(
        spark, [{"zone_id": 1, "airport": "ALL", "priority": 1, "ring": ring}], ZONE
    )
    reports_df = frame(
        spark, (make_report("a", 0, longitude=85, latitude=lat) for lat in (9.9, 10.1))
    )
    enriched_df = with_zone(reports_df, zones_df)
    assert "Exchange" not in steps(enriched_df)
    assert values(enriched_df, "latitude", "zone_id") == [(9.9, 1), (10.1, None)]


def test_join_with_missing_table_is_optimized_away(spark, folder, catalog):
    empty_df = catalog.read_or_empty(SILVER)
    merged_df = (
        read_reports(spark, folder)
        .join(empty_df, "icao24", "left_anti")
        .unionByName(empty_df)
    )
    assert steps(merged_df) == steps(read_reports(spark, folder))


def test_scratch_dir_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in new_scratch_dir(spark)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
