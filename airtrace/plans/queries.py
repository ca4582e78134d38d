"""Queries that run a batch job or the workflow on a dataset directory, in a scratch catalog.

Each function returns the output that its job wrote to the tables.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from airtrace.layers.cleaning import to_silver
from airtrace.operators.keyed import build_change_feed
from airtrace.plans import features, flights, governance, traffic
from airtrace.plans.health import check_tables
from airtrace.plans.workflow import refresh_layers, run_workflow
from airtrace.products.flights import current_flights
from airtrace.products.traffic import estimate_active_aircraft
from airtrace.schemas import RAW_STATE
from airtrace.sources import tables
from airtrace.sources.datasets import (
    get_snapshot_landing,
    read_raw,
    read_reports,
    create_scratch_catalog,
)
from airtrace.streaming.safeguards import STRICT_SAFEGUARDS


def current_flights_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return current flights from the silver reports."""
    catalog = create_scratch_catalog(spark, data_dir, tables.SILVER)
    flights.refresh_current_flights(catalog)
    return catalog.read_or_empty(tables.CURRENT_FLIGHTS)


def current_flights_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned raw rows into current flights and return the table."""
    catalog = create_scratch_catalog(spark, data_dir, tables.SILVER)
    flights.refresh_current_flights(catalog)
    flights.upsert_current_flights(catalog, to_silver(read_raw(spark, data_dir)))
    return catalog.read(tables.CURRENT_FLIGHTS)


def current_flights_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed from current flights built from silver to those built from raw."""
    before = current_flights(read_reports(spark, data_dir))
    after = current_flights(to_silver(read_raw(spark, data_dir)))
    return build_change_feed(before, after, tables.CURRENT_FLIGHTS.key)


def flight_features_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the feature table from the silver reports."""
    catalog = create_scratch_catalog(spark, data_dir, tables.SILVER)
    features.refresh_features(catalog)
    return catalog.read_or_empty(tables.FEATURES)


def airport_congestion_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return per-minute congestion at the major airports from raw history."""
    catalog = create_scratch_catalog(spark, data_dir, tables.RAW)
    traffic.backfill_congestion(catalog)
    return catalog.read_or_empty(tables.CONGESTION)


def approx_active_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct aircraft per country and hour, with rollups, from stored sketches."""
    catalog = create_scratch_catalog(spark, data_dir, tables.SILVER)
    traffic.refresh_aircraft_sketches(catalog)
    return estimate_active_aircraft(catalog.read_or_empty(tables.AIRCRAFT_SKETCHES))


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged pass/fail row counts for each bronze and silver rule."""
    catalog = create_scratch_catalog(spark, data_dir, tables.RAW)
    governance.log_rule_outcomes(catalog)
    return catalog.read(tables.EVENT_LOG).selectExpr("inline(expectations)")


def dq_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event log's rule outcomes and return the data-quality results."""
    catalog = create_scratch_catalog(spark, data_dir, tables.EVENT_LOG)
    governance.publish_quality_results(catalog)
    return catalog.read_or_empty(tables.DQ_RESULTS)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the layer row counts of a catalog with raw and silver but no gold."""
    catalog = create_scratch_catalog(spark, data_dir, tables.RAW, tables.SILVER)
    governance.publish_layer_counts(catalog)
    return catalog.read(tables.LAYER_COUNTS)


def table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violation counts per check for raw, silver and current flights built from silver."""
    catalog = create_scratch_catalog(
        spark, data_dir, tables.RAW, tables.SILVER, tables.COUNTRIES
    )
    flights.refresh_current_flights(catalog)
    return check_tables(catalog).drop("checked_ts")


def medallion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the layers from raw and return each table's row count and latest event time."""
    catalog = create_scratch_catalog(spark, data_dir, tables.RAW)
    refresh_layers(catalog)
    output_tables = {
        "bronze": (tables.BRONZE, "time_position_ts"),
        "silver": (tables.SILVER, "time_position"),
        "last_seen": (tables.LAST_SEEN, "time_position"),
        "airport_congestion": (tables.CONGESTION, "window_start"),
        "anomaly_feed": (tables.ANOMALY_FEED, "time_position"),
    }
    table_stats = (
        catalog.read_or_empty(table).selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"max({time_col}) AS newest",
        )
        for name, (table, time_col) in output_tables.items()
    )
    return reduce(DataFrame.unionByName, table_stats)


def strict_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the workflow on the raw rows with all safeguards enabled and return silver."""
    catalog = create_scratch_catalog(spark, data_dir, tables.RAW)
    run_workflow(catalog, safeguards=STRICT_SAFEGUARDS)
    return catalog.read_or_empty(tables.SILVER)


def snapshots_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the workflow end to end on the landed snapshots and return current flights."""
    catalog = create_scratch_catalog(spark, data_dir)
    run_workflow(catalog, get_snapshot_landing(data_dir))
    return catalog.read_or_empty(tables.CURRENT_FLIGHTS)
