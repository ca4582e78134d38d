"""Streaming queries that each process a dataset directory as a backlog, in a scratch catalog.

Every function runs its stream until it has caught up and returns the output table.
"""

from pyspark.sql import DataFrame, SparkSession

from airtrace.plans.workflow import refresh_silver
from airtrace.quality.events import Origin
from airtrace.sources import tables
from airtrace.sources.datasets import get_snapshot_landing, create_scratch_catalog
from airtrace.sources.tables import Table
from airtrace.streaming import layers, products, tracks, zones
from airtrace.streaming.jobs import StreamJob, run_until_caught_up


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table, with each state vector's snapshot and its index in that snapshot."""
    catalog = create_scratch_catalog(spark, data_dir)
    run_until_caught_up(catalog, layers.ingest_stream(get_snapshot_landing(data_dir)))
    return catalog.read_or_empty(tables.RAW)


def bronze_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that pass the bronze rules, with their event time."""
    return _run_job_and_read(
        spark, data_dir, layers.bronze_stream(Origin(data_dir)), tables.BRONZE
    )


def stream_expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly per-rule counts recorded while writing the bronze table."""
    job = layers.bronze_stream(Origin(data_dir), hourly_counts=True)
    return _run_job_and_read(spark, data_dir, job, tables.HOURLY_RULE_COUNTS)


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw rows through bronze and return the silver table."""
    catalog = create_scratch_catalog(spark, data_dir, tables.RAW)
    refresh_silver(catalog)
    return catalog.read_or_empty(tables.SILVER)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw positions, deduplicated by a stream that retains keys for ten minutes."""
    return _run_job_and_read(
        spark, data_dir, layers.dedup_stream(), tables.DISTINCT_POSITIONS
    )


def stream_late_data_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of raw rows kept and dropped as late for each ingest timestamp."""
    return _run_job_and_read(spark, data_dir, layers.punctual_stream(), tables.ARRIVALS)


def stream_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest position time and ingest time for each aircraft."""
    return _run_job_and_read(
        spark, data_dir, products.last_seen_stream(), tables.LAST_SEEN
    )


def stream_current_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest full report for each aircraft."""
    return _run_job_and_read(
        spark, data_dir, products.current_flights_stream(), tables.CURRENT_FLIGHTS
    )


def stream_airport_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed one-minute congestion windows for the major airports."""
    return _run_job_and_read(
        spark, data_dir, products.congestion_stream(), tables.CONGESTION
    )


def stream_zone_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed one-minute congestion windows for every airport zone."""
    return _run_job_and_read(
        spark, data_dir, zones.zone_stream(), tables.ZONE_CONGESTION
    )


def stream_anomaly_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports with an extreme altitude, speed or vertical rate."""
    return _run_job_and_read(
        spark, data_dir, products.anomaly_stream(), tables.ANOMALY_FEED
    )


def stream_flight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed five-minute feature windows for each aircraft."""
    return _run_job_and_read(
        spark, data_dir, products.closed_features_stream(), tables.FEATURES
    )


def stream_flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight legs that have been closed by a signal gap."""
    return _run_job_and_read(spark, data_dir, tracks.legs_stream(), tables.FLIGHT_LEGS)


def stream_signal_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last report before each airborne signal loss."""
    return _run_job_and_read(
        spark, data_dir, tracks.signal_loss_stream(), tables.SIGNAL_LOSSES
    )


def stream_airport_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports where an aircraft entered or left an airport's bounding box."""
    return _run_job_and_read(
        spark, data_dir, tracks.crossings_stream(), tables.AIRPORT_CROSSINGS
    )


def stream_anomaly_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finalized anomalies, each with its aircraft's previous five minutes of history."""
    return _run_job_and_read(
        spark, data_dir, tracks.anomaly_context_stream(), tables.ANOMALY_CONTEXT
    )


def _run_job_and_read(
    spark: SparkSession, data_dir: str, job: StreamJob, output_table: Table
) -> DataFrame:
    catalog = create_scratch_catalog(
        spark, data_dir, job.source, tables.AIRPORTS, tables.ZONES
    )
    run_until_caught_up(catalog, job)
    return catalog.read_or_empty(output_table)
