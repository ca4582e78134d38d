"""Queries that compute the data products from a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from airtrace.functions.time import MINUTE
from airtrace.products import anomalies, congestion, flights, traffic
from airtrace.sources.datasets import read_reports, read_table
from airtrace.sources.tables import AIRPORTS, ZONES


def last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's latest position time and latest ingestion time."""
    return flights.last_seen(read_reports(spark, data_dir))


def anomaly_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports that exceed the altitude, speed or vertical rate threshold."""
    return anomalies.anomalies(read_reports(spark, data_dir))


def near_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports inside a major airport's bounding box, tagged with the airport code."""
    return congestion.filter_near_airports(read_reports(spark, data_dir))


def airport_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute congestion at the major airports, including windows a stream keeps open."""
    return congestion.congestion(
        congestion.filter_near_airports(read_reports(spark, data_dir))
    )


def rolling_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return congestion at the major airports over five-minute windows sliding by one minute."""
    tagged_reports = congestion.filter_near_airports(read_reports(spark, data_dir))
    return congestion.congestion(tagged_reports, length=5 * MINUTE, slide=MINUTE)


def zone_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute traffic, altitude and speed metrics for each airport polygon."""
    zones = read_table(spark, data_dir, ZONES)
    return congestion.zone_congestion(read_reports(spark, data_dir), zones)


def congestion_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest minutes per day for each airport in the airports table."""
    airports = read_table(spark, data_dir, AIRPORTS)
    return congestion.busiest_minutes(read_reports(spark, data_dir), airports)


def traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active flights and mean altitude, cubed by aircraft, callsign, country and hour."""
    return traffic.traffic_cube(read_reports(spark, data_dir))


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly airborne traffic density on a global grid."""
    return traffic.density_grid(read_reports(spark, data_dir))


def airspace_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots of aircraft positions at five-minute intervals."""
    return flights.replay_airspace(read_reports(spark, data_dir))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per episode of consecutive anomalous reports."""
    return anomalies.anomaly_episodes(read_reports(spark, data_dir))


def anomaly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomaly rates and counts by reason, per country and hour."""
    return anomalies.anomaly_rates(read_reports(spark, data_dir))


def speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports whose speed is an outlier within their altitude band."""
    return anomalies.speed_outliers(read_reports(spark, data_dir))
