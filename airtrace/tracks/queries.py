"""Track analysis queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from airtrace.session import materialize
from airtrace.sources.datasets import read_reports, read_table
from airtrace.sources.tables import AIRPORTS, AIRWAY_HISTORY
from airtrace.tracks import alerts, legs, movements
from airtrace.tracks.corridors import CorridorConfig
from airtrace.tracks.resampling import resample
from airtrace.tracks.shared_addresses import split_shared_addresses
from airtrace.tracks.simplification import simplify
from airtrace.tracks.smoothing import smooth


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's flight legs, split at long signal gaps."""
    return legs.flight_legs(read_reports(spark, data_dir))


def airport_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit of an aircraft to an airport's bounding box."""
    return legs.airport_visits(*_read_reports_and_airports(spark, data_dir))


def aircraft_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's daily airborne time, ground time and takeoff count."""
    return legs.daily_utilization(read_reports(spark, data_dir))


def airport_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return takeoffs and landings with their airports."""
    return movements.airport_movements(*_read_reports_and_airports(spark, data_dir))


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight count, aircraft count and mean flight time for each airport pair."""
    return movements.route_matrix(
        movements.extract_flights(*_read_reports_and_airports(spark, data_dir))
    )


def airport_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's PageRank score in the graph of observed flights."""
    reports, airports = _read_reports_and_airports(spark, data_dir)
    return movements.rank_airports(
        movements.extract_flights(reports, airports), airports
    )


def route_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight with its assigned route corridor and an outlier flag."""
    return _assign_corridors(*_read_reports_and_airports(spark, data_dir))


def airway_strays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `route_clusters`, but also fit on and classify historical flights on busy routes."""
    reports, airports = _read_reports_and_airports(spark, data_dir)
    return _assign_corridors(
        reports.unionByName(read_table(spark, data_dir, AIRWAY_HISTORY)), airports
    )


def route_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corridor's centre line and width, relative to its great-circle route."""
    reports, airports = _read_reports_and_airports(spark, data_dir)
    config = CorridorConfig()
    trips = materialize(movements.extract_flights(reports, airports))
    return config.learn(config.profiles(reports, trips, airports))


def emergency_squawks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each switch to an emergency transponder code."""
    return alerts.emergency_squawks(read_reports(spark, data_dir))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports that imply an impossible speed from the aircraft's previous position."""
    return alerts.position_jumps(read_reports(spark, data_dir))


def holding_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights that turned a full circle while airborne."""
    return alerts.holding_patterns(read_reports(spark, data_dir))


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each aircraft's position to whole minutes, interpolating across short gaps."""
    return resample(read_reports(spark, data_dir))


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track to the reports needed to preserve its shape."""
    return simplify(read_reports(spark, data_dir))


def track_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report with a smoothed position estimate and an outlier flag."""
    return smooth(read_reports(spark, data_dir))


def shared_address_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each report to the track of the airframe that most likely sent it."""
    return split_shared_addresses(read_reports(spark, data_dir))


def _assign_corridors(reports: DataFrame, airports: DataFrame) -> DataFrame:
    config = CorridorConfig()
    trips = materialize(movements.extract_flights(reports, airports))
    profiles = materialize(config.profiles(reports, trips, airports))
    return config.assign(trips, profiles, config.learn(profiles))


def _read_reports_and_airports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_reports(spark, data_dir), read_table(spark, data_dir, AIRPORTS)
