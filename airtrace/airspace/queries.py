"""Queries that run the geospatial operators on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from airtrace.airspace import airfields, encounters
from airtrace.airspace.airports import with_nearest_airport
from airtrace.airspace.zones import with_zone
from airtrace.sources.datasets import read_reports, read_table
from airtrace.sources.tables import AIRPORTS, ZONES


def zone_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each report with the airport zone that contains it."""
    return with_zone(read_reports(spark, data_dir), read_table(spark, data_dir, ZONES))


def nearest_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's nearest known airport and the distance to it."""
    airports = read_table(spark, data_dir, AIRPORTS)
    enriched = with_nearest_airport(read_reports(spark, data_dir), airports)
    return enriched.select("icao24", "time_position", "airport", "distance_km")


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airborne pairs within 5 km horizontally and 300 m vertically in the same minute."""
    return encounters.find_close_pairs(read_reports(spark, data_dir))


def encounter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find formations and hot spots as connected components of close pairs in each minute."""
    return encounters.find_close_groups(read_reports(spark, data_dir))


def discover_airfields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected areas of on-ground reports, whether or not they are known airports."""
    airports = read_table(spark, data_dir, AIRPORTS)
    return airfields.discover_airfields(read_reports(spark, data_dir), airports)
