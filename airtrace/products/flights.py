"""Latest aircraft positions and point-in-time airspace snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from airtrace.functions.time import MINUTE, ceil_time, seconds_between, shift_time
from airtrace.operators.keyed import first_per_key

_LATEST_FIRST = "time_position DESC"


def current_flights(reports: DataFrame) -> DataFrame:
    """Return the latest report for each aircraft, with all columns and regardless of age."""
    return first_per_key(reports, ["icao24"], [_LATEST_FIRST])


def merge_current_flights(existing: DataFrame, reports: DataFrame) -> DataFrame:
    """Merge `reports` into current flights. Only a strictly newer position replaces a row."""
    combined = existing.withColumn("is_new", lit(False)).unionByName(
        reports.withColumn("is_new", lit(True))
    )
    return first_per_key(combined, ["icao24"], [_LATEST_FIRST, "is_new"]).drop("is_new")


def last_seen(reports: DataFrame) -> DataFrame:
    """Return each aircraft's latest position and ingestion times, possibly from different rows."""
    return reports.groupBy("icao24").agg(
        F.max("time_position").alias("time_position"),
        F.max("ingest_ts").alias("ingest_ts"),
    )


def replay_airspace(
    reports: DataFrame, interval: int = 5 * MINUTE, max_age: int = 15 * MINUTE
) -> DataFrame:
    """Snapshot each aircraft's latest report at every multiple of `interval` seconds.

    A snapshot only includes reports less than `max_age` seconds old.
    """
    value_cols = [
        "time_position",
        "callsign",
        "longitude",
        "latitude",
        "baro_altitude",
        "on_ground",
    ]
    key_cols = ["as_of", "icao24"]
    # Only the last report per interval can appear in a snapshot, so deduplicate before exploding.
    bucketed = reports.select(
        ceil_time("time_position", interval).alias("as_of"), "icao24", *value_cols
    )
    forward_filled = (
        first_per_key(bucketed, key_cols, [_LATEST_FIRST])
        .selectExpr("*", f"explode(sequence(0, {max_age - 1}, {interval})) AS wait")
        .withColumn("as_of", shift_time("as_of", "wait"))
        .filter(seconds_between("time_position", "as_of") < max_age)
        .drop("wait")
    )
    return first_per_key(forward_filled, key_cols, [_LATEST_FIRST])
