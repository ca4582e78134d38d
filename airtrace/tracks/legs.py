"""Per-aircraft activity summaries: flight legs, airport visits and daily utilization."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from airtrace.airspace.airports import with_airport
from airtrace.functions.geo import great_circle_km
from airtrace.functions.time import MICROS_PER_SECOND, seconds_between, utc_date
from airtrace.tracks.ordering import BY_AIRCRAFT, NORMALIZED_CALLSIGN, MAX_SIGNAL_GAP


def flight_legs(reports: DataFrame, max_gap: int = MAX_SIGNAL_GAP) -> DataFrame:
    """Sessionize each aircraft's reports into numbered legs, split at gaps over `max_gap` seconds.

    Each leg has its time range, first callsign, distance and maximum altitude.
    """
    steps = BY_AIRCRAFT.with_previous(
        reports, ["latitude", "longitude"], max_gap
    ).withColumn(
        "step_km",
        great_circle_km(
            "previous_latitude", "previous_longitude", "latitude", "longitude"
        ),
    )
    aggregations = {
        "start_ts": ("min", "time_position"),
        "end_ts": ("max", "time_position"),
        "position_count": ("sum", "1"),
        "named": (
            "min",
            f"nvl2({NORMALIZED_CALLSIGN}, (time_position, {NORMALIZED_CALLSIGN} AS name), NULL)",
        ),
        "distance_km": ("sum", "coalesce(step_km, 0)"),
        "max_altitude": ("max", "baro_altitude"),
    }
    # Legs are more than `max_gap` apart, so the row_number window stays small even for a hot key.
    return BY_AIRCRAFT.runs(steps, aggregations, max_gap=max_gap).selectExpr(
        "icao24",
        "bigint(row_number() OVER (PARTITION BY icao24 ORDER BY start_ts)) AS leg_number",
        "start_ts",
        "end_ts",
        "position_count",
        "named.name AS callsign",
        "distance_km",
        "max_altitude",
    )


def airport_visits(reports: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each continuous visit to an airport's bounding box.

    Parked aircraft don't transmit, so a signal gap never ends a visit.
    """
    aggregations = {
        "first_ts": ("min", "time_position"),
        "last_ts": ("max", "time_position"),
        "report_count": ("sum", "1"),
        "ground_reports": ("sum", "IF(on_ground, 1, 0)"),
    }
    return BY_AIRCRAFT.runs(
        with_airport(reports, airports), aggregations, label="airport"
    ).select(
        "icao24",
        col("label").alias("airport"),
        "first_ts",
        "last_ts",
        seconds_between("first_ts", "last_ts").alias("dwell_seconds"),
        "report_count",
        "ground_reports",
    )


def daily_utilization(reports: DataFrame, max_gap: int = MAX_SIGNAL_GAP) -> DataFrame:
    """Return airborne seconds, ground seconds and takeoffs per aircraft and UTC date.

    The interval between two reports is attributed to the earlier report's date and ground state.
    """
    interval_micros = "unix_micros(next_time_position) - unix_micros(time_position)"

    def sum_seconds_where(condition: str) -> str:
        return f"coalesce(sum({interval_micros}) FILTER (WHERE {condition}), 0) / {MICROS_PER_SECOND}"

    return (
        BY_AIRCRAFT.with_next(reports, ["time_position", "on_ground"], max_gap)
        .groupBy("icao24", utc_date("time_position").alias("event_date"))
        .agg(
            count("*").alias("report_count"),
            expr(f"{sum_seconds_where('NOT on_ground')} AS airborne_seconds"),
            expr(f"{sum_seconds_where('on_ground')} AS ground_seconds"),
            expr("count_if(on_ground AND NOT next_on_ground) AS takeoffs"),
        )
    )
