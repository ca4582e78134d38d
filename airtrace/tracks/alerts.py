"""Alerts derived from consecutive reports: emergency squawks, position jumps and holding patterns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide

from airtrace.functions.geo import great_circle_km, wrap_degrees
from airtrace.functions.time import MINUTE, seconds_between
from airtrace.operators.joins import prefilter_by_keys
from airtrace.session import materialize
from airtrace.tracks.ordering import (
    BY_AIRCRAFT,
    BY_TRACK,
    MAX_SIGNAL_GAP,
    TRACK_KEY,
    filter_track_reports,
)

# The transponder codes for unlawful interference, radio failure and general emergency.
EMERGENCY_CODES = ("7500", "7600", "7700")


def emergency_squawks(reports: DataFrame, max_gap: int = MAX_SIGNAL_GAP) -> DataFrame:
    """Return reports where an aircraft switches to an emergency code or resumes it after a gap."""
    position_cols = ["longitude", "latitude", "baro_altitude"]
    is_emergency = col("squawk").isin(*EMERGENCY_CODES)
    squawk_reports = reports.filter("squawk IS NOT NULL").select(
        "icao24", "time_position", "callsign", "squawk", *position_cols
    )
    candidates = prefilter_by_keys(
        squawk_reports, squawk_reports.filter(is_emergency).select("icao24")
    )
    is_new_event = expr("NOT (squawk <=> previous_squawk)") | (
        seconds_between("previous_time_position", "time_position") > max_gap
    )
    return (
        BY_AIRCRAFT.with_previous(candidates, ["squawk", "time_position"])
        .filter(is_emergency & is_new_event)
        .select(
            "icao24",
            "time_position",
            "callsign",
            "squawk",
            "previous_squawk",
            *position_cols,
        )
    )


def position_jumps(
    reports: DataFrame, min_km: float = 1, max_speed: float = 400
) -> DataFrame:
    """Return reports over `min_km` from the previous one that imply a speed over `max_speed` m/s."""
    fix_cols = ["time_position", "latitude", "longitude"]
    distance = great_circle_km(
        "previous_latitude", "previous_longitude", "latitude", "longitude"
    )
    return (
        BY_AIRCRAFT.with_previous(reports.select("icao24", *fix_cols), fix_cols)
        .select(
            "icao24",
            "time_position",
            col("previous_time_position").alias("previous_ts"),
            distance.alias("distance_km"),
        )
        .withColumn(
            "implied_speed",
            try_divide(
                expr("distance_km * 1000"),
                seconds_between("previous_ts", "time_position"),
            ),
        )
        .filter(f"distance_km > {min_km} AND implied_speed > {max_speed}")
    )


def holding_patterns(
    reports: DataFrame, window_seconds: int = 10 * MINUTE, max_gap: int = 2 * MINUTE
) -> DataFrame:
    """Return tracks that turned a full circle within `window_seconds`, and when they did so.

    Left and right turns cancel out. A heading change across a gap of more than `max_gap` seconds
    is ignored, because its direction is ambiguous.
    """
    airborne = filter_track_reports(reports).filter(
        "NOT on_ground AND true_track IS NOT NULL"
    )
    total_abs_turn = (
        f"sum(abs(turn)) OVER (PARTITION BY {', '.join(TRACK_KEY)}, _slice)"
    )
    # Most tracks turn less than 360 degrees in total and can be pruned. Tracks split into time
    # slices are kept, because their total is unknown.
    candidates = (
        BY_TRACK.with_previous(airborne, ["true_track"], max_gap)
        .withColumn("turn", wrap_degrees("true_track - previous_true_track"))
        .selectExpr("*", f"{total_abs_turn} > 359 OR _slice IS NOT NULL AS may_circle")
        .filter("may_circle")
        .select(*TRACK_KEY, "time_position", "turn")
    )
    return (
        BY_TRACK.with_trailing_sums(
            materialize(candidates), {"earlier_turns": "turn"}, window_seconds
        )
        .selectExpr("*", "abs(earlier_turns + coalesce(turn, 0)) AS net_turn")
        .filter("net_turn > 359 AND round(net_turn, 3) >= 360")
        .groupBy(*TRACK_KEY)
        .agg(
            F.min("time_position").alias("first_ts"),
            F.max("time_position").alias("last_ts"),
            count("*").alias("circling_reports"),
            F.round(F.max("net_turn"), 3).alias("max_turn"),
        )
    )
