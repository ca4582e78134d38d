"""Resample irregular position reports onto a fixed time grid."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from airtrace.functions.geo import wrap_degrees
from airtrace.functions.time import MICROS_PER_SECOND, MINUTE
from airtrace.tracks.ordering import BY_AIRCRAFT, MAX_SIGNAL_GAP


def resample(
    reports: DataFrame, step: int = MINUTE, max_gap: int = MAX_SIGNAL_GAP
) -> DataFrame:
    """Return each aircraft's position at every multiple of `step` seconds, where available.

    A position is either an exact report or a linear interpolation between two reports at most
    `max_gap` seconds apart. Longitude follows the shorter arc. Nothing is extrapolated.
    """
    position_cols = ["time_position", "longitude", "latitude", "baro_altitude"]
    step_micros = step * MICROS_PER_SECOND
    # Each report covers the half-open interval from its own timestamp to the next report's.
    intervals = BY_AIRCRAFT.with_next(
        reports.select("icao24", *position_cols), position_cols, max_gap
    ).selectExpr(
        "*",
        "unix_micros(time_position) AS start",
        "unix_micros(next_time_position) AS stop",
        f"start + pmod(-start, {step_micros}) AS first_instant",
        "coalesce(stop - 1, start) AS last_instant",
        "next_longitude - longitude AS eastward",
    )
    grid_points = (
        intervals.filter("first_instant <= last_instant")
        .selectExpr(
            "*",
            f"explode(sequence(first_instant, last_instant, {step_micros})) AS instant",
        )
        .selectExpr(
            "*",
            "instant > start AS interpolated",
            "(instant - start) / (stop - start) AS progress",
        )
    )

    def interpolate(column: str) -> str:
        interpolated_expr = f"{column} + progress * (next_{column} - {column})"
        return f"IF(interpolated, {interpolated_expr}, {column}) AS {column}"

    shortest_lon_delta = (
        "IF(abs(eastward) > 180, eastward - 360 * sign(eastward), eastward)"
    )
    longitude = when(
        col("interpolated"),
        wrap_degrees(f"longitude + progress * {shortest_lon_delta}"),
    )
    return grid_points.select(
        "icao24",
        expr("timestamp_micros(instant) AS grid_ts"),
        coalesce(longitude, "longitude").alias("longitude"),
        expr(interpolate("latitude")),
        expr(interpolate("baro_altitude")),
        "interpolated",
    )
