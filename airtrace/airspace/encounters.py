"""Detection of airborne aircraft that are close to each other in the same minute."""

from pyspark.sql import DataFrame

from airtrace.functions.geo import chord_to_arc, chord_km, to_ecef
from airtrace.functions.time import MINUTE, floor_time
from airtrace.operators.keyed import first_per_key
from airtrace.operators.proximity import Proximity
from airtrace.session import materialize

DEFAULT_PROXIMITY = Proximity(km=5, metres=300, scope=("window_start",))

# Below this altitude, close spacing is expected for traffic near airports.
MIN_ALTITUDE_METRES = 3000


def find_close_pairs(
    reports: DataFrame,
    proximity: Proximity = DEFAULT_PROXIMITY,
    min_altitude_metres: float = MIN_ALTITUDE_METRES,
) -> DataFrame:
    """Return one row per minute and close pair of aircraft, with the smaller `icao24` first."""
    positions = materialize(_latest_positions_per_minute(reports, min_altitude_metres))
    return (
        proximity.pairs(positions, "icao24")
        .withColumn("chord", chord_km("a", "b"))
        .withColumn("distance_km", chord_to_arc("chord"))
        .selectExpr(
            "window_start",
            "least(a.icao24, b.icao24) AS icao24_a",
            "greatest(a.icao24, b.icao24) AS icao24_b",
            "distance_km",
            "abs(a.altitude - b.altitude) AS altitude_gap",
        )
    )


def find_close_groups(
    reports: DataFrame,
    proximity: Proximity = DEFAULT_PROXIMITY,
    min_altitude_metres: float = MIN_ALTITUDE_METRES,
) -> DataFrame:
    """Return one row per minute and aircraft in a connected component of close pairs."""
    return proximity.groups(
        _latest_positions_per_minute(reports, min_altitude_metres), "icao24"
    )


def _latest_positions_per_minute(
    reports: DataFrame, min_altitude_metres: float
) -> DataFrame:
    """Return each aircraft's latest airborne position at or above the minimum, per minute."""
    airborne = reports.filter(
        f"NOT on_ground AND baro_altitude >= {min_altitude_metres}"
    ).select(
        floor_time("time_position", MINUTE).alias("window_start"),
        "icao24",
        "time_position",
        "longitude",
        "latitude",
        "baro_altitude",
    )
    return (
        first_per_key(airborne, ["icao24", "window_start"], ["time_position DESC"])
        .withColumns(to_ecef())
        .selectExpr(
            "window_start", "icao24", "x", "y", "z", "baro_altitude AS altitude"
        )
    )
