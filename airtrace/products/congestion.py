"""Airport congestion metrics: report count, mean altitude and maximum speed per time window."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, count_distinct, expr, when

from airtrace.airspace.airports import join_airport_boxes
from airtrace.airspace.zones import join_zones
from airtrace.functions.time import MINUTE, floor_time, utc_date
from airtrace.operators.keyed import top_n_per_key
from airtrace.operators.windows import time_windows


class BoundingBox(NamedTuple):
    """Inclusive latitude and longitude bounds around an airport, in degrees."""

    airport: str
    min_lat: float
    max_lat: float
    min_lon: float
    max_lon: float

    @property
    def condition(self) -> str:
        return (
            f"latitude BETWEEN {self.min_lat}D AND {self.max_lat}D"
            f" AND longitude BETWEEN {self.min_lon}D AND {self.max_lon}D"
        )


# Approximate bounding boxes for the four airports monitored by default.
MAJOR_AIRPORTS = (
    BoundingBox("JFK", 40.6, 40.8, -74.2, -73.9),
    BoundingBox("LHR", 51.1, 51.2, -0.6, 0.3),
    BoundingBox("CDG", 49.0, 49.1, 2.4, 2.7),
    BoundingBox("MAD", 40.3, 40.5, -3.7, -3.4),
)

# `flight_count` counts reports (including on-ground ones), not distinct aircraft.
_MEASURES = {
    "flight_count": ("count", "*"),
    "avg_altitude": ("avg", "baro_altitude"),
    "max_velocity": ("max", "velocity"),
}


def airport_tag(boxes: Sequence[BoundingBox] = MAJOR_AIRPORTS) -> Column:
    """Return the airport code of the first bounding box that contains the report, or null."""
    return coalesce(*(when(expr(box.condition), box.airport) for box in boxes))


def filter_near_airports(
    reports: DataFrame, boxes: Sequence[BoundingBox] = MAJOR_AIRPORTS
) -> DataFrame:
    """Keep reports inside a bounding box and add its `airport`. Supports predicate pushdown."""
    filtered = reports.filter(" OR ".join(f"({box.condition})" for box in boxes))
    return filtered.withColumn("airport", airport_tag(boxes))


def congestion(
    tagged_reports: DataFrame, length: int = MINUTE, slide: int | None = None
) -> DataFrame:
    """Aggregate congestion per `airport` and time window. Empty windows are omitted."""
    return time_windows(
        tagged_reports, "time_position", ["airport"], _MEASURES, length, slide
    )


def zone_congestion(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate congestion per zone and minute. A report counts in every zone that contains it."""
    return zone_congestion_per_minute(join_zones(reports, zones))


def zone_congestion_per_minute(zone_reports: DataFrame) -> DataFrame:
    """Aggregate per-minute congestion from reports already joined to each containing `zone_id`."""
    window_start = floor_time("time_position", MINUTE).alias("window_start")
    return zone_reports.groupBy("zone_id", "airport", window_start).agg(
        count("*").alias("flight_count"),
        count_distinct("icao24").alias("aircraft_count"),
        avg("baro_altitude").alias("avg_altitude"),
        F.max("velocity").alias("max_velocity"),
    )


def busiest_minutes(
    reports: DataFrame, airports: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each airport's `top_n` busiest minutes per UTC date.

    Minutes are ranked by aircraft count, with ties broken by report count, then earliest time.
    """
    minute_counts = (
        join_airport_boxes(reports, airports)
        .groupBy("airport", floor_time("time_position", MINUTE).alias("window_start"))
        .agg(
            count_distinct("icao24").alias("aircraft_count"),
            count("*").alias("flight_count"),
        )
        .withColumn("event_date", utc_date("window_start"))
    )
    order_by = ["aircraft_count DESC", "flight_count DESC", "window_start"]
    return top_n_per_key(
        minute_counts, ["airport", "event_date"], order_by, top_n, "peak_rank"
    ).select(
        "airport",
        "event_date",
        "peak_rank",
        "window_start",
        "aircraft_count",
        "flight_count",
    )
