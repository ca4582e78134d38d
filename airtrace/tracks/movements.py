"""Takeoff and landing detection, flight extraction and airport network analysis."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_distinct

from airtrace.airspace.airports import with_airport
from airtrace.functions.time import MINUTE, seconds_between
from airtrace.operators.pagerank import page_rank
from airtrace.session import materialize
from airtrace.tracks.ordering import (
    BY_TRACK,
    MAX_SIGNAL_GAP,
    TRACK_KEY,
    filter_track_reports,
)


def airport_movements(
    reports: DataFrame, airports: DataFrame, max_gap: int = MAX_SIGNAL_GAP
) -> DataFrame:
    """Return the takeoffs and landings observed without a signal gap, with their airport if known."""
    transitions = _find_ground_transitions(reports, within=max_gap)
    return with_airport(transitions, airports).selectExpr(
        *TRACK_KEY, "time_position AS movement_ts", "movement", "airport"
    )


def extract_flights(reports: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each track's trips between known airports, regardless of signal gaps.

    The origin and destination may be the same. `departure_ts` is the time of the last on-ground
    report before the trip, and `arrival_ts` that of the first one after it.
    """
    transitions = with_airport(_find_ground_transitions(reports), airports).drop(
        "latitude", "longitude"
    )
    # Takeoffs and landings alternate, so the transition before a landing is its takeoff.
    return (
        BY_TRACK.with_previous(materialize(transitions), ["airport", "grounded_ts"])
        .filter(
            "movement = 'landing' AND previous_airport IS NOT NULL AND airport IS NOT NULL"
        )
        .selectExpr(
            *TRACK_KEY,
            "previous_airport AS origin",
            "airport AS destination",
            "previous_grounded_ts AS departure_ts",
            "grounded_ts AS arrival_ts",
        )
    )


def route_matrix(trips: DataFrame) -> DataFrame:
    """Return the flight count, aircraft count and mean duration per origin and destination."""
    return trips.groupBy("origin", "destination").agg(
        count("*").alias("flight_count"),
        count_distinct("icao24").alias("aircraft_count"),
        (avg(seconds_between("departure_ts", "arrival_ts")) / MINUTE).alias(
            "avg_minutes"
        ),
    )


def rank_airports(trips: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each airport's PageRank `score` in the route graph, weighted by flight count."""
    edges = (
        trips.filter("origin <> destination")
        .groupBy(col("origin").alias("source"), col("destination").alias("target"))
        .agg(count("*").alias("weight"))
    )
    scores = page_rank(airports.selectExpr("airport AS node"), edges)
    return scores.withColumnRenamed("node", "airport")


def _find_ground_transitions(
    reports: DataFrame, within: int | None = None
) -> DataFrame:
    """Return each change in a track's `on_ground`, with the on-ground report's time and position."""
    state_cols = ["on_ground", "time_position", "latitude", "longitude"]
    ground_states = (
        filter_track_reports(reports)
        .filter("on_ground IS NOT NULL")
        .select(*TRACK_KEY, *state_cols)
    )

    def build_on_ground_expr(column: str) -> str:
        return f"IF(on_ground, {column}, previous_{column})"

    return (
        BY_TRACK.with_previous(ground_states, state_cols, within)
        .filter("on_ground <> previous_on_ground")
        .selectExpr(
            *TRACK_KEY,
            "time_position",
            "IF(on_ground, 'landing', 'takeoff') AS movement",
            f"{build_on_ground_expr('time_position')} AS grounded_ts",
            f"{build_on_ground_expr('latitude')} AS latitude",
            f"{build_on_ground_expr('longitude')} AS longitude",
        )
    )
