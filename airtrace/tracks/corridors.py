"""Cluster the flights between two airports into corridors and detect outliers.

A flight's profile is its cross-track offset from the great-circle route, sampled at evenly spaced
stations. Two coefficients summarize a profile's shape: `bow` (a single arc) and `bend` (an
S-curve). A corridor is a peak in a route's 2D histogram of shapes, so each flight is compared with
a few corridors and no pairwise comparison of flights is needed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from airtrace.functions.geo import EARTH_RADIUS_KM, bearing, great_circle_km
from airtrace.operators.joins import lookup_join
from airtrace.operators.keyed import first_per_key
from airtrace.session import materialize
from airtrace.tracks.ordering import BY_TRACK, TRACK_KEY, filter_track_reports

_ROUTE_KEY = ["origin", "destination"]
_FLIGHT_KEY = [*TRACK_KEY, "departure_ts"]
_SHAPE_KEY = [*_ROUTE_KEY, "bow", "bend"]

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class CorridorConfig:
    """Parameters and methods for corridor clustering.

    Flights have the same shape if they differ by no more than a tolerance: `leeway_share` of the
    route length, but at least `min_leeway_km`. A corridor requires `min_flights` of one shape and
    `min_share` of the route's flights, which bounds the number of corridors per route. Its
    half-width is `spreads` standard deviations of its flights' offsets, or the tolerance if larger.
    """

    stations: int = 8
    leeway_share: float = 0.06
    min_leeway_km: float = 15
    min_flights: int = 3
    min_share: float = 0.1
    spreads: float = 3

    def profiles(
        self, reports: DataFrame, trips: DataFrame, airports: DataFrame
    ) -> DataFrame:
        """Return each flight's median cross-track `offset_km` per `station`, positive to the right."""
        coord_cols = ("origin_lat", "origin_lon", "latitude", "longitude")
        route_fraction = (
            f"{EARTH_RADIUS_KM} * atan2(sin(arc) * cos(veer), cos(arc)) / length_km"
        )
        station = f"int(least(greatest({self.stations} * {route_fraction}, 0), {self.stations - 1}))"
        tolerance_km = (
            f"greatest({self.leeway_share} * length_km, {self.min_leeway_km})"
        )
        cross_track_km = f"{EARTH_RADIUS_KM} * asin(sin(arc) * sin(veer))"
        return (
            _join_reports_to_trips(reports, _with_direct_line(trips, airports))
            .withColumn("arc", great_circle_km(*coord_cols) / EARTH_RADIUS_KM)
            .withColumn("veer", bearing(*coord_cols) - col("course"))
            .selectExpr("*", f"{tolerance_km} AS leeway_km", f"{station} AS station")
            .groupBy(*_FLIGHT_KEY, *_ROUTE_KEY, "leeway_km", "station")
            .agg(expr(f"percentile_approx({cross_track_km}, 0.5, 100) AS offset_km"))
        )

    def learn(self, profiles: DataFrame) -> DataFrame:
        """Return each corridor's `centre_km` and `half_width_km` per station.

        A route's corridors are numbered from 1 by descending flight count.
        """
        shapes = materialize(self._shapes(profiles))
        counts = shapes.groupBy(*_SHAPE_KEY).count()
        histogram = counts.selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY origin, destination) AS route_flights",
            "struct(count, bow, bend) AS cell",
        )
        rank_window = (
            "PARTITION BY origin, destination ORDER BY corridor_flights DESC, bow, bend"
        )
        min_support = f"greatest({self.min_flights}, {self.min_share} * route_flights)"
        peaks = (
            _explode_adjacent_shapes(histogram)
            .groupBy(*_SHAPE_KEY, "route_flights")
            .agg(
                F.sum("count").alias("corridor_flights"), F.max("cell").alias("fullest")
            )
            .filter(
                f"fullest.bow = bow AND fullest.bend = bend AND corridor_flights >= {min_support}"
            )
            .select(*_SHAPE_KEY, "corridor_flights")
            .selectExpr("*", f"row_number() OVER ({rank_window}) AS corridor")
        )
        quartiles = "percentile_approx(offset_km, array(0.25, 0.5, 0.75))"
        robust_stddev = f"({quartiles}[2] - {quartiles}[0]) / {_NORMAL_IQR}"
        half_width = f"greatest({self.spreads} * {robust_stddev}, max(leeway_km))"
        return (
            lookup_join(
                shapes, materialize(_explode_adjacent_shapes(peaks)), _SHAPE_KEY
            )
            .selectExpr("*", "inline(profile)")
            .groupBy(*_ROUTE_KEY, "corridor", "corridor_flights", "station")
            .agg(
                expr(f"{quartiles}[1] AS centre_km"),
                expr(f"{half_width} AS half_width_km"),
            )
        )

    def assign(
        self, trips: DataFrame, profiles: DataFrame, corridors: DataFrame
    ) -> DataFrame:
        """Assign each flight to the nearest `corridor` that it stayed within.

        A flight that stayed within none is flagged `is_stray` and assigned to the nearest one. The
        added columns are null for a flight with no corridor to compare against on its route.
        """
        deviations = (
            lookup_join(profiles, materialize(corridors), [*_ROUTE_KEY, "station"])
            .groupBy(*_FLIGHT_KEY, "corridor", "corridor_flights")
            .agg(
                expr("max(abs(offset_km - centre_km)) AS deviation_km"),
                expr("bool_or(abs(offset_km - centre_km) > half_width_km) AS is_stray"),
            )
        )
        best_matches = first_per_key(
            deviations, _FLIGHT_KEY, ["is_stray", "deviation_km", "corridor"]
        )
        return trips.join(best_matches, _FLIGHT_KEY, "left").select(
            *trips.columns, "corridor", "corridor_flights", "deviation_km", "is_stray"
        )

    def _shapes(self, profiles: DataFrame) -> DataFrame:
        """Return the histogram bin for each flight observed at half or more of the stations.

        `bow` and `bend` are the binned least-squares coefficients of a half-period and a
        full-period sine wave.
        """
        profiles_with_basis = profiles.selectExpr(
            "*",
            f"sin(pi() * (station + 0.5) / {self.stations}) AS half",
            f"sin(2 * pi() * (station + 0.5) / {self.stations}) AS whole",
        )

        def build_bin_expr(basis: str, other_basis: str) -> str:
            coefficient = f"""try_divide(
                sum(offset_km * {basis}) * sum({other_basis} * {other_basis})
                    - sum(offset_km * {other_basis}) * sum({basis} * {other_basis}),
                sum({basis} * {basis}) * sum({other_basis} * {other_basis}) - pow(sum({basis} * {other_basis}), 2))"""
            # A bin and its two neighbours together span the tolerance on either side.
            return f"floor({coefficient} / (leeway_km * 2 / 3) + 0.5)"

        return (
            profiles_with_basis.groupBy(*_FLIGHT_KEY, *_ROUTE_KEY, "leeway_km")
            .agg(
                expr(
                    f"IF(count(*) > 1, {build_bin_expr('half', 'whole')}, NULL) AS bow"
                ),
                expr(
                    f"IF(count(*) > 1, {build_bin_expr('whole', 'half')}, NULL) AS bend"
                ),
                expr("collect_list((station, offset_km)) AS profile"),
            )
            .filter(f"2 * size(profile) >= {self.stations}")
            .select(*_SHAPE_KEY, "leeway_km", "profile")
        )


def _with_direct_line(trips: DataFrame, airports: DataFrame) -> DataFrame:
    """Add endpoint coordinates, great-circle length and course, dropping zero-length trips."""
    for endpoint in _ROUTE_KEY:
        airport_coords = airports.selectExpr(
            f"airport AS {endpoint}",
            f"latitude AS {endpoint}_lat",
            f"longitude AS {endpoint}_lon",
        )
        trips = lookup_join(trips, airport_coords, [endpoint])
    coord_cols = ("origin_lat", "origin_lon", "destination_lat", "destination_lon")
    route_exprs = {
        "length_km": great_circle_km(*coord_cols),
        "course": bearing(*coord_cols),
    }
    return trips.withColumns(route_exprs).filter("length_km > 0")


def _join_reports_to_trips(reports: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the reports between a trip's departure and arrival, with that trip's columns.

    A range join would pair all of a track's reports with all of its trips. This does an as-of join
    instead: trips are unioned with the reports, and each report takes the latest preceding trip.
    """
    trip_fields = (
        "departure_ts, arrival_ts, origin, destination, origin_lat, origin_lon"
    )
    departures = trips.selectExpr(
        *TRACK_KEY,
        "departure_ts AS time_position",
        f"struct({trip_fields}, length_km, course) AS trip",
    )
    fixes = filter_track_reports(reports).select(
        *TRACK_KEY, "time_position", "latitude", "longitude"
    )
    combined = fixes.unionByName(departures, allowMissingColumns=True)
    return (
        BY_TRACK.with_earlier_max(combined, "trip", "latest")
        .filter("trip IS NULL")
        .select(*fixes.columns, "latest.*")
        .filter("time_position > departure_ts AND time_position < arrival_ts")
    )


def _explode_adjacent_shapes(df: DataFrame) -> DataFrame:
    """Explode each row into its own histogram bin and the eight adjacent bins."""
    for axis in ("bow", "bend"):
        df = df.withColumn(axis, expr(f"explode(sequence({axis} - 1, {axis} + 1))"))
    return df
