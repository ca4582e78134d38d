"""Traffic metrics for dashboards: aircraft counts, density and altitude."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from airtrace.functions.time import HOUR, floor_time

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_SKETCH_BITS = 14


def traffic_cube(reports: DataFrame) -> DataFrame:
    """Compute a cube of active flights and mean altitude by aircraft, callsign, country and hour.

    `rolled_up` is a bitmask of the rolled-up dimensions: 8, 4, 2 and 1 respectively. Reports are
    pre-aggregated to the finest grain, then to the grouping sets that include the aircraft.
    Counting those rows gives the distinct aircraft for the remaining sets, which avoids the 16x
    row expansion of a plain cube.
    """
    other_dims = ("callsign", "origin_country", "hour_start")
    sum_aggs = [
        F.sum(name).alias(name)
        for name in ("altitude_sum", "altitudes", "report_count")
    ]
    pre_aggregated = (
        reports.withColumn("hour_start", _hour_start())
        .groupBy("icao24", *other_dims)
        .agg(
            F.sum("baro_altitude").alias("altitude_sum"),
            count("baro_altitude").alias("altitudes"),
            count("*").alias("report_count"),
        )
    )
    grouping_sets = [
        ("icao24", *dims)
        for size in range(len(other_dims) + 1)
        for dims in combinations(other_dims, size)
    ]
    per_aircraft = pre_aggregated.groupingSets(
        grouping_sets, "icao24", *other_dims
    ).agg(
        expr("int(grouping_id()) AS rolled_up"), expr("1L AS active_flights"), *sum_aggs
    )
    all_aircraft = per_aircraft.groupBy(
        expr("rolled_up + 8 AS rolled_up"), *other_dims
    ).agg(count("*").alias("active_flights"), *sum_aggs)
    return per_aircraft.unionByName(all_aircraft, allowMissingColumns=True).selectExpr(
        "rolled_up",
        "icao24",
        *other_dims,
        "active_flights",
        "try_divide(altitude_sum, altitudes) AS avg_altitude",
        "report_count",
    )


def density_grid(reports: DataFrame) -> DataFrame:
    """Aggregate airborne traffic per hour and one-degree cell, keyed by its south-west corner."""
    return (
        reports.filter("NOT on_ground")
        .groupBy(
            _hour_start(),
            expr("int(least(floor(latitude), 89)) AS lat_cell"),
            expr("int(IF(longitude = 180, -180, floor(longitude))) AS lon_cell"),
        )
        .agg(
            count("*").alias("report_count"),
            count_distinct("icao24").alias("aircraft_count"),
            avg("baro_altitude").alias("avg_altitude"),
        )
    )


def aircraft_sketches(reports: DataFrame) -> DataFrame:
    """Compute the report count and a HyperLogLog `sketch` of aircraft per country and hour."""
    # Hash the address first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("icao24"), _SKETCH_BITS)
    return reports.groupBy("origin_country", _hour_start()).agg(
        count("*").alias("report_count"), sketch.alias("sketch")
    )


def estimate_active_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per country and hour, per country, per hour and in total."""
    return sketches.cube("origin_country", "hour_start").agg(
        F.sum("report_count").alias("report_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("active_flights"),
    )


def _hour_start() -> Column:
    return floor_time("time_position", HOUR).alias("hour_start")
