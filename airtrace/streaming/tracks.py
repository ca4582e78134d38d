"""Stateful per-aircraft streams: flight legs, signal loss, airport crossings and anomaly context."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros

from airtrace.airspace.airports import with_airport
from airtrace.functions.time import MICROS_PER_SECOND, MINUTE, floor_time
from airtrace.operators.joins import lookup_join
from airtrace.products.anomalies import (
    DEFAULT_THRESHOLDS,
    AnomalyThresholds,
    anomalies_in_context,
)
from airtrace.products.flights import current_flights
from airtrace.session import materialize
from airtrace.sources import tables
from airtrace.sources.loads import Load
from airtrace.sources.tables import Table
from airtrace.streaming.jobs import StreamJob
from airtrace.streaming.layers import ALLOWED_LATENESS, get_max_event_micros
from airtrace.streaming.safeguards import record_late_rows
from airtrace.tracks.ordering import BY_AIRCRAFT, MAX_SIGNAL_GAP


def legs_stream(
    max_gap: int = MAX_SIGNAL_GAP, lateness: int = ALLOWED_LATENESS
) -> StreamJob:
    """Append a summary of each leg once `max_gap + lateness` seconds have passed since its end."""
    aggregations = {
        "position_count": ("sum", "1"),
        "max_altitude": ("max", "baro_altitude"),
        "max_velocity": ("max", "velocity"),
    }

    def write_batch(batch: DataFrame, load: Load) -> None:
        legs = _extend_open_legs(
            load, batch, tables.OPEN_LEGS, aggregations, max_gap, lateness
        )
        is_closed = col("silence") >= (max_gap + lateness) * MICROS_PER_SECOND
        load.append(tables.FLIGHT_LEGS, legs.filter(is_closed))
        load.overwrite(tables.OPEN_LEGS, legs.filter(~is_closed))

    def transform(reports: DataFrame) -> DataFrame:
        return reports.select("icao24", "time_position", "baro_altitude", "velocity")

    return StreamJob("legs_stream", tables.SILVER, write_batch, transform)


def signal_loss_stream(
    max_gap: int = MAX_SIGNAL_GAP, lateness: int = ALLOWED_LATENESS
) -> StreamJob:
    """Emit one alert per leg that ends airborne, without waiting for the aircraft to reappear."""
    state_table = tables.PENDING_ALERTS
    alert_cols = state_table.schema["last"].dataType.names
    aggregations = {"last": ("max", f"struct({', '.join(alert_cols)})")}

    def write_batch(batch: DataFrame, load: Load) -> None:
        legs = _extend_open_legs(
            load, batch, state_table, aggregations, max_gap, lateness
        )
        is_timed_out = col("silence") > (max_gap + lateness) * MICROS_PER_SECOND
        last_reports = legs.filter(is_timed_out).selectExpr(
            "icao24", "end_ts AS last_seen_ts", "last.*"
        )
        load.append(tables.SIGNAL_LOSSES, last_reports.filter("NOT on_ground"))
        load.overwrite(state_table, legs.filter(~is_timed_out))

    return StreamJob(
        "signal_loss_stream",
        tables.SILVER,
        write_batch,
        lambda df: df.select("icao24", *alert_cols),
    )


def crossings_stream() -> StreamJob:
    """Append an event whenever an aircraft enters or leaves a catalog airport's bounding box.

    Each aircraft's last airport is stored in a state table. A report no newer than the stored one
    is dropped and counted as late, since the surrounding events have already been published.
    """

    def write_batch(batch: DataFrame, load: Load) -> None:
        state = load.catalog.read_or_empty(tables.LAST_AIRPORT)
        watermarks = state.selectExpr("icao24", "time_position AS known_until")
        flagged = materialize(
            lookup_join(batch, watermarks, ["icao24"], "left").selectExpr(
                *batch.columns,
                "coalesce(time_position <= known_until, false) AS is_late",
            )
        )
        record_late_rows(load, flagged.filter("is_late").count())
        airport_reports = (
            with_airport(
                flagged.filter("NOT is_late"), load.catalog.read(tables.AIRPORTS)
            )
            .selectExpr(*state.columns, "true AS is_fresh")
            .unionByName(state, allowMissingColumns=True)
        )
        crossings = (
            BY_AIRCRAFT.with_previous(airport_reports, ["airport"])
            .filter("is_fresh AND NOT (airport <=> previous_airport)")
            .withColumnsRenamed(
                {"previous_airport": "left_airport", "airport": "entered_airport"}
            )
        )
        load.append(tables.AIRPORT_CROSSINGS, crossings)
        load.overwrite(tables.LAST_AIRPORT, current_flights(airport_reports))

    def transform(reports: DataFrame) -> DataFrame:
        return reports.select("icao24", "time_position", "longitude", "latitude")

    return StreamJob("crossings_stream", tables.SILVER, write_batch, transform)


def anomaly_context_stream(
    limits: AnomalyThresholds = DEFAULT_THRESHOLDS,
    lookback: int = 5 * MINUTE,
    lateness: int = ALLOWED_LATENESS,
) -> StreamJob:
    """Append each anomaly with its aircraft's recent history, once the watermark has passed it.

    Only the last `lateness + lookback` seconds of reports are kept in state between micro-batches.
    A report that arrives behind the watermark is counted as late and produces no anomaly.
    """
    state_table = tables.RECENT_REPORTS

    def write_batch(batch: DataFrame, load: Load) -> None:
        batch = materialize(batch)
        state = load.catalog.read_or_empty(state_table)
        reports = state.unionByName(batch)
        previous_watermark = get_max_event_micros(state) - lateness * MICROS_PER_SECOND
        watermark = get_max_event_micros(reports) - lateness * MICROS_PER_SECOND
        event_micros = unix_micros("time_position")
        record_late_rows(load, batch.filter(event_micros < previous_watermark).count())
        finalized = anomalies_in_context(reports, limits, lookback).filter(
            (event_micros >= previous_watermark) & (event_micros < watermark)
        )
        load.append(tables.ANOMALY_CONTEXT, finalized)
        load.overwrite(
            state_table,
            reports.filter(event_micros >= watermark - lookback * MICROS_PER_SECOND),
        )

    return StreamJob(
        "anomaly_context_stream",
        tables.SILVER,
        write_batch,
        lambda df: df.select(*state_table.columns),
    )


def _extend_open_legs(
    load: Load,
    reports: DataFrame,
    state_table: Table,
    aggregations: Mapping[str, tuple[str, str]],
    max_gap: int,
    lateness: int,
) -> DataFrame:
    """Merge new reports into the open legs and add `silence`, the microseconds since each ended.

    Reports at least `lateness` seconds behind earlier micro-batches are dropped and counted. The
    rest are pre-aggregated into time buckets too short to contain a signal gap, so the time range
    bounds the sort size even for a hot key. The latest leg is always open, so `state_table` always
    retains the maximum event time.
    """
    time_bounds = {
        "start_ts": ("min", "time_position"),
        "end_ts": ("max", "time_position"),
    }
    aggregations = {**time_bounds, **aggregations}

    def get_max_end_micros(legs: DataFrame) -> int:
        return get_max_event_micros(legs.withColumnRenamed("end_ts", "time_position"))

    state = load.catalog.read_or_empty(state_table)
    is_late = (
        unix_micros("time_position")
        <= get_max_end_micros(state) - lateness * MICROS_PER_SECOND
    )
    time_bucket = floor_time("time_position", max_gap).alias("piece")
    partial_aggs = materialize(
        reports.groupBy("icao24", time_bucket, is_late.alias("is_late")).agg(
            count("*").alias("reports"),
            *(
                F.expr(f"{func}({expr}) AS {name}")
                for name, (func, expr) in aggregations.items()
            ),
        )
    )
    record_late_rows(
        load, partial_aggs.filter("is_late").agg(F.sum("reports")).first()[0]
    )

    window_prefix = "PARTITION BY icao24 ORDER BY start_ts, end_ts ROWS BETWEEN UNBOUNDED PRECEDING AND"
    gap_micros = f"unix_micros(start_ts) - unix_micros(max(end_ts) OVER ({window_prefix} 1 PRECEDING))"
    legs = materialize(
        partial_aggs.filter("NOT is_late")
        .select(*state_table.columns)
        .unionByName(state)
        .selectExpr(
            "*",
            f"IF({gap_micros} <= {max_gap * MICROS_PER_SECOND}, 0, 1) AS starts_leg",
        )
        .selectExpr("*", f"sum(starts_leg) OVER ({window_prefix} CURRENT ROW) AS leg")
        .groupBy("icao24", "leg")
        .agg(
            *(
                F.expr(f"{func}({name}) AS {name}")
                for name, (func, _) in aggregations.items()
            )
        )
    )
    return legs.withColumn("silence", get_max_end_micros(legs) - unix_micros("end_ts"))
