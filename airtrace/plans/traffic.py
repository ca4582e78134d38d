"""Batch jobs that write traffic aggregates: congestion backfills and aircraft sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airtrace.functions.time import HOUR, floor_time
from airtrace.layers.cleaning import to_silver, usable
from airtrace.operators.joins import prefilter_by_keys
from airtrace.products.congestion import (
    MAJOR_AIRPORTS,
    BoundingBox,
    congestion,
    filter_near_airports,
)
from airtrace.products.traffic import aircraft_sketches
from airtrace.quality.checks import find_misaligned_windows, require_no_violations
from airtrace.sources.catalog import Catalog
from airtrace.sources.dates import Dates
from airtrace.sources.loads import Load, cluster_by_time
from airtrace.sources.tables import AIRCRAFT_SKETCHES, CONGESTION, RAW, SILVER


def backfill_congestion(
    catalog: Catalog,
    dates: Dates | None = None,
    boxes: Sequence[BoundingBox] = MAJOR_AIRPORTS,
) -> None:
    """Recompute congestion from raw history, including late data that the stream dropped."""
    reports = to_silver(prefilter_by_boxes(catalog.read_events(RAW, dates), boxes))
    with Load(catalog, "backfill_congestion") as load:
        load.upsert(CONGESTION, congestion(filter_near_airports(reports, boxes)))
        require_no_violations(
            find_misaligned_windows(load.staged(CONGESTION)),
            "A window is off the minute",
        )


def prefilter_by_boxes(raw: DataFrame, boxes: Sequence[BoundingBox]) -> DataFrame:
    """Drop raw rows whose key never appears inside a bounding box, ahead of the shuffle.

    All duplicates of a matching key are kept, since one outside the boxes may have arrived first.
    If there are too many keys to broadcast, falls back to filtering by aircraft and hour.
    """
    with_hour = usable(raw).withColumn("hour", floor_time("time_position_ts", HOUR))
    for time_col in ("time_position_ts", "hour"):
        filtered = prefilter_by_keys(
            with_hour, filter_near_airports(with_hour, boxes).select("icao24", time_col)
        )
        if filtered is not with_hour:
            break
    return filtered.select(*raw.columns)


def refresh_aircraft_sketches(catalog: Catalog, dates: Dates | None = None) -> int:
    """Write a HyperLogLog sketch of aircraft per country and hour. Returns the sketch count."""
    with Load(catalog, "aircraft_sketches") as load:
        sketches = aircraft_sketches(catalog.read_events(SILVER, dates))
        return load.replace_dates(
            AIRCRAFT_SKETCHES, cluster_by_time(sketches, AIRCRAFT_SKETCHES)
        )
