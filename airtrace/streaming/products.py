"""Streaming jobs that incrementally update the gold and feature tables from silver."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airtrace.ml.features import REPORT_COLUMNS, flight_features
from airtrace.plans.features import recompute_features
from airtrace.plans.flights import write_current_flights
from airtrace.products.anomalies import DEFAULT_THRESHOLDS, AnomalyThresholds, anomalies
from airtrace.products.congestion import (
    MAJOR_AIRPORTS,
    BoundingBox,
    congestion,
    filter_near_airports,
)
from airtrace.products.flights import last_seen, merge_current_flights
from airtrace.session import materialize
from airtrace.sources import tables
from airtrace.sources.loads import Load, recover_loads
from airtrace.streaming.jobs import StreamJob
from airtrace.streaming.layers import ALLOWED_LATENESS


def last_seen_stream() -> StreamJob:
    """Merge each batch into the last-seen table, which is the job's only state."""
    table = tables.LAST_SEEN

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        load.overwrite(
            table, last_seen(batch_df.unionByName(load.catalog.read_or_empty(table)))
        )

    def transform(reports_df: DataFrame) -> DataFrame:
        return reports_df.select(*table.columns)

    return StreamJob(
        "last_seen_stream", tables.SILVER, write_batch, transform, in_any_order=True
    )


def current_flights_stream() -> StreamJob:
    """Merge each batch into the current flights, and overwrite the table with the result."""

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        existing_df = load.catalog.read_or_empty(tables.CURRENT_FLIGHTS)
        write_current_flights(load, merge_current_flights(existing_df, batch_df))

    return StreamJob(
        "current_flights_stream", tables.SILVER, write_batch, in_any_order=True
    )


def anomaly_stream(limits: AnomalyThresholds = DEFAULT_THRESHOLDS) -> StreamJob:
    """Append anomalous reports to the anomaly feed, skipping keys that are already present."""
    return StreamJob(
        "anomaly_stream",
        tables.SILVER,
        lambda batch_df, load: load.insert_new(tables.ANOMALY_FEED, batch_df),
        lambda reports_df: anomalies(reports_df, limits),
        in_any_order=True,
    )


def congestion_stream(
    boxes: Sequence[BoundingBox] = MAJOR_AIRPORTS, lateness: int = ALLOWED_LATENESS
) -> StreamJob:
    """Upsert each airport's one-minute congestion window once the watermark passes its end.

    The watermark trails the latest report inside a bounding box by `lateness` seconds. Late reports
    for a closed window are dropped. If a backfill wrote a window while it was still open, the
    final result replaces it.
    """

    def transform(reports_df: DataFrame) -> DataFrame:
        near_airports_df = filter_near_airports(reports_df, boxes)
        return congestion(
            near_airports_df.withWatermark("time_position", f"{lateness} seconds")
        )

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        load.upsert(tables.CONGESTION, batch_df)

    return StreamJob(
        "congestion_stream",
        tables.SILVER,
        write_batch,
        transform,
        max_state_stores=len(boxes),
    )


def closed_features_stream(lateness: int = ALLOWED_LATENESS) -> StreamJob:
    """Upsert each feature window once the watermark, delayed `lateness` seconds, passes its end."""

    def transform(reports_df: DataFrame) -> DataFrame:
        return flight_features(
            reports_df.withWatermark("time_position", f"{lateness} seconds")
        )

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        load.upsert(tables.FEATURES, batch_df)

    return StreamJob("closed_features_stream", tables.SILVER, write_batch, transform)


def touched_features_stream() -> StreamJob:
    """Recompute the feature windows affected by each batch, including open and late windows."""

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        recover_loads(load.catalog, tables.FEATURES)
        if load.batch_id == 0:
            # Rows missing from the first batch arrive in later ones, so no lookup is needed.
            features_df = flight_features(batch_df)
        else:
            features_df = recompute_features(load.catalog, materialize(batch_df))
        load.upsert(tables.FEATURES, features_df)

    def transform(reports_df: DataFrame) -> DataFrame:
        return reports_df.select(*REPORT_COLUMNS)

    return StreamJob(
        "touched_features_stream",
        tables.SILVER,
        write_batch,
        transform,
        in_any_order=True,
    )
