"""Entry points for scheduled jobs. Each stops at a failed stage and resumes from it on rerun."""

from pyspark.sql import DataFrame

from airtrace.layers.cleaning import usable
from airtrace.plans.features import upsert_features
from airtrace.plans.flights import upsert_current_flights
from airtrace.plans.governance import publish_quality_results
from airtrace.plans.silver import upsert_silver
from airtrace.quality.events import Origin
from airtrace.session import materialize
from airtrace.sources.catalog import Catalog
from airtrace.sources.landing import Landing
from airtrace.sources.tables import RAW, SILVER
from airtrace.streaming.jobs import StreamJob, run_until_caught_up
from airtrace.streaming.layers import bronze_stream, ingest_stream, silver_stream
from airtrace.streaming.products import (
    anomaly_stream,
    congestion_stream,
    current_flights_stream,
    last_seen_stream,
    touched_features_stream,
)
from airtrace.streaming.safeguards import NO_SAFEGUARDS, Safeguards
from airtrace.streaming.zones import zone_stream


def refresh_silver(catalog: Catalog, safeguards: Safeguards = NO_SAFEGUARDS) -> None:
    """Process new raw rows through bronze into silver, logging rule outcomes under one run."""
    origin = Origin(catalog.root)
    run_until_caught_up(catalog, bronze_stream(origin, safeguards=safeguards))
    run_until_caught_up(catalog, silver_stream(origin, safeguards=safeguards))


def refresh_layers(
    catalog: Catalog,
    *extra_jobs: StreamJob,
    safeguards: Safeguards = NO_SAFEGUARDS,
    zones: bool = False,
) -> None:
    """Incrementally refresh bronze, silver, last-seen, congestion and the anomaly feed.

    If `zones` is set, also refresh the two tables derived from the catalog's airport zones.
    """
    refresh_silver(catalog, safeguards)
    product_jobs = [
        congestion_stream(),
        last_seen_stream(),
        anomaly_stream(),
        *extra_jobs,
    ]
    run_until_caught_up(catalog, *product_jobs, *([zone_stream()] if zones else []))


def run_workflow(
    catalog: Catalog,
    landing: Landing | None = None,
    safeguards: Safeguards = NO_SAFEGUARDS,
    zones: bool = False,
) -> None:
    """Process newly landed snapshots through every layer, including features and quality results.

    Each stage reads only the reports affected by the new rows, and writes nothing if there are no
    new snapshots. Without a `landing` directory, the run starts from the raw table.
    """
    if landing:
        run_until_caught_up(catalog, ingest_stream(landing))
    product_jobs = (current_flights_stream(), touched_features_stream())
    refresh_layers(catalog, *product_jobs, safeguards=safeguards, zones=zones)
    publish_quality_results(catalog)


def merge_delivery(catalog: Catalog, raw: DataFrame) -> int:
    """Merge an external batch of raw rows into raw, silver, current flights and features.

    Returns the number of reports inserted. Downstream stages read the batch's keys back from
    silver, so they stay consistent with it when an existing report takes precedence, and a rerun
    completes them after a partial failure.
    """
    catalog.create(RAW)
    inserted_count = upsert_silver(catalog, raw)
    batch_keys = usable(raw).selectExpr("icao24", "time_position_ts AS time_position")
    silver_reports = catalog.read_period(SILVER, batch_keys.select("time_position"))
    reports = materialize(
        silver_reports.join(batch_keys, list(SILVER.key), "left_semi")
    )
    upsert_current_flights(catalog, reports)
    upsert_features(catalog, reports)
    return inserted_count
