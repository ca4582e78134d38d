"""Batch jobs on the current-flights table."""

import logging

from pyspark.sql import DataFrame

from airtrace.operators.keyed import build_change_feed
from airtrace.products.flights import current_flights, merge_current_flights
from airtrace.quality.checks import require_unique
from airtrace.sources.catalog import Catalog
from airtrace.sources.loads import Load
from airtrace.sources.tables import CURRENT_FLIGHTS, SILVER

log = logging.getLogger(__name__)


def refresh_current_flights(catalog: Catalog) -> int:
    """Rebuild current flights from the full silver table and return the number of rows written.

    If silver is missing or empty, the existing table is left unchanged.
    """
    reports = catalog.read_or_empty(SILVER)
    if reports.isEmpty():
        log.info(
            "%s has no rows, so %s stays as it is", SILVER.name, CURRENT_FLIGHTS.name
        )
        return 0
    with Load(catalog, "current_flights") as load:
        return write_current_flights(load, current_flights(reports))


def upsert_current_flights(catalog: Catalog, reports: DataFrame) -> int:
    """Upsert reports into current flights without reading silver. Returns the table's row count."""
    with Load(catalog, "current_flights") as load:
        existing_flights = catalog.read_or_empty(CURRENT_FLIGHTS)
        return write_current_flights(
            load, merge_current_flights(existing_flights, reports)
        )


def write_current_flights(load: Load, flights: DataFrame) -> int:
    """Stage a new table version, which is published only if it has one row per aircraft."""
    row_count = load.overwrite(CURRENT_FLIGHTS, flights)
    require_unique(load.staged(CURRENT_FLIGHTS), CURRENT_FLIGHTS.key)
    log.info("Wrote %d rows to %s", row_count, CURRENT_FLIGHTS.name)
    return row_count


def current_flights_changes(
    catalog: Catalog, since: int, until: int | None = None
) -> DataFrame:
    """Return the change feed between table versions `since` and `until` (default: latest)."""
    before, after = (
        catalog.read(CURRENT_FLIGHTS, version) for version in (since, until)
    )
    return build_change_feed(before, after, CURRENT_FLIGHTS.key)
