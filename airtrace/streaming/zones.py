"""Streaming job that tags reports with their airport zone and aggregates traffic per zone."""

from pyspark.sql import DataFrame

from airtrace.airspace.zones import join_zones, with_zone
from airtrace.functions.time import MICROS_PER_SECOND, MINUTE
from airtrace.products.congestion import zone_congestion_per_minute
from airtrace.session import materialize
from airtrace.sources import tables
from airtrace.sources.loads import Load
from airtrace.streaming.jobs import StreamJob
from airtrace.streaming.layers import ALLOWED_LATENESS, get_max_event_micros
from airtrace.streaming.safeguards import record_late_rows


def zone_stream(lateness: int = ALLOWED_LATENESS) -> StreamJob:
    """Append each report with its highest-priority zone, and each zone's closed one-minute windows.

    A window closes once its end is `lateness` seconds behind the latest report in any zone. Reports
    for a closed window are still tagged, but are counted as late instead of being aggregated.
    Streaming aggregations don't support exact distinct counts of aircraft, so the reports in open
    windows are kept in a state table.
    """
    state_table = tables.OPEN_ZONE_REPORTS

    def build_closed_predicate(reports: DataFrame) -> str:
        watermark = get_max_event_micros(reports) - lateness * MICROS_PER_SECOND
        return f"unix_micros(time_position) < {watermark - watermark % (MINUTE * MICROS_PER_SECOND)}"

    def write_batch(batch: DataFrame, load: Load) -> None:
        zones = load.catalog.read(tables.ZONES)
        state = load.catalog.read_or_empty(state_table)
        load.append(tables.ZONED_REPORTS, with_zone(batch, zones))
        tagged = load.staged(tables.ZONED_REPORTS).filter("zone_id IS NOT NULL")
        is_late = build_closed_predicate(state)
        record_late_rows(load, tagged.filter(is_late).count())
        on_time = tagged.filter(f"NOT ({is_late})").drop("zone_id", "airport")
        reports = materialize(
            join_zones(on_time, zones).select(*state_table.columns).union(state)
        )
        is_closed = build_closed_predicate(reports)
        load.append(
            tables.ZONE_CONGESTION,
            zone_congestion_per_minute(reports.filter(is_closed)),
        )
        load.overwrite(state_table, reports.filter(f"NOT ({is_closed})"))

    return StreamJob("zone_stream", tables.SILVER, write_batch)
