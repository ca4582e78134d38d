"""Time orderings of reports, partitioned by aircraft or by track (aircraft and callsign)."""

from pyspark.sql import DataFrame

from airtrace.functions.time import MINUTE
from airtrace.operators.timeline import Timeline

TRACK_KEY = ("icao24", "callsign")

BY_AIRCRAFT = Timeline(("icao24",))
BY_TRACK = Timeline(TRACK_KEY)

# Consecutive reports separated by a longer gap are not treated as continuous.
MAX_SIGNAL_GAP = 10 * MINUTE

# SQL expression for the trimmed callsign, or null if it is blank.
NORMALIZED_CALLSIGN = "nullif(trim(callsign), '')"


def filter_track_reports(reports: DataFrame) -> DataFrame:
    """Keep the reports with a non-blank callsign, which is required to identify a track."""
    return reports.filter("trim(callsign) <> ''")
