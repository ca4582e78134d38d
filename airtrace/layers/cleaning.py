"""Cleaning raw state vectors into silver reports: validate, deduplicate, cast and range-check."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from airtrace.functions.time import MINUTE, floor_time, from_epoch
from airtrace.operators.keyed import first_per_key
from airtrace.operators.skew import find_skewed_keys, repartition_with_salt
from airtrace.quality.rules import (
    BRONZE_RULES,
    SILVER_RULES,
    Rules,
    drop_invalid_rows,
    passes_all_rules,
)
from airtrace.schemas import REPORT, REPORT_KEY, STATE_VECTOR
from airtrace.session import task_rows

# Keep the earliest ingested row. The other columns break ties so the result is deterministic.
_ARRIVAL_ORDER = [
    "ingest_ts",
    *(name for name in REPORT.fieldNames() if name not in (*REPORT_KEY, "ingest_ts")),
]

# Shuffle compression relies on repeated byte sequences. This column order lengthens them by
# grouping the timestamps, then the measurements, then fields that rarely change during a flight.
_TIE_BREAK_ORDER = (
    *("time_position", "last_contact", "ingest_ts", "source_time", "batch_id"),
    *("longitude", "latitude", "velocity", "true_track"),
    *("geo_altitude", "baro_altitude", "vertical_rate"),
    *("on_ground", "spi", "position_source"),
    *("origin_country", "icao24", "callsign", "squawk", "sensors"),
)


def drop_exact_duplicates(
    raw: DataFrame, batch_columns: Sequence[str] = ("batch_id",)
) -> DataFrame:
    """Deduplicate identical vectors within each batch (not across batches), keeping the first."""
    key = [*STATE_VECTOR.fieldNames(), *batch_columns]
    column_rank = {name: rank for rank, name in enumerate(_TIE_BREAK_ORDER)}
    reordered = raw.select(
        *sorted(raw.columns, key=lambda name: column_rank.get(name, -1))
    )
    return first_per_key(reordered, key, ["ingest_ts", "source_time"]).select(
        *raw.columns
    )


def with_event_time(raw: DataFrame) -> DataFrame:
    """Add `time_position_ts`, the position's epoch seconds as a timestamp."""
    return raw.withColumn("time_position_ts", from_epoch("time_position"))


def to_bronze(raw: DataFrame, rules: Rules = BRONZE_RULES) -> DataFrame:
    """Keep the raw rows that pass the bronze rules and add their event time. Supports streaming."""
    return with_event_time(drop_invalid_rows(raw, rules))


def usable(raw: DataFrame) -> DataFrame:
    """Return the bronze rows that have an event time and are therefore eligible for silver."""
    return to_bronze(raw).filter("time_position_ts IS NOT NULL")


def is_usable() -> Column:
    """Return a predicate that is true for the raw rows that `usable` keeps."""
    return passes_all_rules(BRONZE_RULES) & from_epoch("time_position").isNotNull()


def first_arrivals(bronze: DataFrame) -> DataFrame:
    """Return the earliest ingested bronze row per aircraft and event time, in the silver schema."""
    return _keep_first_arrivals(_select_timestamped_rows(bronze))


def deduplicate_by_period(bronze: DataFrame, seconds: int = 10 * MINUTE) -> DataFrame:
    """Deduplicate like `first_arrivals`, partitioning by period for writes that span many dates.

    One shuffle handles both the deduplication and the partitioning. Skewed periods are salted by
    report key to spread them over several tasks. Rows are deduplicated ahead of that shuffle only
    when a single timestamp is skewed, for example by many copies of one report.
    """
    timestamped = _select_timestamped_rows(bronze).withColumn(
        "_period", floor_time("time_position", seconds)
    )
    if skewed_keys := find_skewed_keys(
        timestamped, ["time_position"], task_rows(bronze.sparkSession)
    ):
        flagged = skewed_keys.mark(timestamped, "_crowded", "_size IS NOT NULL")
        deduplicated = first_per_key(
            flagged.filter("_crowded"), REPORT_KEY, _ARRIVAL_ORDER
        )
        timestamped = (
            flagged.filter("NOT _crowded").union(deduplicated).drop("_crowded")
        )
    return _keep_first_arrivals(
        repartition_with_salt(timestamped, ["_period"], REPORT_KEY), "_period", "_part"
    )


def to_silver(raw: DataFrame, rules: Rules = SILVER_RULES) -> DataFrame:
    """Transform a batch of raw rows into silver reports.

    Range rules are applied after deduplication, so a key whose first row is invalid is dropped even
    if a valid duplicate arrives later. This matches streaming, which can't wait for a valid row.
    """
    return drop_invalid_rows(first_arrivals(to_bronze(raw)), rules)


def _select_timestamped_rows(bronze: DataFrame) -> DataFrame:
    return bronze.filter("time_position_ts IS NOT NULL").selectExpr(
        "time_position_ts AS time_position", "icao24", *_ARRIVAL_ORDER
    )


def _keep_first_arrivals(timestamped: DataFrame, *partition_columns: str) -> DataFrame:
    # Putting time first in the key sorts the output by time, which enables data skipping on reads.
    deduplicated = first_per_key(
        timestamped, [*partition_columns, "time_position", "icao24"], _ARRIVAL_ORDER
    )
    return deduplicated.withColumn(
        "last_contact", from_epoch("last_contact")
    ).selectExpr(*REPORT.fieldNames())
