"""Batch jobs for the feature table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, timestamp_seconds, unix_seconds

from airtrace.functions.time import floor_time
from airtrace.ml.features import REPORT_COLUMNS, WINDOW_SECONDS, flight_features
from airtrace.operators.joins import lookup_join, prefilter_by_keys
from airtrace.plans.silver import record_inserts
from airtrace.session import materialize
from airtrace.sources.catalog import Catalog, DailyTimeRanges
from airtrace.sources.dates import Dates
from airtrace.sources.loads import Load, cluster_by_time, recover_loads
from airtrace.sources.tables import FEATURES, SILVER


def refresh_features(catalog: Catalog, dates: Dates | None = None) -> int:
    """Rebuild features from silver for `dates` (default: all) and return the row count."""
    recover_loads(catalog, FEATURES)
    with Load(catalog, "features") as load:
        features = flight_features(catalog.read_events(SILVER, dates))
        return load.replace_dates(FEATURES, cluster_by_time(features, FEATURES))


def upsert_features(catalog: Catalog, reports: DataFrame) -> DataFrame:
    """Incrementally update the windows affected by `reports`, matching a full rebuild.

    Reports missing from silver are inserted there in the same load, so later updates of the window
    include them. Returns the key of each changed window, with `merge_action` set to "inserted" or
    "updated".

    A slot is a five-minute window across all aircraft. Rows in different slots never match, so
    only slots with both incoming and existing rows are shuffled for comparison.
    """
    key_cols = list(FEATURES.key)
    # Compare with a tolerance, since floating-point averages depend on row order.
    is_unchanged = " AND ".join(
        f"({name} <=> old.{name} OR (abs({name} - old.{name}) < 1e-9) IS TRUE)"
        for name in FEATURES.columns
        if name not in key_cols
    )
    for table in (SILVER, FEATURES):
        recover_loads(catalog, table)
    with Load(catalog, "features") as load:
        reports = materialize(reports.select(*SILVER.columns))
        slots = materialize(reports.select(_slot()).distinct())
        time_ranges = DailyTimeRanges.of(slots.select(timestamp_seconds("_slot")))
        existing_reports = catalog.read_period(SILVER, time_ranges, WINDOW_SECONDS)
        existing_features = catalog.read_period(FEATURES, time_ranges, WINDOW_SECONDS)
        existing_slots = (
            existing_reports.select(_slot())
            .union(existing_features.select(_slot("feature_ts")))
            .distinct()
        )
        shared_slots = materialize(slots.join(existing_slots, "_slot", "left_semi"))

        overlapping = _filter_in_slots(reports, shared_slots)
        non_overlapping = _filter_outside_slots(reports, shared_slots)
        unmatched = overlapping.join(
            _filter_in_slots(existing_reports, shared_slots),
            list(SILVER.key),
            "left_anti",
        )
        if load.append(SILVER, non_overlapping.unionByName(unmatched)):
            record_inserts(load)

        old_features = _filter_in_slots(
            existing_features, shared_slots, "feature_ts"
        ).selectExpr(*key_cols, "struct(*) AS old")
        recomputed_features = (
            recompute_features(
                catalog,
                overlapping,
                new=_filter_in_slots(load.staged(SILVER), shared_slots),
            )
            .join(old_features, key_cols, "left")
            .filter(f"NOT ({is_unchanged})")
            .selectExpr(
                *FEATURES.columns, "nvl2(old, 'updated', 'inserted') AS merge_action"
            )
        )
        new_features = flight_features(non_overlapping).withColumn(
            "merge_action", lit("inserted")
        )
        changes = materialize(recomputed_features.unionByName(new_features))
        load.upsert(FEATURES, changes.filter("merge_action = 'updated'"))
        load.append(FEATURES, changes.filter("merge_action = 'inserted'"))
    return changes.select(*key_cols, "merge_action")


def recompute_features(
    catalog: Catalog, reports: DataFrame, new: DataFrame | None = None
) -> DataFrame:
    """Recompute features for the windows affected by `reports`, including existing silver rows.

    On a duplicate key, the existing report takes precedence. Callers that have already identified
    the reports missing from silver can pass them as `new`.
    """
    window_start = floor_time("time_position", WINDOW_SECONDS).alias("feature_ts")
    affected_keys = reports.select("icao24", window_start).distinct()
    window_starts = materialize(reports.select(window_start).distinct())
    candidates = catalog.read_period(SILVER, window_starts, WINDOW_SECONDS).select(
        "*", window_start
    )
    existing_reports = (
        prefilter_by_keys(candidates, window_starts)
        .join(affected_keys, list(FEATURES.key), "left_semi")
        .select(*REPORT_COLUMNS)
    )
    if new is None:
        new = reports.join(existing_reports, list(SILVER.key), "left_anti")
    return flight_features(existing_reports.unionByName(new.select(*REPORT_COLUMNS)))


def _slot(time_col: str = "time_position") -> Column:
    """Return the slot start in epoch seconds. There are 288 slots a day, regardless of volume."""
    return unix_seconds(floor_time(time_col, WINDOW_SECONDS)).alias("_slot")


def _filter_in_slots(
    df: DataFrame, slots: DataFrame, time_col: str = "time_position"
) -> DataFrame:
    return lookup_join(
        df.select("*", _slot(time_col)), slots, ["_slot"], "left_semi"
    ).drop("_slot")


def _filter_outside_slots(reports: DataFrame, slots: DataFrame) -> DataFrame:
    return lookup_join(
        reports.select("*", _slot()), slots, ["_slot"], "left_anti"
    ).drop("_slot")
