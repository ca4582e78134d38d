"""Streaming jobs that load data from the landing zone into the raw, bronze and silver tables."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, unix_micros

from airtrace.functions.time import MICROS_PER_SECOND, MINUTE
from airtrace.layers.cleaning import (
    drop_exact_duplicates,
    first_arrivals,
    usable,
    with_event_time,
)
from airtrace.operators.joins import prefilter_by_keys
from airtrace.operators.keyed import first_per_key
from airtrace.plans.ingestion import write_snapshots
from airtrace.plans.silver import record_inserts
from airtrace.plans.validation import write_checked
from airtrace.quality.events import (
    Origin,
    observed_outcomes_to_df,
    build_progress_events,
)
from airtrace.quality.monitoring import ingest_hour
from airtrace.quality.rules import (
    BRONZE_RULES,
    SILVER_RULES,
    Rules,
    aggregate_outcomes,
    count_rule_outcomes,
)
from airtrace.schemas import RAW_STATE, REPORT_KEY
from airtrace.session import materialize
from airtrace.sources import tables
from airtrace.sources.catalog import Catalog, DailyTimeRanges
from airtrace.sources.landing import Landing
from airtrace.sources.loads import Load, recover_loads
from airtrace.sources.tables import Table
from airtrace.streaming.jobs import StreamJob
from airtrace.streaming.safeguards import (
    DELIVERY_KEY,
    NO_SAFEGUARDS,
    Safeguards,
    record_counts,
    record_late_rows,
    flag_late_rows,
    reject_invalid_loads,
)

# Watermark delay: how far a row may lag behind the latest event time before it counts as late.
ALLOWED_LATENESS = 10 * MINUTE


def ingest_stream(landing: Landing) -> StreamJob:
    """Append newly landed snapshots to the raw table, tagged with their batch ID."""

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        write_snapshots(load, batch_df, load.batch_id)

    return StreamJob("ingest_stream", landing, write_batch, in_any_order=True)


def bronze_stream(
    origin: Origin,
    rules: Rules = BRONZE_RULES,
    hourly_counts: bool = False,
    safeguards: Safeguards = NO_SAFEGUARDS,
) -> StreamJob:
    """Validate new raw rows, appending valid rows to bronze and invalid rows to quarantine.

    Each batch logs its rule outcomes. With `hourly_counts`, it also updates the hourly totals.
    """
    rules = {**rules, **safeguards.bronze_rules}

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        if hourly_counts or safeguards.drop_repeats:
            batch_df = materialize(batch_df)
        df = (
            drop_exact_duplicates(batch_df, DELIVERY_KEY)
            if safeguards.drop_repeats
            else batch_df
        )
        passed_count, failed_count = _write_and_log(
            load, df, rules, tables.BRONZE, tables.QUARANTINE, origin
        )
        if hourly_counts:
            _add_hourly_counts(
                load, count_rule_outcomes(df, rules, "bronze", ingest_hour())
            )
        if safeguards.is_on:
            duplicate_count = (
                batch_df.count() - passed_count - failed_count
                if safeguards.drop_repeats
                else 0
            )
            record_counts(load, repeated=duplicate_count, quarantined=failed_count)

    def transform(raw_df: DataFrame) -> DataFrame:
        return with_event_time(raw_df.selectExpr(*RAW_STATE.fieldNames()))

    return StreamJob("bronze_stream", tables.RAW, write_batch, transform)


def silver_stream(
    origin: Origin, rules: Rules = SILVER_RULES, safeguards: Safeguards = NO_SAFEGUARDS
) -> StreamJob:
    """Append the first arrival of each new key to silver, or to the rejected table if out of range.

    The two tables act as the deduplication state: a key in either has already been processed. This
    needs no watermark or growing state store, and each batch reads only the keys in its time range.
    Rows dropped by a safeguard do not count as processed, so a later copy may still be accepted.
    """

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        recover_loads(load.catalog, tables.SILVER)
        df = materialize(batch_df) if safeguards.is_on else batch_df
        late_count = 0
        refused_count = 0
        if safeguards.lateness is not None:
            flagged_df = flag_late_rows(
                load, df, tables.LAST_SILVER_ARRIVALS, safeguards.lateness
            )
            df = flagged_df.filter("NOT is_late")
            late_count = flagged_df.filter("is_late").count()
        if safeguards.refuse_loads:
            df, refused_count = reject_invalid_loads(load, df, rules)
        new_df = _filter_unprocessed(load.catalog, first_arrivals(df))
        written_count, _ = _write_and_log(
            load, new_df, rules, tables.SILVER, tables.REJECTED, origin
        )
        record_inserts(load)
        if safeguards.is_on:
            record_counts(
                load, late=late_count, refused=refused_count, written=written_count
            )

    return StreamJob(
        "silver_stream", tables.BRONZE, write_batch, lambda df: df.drop("sensors")
    )


def dedup_stream(lateness: int = ALLOWED_LATENESS) -> StreamJob:
    """Deduplicate positions, retaining keys in state for `lateness` seconds of event time.

    Rows at least that far behind previous batches are dropped and counted. A watermarked
    `dropDuplicates` would send all duplicates of a key to one task and pass every key in a backlog
    through the state store. This job instead reduces duplicates before the shuffle and persists
    only recent keys.
    """
    output_table = tables.DISTINCT_POSITIONS
    state_table = tables.RECENT_KEYS
    key_cols = list(REPORT_KEY)

    def is_after_watermark(keys_df: DataFrame) -> Column:
        return (
            unix_micros("time_position")
            > get_max_event_micros(keys_df) - lateness * MICROS_PER_SECOND
        )

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        batch_df = materialize(batch_df)
        state_df = load.catalog.read_or_empty(state_table)
        is_on_time = is_after_watermark(state_df)
        record_late_rows(load, batch_df.filter(~is_on_time).count())
        deduped_df = first_per_key(batch_df.filter(is_on_time), key_cols, ["ingest_ts"])
        load.append(output_table, deduped_df.join(state_df, key_cols, "left_anti"))
        seen_keys_df = state_df.unionByName(load.staged(output_table).select(*key_cols))
        load.overwrite(
            state_table, seen_keys_df.filter(is_after_watermark(seen_keys_df))
        )

    def transform(raw_df: DataFrame) -> DataFrame:
        positions_df = usable(raw_df).withColumn(
            "time_position", col("time_position_ts")
        )
        return positions_df.selectExpr(*output_table.columns)

    return StreamJob("dedup_stream", tables.RAW, write_batch, transform)


def punctual_stream(lateness: int = ALLOWED_LATENESS) -> StreamJob:
    """Drop and count rows at least `lateness` seconds behind the latest previous event time."""

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        flagged_df = flag_late_rows(
            load, materialize(batch_df), tables.LAST_ARRIVALS, lateness
        )
        counts_df = flagged_df.groupBy("ingest_ts", "cutoff_ts").agg(
            expr("count_if(NOT is_late) AS kept_rows"),
            expr("count_if(is_late) AS late_rows"),
        )
        load.append(tables.ON_TIME_STATES, flagged_df.filter("NOT is_late"))
        load.append(tables.ARRIVALS, counts_df)

    return StreamJob("punctual_stream", tables.RAW, write_batch, usable)


def get_max_event_micros(reports_df: DataFrame) -> int:
    """Return the maximum `time_position` in epoch microseconds, or 0 if there is none."""
    return reports_df.selectExpr(
        "coalesce(unix_micros(max(time_position)), 0)"
    ).first()[0]


def _filter_unprocessed(catalog: Catalog, deduped_df: DataFrame) -> DataFrame:
    """Return the rows whose keys are in neither the silver table nor the rejected table."""
    processed_tables = (tables.SILVER, tables.REJECTED)
    key_cols = list(REPORT_KEY)
    if not any(map(catalog.partitions, processed_tables)):
        return deduped_df
    deduped_df = materialize(deduped_df)
    time_ranges = DailyTimeRanges.of(deduped_df.select("time_position"))
    accepted_df, rejected_df = (
        catalog.read_period(table, time_ranges).select(*key_cols)
        for table in processed_tables
    )
    return deduped_df.join(
        prefilter_by_keys(accepted_df.union(rejected_df), deduped_df.select(*key_cols)),
        key_cols,
        "left_anti",
    )


def _write_and_log(
    load: Load,
    df: DataFrame,
    rules: Rules,
    table: Table,
    rejects_table: Table,
    origin: Origin,
) -> tuple[int, int]:
    """Validate and write rows, and log the observed rule outcomes in the same load.

    Returns the passed and failed row counts.
    """
    layer = table.name.partition(".")[0]
    observation = Observation()
    observed_df = df.observe(
        observation, aggregate_outcomes(rules, layer), count("*").alias("rows")
    )
    passed_count = write_checked(load, observed_df, rules, table, rejects_table)
    outcomes_df = observed_outcomes_to_df(
        df.sparkSession, observation.get["expectations"]
    )
    message = f"Batch {load.batch_id} of {table.name}"
    load.append(tables.EVENT_LOG, build_progress_events(outcomes_df, origin, message))
    return passed_count, observation.get["rows"] - passed_count


def _add_hourly_counts(load: Load, counts_df: DataFrame) -> None:
    table = tables.HOURLY_RULE_COUNTS
    counts_df = materialize(counts_df.select(*table.columns))
    existing_df = load.catalog.read_period(table, counts_df.select(table.dated_by))
    totals_df = (
        existing_df.unionByName(counts_df)
        .groupBy(*table.key)
        .agg(F.sum("passed").alias("passed"), F.sum("failed").alias("failed"))
    )
    load.upsert(table, totals_df)
