"""Optional data quality safeguards from raw to silver, and metrics for rows that streams drop."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, bool_and, desc, when

from airtrace.functions.time import MICROS_PER_SECOND, MINUTE, shift_time
from airtrace.operators.joins import lookup_join
from airtrace.operators.timeline import Timeline
from airtrace.quality.rules import Rules, passes_all_rules
from airtrace.session import materialize
from airtrace.sources import tables
from airtrace.sources.loads import Load
from airtrace.sources.tables import Table

log = logging.getLogger(__name__)

# Identifies a delivery: the rows that were fetched and written together.
DELIVERY_KEY = ("ingest_ts", "batch_id")


@dataclass(frozen=True)
class Safeguards:
    """Checks that the refresh applies on top of its quality rules. All are disabled by default.

    `drop_repeats` deduplicates identical state vectors within a delivery. `max_future` quarantines
    positions more than that many seconds ahead of their ingest time; a single one would make all
    subsequent reports late. `lateness` drops rows at least that many seconds behind previously
    ingested data. `refuse_loads` excludes a whole delivery from silver if any of its rows fails a
    silver rule.
    """

    drop_repeats: bool = False
    max_future: int | None = None
    lateness: int | None = None
    refuse_loads: bool = False

    @property
    def is_on(self) -> bool:
        return self != Safeguards()

    @property
    def bronze_rules(self) -> Rules:
        if self.max_future is None:
            return {}
        max_event_time = (
            f"unix_micros(ingest_ts) / {MICROS_PER_SECOND} + {self.max_future}"
        )
        return {
            "time_position_not_future": f"time_position IS NULL OR time_position <= {max_event_time}"
        }


NO_SAFEGUARDS = Safeguards()
STRICT_SAFEGUARDS = Safeguards(
    drop_repeats=True, max_future=10 * MINUTE, lateness=10 * MINUTE, refuse_loads=True
)


def flag_late_rows(
    load: Load, bronze: DataFrame, state_table: Table, lateness: int
) -> DataFrame:
    """Add `cutoff_ts` and an `is_late` flag for rows at or before that cutoff.

    The cutoff is the maximum event time of all earlier `ingest_ts` values, minus `lateness`
    seconds. Spark's watermark advances only between micro-batches, which would make the result
    depend on batch boundaries; this cutoff advances with every `ingest_ts`. `state_table` stores
    the maximum event times before and at the last `ingest_ts` for the next micro-batch.
    """
    event_times = bronze.selectExpr("ingest_ts", "time_position_ts AS newest")
    max_event_times = materialize(
        event_times.unionByName(load.catalog.read_or_empty(state_table))
        .groupBy("ingest_ts")
        .agg(F.max("newest").alias("newest"))
    )
    ingest_timeline = Timeline(
        (), "unix_micros(ingest_ts)", slice_length=10 * MINUTE * MICROS_PER_SECOND
    )
    max_event_times = materialize(
        ingest_timeline.with_earlier_max(max_event_times, "newest", "before")
    )
    state_expr = (
        "stack(2, ingest_ts - INTERVAL 1 MICROSECOND, before, ingest_ts, newest)"
    )
    latest_ingest = max_event_times.orderBy(desc("ingest_ts")).limit(1)
    load.overwrite(
        state_table, latest_ingest.selectExpr(f"{state_expr} AS (ingest_ts, newest)")
    )
    cutoffs = max_event_times.select(
        "ingest_ts", shift_time("before", -lateness).alias("cutoff_ts")
    )
    return lookup_join(bronze, cutoffs, ["ingest_ts"]).selectExpr(
        "*", "coalesce(time_position_ts <= cutoff_ts, false) AS is_late"
    )


def reject_invalid_loads(
    load: Load, df: DataFrame, rules: Rules
) -> tuple[DataFrame, int]:
    """Record deliveries that fail a rule; return the accepted rows and the rejected row count."""
    failed_rules = (
        when(~bool_and(passes_all_rules({name: rule})), name)
        for name, rule in rules.items()
    )
    validation_results = df.groupBy(*DELIVERY_KEY).agg(
        F.count("*").alias("row_count"),
        array_compact(array(*failed_rules)).alias("failed_rules"),
    )
    if not load.append(
        tables.REJECTED_LOADS, validation_results.filter("size(failed_rules) > 0")
    ):
        return df, 0
    rejected = load.staged(tables.REJECTED_LOADS)
    accepted = lookup_join(
        df, rejected.select(*DELIVERY_KEY), DELIVERY_KEY, "left_anti"
    )
    return accepted, rejected.agg(F.sum("row_count")).first()[0]


def record_counts(load: Load, **counts: int) -> None:
    """Write the row count for each outcome as part of the current micro-batch."""
    stack_args = ", ".join(
        f"'{outcome}', {count}L" for outcome, count in counts.items()
    )
    metrics = load.catalog.spark.range(1, numPartitions=1).selectExpr(
        f"'{load.job}' AS job",
        f"{load.batch_id}L AS batch_id",
        f"stack({len(counts)}, {stack_args}) AS (outcome, row_count)",
        "current_timestamp() AS counted_ts",
    )
    load.append(tables.STREAM_COUNTS, metrics)


def record_late_rows(load: Load, count: int) -> None:
    if count:
        log.warning("%s dropped %d rows that came too late", load.job, count)
        record_counts(load, late=count)
