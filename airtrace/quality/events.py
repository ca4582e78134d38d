"""Record rule outcomes in the event log of refresh runs, and analyze them over time."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_distinct,
    current_timestamp,
    expr,
    from_json,
    lit,
    struct,
    xxhash64,
)

from airtrace.functions.time import HOUR, floor_time
from airtrace.operators.keyed import first_per_key
from airtrace.operators.timeline import Timeline
from airtrace.schemas import RULE_OUTCOMES
from airtrace.session import materialize

_HAS_OUTCOMES = "event_type = 'flow_progress' AND expectations IS NOT NULL"


@dataclass(frozen=True)
class Origin:
    """Identifies the deployment and the run that logged an event."""

    pipeline_id: str
    update_id: str = field(default_factory=lambda: uuid.uuid4().hex)


def build_progress_events(
    outcomes: DataFrame, origin: Origin, message: str
) -> DataFrame:
    """Build a `flow_progress` event per `expectations` row; `message` says what was counted."""
    return outcomes.select(
        xxhash64(lit(origin.update_id), lit(message), "expectations").alias("event_id"),
        lit("flow_progress").alias("event_type"),
        current_timestamp().alias("event_time"),
        struct(
            lit(origin.update_id).alias("update_id"),
            lit(origin.pipeline_id).alias("pipeline_id"),
        ).alias("origin"),
        "expectations",
        lit(message).alias("message"),
    )


def observed_outcomes_to_df(spark: SparkSession, outcomes: Sequence[Row]) -> DataFrame:
    """Convert the rule outcomes observed during a write to a one-row `expectations` DataFrame."""
    field_names = RULE_OUTCOMES.elementType.fieldNames()
    payload = json.dumps(
        [dict(zip(field_names, outcome, strict=True)) for outcome in outcomes]
    )
    one_row = spark.range(1, numPartitions=1)
    return one_row.select(from_json(lit(payload), RULE_OUTCOMES).alias("expectations"))


def with_outcomes(event_log: DataFrame) -> DataFrame:
    """Filter to events with rule outcomes and drop `message`. Keeps duplicates; streaming-safe."""
    return event_log.filter(_HAS_OUTCOMES).drop("message")


def get_outcome_events(event_log: DataFrame) -> DataFrame:
    """Return the events with rule outcomes, deduplicated by `event_id`."""
    events = with_outcomes(event_log).selectExpr(
        "event_id",
        "origin.update_id",
        "origin.pipeline_id",
        "event_time AS event_ts",
        "expectations",
    )
    return first_per_key(events, ["event_id"], ["event_ts"])


def rule_trend(event_log: DataFrame) -> DataFrame:
    """Compute hourly pass/fail counts and the `failure_rate` for each rule."""
    return (
        _explode_rule_outcomes(event_log)
        .groupBy(floor_time("event_ts", HOUR).alias("hour_start"), "dataset", "name")
        .agg(
            F.sum("passed").alias("passed"),
            F.sum("failed").alias("failed"),
            expr("try_divide(sum(failed), sum(passed) + sum(failed)) AS failure_rate"),
            count_distinct("event_id").alias("event_count"),
        )
    )


def find_rule_regressions(
    event_log: DataFrame, baseline_runs: int = 12, factor: int = 3
) -> DataFrame:
    """Return the runs in which a rule's failure rate exceeded `factor` times its baseline.

    The baseline pools the counts of up to `baseline_runs` earlier runs of the same deployment.
    """
    rule_key = ("pipeline_id", "dataset", "name")
    runs = (
        _explode_rule_outcomes(event_log)
        .filter("pipeline_id IS NOT NULL AND update_id IS NOT NULL")
        .groupBy(*rule_key, "update_id")
        .agg(
            F.min("event_ts").alias("run_ts"),
            F.sum("failed").alias("failed"),
            expr("sum(passed + failed) AS seen"),
        )
    )
    timeline = Timeline(rule_key, "unix_micros(run_ts)", ties=("update_id",))
    baseline_window = (
        f"{timeline.in_slice} ROWS BETWEEN {baseline_runs} PRECEDING AND 1 PRECEDING"
    )
    with_baseline = (
        timeline.sliced(materialize(runs), before=baseline_runs)
        .selectExpr(
            "*",
            f"sum(failed) OVER ({baseline_window}) AS baseline_failed",
            f"sum(seen) OVER ({baseline_window}) AS baseline_seen",
        )
        .filter("_own")
    )
    # Cross-multiply as decimals: with doubles, rounding could flag exactly `factor` x baseline.
    excess = (
        "CAST(failed AS DECIMAL(38)) * baseline_seen"
        f" - CAST(baseline_failed AS DECIMAL(38)) * seen * {factor}"
    )
    return with_baseline.filter(
        f"sign({excess}) * sign(seen) * sign(baseline_seen) > 0"
    ).selectExpr(
        "pipeline_id",
        "update_id",
        "dataset",
        "name",
        "run_ts",
        "failed / seen AS failure_rate",
        "baseline_failed / baseline_seen AS baseline_rate",
    )


def _explode_rule_outcomes(event_log: DataFrame) -> DataFrame:
    outcomes = get_outcome_events(event_log).selectExpr(
        "* EXCEPT (expectations)", "inline(expectations)"
    )
    return outcomes.filter("dataset IS NOT NULL AND name IS NOT NULL").fillna(
        0, ["passed", "failed"]
    )
