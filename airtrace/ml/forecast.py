"""Forecast each airport's traffic in the next five minutes from its recent and baseline traffic.

Slots are indexed from the Unix epoch. Every slot from the first to the last is included, even if
empty. An airport's slots more than an hour after its latest report have identical features, so
training collapses them into one example weighted by their count. A single report with a very old
timestamp therefore does not inflate the training set.
"""

import math
from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    sequence,
    timestamp_seconds,
)

from airtrace.airspace.airports import join_airport_boxes
from airtrace.functions.time import DAY, MINUTE
from airtrace.ml.linear import LinearModel
from airtrace.ml.store import QualityMetrics, load_model, save_model
from airtrace.operators.windows import explode_time_range
from airtrace.session import materialize
from airtrace.sources.catalog import Catalog
from airtrace.sources.tables import USUAL_TRAFFIC

MODEL_NAME = "congestion"

SLOT_SECONDS = 5 * MINUTE
FORECAST_COLUMNS = ("airport", "slot_start", "flight_count", "predicted_count")

# Feature name -> (count column, number of preceding slots to average it over).
_LAG_FEATURES = {
    "last_minute": ("closing_count", 1),
    "last_slot": ("report_count", 1),
    "last_two_slots": ("report_count", 2),
    "last_quarter_hour": ("report_count", 3),
    "last_hour": ("report_count", 12),
}
_FEATURES = (*_LAG_FEATURES, "usual_count")


def slot_index(time_col: str) -> Column:
    return expr(f"floor(unix_seconds({time_col}) / {SLOT_SECONDS})")


def aggregate_active_slots(
    reports: DataFrame, airports: DataFrame, as_ingested: bool = False
) -> DataFrame:
    """Compute `flight_count` and lag features for each `airport` and `slot` with recent traffic.

    With `as_ingested`, lag features only count reports ingested before the slot started.
    """
    is_near_slot_end = (
        f"pmod(unix_seconds(time_position), {SLOT_SECONDS}) >= {SLOT_SECONDS - 90}"
    )
    arrival_slot = slot_index("ingest_ts" if as_ingested else "time_position").alias(
        "arrival"
    )
    max_lag = max(num_slots for _, num_slots in _LAG_FEATURES.values())
    is_available = "lag > 0 AND arrival < own + lag"
    lag_features = (
        expr(
            f"sum(IF({is_available} AND lag <= {num_slots}, {count_col}, 0)) / {num_slots} AS {name}"
        )
        for name, (count_col, num_slots) in _LAG_FEATURES.items()
    )
    return (
        join_airport_boxes(reports, airports)
        .groupBy("airport", slot_index("time_position").alias("own"), arrival_slot)
        .agg(
            count("*").alias("report_count"),
            expr(f"count_if({is_near_slot_end}) AS closing_count"),
        )
        .withColumn("lag", explode(sequence(lit(0), lit(max_lag))))
        .groupBy("airport", expr("own + lag AS slot"))
        .agg(expr("sum(IF(lag = 0, report_count, 0)) AS flight_count"), *lag_features)
    )


def build_training_examples(
    active_slots: DataFrame, airports: DataFrame, slots: range
) -> DataFrame:
    """Build weighted training examples covering every airport across all `slots`.

    `usual_count` is the airport's mean count over `slots`. Its idle slots are collapsed into one
    example with a null `slot` and their count as its `weight`.
    """
    active_slots = active_slots.filter(f"slot < {slots.stop}")
    totals = active_slots.groupBy("airport").agg(F.sum("flight_count"), count("*"))
    idle_examples = airports.join(
        totals.toDF("airport", "total", "n"), "airport", "left"
    ).selectExpr(
        "airport",
        f"coalesce(total, 0) / {max(1, len(slots))} AS usual_count",
        f"double({len(slots)} - coalesce(n, 0)) AS weight",
    )
    active_examples = active_slots.join(
        idle_examples.withColumn("weight", lit(1.0)), "airport"
    )
    return _fill_missing_counts(
        active_examples.unionByName(idle_examples, allowMissingColumns=True)
    )


def train_congestion_forecast(
    catalog: Catalog, reports: DataFrame, airports: DataFrame, cutoff: datetime | None
) -> DataFrame:
    """Fit on the slots before `cutoff` (all if None), save the model, and forecast the rest.

    The saved metrics are the holdout RMSE of the model and of the `usual_count` baseline.
    """
    first_slot, last_slot = reports.agg(
        *(agg(slot_index("time_position")) for agg in (F.min, F.max))
    ).first()
    if first_slot is None:
        first_slot, last_slot = 0, -1
    holdout_start = (
        last_slot + 1
        if cutoff is None
        else math.ceil(cutoff.timestamp() / SLOT_SECONDS)
    )
    active_slots = materialize(aggregate_active_slots(reports, airports))
    examples = materialize(
        build_training_examples(
            active_slots, airports, range(first_slot, min(holdout_start, last_slot + 1))
        )
    )
    baseline = examples.filter("slot IS NULL")
    training = examples.filter("weight > 0")

    model = LinearModel(0.0, {"last_slot": 1.0})
    if training.selectExpr("min(flight_count) < max(flight_count)").first()[0]:
        estimator = LinearRegression(
            labelCol="flight_count", weightCol="weight", solver="normal", regParam=0.001
        )
        model = LinearModel.fit(estimator, training, _FEATURES)

    slot_ranges = expr(
        f"array(struct({holdout_start}L AS first, {last_slot}L AS last))"
    )
    forecasts = _forecast(model, baseline, slot_ranges, active_slots)
    save_model(
        catalog,
        MODEL_NAME,
        model,
        evaluate_forecasts(forecasts),
        {USUAL_TRAFFIC: baseline},
    )
    return forecasts.select(*FORECAST_COLUMNS)


def forecast_slots(
    catalog: Catalog, reports: DataFrame, airports: DataFrame, slots: DataFrame
) -> DataFrame:
    """Forecast each `slot` with the saved model, using only reports ingested before it started.

    Airports not seen during training get a baseline count of zero.
    """
    baseline = airports.join(catalog.read(USUAL_TRAFFIC), "airport", "left").fillna(
        0, ["usual_count"]
    )
    # Merge consecutive slots into ranges (gaps and islands). The number of ranges is bounded by
    # the time span rather than the report volume.
    slot_ranges = (
        slots.selectExpr("slot", f"slot DIV {DAY // SLOT_SECONDS} AS day")
        .selectExpr(
            "*", "slot - dense_rank() OVER (PARTITION BY day ORDER BY slot) AS run"
        )
        .groupBy("day", "run")
        .agg(expr("struct(min(slot) AS first, max(slot) AS last) AS span"))
        .agg(collect_list("span"))
    )
    model = load_model(catalog, MODEL_NAME, LinearModel)
    return _forecast(
        model,
        baseline,
        slot_ranges.scalar(),
        aggregate_active_slots(reports, airports, as_ingested=True),
    )


def evaluate_forecasts(forecasts: DataFrame) -> QualityMetrics:
    metrics = forecasts.selectExpr(
        "sqrt(avg(pow(flight_count - predicted_count, 2))) AS root_mean_squared_error",
        "sqrt(avg(pow(flight_count - usual_count, 2))) AS baseline_root_mean_squared_error",
    )
    return metrics.first().asDict()


def _forecast(
    model: LinearModel,
    baseline: DataFrame,
    slot_ranges: Column,
    active_slots: DataFrame,
) -> DataFrame:
    """Forecast traffic for every airport in `baseline` and every slot in `slot_ranges`."""
    time_bounds = {
        bound: timestamp_seconds(col(bound) * SLOT_SECONDS)
        for bound in ("first", "last")
    }
    periods = (
        baseline.select("airport", "usual_count", slot_ranges.alias("spans"))
        .select("airport", "usual_count", inline("spans"))
        .withColumns(time_bounds)
    )
    slots = explode_time_range(periods, "first", "last", SLOT_SECONDS, "slot_start")
    indexed_slots = slots.withColumn("slot", slot_index("slot_start"))
    examples = indexed_slots.join(active_slots, ["airport", "slot"], "left")
    predicted_count = greatest(model.value(), lit(0.0))
    forecasts = _fill_missing_counts(examples).withColumn(
        "predicted_count", predicted_count
    )
    return forecasts.select(*FORECAST_COLUMNS, "usual_count")


def _fill_missing_counts(examples: DataFrame) -> DataFrame:
    return examples.fillna(0, ["flight_count", *_LAG_FEATURES])
