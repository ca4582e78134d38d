"""Batch jobs that train models on a catalog's tables, save them there, and run batch scoring."""

import logging
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from airtrace.functions.time import HOUR
from airtrace.ml import delay, forecast, maintenance, outliers, phases
from airtrace.ml.linear import LinearModel
from airtrace.ml.store import QualityMetrics, has_model, load_model, save_model
from airtrace.session import materialize
from airtrace.sources import tables
from airtrace.sources.catalog import Catalog
from airtrace.sources.dates import Dates
from airtrace.sources.loads import Load

log = logging.getLogger(__name__)

# Training input tables for each model.
_MODEL_INPUTS = {
    outliers.MODEL_NAME: (tables.FEATURES,),
    phases.MODEL_NAME: (tables.SILVER,),
    delay.MODEL_NAME: (tables.LABELS, tables.FEATURES),
    maintenance.MODEL_NAME: (tables.LABELS, tables.FEATURES),
    forecast.MODEL_NAME: (tables.SILVER, tables.AIRPORTS),
}


def train_models(catalog: Catalog, cutoff: datetime) -> list[str]:
    """Train every model whose input tables exist and return the names of the trained models.

    Predictive models are evaluated on data from `cutoff` onward.
    """
    names = [
        name
        for name, inputs in _MODEL_INPUTS.items()
        if all(map(catalog.exists, inputs))
    ]
    for name in names:
        _train(catalog, name, cutoff)
    return names


def ensure_models(
    catalog: Catalog, names: Iterable[str], cutoff: datetime | None = None
) -> None:
    """Train any of the named models that have no saved version."""
    for name in names:
        if not has_model(catalog, name):
            _train(catalog, name, cutoff)


def score_phases(catalog: Catalog, dates: Dates | None = None) -> int:
    """Predict and store the flight phase of airborne silver reports that are not yet scored."""
    return score_and_store_phases(catalog, catalog.read_events(tables.SILVER, dates))


def score_and_store_phases(catalog: Catalog, reports: DataFrame) -> int:
    """Score reports with the saved phase model and return the number of rows inserted."""
    model = load_model(catalog, phases.MODEL_NAME, phases.PhaseModel)
    with Load(catalog, "score_phases") as load:
        return load.insert_new(tables.FLIGHT_PHASES, model.score(reports))


def forecast_congestion(catalog: Catalog, dates: Dates | None = None) -> QualityMetrics:
    """Upsert each airport's congestion forecast for the slot following each raw ingestion.

    Forecasts are point-in-time: the saved model only sees data ingested by then. Each is stored
    with the actual count currently in silver, which a rerun refreshes. Returns the error metrics
    of the forecast and of the typical-count baseline.
    """
    next_slot = (forecast.slot_index("ingest_ts") + 1).alias("slot")
    slots = materialize(
        catalog.read_events(tables.RAW, dates).select(next_slot).distinct()
    )
    slot_starts = slots.selectExpr(f"slot * {forecast.SLOT_SECONDS} AS start")
    lookback_starts = slot_starts.selectExpr(
        f"explode(sequence(start - {HOUR}, start, {forecast.SLOT_SECONDS}))"
    )
    lookback_timestamps = lookback_starts.selectExpr("timestamp_seconds(col)")
    reports = catalog.read_period(
        tables.SILVER, lookback_timestamps, forecast.SLOT_SECONDS
    )
    airports = catalog.read(tables.AIRPORTS)
    forecasts = materialize(forecast.forecast_slots(catalog, reports, airports, slots))
    with Load(catalog, "forecast_congestion") as load:
        load.upsert(tables.CONGESTION_OUTLOOK, forecasts)
    metrics = forecast.evaluate_forecasts(forecasts)
    log.info("The congestion forecasts on new data: %s", metrics)
    return metrics


def score_features(catalog: Catalog, dates: Dates | None = None) -> int:
    """Score every complete feature row with the saved outlier model and return the row count."""
    model = load_model(catalog, outliers.MODEL_NAME, outliers.OutlierModel)
    with Load(catalog, "score_features") as load:
        scores = model.score(catalog.read_events(tables.FEATURES, dates))
        return load.replace_dates(tables.OUTLIER_SCORES, scores)


def score_fleet(catalog: Catalog) -> int:
    """Predict each aircraft's delay and maintenance risk as of its latest report.

    Uses the saved models and returns the number of aircraft scored.
    """
    features = catalog.read(tables.FEATURES)
    as_of_times = catalog.read(tables.CURRENT_FLIGHTS).selectExpr(
        "icao24", "time_position AS label_ts"
    )
    delay_predictions = delay.build_delay_examples(as_of_times, features).withColumn(
        "predicted_delay", load_model(catalog, delay.MODEL_NAME, LinearModel).value()
    )
    predictions = maintenance.build_maintenance_examples(
        delay_predictions, features
    ).withColumn(
        "risk", load_model(catalog, maintenance.MODEL_NAME, LinearModel).probability()
    )
    with Load(catalog, "score_fleet") as load:
        return load.overwrite(
            tables.FLEET_OUTLOOK, predictions.withColumnRenamed("label_ts", "as_of")
        )


def _train(catalog: Catalog, name: str, cutoff: datetime | None) -> None:
    inputs = [catalog.read(table) for table in _MODEL_INPUTS[name]]
    match name:
        case outliers.MODEL_NAME:
            save_model(catalog, name, outliers.OutlierModel.fit(*inputs))
        case phases.MODEL_NAME:
            save_model(catalog, name, phases.PhaseModel.fit(*inputs))
        case delay.MODEL_NAME:
            delay.train_delay_model(catalog, *inputs, cutoff)
        case maintenance.MODEL_NAME:
            maintenance.train_maintenance_model(catalog, *inputs, cutoff)
        case forecast.MODEL_NAME:
            forecast.train_congestion_forecast(catalog, *inputs, cutoff)
