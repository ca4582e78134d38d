"""Feature and model queries over a dataset folder. Models are saved to a new scratch catalog."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from airtrace.functions.time import MINUTE
from airtrace.layers.cleaning import to_silver
from airtrace.ml import delay, features, forecast, maintenance, outliers, phases
from airtrace.ml.store import save_model
from airtrace.plans import models
from airtrace.plans.features import refresh_features
from airtrace.plans.flights import upsert_current_flights
from airtrace.session import materialize
from airtrace.sources import tables
from airtrace.sources.catalog import Catalog
from airtrace.sources.datasets import (
    read_raw,
    read_reports,
    read_table,
    create_scratch_catalog,
)
from airtrace.sources.tables import AIRPORTS, LABELS, RAW, SILVER

# Default train/test split: models train on data before this time and are evaluated on the rest.
DEFAULT_CUTOFF = datetime(2025, 3, 11, 3, tzinfo=UTC)


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each aircraft's features over 15-minute windows that slide by 5 minutes."""
    reports = read_reports(spark, data_dir)
    return features.flight_features(reports, length=15 * MINUTE, slide=5 * MINUTE)


def feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each label to the latest complete features as of its timestamp."""
    labels = read_table(spark, data_dir, LABELS)
    return features.join_features_as_of(labels, _load_features(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each hour's feature distributions from the full history."""
    return features.compute_feature_drift(_load_features(spark, data_dir))


def delay_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the delay for each label at or after `cutoff`."""
    catalog = create_scratch_catalog(spark, data_dir)
    labels = read_table(spark, data_dir, LABELS)
    return delay.train_delay_model(
        catalog, labels, _load_features(spark, data_dir), cutoff
    )


def maintenance_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the maintenance risk for each label at or after `cutoff`."""
    catalog = create_scratch_catalog(spark, data_dir)
    labels = read_table(spark, data_dir, LABELS)
    return maintenance.train_maintenance_model(
        catalog, labels, _load_features(spark, data_dir), cutoff
    )


def congestion_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return actual and forecast traffic per airport and 5-minute slot from `cutoff` onward."""
    catalog = create_scratch_catalog(spark, data_dir)
    airports = read_table(spark, data_dir, AIRPORTS)
    reports = read_reports(spark, data_dir)
    return forecast.train_congestion_forecast(catalog, reports, airports, cutoff)


def anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the outlier model and score every feature row with no missing values."""
    feature_rows = materialize(_load_features(spark, data_dir))
    model = outliers.OutlierModel.fit(feature_rows)
    save_model(create_scratch_catalog(spark, data_dir), outliers.MODEL_NAME, model)
    return model.score(feature_rows)


def flight_phase_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each airborne report to one of five learned flight phases."""
    reports = read_reports(spark, data_dir)
    model = phases.PhaseModel.fit(reports)
    save_model(create_scratch_catalog(spark, data_dir), phases.MODEL_NAME, model)
    return model.assign(reports)


def fleet_outlook(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each aircraft's delay and maintenance risk as of its latest report."""
    catalog = create_scratch_catalog(spark, data_dir, SILVER, LABELS)
    catalog.create(tables.FEATURES)
    refresh_features(catalog)
    upsert_current_flights(catalog, catalog.read(SILVER))
    models.ensure_models(catalog, [delay.MODEL_NAME, maintenance.MODEL_NAME], cutoff)
    models.score_fleet(catalog)
    return catalog.read(tables.FLEET_OUTLOOK)


def flight_phase_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the airborne reports in the raw data with a phase model fitted on the silver table."""
    catalog = create_scratch_catalog(spark, data_dir, SILVER)
    models.ensure_models(catalog, [phases.MODEL_NAME])
    models.score_and_store_phases(catalog, to_silver(read_raw(spark, data_dir)))
    return catalog.read_or_empty(tables.FLIGHT_PHASES)


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.flight_features(read_reports(spark, data_dir))
