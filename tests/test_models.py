"""Tests for the ML models: holdout accuracy, data leakage and scoring with reloaded models."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from airtrace import Catalog
from airtrace.functions.time import DAY
from airtrace.ml import delay, forecast, maintenance, outliers, phases, queries
from airtrace.ml.features import flight_features
from airtrace.ml.queries import DEFAULT_CUTOFF
from airtrace.ml.store import load_model, load_quality_metrics
from airtrace.plans import models
from airtrace.plans.features import refresh_features
from airtrace.plans.flights import refresh_current_flights
from airtrace.schemas import AIRPORT, LABEL
from airtrace.sources import tables
from airtrace.sources.datasets import export_path, read_reports, read_table
from airtrace.statements import load_statement
from tests.comparison import assert_same_rows, run_sql
from tests.rows import START_EPOCH, airport, append, at, frame, make_report, values

TRAINERS_BY_LABEL = {
    "predicted_delay": delay.train_delay_model,
    "risk": maintenance.train_maintenance_model,
}


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_delay_model_beats_training_mean_baseline(spark, datasets):
    labels = run_sql("FROM flight_labels", datasets["sf0.1"]).to_pandas()
    training_mean = labels.delay_minutes[labels.label_ts < DEFAULT_CUTOFF].mean()
    scored = to_pandas(queries.delay_model(spark, datasets["sf0.1"]))
    assert sorted(scored.label_id) == sorted(
        labels.label_id[labels.label_ts >= DEFAULT_CUTOFF]
    )
    assert np.isfinite(scored.predicted_delay).all()
    mae = (scored.delay_minutes - scored.predicted_delay).abs().mean()
    assert mae <= 0.8 * (scored.delay_minutes - training_mean).abs().mean()


def test_aircraft_needing_maintenance_get_higher_risk_scores(spark, datasets):
    scored = to_pandas(queries.maintenance_model(spark, datasets["sf0.1"]))
    assert scored.risk.between(0, 1).all()
    positive_scores, negative_scores = (
        scored.risk[scored.needs_maintenance == label].values for label in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.65


@pytest.mark.parametrize("output", TRAINERS_BY_LABEL)
def test_future_reports_and_holdout_labels_do_not_leak_into_scores(
    spark, datasets, catalog, output
):
    dataset_dir = datasets["awkward"]
    cutoff = at(3000)
    as_of = at(7017)
    reports_df = read_reports(spark, dataset_dir)
    labels_df = read_table(spark, dataset_dir, tables.LABELS).where(
        col("label_ts") <= as_of
    )
    is_training = col("label_ts") < cutoff
    target_columns = ("delay_minutes", "needs_maintenance")
    masked_labels_df = labels_df.withColumns(
        {name: when(is_training, col(name)) for name in target_columns}
    )
    past_reports_df = reports_df.where(col("time_position") < as_of)

    train = TRAINERS_BY_LABEL[output]
    full_scores_df, masked_scores_df = (
        train(catalog, labels, flight_features(reports), cutoff).select(
            "label_id", output
        )
        for labels, reports in (
            (labels_df, reports_df),
            (masked_labels_df, past_reports_df),
        )
    )
    assert_same_rows(full_scores_df, masked_scores_df)
    assert len(set(values(masked_scores_df, output))) > 5
    assert np.isfinite(values(masked_scores_df, output)).all()


@pytest.mark.parametrize(("output", "mean"), [("predicted_delay", 1.5), ("risk", 0.25)])
def test_model_predicts_training_mean_without_reports(spark, catalog, output, mean):
    rows = [
        {"label_id": n, "icao24": "silent", "label_ts": at(n)}
        | {"delay_minutes": n % 4, "needs_maintenance": n % 4 == 0}
        for n in range(42)
    ]
    labels_df = frame(spark, rows, LABEL)
    features_df = flight_features(frame(spark, []))
    scores = values(
        TRAINERS_BY_LABEL[output](catalog, labels_df, features_df, at(40)), output
    )
    assert scores == pytest.approx([mean, mean], abs=1e-3)


def test_congestion_forecast_beats_per_airport_mean_baseline(spark, datasets):
    slots = run_sql(
        """
        WITH timed AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, time_position) AS slot_start
                       FROM stored_states),
        slots AS (SELECT unnest(generate_series(min(slot_start), max(slot_start),
                                                INTERVAL 5 MINUTE)) AS slot_start FROM timed),
        counts AS (SELECT airport, slot_start, count(*) AS flight_count FROM timed JOIN airports
                   ON timed.latitude BETWEEN min_lat AND max_lat
                       AND timed.longitude BETWEEN min_lon AND max_lon GROUP BY ALL)
        SELECT airport, slot_start, coalesce(flight_count, 0) AS flight_count
        FROM (FROM airports, slots) LEFT JOIN counts USING (airport, slot_start) ORDER BY ALL""",
        datasets["sf0.1"],
    ).to_pandas()
    training, holdout = (
        split for _, split in slots.groupby(slots.slot_start >= DEFAULT_CUTOFF)
    )
    baseline = holdout.airport.map(training.groupby("airport").flight_count.mean())

    forecasts_df = queries.congestion_forecast(spark, datasets["sf0.1"])
    scored = to_pandas(forecasts_df.orderBy("airport", "slot_start"))
    assert scored.flight_count.tolist() == holdout.flight_count.tolist()
    assert scored.predicted_count.between(0, 1e9).all()
    l2_error = np.linalg.norm(scored.flight_count - scored.predicted_count)
    assert l2_error <= 0.9 * np.linalg.norm(holdout.flight_count - baseline)


def test_target_slot_does_not_leak_into_forecast(spark, catalog):
    airports_df = frame(
        spark, [airport("BUSY", 20, 10), airport("IDLE", 0, 0)], AIRPORT
    )
    history = [
        make_report(f"a{n}", 300 * slot + n)
        for slot in range(30)
        for n in range(slot % 7 + 1)
    ]
    spike = [make_report(f"b{n}", 300 * 25 + n) for n in range(50)]
    without_spike_df, with_spike_df = (
        forecast.train_congestion_forecast(
            catalog, frame(spark, rows), airports_df, at(300 * 20)
        )
        .where(col("slot_start") <= at(300 * 25))
        .drop("flight_count")
        for rows in (history, history + spike)
    )
    assert without_spike_df.count() == 2 * 6
    assert_same_rows(without_spike_df, with_spike_df)


@pytest.mark.parametrize("hole", [3 * DAY, START_EPOCH])
def test_baseline_includes_all_empty_slots_since_first_report(spark, catalog, hole):
    reports_df = frame(
        spark,
        [make_report("stray", -hole), make_report("a", -1), make_report("a", 600)],
    )
    airports_df = frame(spark, [airport("A", 20, 10)], AIRPORT)
    forecasts_df = forecast.train_congestion_forecast(
        catalog, reports_df, airports_df, at(0)
    )
    assert values(forecasts_df, "slot_start", "flight_count") == [
        (0, 0),
        (300, 0),
        (600, 1),
    ]
    residuals = np.array([0, 0, 1]) - 2 / (hole / 300)
    baseline_rmse = load_quality_metrics(catalog, forecast.MODEL_NAME)[
        "baseline_root_mean_squared_error"
    ]
    assert baseline_rmse == pytest.approx(np.sqrt(np.mean(residuals**2)), rel=1e-12)


def test_slots_separated_by_a_gap_are_not_treated_as_adjacent(spark):
    reports_df = frame(spark, [make_report("a", 0), make_report("a", 3 * DAY)])
    active_slots_df = forecast.aggregate_active_slots(
        reports_df, frame(spark, [airport("A", 20, 10)], AIRPORT)
    )
    assert values(active_slots_df.where("flight_count > 0"), "last_hour") == [0, 0]


def test_fleet_outlook_predicts_holdout_labels(spark, datasets):
    outlook = to_pandas(queries.fleet_outlook(spark, datasets["sf0.1"])).set_index(
        "icao24"
    )
    latest_reports = (
        run_sql(load_statement("last_seen"), datasets["sf0.1"])
        .to_pandas()
        .set_index("icao24")
    )
    assert outlook.as_of.to_dict() == latest_reports.time_position.to_dict()
    labels = run_sql("FROM flight_labels", datasets["sf0.1"]).to_pandas()
    holdout = labels[labels.label_ts >= DEFAULT_CUTOFF].join(outlook, "icao24", "inner")

    labelled = holdout.dropna(subset="needs_maintenance")
    is_positive = labelled.needs_maintenance.astype(bool)
    assert (labelled.risk.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum() >= 0.65
    near_term = holdout[
        (holdout.label_ts - holdout.as_of).dt.total_seconds().abs() <= 120
    ]
    training_mean = labels.delay_minutes[labels.label_ts < DEFAULT_CUTOFF].mean()
    mae = (near_term.delay_minutes - near_term.predicted_delay).abs().mean()
    assert mae <= 0.9 * (near_term.delay_minutes - training_mean).abs().mean()


def test_new_reports_are_assigned_to_nearest_phase_centroid(spark, datasets):
    dataset_dir = datasets["sf0.01"]
    feature_columns = list(phases.FEATURE_COLUMNS)
    training_reports, new_reports = (
        run_sql(f"FROM ({subquery}) WHERE NOT on_ground", dataset_dir)
        .to_pandas()
        .dropna(subset=feature_columns)
        for subquery in ("FROM stored_states", load_statement("cleaned_states"))
    )
    sort_key = ["icao24", "time_position"]
    scored = to_pandas(queries.flight_phase_scoring(spark, dataset_dir)).sort_values(
        sort_key
    )
    centroids = scored.groupby("phase").first().filter(like="centre_").values

    def compute_centroid_distances(reports):
        offsets = reports[feature_columns].values[:, None] - centroids
        return np.linalg.norm(
            offsets / training_reports[feature_columns].values.std(axis=0), axis=2
        )

    expected_distances = compute_centroid_distances(new_reports.sort_values(sort_key))
    assert scored.phase.tolist() == expected_distances.argmin(axis=1).tolist()
    assert np.allclose(scored.distance, expected_distances.min(axis=1))
    assert np.mean(compute_centroid_distances(training_reports).min(axis=1) ** 2) <= 1.5


def test_no_outliers_are_flagged_when_features_are_collinear(spark):
    one_report_per_window = (
        make_report(
            "a", 300 * n, velocity=0.1 * n, baro_altitude=n**2, vertical_rate=n % 3
        )
        for n in range(40)
    )
    features_df = flight_features(frame(spark, one_report_per_window))
    scored_df = outliers.OutlierModel.fit(features_df).score(features_df)
    assert values(scored_df, "score", "is_outlier") == [(None, False)] * 40


def test_phase_clusters_converge_and_are_compact(spark, datasets):
    clustered = to_pandas(queries.flight_phase_clusters(spark, datasets["sf0.01"]))
    points = clustered[list(phases.FEATURE_COLUMNS)].values
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(clustered.phase) == set(range(5))
    centroids = np.array(
        [points[clustered.phase == phase].mean(axis=0) for phase in range(5)]
    )
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == clustered.phase).mean() >= 0.97
    assert ((points - centroids[clustered.phase]) ** 2).sum() <= 0.5 * (points**2).sum()


@pytest.mark.parametrize(
    "speeds", [[1.0], [1.0, 2.0, 3.0], [1.0, 1.001, 1.002, 1.003, 300.0]]
)
def test_low_cardinality_input_gets_one_phase_per_distinct_point(spark, speeds):
    rows = [make_report("a", i, velocity=speed) for i, speed in enumerate(speeds * 3)]
    reports_df = frame(
        spark,
        [
            *rows,
            make_report("b", 0, on_ground=None),
            make_report("c", 0, velocity=None),
        ],
    )
    assignments = values(
        phases.PhaseModel.fit(reports_df).assign(reports_df), "velocity", "phase"
    )
    assert assignments == sorted(
        [(speed, phase) for phase, speed in enumerate(speeds)] * 3
    )


def test_saved_models_score_catalog_tables(spark, datasets, tmp_path):
    input_tables = (tables.SILVER, tables.LABELS, tables.AIRPORTS)
    catalog = Catalog(
        spark,
        str(tmp_path),
        {t: export_path(datasets["sf0.01"], t) for t in input_tables},
    )
    refresh_features(catalog)
    fleet_size = refresh_current_flights(catalog)
    models.train_models(catalog, DEFAULT_CUTOFF)

    metrics = load_quality_metrics(catalog, delay.MODEL_NAME)
    assert (
        metrics["mean_absolute_error"] <= 0.8 * metrics["baseline_mean_absolute_error"]
    )
    assert len(load_model(catalog, phases.MODEL_NAME, phases.PhaseModel).centres) == 5

    models.score_features(catalog)
    assert np.mean(
        values(catalog.read(tables.OUTLIER_SCORES), "score")
    ) == pytest.approx(5)
    assert models.score_fleet(catalog) == fleet_size
    outlook = to_pandas(catalog.read(tables.FLEET_OUTLOOK))
    assert outlook.risk.between(0, 1).all()
    assert outlook.predicted_delay.nunique() > fleet_size / 2
