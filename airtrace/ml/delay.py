"""Predict a flight's delay from its aircraft's latest complete feature window."""

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, percentile_approx

from airtrace.ml.features import join_features_as_of
from airtrace.ml.linear import LinearModel, clip_feature, missing_indicator
from airtrace.ml.store import save_model
from airtrace.session import materialize
from airtrace.sources.catalog import Catalog

MODEL_NAME = "delay"

_FEATURES = {
    "speed": clip_feature("avg_velocity", 0, 300),
    "top_speed": clip_feature("max_velocity", 0, 300),
    "altitude": clip_feature("avg_altitude", 0, 13000),
    "climb": clip_feature("avg_vertical_rate", 0, 20),
    "descent": clip_feature("-avg_vertical_rate", 0, 20),
    "positions": clip_feature("position_count", 0, 6),
    "lacks_speed": missing_indicator("avg_velocity"),
    "lacks_altitude": missing_indicator("avg_altitude"),
}


def build_delay_examples(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Join labels to the model's features, using no data after `label_ts` to avoid leakage."""
    feature_exprs = (f"{expr} AS {name}" for name, expr in _FEATURES.items())
    return join_features_as_of(labels, features).selectExpr(
        *labels.columns, *feature_exprs
    )


def predict_delays(model: LinearModel, examples: DataFrame) -> DataFrame:
    return examples.select(
        "label_id",
        "icao24",
        "label_ts",
        "delay_minutes",
        model.value().alias("predicted_delay"),
    )


def train_delay_model(
    catalog: Catalog, labels: DataFrame, features: DataFrame, cutoff: datetime
) -> DataFrame:
    """Fit on the labels before `cutoff`, save the model, and return predictions for the rest.

    The saved metrics are the holdout mean absolute error of the model and of a baseline that
    predicts the training mean.
    """
    examples = materialize(build_delay_examples(labels, features))
    is_training = col("label_ts") < cutoff
    training = examples.filter(is_training).filter("delay_minutes IS NOT NULL")
    mean_delay, clip_bounds = training.agg(
        avg("delay_minutes"), percentile_approx("delay_minutes", [0.01, 0.98])
    ).first()

    model = LinearModel(0.0, {})
    if mean_delay is not None:
        # Winsorize the label, since least squares is sensitive to the few extreme delays.
        winsorized = training.selectExpr(
            "*", f"{clip_feature('delay_minutes', *clip_bounds)} AS label"
        )
        model = LinearModel.fit(
            LinearRegression(solver="normal", regParam=0.01), winsorized, _FEATURES
        )

    predictions = predict_delays(model, examples.filter(~is_training))
    metrics = predictions.selectExpr(
        "avg(abs(delay_minutes - predicted_delay)) AS mean_absolute_error",
        f"avg(abs(delay_minutes - {mean_delay or 0.0!r}D)) AS baseline_mean_absolute_error",
    ).first()
    save_model(catalog, MODEL_NAME, model, metrics.asDict())
    return predictions
