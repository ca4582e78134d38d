"""Score an aircraft's maintenance risk from its flight and reporting history."""

import math
from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airtrace.ml.features import join_features_as_of
from airtrace.ml.linear import LinearModel, clip_feature, missing_indicator
from airtrace.ml.store import save_model
from airtrace.session import materialize
from airtrace.sources.catalog import Catalog

MODEL_NAME = "maintenance"

# Wear shows up over many flights as low climb rates and transponder dropouts, so each feature is
# a cumulative average over all of the aircraft's windows to date, ignoring nulls.
_BASELINE_FEATURES = {
    "usual_positions": "least(position_count, 6)",
    "usual_climb": "IF(avg_vertical_rate BETWEEN 3 AND 25, avg_vertical_rate, NULL)",
    "usual_descent": "IF(avg_vertical_rate BETWEEN -25 AND -3, -avg_vertical_rate, NULL)",
    "usual_cruise": "IF(avg_altitude > 4000 AND avg_velocity <= 400, avg_velocity, NULL)",
}
_FEATURES = {
    **{name: clip_feature(name, 0, 400) for name in _BASELINE_FEATURES},
    **{f"lacks_{name}": missing_indicator(name) for name in _BASELINE_FEATURES},
}


def build_maintenance_examples(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Join labels to the model's features, using no data after `label_ts` to avoid leakage."""
    window_spec = "PARTITION BY icao24 ORDER BY feature_ts ROWS UNBOUNDED PRECEDING"
    running_avgs = (
        f"avg({expr}) OVER ({window_spec}) AS {name}"
        for name, expr in _BASELINE_FEATURES.items()
    )
    history = features.selectExpr("icao24", "feature_ts", *running_avgs)
    feature_exprs = (f"{expr} AS {name}" for name, expr in _FEATURES.items())
    return join_features_as_of(labels, history).selectExpr(
        *labels.columns, *feature_exprs
    )


def predict_risks(model: LinearModel, examples: DataFrame) -> DataFrame:
    return examples.select(
        "label_id",
        "icao24",
        "label_ts",
        "needs_maintenance",
        model.probability().alias("risk"),
    )


def train_maintenance_model(
    catalog: Catalog, labels: DataFrame, features: DataFrame, cutoff: datetime
) -> DataFrame:
    """Fit on the labels before `cutoff`, save the model, and return risk scores for the rest.

    The saved metric is the holdout area under the ROC curve.
    """
    examples = materialize(build_maintenance_examples(labels, features))
    is_training = col("label_ts") < cutoff
    labeled = _with_label(examples)
    count_rows = labeled.groupBy(is_training, "label").count().collect()
    class_counts = {
        (in_training, label): count for in_training, label, count in count_rows
    }
    num_negative, num_positive = (
        class_counts.get((True, label), 0) for label in (0, 1)
    )

    model = LinearModel(math.log((num_positive + 1) / (num_negative + 1)), {})
    if num_negative and num_positive:
        # Logistic regression via iteratively reweighted least squares, which needs few passes.
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=0.001, tol=1e-3
        )
        model = LinearModel.fit(estimator, labeled.filter(is_training), _FEATURES)

    risks = predict_risks(model, examples.filter(~is_training))
    auc = None
    if (False, 0) in class_counts and (False, 1) in class_counts:
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
            _with_label(risks)
        )
    save_model(catalog, MODEL_NAME, model, {"area_under_roc": auc})
    return risks


def _with_label(df: DataFrame) -> DataFrame:
    labeled = df.filter("needs_maintenance IS NOT NULL")
    return labeled.selectExpr("*", "double(needs_maintenance) AS label")
