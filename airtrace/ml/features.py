"""Windowed speed, altitude and climb features per aircraft, with as-of joins and drift metrics.

A feature row is timestamped with its window's start, so it is only available one window later.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from airtrace.functions.time import HOUR, MINUTE, floor_time, shift_time
from airtrace.operators.windows import time_windows
from airtrace.session import materialize

WINDOW_SECONDS = 5 * MINUTE

REPORT_COLUMNS = (
    "icao24",
    "time_position",
    "velocity",
    "baro_altitude",
    "vertical_rate",
)

DRIFT_BIN_WIDTHS = {"max_velocity": 25, "max_altitude": 1000, "position_count": 1}

_AGGREGATIONS = {
    "avg_velocity": ("avg", "velocity"),
    "max_velocity": ("max", "velocity"),
    "avg_altitude": ("avg", "baro_altitude"),
    "max_altitude": ("max", "baro_altitude"),
    "avg_vertical_rate": ("avg", "vertical_rate"),
    "position_count": ("count", "*"),
}


def flight_features(
    reports: DataFrame, length: int = WINDOW_SECONDS, slide: int | None = None
) -> DataFrame:
    """Aggregate reports per aircraft and non-empty window. Tumbling windows support streaming."""
    windows = time_windows(
        reports, "time_position", ["icao24"], _AGGREGATIONS, length, slide
    )
    return windows.selectExpr("icao24", "window_start AS feature_ts", *_AGGREGATIONS)


def join_features_as_of(
    labels: DataFrame, features: DataFrame, length: int = WINDOW_SECONDS
) -> DataFrame:
    """Join each label to its aircraft's latest feature row whose window ended by `label_ts`.

    Labels in the same window match the same row, so the lookup runs on distinct windows. This
    limits skew: an aircraft has at most two rows per time window, regardless of its label count.
    """
    join_keys = ["icao24", "known_at"]
    keyed_labels = labels.withColumn("known_at", floor_time("label_ts", length))
    keyed_features = features.select(
        "icao24",
        shift_time("feature_ts", length).alias("known_at"),
        expr("struct(* EXCEPT (icao24)) AS features"),
    )
    window_spec = "PARTITION BY icao24 ORDER BY known_at, features IS NULL ROWS UNBOUNDED PRECEDING"
    latest_features = (
        keyed_features.unionByName(
            keyed_labels.select(*join_keys).distinct(), allowMissingColumns=True
        )
        .selectExpr("*", f"last(features) IGNORE NULLS OVER ({window_spec}) AS newest")
        .filter("features IS NULL")
    )
    return keyed_labels.join(latest_features, join_keys, "left").select(
        *labels.columns, "newest.*"
    )


def compute_feature_drift(
    features: DataFrame, bin_widths: Mapping[str, float] = DRIFT_BIN_WIDTHS
) -> DataFrame:
    """Compute the total variation distance between each feature's hourly and overall histograms.

    Both distributions sum to 1, so the distance equals the sum of the positive differences
    (hourly minus overall), and bins that are empty in an hour need no rows.
    """
    stack_args = ", ".join(
        f"'{name}', floor({name} / {width})" for name, width in bin_widths.items()
    )
    hourly = materialize(
        features.select(
            floor_time("feature_ts", HOUR).alias("hour_start"),
            expr(f"stack({len(bin_widths)}, {stack_args}) AS (feature_name, bin)"),
        )
        .filter("bin IS NOT NULL")
        .groupBy("hour_start", "feature_name", "bin")
        .count()
    )
    overall = (
        hourly.groupBy("feature_name", "bin")
        .agg(F.sum("count").alias("total"))
        .selectExpr(
            "*", "total / sum(total) OVER (PARTITION BY feature_name) AS overall_share"
        )
    )
    return (
        hourly.join(overall, ["feature_name", "bin"])
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY hour_start, feature_name) AS value_count",
        )
        .groupBy("hour_start", "feature_name", "value_count")
        .agg(expr("sum(greatest(count / value_count - overall_share, 0)) AS drift"))
    )
