"""Anomaly detection on reports, using fixed thresholds and per-altitude-band statistics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from airtrace.functions.time import HOUR, MINUTE, floor_time
from airtrace.operators.joins import lookup_join, prefilter_by_keys
from airtrace.operators.medians import histogram_medians
from airtrace.session import materialize
from airtrace.sources.tables import ANOMALY_FEED
from airtrace.tracks.ordering import BY_AIRCRAFT, MAX_SIGNAL_GAP

# Makes scores based on the median absolute deviation (MAD) comparable to standard z-scores.
_MAD_SCALE_FACTOR = 0.6745


@dataclass(frozen=True)
class AnomalyThresholds:
    """Inclusive upper bounds for normal values, in metres and metres per second."""

    altitude: float = 15000
    velocity: float = 400
    vertical_rate: float = 25

    @property
    def reasons(self) -> dict[str, str]:
        return {
            "too_high": f"baro_altitude > {self.altitude}D",
            "too_fast": f"velocity > {self.velocity}D",
            "steep_climb": f"vertical_rate > {self.vertical_rate}D",
            "steep_descent": f"vertical_rate < {-self.vertical_rate}D",
        }

    @property
    def exceeded(self) -> str:
        """SQL predicate for any exceeded threshold. Nulls neither trigger nor mask an anomaly."""
        return f"({' OR '.join(self.reasons.values())})"


DEFAULT_THRESHOLDS = AnomalyThresholds()


def anomalies(
    reports: DataFrame, thresholds: AnomalyThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return reports that exceed a threshold, in the anomaly feed schema. Supports streaming."""
    return reports.filter(thresholds.exceeded).selectExpr(*ANOMALY_FEED.columns)


def anomaly_rates(
    reports: DataFrame, thresholds: AnomalyThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count anomalous reports and aircraft per country and hour, with report counts by reason."""
    return (
        reports.groupBy(
            "origin_country", floor_time("time_position", HOUR).alias("hour_start")
        )
        .agg(
            count("*").alias("report_count"),
            *(
                expr(f"count_if({condition}) AS {reason}")
                for reason, condition in thresholds.reasons.items()
            ),
            expr(f"count_if({thresholds.exceeded}) AS anomaly_count"),
            expr(
                f"count(DISTINCT IF({thresholds.exceeded}, icao24, NULL)) AS anomalous_aircraft"
            ),
        )
        .selectExpr("*", "anomaly_count / report_count AS anomaly_rate")
    )


def anomaly_episodes(
    reports: DataFrame,
    thresholds: AnomalyThresholds = DEFAULT_THRESHOLDS,
    max_gap: int = MAX_SIGNAL_GAP,
) -> DataFrame:
    """Sessionize each aircraft's consecutive anomalous reports into one alert per episode.

    An episode ends at a normal report or a gap longer than `max_gap`.
    """
    aggregations = {
        "start_ts": ("min", "time_position"),
        "end_ts": ("max", "time_position"),
        "report_count": ("sum", "1"),
        "max_altitude": ("max", "baro_altitude"),
        "max_velocity": ("max", "velocity"),
        "max_abs_vertical_rate": ("max", "abs(vertical_rate)"),
    }
    label_expr = f"IF({thresholds.exceeded}, true, NULL)"
    return BY_AIRCRAFT.runs(reports, aggregations, label_expr, max_gap).drop("label")


def anomalies_in_context(
    reports: DataFrame,
    thresholds: AnomalyThresholds = DEFAULT_THRESHOLDS,
    lookback: int = 5 * MINUTE,
) -> DataFrame:
    """Enrich each anomaly with its aircraft's aggregates over the preceding `lookback` seconds."""
    sum_exprs = {
        "prior_count": "1",
        "prior_anomalies": f"IF({thresholds.exceeded}, 1, 0)",
        "altitude_sum": "baro_altitude",
        "altitude_count": "nvl2(baro_altitude, 1, 0)",
        "velocity_sum": "velocity",
        "velocity_count": "nvl2(velocity, 1, 0)",
    }
    report_cols = [
        "icao24",
        "time_position",
        "baro_altitude",
        "velocity",
        "vertical_rate",
    ]
    # Anomalies are rare, so most reports fall outside any lookback window and can skip the shuffle.
    bucketed = reports.selectExpr(
        *report_cols, f"floor(unix_seconds(time_position) / {lookback}) AS period"
    )
    lookback_keys = bucketed.filter(thresholds.exceeded).selectExpr(
        "icao24", "explode(array(period - 1, period)) AS period"
    )
    return (
        BY_AIRCRAFT.with_trailing_sums(
            prefilter_by_keys(bucketed, lookback_keys), sum_exprs, lookback
        )
        .filter(thresholds.exceeded)
        .selectExpr(
            *report_cols,
            "prior_count",
            "prior_anomalies",
            "try_divide(altitude_sum, altitude_count) AS prior_avg_altitude",
            "try_divide(velocity_sum, velocity_count) AS prior_avg_velocity",
        )
    )


def speed_outliers(
    reports: DataFrame, band_metres: int = 1000, threshold: float = 3.5
) -> DataFrame:
    """Return airborne reports whose speed is an outlier within their altitude band.

    `score` is the modified z-score of Iglewicz and Hoaglin. The median and the MAD are both exact
    and are computed from a single speed histogram, so the reports are scanned only twice.
    """
    airborne = reports.filter(
        "NOT on_ground AND velocity IS NOT NULL AND baro_altitude IS NOT NULL"
    ).selectExpr(
        "icao24",
        "time_position",
        f"floor(baro_altitude / {band_metres}) AS altitude_band",
        "velocity",
    )
    band_col = "altitude_band"
    histogram = materialize(
        airborne.groupBy(band_col, col("velocity").alias("value")).count()
    )
    medians = materialize(histogram_medians(histogram, band_col, "median_velocity"))
    deviations = histogram.join(medians, band_col).withColumn(
        "value", expr("abs(value - median_velocity)")
    )
    band_stats = materialize(
        medians.join(histogram_medians(deviations, band_col, "mad"), band_col).filter(
            "mad > 0"
        )
    )
    return (
        lookup_join(airborne, band_stats, [band_col])
        .selectExpr(
            *airborne.columns,
            "median_velocity",
            "mad",
            f"{_MAD_SCALE_FACTOR}D * (velocity - median_velocity) / mad AS score",
        )
        .filter(f"abs(score) > {threshold}D")
    )
