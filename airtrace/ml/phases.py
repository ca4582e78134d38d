"""Cluster airborne reports into flight phases with k-means.

Standard k-means would scan the reports dozens of times. Here they are first aggregated into a
coarse grid of bounded size, which gives initial centroids that converge in two or three passes.
"""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit, sqrt, struct

MODEL_NAME = "phases"

FEATURE_COLUMNS = ("velocity", "baro_altitude", "vertical_rate")
_SCALED_COLUMNS = tuple(f"scaled_{name}" for name in FEATURE_COLUMNS)
_CENTROID_COLUMNS = ("centre_velocity", "centre_altitude", "centre_vertical_rate")

# Four cells per standard deviation, clipped at +/-5 standard deviations: at most 41^3 cells.
_CELLS_PER_UNIT = 4
_GRID_UNITS = 5

Centroids = list[list[float]] | np.ndarray


@dataclass(frozen=True)
class PhaseModel:
    """Per-feature standardization parameters and the phase centroids in standardized units."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls,
        reports: DataFrame,
        num_phases: int = 5,
        tolerance: float = 0.01,
        max_iter: int = 100,
    ) -> Self:
        """Run k-means until the fraction of reports that would change phase is <= `tolerance`."""
        scaling_stats = _filter_airborne(reports).selectExpr(
            f"array({', '.join(f'coalesce(avg({col}), 0)' for col in FEATURE_COLUMNS)})",
            f"array({', '.join(f'coalesce(try_divide(1, stddev_pop({col})), 0)' for col in FEATURE_COLUMNS)})",
        )
        scaler = cls(*scaling_stats.first(), centres=[[0.0] * len(FEATURE_COLUMNS)])
        points = scaler._scaled(reports).select(*_SCALED_COLUMNS)
        clipped = (
            f"least(greatest({name}, -{_GRID_UNITS}), {_GRID_UNITS})"
            for name in _SCALED_COLUMNS
        )
        cell_keys = (F.expr(f"floor({_CELLS_PER_UNIT} * {expr})") for expr in clipped)
        weights, cell_means = _weighted_means(points, *cell_keys)
        if not len(weights):
            return scaler
        centroids = _fit_initial_centroids(cell_means, weights, num_phases)
        centroids = _run_lloyd_iterations(
            points, centroids, num_phases, tolerance, max_iter
        )
        return replace(scaler, centres=sorted(centroids.tolist()))

    def assign(self, reports: DataFrame) -> DataFrame:
        """Assign a `phase` to each airborne report with no missing features; 0 is the slowest."""
        return self._scaled(reports).select(
            "icao24",
            "time_position",
            *FEATURE_COLUMNS,
            _nearest_centroid(self.centres).alias("phase"),
        )

    def score(self, reports: DataFrame) -> DataFrame:
        """Return each report's phase, its centroid in original units and the scaled `distance`."""
        stddevs = [1 / scale if scale else 0.0 for scale in self.scales]
        unscaled_centroids = (np.array(self.centres) * stddevs + self.means).T.tolist()
        centroid_cols = zip(_CENTROID_COLUMNS, unscaled_centroids, strict=True)
        assigned = self._scaled(reports).withColumn(
            "phase", _nearest_centroid(self.centres)
        )
        return assigned.select(
            "icao24",
            "time_position",
            "phase",
            *(
                lit(values)[F.col("phase")].alias(name)
                for name, values in centroid_cols
            ),
            sqrt(F.expr(_min_squared_distance_sql(self.centres))).alias("distance"),
        )

    def _scaled(self, reports: DataFrame) -> DataFrame:
        columns = zip(
            FEATURE_COLUMNS, self.means, self.scales, _SCALED_COLUMNS, strict=True
        )
        return _filter_airborne(reports).selectExpr(
            "*",
            *(
                f"({col} - {mean!r}D) * {scale!r}D AS {alias}"
                for col, mean, scale, alias in columns
            ),
        )


def _filter_airborne(reports: DataFrame) -> DataFrame:
    return reports.filter(
        " AND ".join(
            ["NOT on_ground", *(f"{col} IS NOT NULL" for col in FEATURE_COLUMNS)]
        )
    )


def _squared_distances_sql(centroids: Centroids) -> list[str]:
    """Return SQL for the squared distance to each centroid."""
    return [
        " + ".join(
            f"pow({name} - {float(coord)!r}D, 2)"
            for name, coord in zip(_SCALED_COLUMNS, centroid)
        )
        for centroid in centroids
    ]


def _min_squared_distance_sql(centroids: Centroids) -> str:
    """Return SQL for the squared distance to the nearest centroid."""
    return f"least(double('inf'), {', '.join(_squared_distances_sql(centroids))})"


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the index of the nearest centroid."""
    when_clauses = (
        f"WHEN {distance} THEN {i}"
        for i, distance in enumerate(_squared_distances_sql(centroids))
    )
    return F.expr(
        f"CASE {_min_squared_distance_sql(centroids)} {' '.join(when_clauses)} END"
    )


def _weighted_means(
    points: DataFrame, *group_keys: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return the size and mean of each group, sorted by key.

    The result is collected to the driver, so the number of groups must be bounded.
    """
    summary = points.groupBy(*group_keys).agg(count("*"), *map(avg, _SCALED_COLUMNS))
    stats = np.array(sorted(summary.collect()), dtype=float).reshape(
        -1, len(summary.columns)
    )
    return stats[:, len(group_keys)], stats[:, len(group_keys) + 1 :]


def _run_lloyd_iterations(
    points: DataFrame,
    centroids: np.ndarray,
    num_phases: int,
    tolerance: float,
    max_iter: int,
) -> np.ndarray:
    """Run Lloyd's algorithm on all points, reseeding empty clusters at the farthest point."""
    for _ in range(max_iter):
        sizes, means = _weighted_means(points, _nearest_centroid(centroids))
        if len(sizes) < num_phases:
            farthest_agg = F.max(
                struct(F.expr(_min_squared_distance_sql(means)), *_SCALED_COLUMNS)
            )
            max_squared_distance, *farthest_point = points.agg(farthest_agg).first()[0]
            if max_squared_distance < 1e-24:
                return means
            means = np.vstack([means, farthest_point])
        else:
            num_reassigned = points.filter(
                _nearest_centroid(centroids) != _nearest_centroid(means)
            ).count()
            if num_reassigned <= tolerance * sizes.sum():
                break
        centroids = means
    return centroids


def _fit_initial_centroids(
    cells: np.ndarray,
    weights: np.ndarray,
    num_phases: int,
    num_restarts: int = 8,
    num_iter: int = 30,
) -> np.ndarray:
    """Run weighted k-means++ on the grid cells and return the centroids with the lowest inertia."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids, sampling_weights = cells[:0], weights
        while len(centroids) < num_phases and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(num_iter):
            assignments = squared_distances(centroids).argmin(axis=1)
            member_weights = weights * (assignments == np.unique(assignments)[:, None])
            centroids = (
                member_weights @ cells / member_weights.sum(axis=1, keepdims=True)
            )
        return centroids

    candidates = (run_kmeans() for _ in range(num_restarts))
    return min(
        candidates,
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )
