"""Detect outlier feature rows by their Mahalanobis distance from the overall mean."""

from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

MODEL_NAME = "outliers"

FEATURE_COLUMNS = (
    "avg_velocity",
    "max_velocity",
    "avg_altitude",
    "max_altitude",
    "avg_vertical_rate",
)

# Chi-squared critical value: 0.1% of rows would exceed it if the five features were jointly normal.
OUTLIER_THRESHOLD = 20.515

# A correlation matrix with an eigenvalue below this is numerically singular.
_SINGULARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class OutlierModel:
    """Feature means and a whitening matrix that yields uncorrelated, unit-variance deviations.

    `whitening` is None if the covariance matrix is not invertible.
    """

    means: list[float | None]
    whitening: list[list[float]] | None

    @classmethod
    def fit(cls, features: DataFrame) -> Self:
        """Estimate means and population covariance in one aggregation."""
        pairs = combinations_with_replacement(FEATURE_COLUMNS, 2)
        means, upper_triangle = (
            _drop_incomplete_rows(features)
            .selectExpr(
                f"array({', '.join(f'avg({name})' for name in FEATURE_COLUMNS)})",
                f"array({', '.join(f'coalesce(covar_pop({a}, {b}), 0)' for a, b in pairs)})",
            )
            .first()
        )
        covariance = np.zeros((len(FEATURE_COLUMNS), len(FEATURE_COLUMNS)))
        covariance[np.triu_indices(len(FEATURE_COLUMNS))] = upper_triangle
        return cls(means, _whitening_matrix(covariance + np.triu(covariance, 1).T))

    def score(
        self, features: DataFrame, threshold: float = OUTLIER_THRESHOLD
    ) -> DataFrame:
        """Score each row with no missing features by its squared Mahalanobis distance."""
        score_sql = "double(NULL)"
        if self.whitening is not None:
            score_sql = " + ".join(
                f"pow({self._component(row)}, 2)" for row in self.whitening
            )
        return _drop_incomplete_rows(features).selectExpr(
            "icao24",
            "feature_ts",
            f"{score_sql} AS score",
            f"coalesce(score > {threshold}D, false) AS is_outlier",
        )

    def _component(self, weights: list[float]) -> str:
        terms = zip(weights, FEATURE_COLUMNS, self.means, strict=True)
        return " + ".join(
            f"{weight!r}D * ({name} - {mean!r}D)" for weight, name, mean in terms
        )


def _drop_incomplete_rows(features: DataFrame) -> DataFrame:
    return features.dropna(subset=list(FEATURE_COLUMNS))


def _whitening_matrix(covariance: np.ndarray) -> list[list[float]] | None:
    """Return the whitening matrix, or None if the covariance is singular or not finite.

    Decomposes the correlation matrix so that feature scales cannot make it appear singular.
    """
    stddevs = np.sqrt(np.diag(covariance))
    if not (np.isfinite(covariance).all() and stddevs.all()):
        return None
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    if eigenvalues.min() < _SINGULARITY_TOLERANCE:
        return None
    return ((eigenvectors / np.sqrt(eigenvalues)).T / stddevs).tolist()
