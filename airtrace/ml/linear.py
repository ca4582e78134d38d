"""Linear models: fitted by MLlib, and kept as named weights that score inside any query."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr


@dataclass(frozen=True)
class LinearModel:
    """An intercept, and one weight per input column."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, estimator: Estimator, examples: DataFrame, inputs: Sequence[str]
    ) -> Self:
        """Fit an MLlib linear estimator. The `inputs` must have no nulls."""
        assembler = VectorAssembler(inputCols=list(inputs), outputCol="features")
        fitted = estimator.fit(assembler.transform(examples))
        weights = fitted.coefficients.toArray().tolist()
        return cls(fitted.intercept, dict(zip(inputs, weights, strict=True)))

    def value(self) -> Column:
        terms = [f"{weight!r}D * {name}" for name, weight in self.weights.items()]
        return expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def probability(self) -> Column:
        return 1 / (1 + exp(-self.value()))


def clip_feature(measure: str, low: float, high: float) -> str:
    """A model input: the measure with spikes cut off, and 0 where it is missing."""
    return f"double(least(greatest(coalesce({measure}, 0), {low}), {high}))"


def missing_indicator(measure: str) -> str:
    """A model input that lets missing values have a weight of their own."""
    return f"double({measure} IS NULL)"
