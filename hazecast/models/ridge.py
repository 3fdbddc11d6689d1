"""Ridge regression on standardised features, shared by all cities."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.numbers import double_literal
from hazecast.models.base import PREDICTION, JsonPersistenceMixin
from hazecast.models.dataset import LABEL, Scaling, TrainingSet, as_vector
from hazecast.schemas import FEATURES

PENALTY = 1.0


@dataclass(frozen=True)
class Ridge(JsonPersistenceMixin):
    """Minimises the sum of squared errors plus ``PENALTY`` times the sum of squared weights."""

    name: ClassVar[str] = "ridge"

    features: tuple[str, ...]
    scaling: dict[str, Scaling]
    weights: dict[str, float]

    @classmethod
    def fit(cls, data: TrainingSet) -> "Ridge":
        """Fit by solving the normal equations, which Spark aggregates in one pass.

        Spark minimises the mean squared error and scales its penalty by the label's standard deviation. With a
        standardised label, a penalty of ``PENALTY / n`` therefore matches this model's objective exactly.
        """
        scaling = data.scaling
        weights = dict.fromkeys(data.features, 0.0)
        nonconstant_features = [name for name in data.features if scaling[name].std]
        if nonconstant_features and scaling[LABEL].std:
            train_df = data.train.select(
                as_vector(
                    scaling[name].standardized(name) for name in nonconstant_features
                ).alias("features"),
                F.expr(scaling[LABEL].standardized(LABEL)).alias("label"),
            )
            estimator = LinearRegression(
                solver="normal",
                regParam=PENALTY / data.holdout.train_rows,
                standardization=False,
            )
            coefficients = (
                estimator.fit(train_df).coefficients.toArray() * scaling[LABEL].std
            )
            weights.update(zip(nonconstant_features, coefficients.tolist()))
        return cls(data.features, scaling, weights)

    @property
    def intercept(self) -> float:
        return self.scaling[LABEL].mean

    def unscaled(self) -> tuple[list[float], float]:
        """Return the coefficients for all 25 features in their original units, and the matching intercept."""
        coefficients = {
            name: weight / self.scaling[name].std
            for name, weight in self.weights.items()
            if weight
        }
        offset = sum(
            coefficient * self.scaling[name].mean
            for name, coefficient in coefficients.items()
        )
        return [
            coefficients.get(name, 0.0) for name in FEATURES
        ], self.intercept - offset

    def predict(self, df: DataFrame) -> DataFrame:
        terms = (
            f"{double_literal(self.weights[name])} * {self.scaling[name].standardized(name)}"
            for name in self.features
        )
        return df.selectExpr(
            "*",
            f"{double_literal(self.intercept)} + {' + '.join(terms)} AS {PREDICTION}",
        )

    def importances(self) -> dict[str, float]:
        return {name: abs(self.weights[name]) for name in self.features}
