"""Generalised linear models, fitted with Spark ML and applied as column expressions."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.workspace import checkpoint

_RIDGE_PENALTY = 1e-3

# Partial sums are merged in nondeterministic order. Rounding keeps floating-point noise out of predictions.
_DECIMALS = 8


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per named feature."""

    intercept: float
    weights: Mapping[str, float]

    def terms(self, features: Mapping[str, Column]) -> Column:
        """Return the weighted sum of the given features, which may be a subset, excluding the intercept."""
        return sum(
            (feature * self.weights[name] for name, feature in features.items()),
            F.lit(0.0),
        )


def fit(
    rows: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    family: str,
    offset: Column | None = None,
) -> LinearModel | None:
    """Fit a ``gaussian`` or ``binomial`` model on non-null inputs. Return ``None`` if the label never varies.

    ``offset`` is a term with a fixed coefficient of 1 and is not included in the returned model.
    """
    columns = {
        **features,
        "label": label,
        "offset": F.lit(0) if offset is None else offset,
    }
    numeric_df = rows.select(
        *(column.cast("double").alias(name) for name, column in columns.items())
    )
    examples = checkpoint(numeric_df, varies=F.expr("min(label) < max(label)"))
    if not examples.metrics["varies"]:
        return None
    training_df = examples.rows.select(
        array_to_vector(F.array(*features)).alias("features"), "label", "offset"
    )
    model = GeneralizedLinearRegression(
        family=family, regParam=_RIDGE_PENALTY, tol=1e-4, offsetCol="offset"
    ).fit(training_df)
    weights = {
        name: round(float(weight), _DECIMALS)
        for name, weight in zip(features, model.coefficients)
    }
    return LinearModel(round(model.intercept, _DECIMALS), weights)
