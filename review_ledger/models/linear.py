"""Linear models as column expressions, so that scoring is plain Spark SQL."""

from collections.abc import Mapping

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit


def fit(
    estimator: Estimator, examples: DataFrame, features: Mapping[str, Column]
) -> Model:
    """Fit an MLlib estimator on features computed from the columns of `examples`."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return estimator.fit(assembler.transform(examples.withColumns(dict(features))))


def linear_score(model: Model, features: Mapping[str, Column]) -> Column:
    """Return the fitted model's intercept plus the weighted sum of its features."""
    terms = (
        value * float(weight)
        for value, weight in zip(features.values(), model.coefficients)
    )
    return sum(terms, lit(model.intercept))
