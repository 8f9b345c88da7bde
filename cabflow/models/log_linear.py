"""Log-linear regression for positive targets with multiplicative effects, such as durations and prices."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.sources.filesystem import Folder, materialize

_MODEL_FILE = "model.json"

# Just enough L2 regularization to tolerate constant or collinear features.
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class LogLinearModel:
    """Predicts ``exp(intercept + sum of weight * feature)``, clamped to ``[least, most]``.

    Fitting in log space approximates the median, which limits the effect of outliers from faulty
    meters. Features map names to SQL expressions. True is encoded as 1, and false and null as 0.
    """

    intercept: float
    weights: dict[str, float]
    least: float
    most: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        input_cols: Sequence[str],
        features: Mapping[str, str],
        label: Column,
        bounds: tuple[float, float],
    ) -> "LogLinearModel":
        """Fit the model on features derived from ``input_cols``, which should have low cardinality.

        Rows are pre-aggregated by the input columns. Weighting each group by its row count gives
        the same least-squares solution as the raw rows. If ``df`` is empty, the model predicts the
        geometric mean of its bounds.
        """
        aggregated = materialize(
            df.groupBy(*input_cols).agg(
                F.count("*").alias("size"), F.avg(F.log(label)).alias("label")
            )
        )
        if aggregated.isEmpty():
            return cls(math.log(math.prod(bounds)) / 2, {}, *bounds)
        vector = array_to_vector(
            F.expr(f"array({', '.join(map(_double_or_zero, features.values()))})")
        )
        regression = LinearRegression(
            solver="normal", regParam=_RIDGE_PENALTY, weightCol="size"
        )
        fitted = regression.fit(aggregated.withColumn("features", vector))
        weights = dict(zip(features, fitted.coefficients.toArray().tolist()))
        return cls(fitted.intercept, weights, *bounds)

    def predict(self, features: Mapping[str, str]) -> Column:
        """Return the prediction as a column expression for batch or streaming DataFrames."""
        terms = (
            f"{weight}d * {_double_or_zero(features[name])}"
            for name, weight in self.weights.items()
        )
        estimate = F.exp(F.expr(" + ".join([f"{self.intercept}d", *terms])))
        return F.least(F.greatest(estimate, F.lit(self.least)), F.lit(self.most))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as JSON to a directory, which must not already contain a model."""
        Folder(spark, path).write_text(_MODEL_FILE, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogLinearModel":
        return cls(**json.loads(Folder(spark, path).read_text(_MODEL_FILE)))


def log_miles(miles: Column) -> Column:
    """Return ``log1p(miles)`` as a model input, quantized to steps of about one percent."""
    return F.rint(F.log1p(miles) * 100) / 100


def _double_or_zero(feature: str) -> str:
    return f"coalesce(double({feature}), 0d)"
