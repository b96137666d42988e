"""Model fitting and held-out evaluation with Spark ML.

Training, scoring and error metrics are distributed: features are
assembled by column expressions, models are fitted by Spark ML's
distributed optimisers, and errors are grouped aggregates over the scored
test rows. Only the fitted coefficients and a few metric values reach the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def numeric_features(exprs: dict[str, Column]) -> dict[str, Column]:
    """Numeric feature columns with NULL read as 0 (each model also gets a
    flag telling it where a value was missing)."""
    out = {}
    for name, expr in exprs.items():
        out[name] = F.coalesce(expr.cast("double"), F.lit(0.0))
        out[f"{name}_missing"] = expr.isNull().cast("double")
    return out


def regression_pipeline(numeric: Sequence[str], coded: Sequence[str], label: str,
                        text: Sequence[str] = (), loss: str = "squaredError", reg: float = 0.0) -> Pipeline:
    """Linear regression on numeric columns plus one-hot categories.

    ``coded`` columns already hold small non-negative category numbers
    (hour, weekday, zone id, payment code) and are one-hot encoded
    directly; ``text`` columns are indexed first, all in one pass. Unseen
    categories at scoring time fall into an extra slot.
    """
    stages = []
    categories = list(coded)
    if text:
        stages.append(StringIndexer(inputCols=list(text), outputCols=[f"{c}_idx" for c in text],
                                    handleInvalid="keep"))
        categories += [f"{c}_idx" for c in text]
    if categories:
        stages.append(OneHotEncoder(inputCols=categories, outputCols=[f"{c}_vec" for c in categories],
                                    handleInvalid="keep", dropLast=False))
    stages.append(VectorAssembler(inputCols=list(numeric) + [f"{c}_vec" for c in categories],
                                  outputCol="features", handleInvalid="keep"))
    stages.append(LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction",
                                   loss=loss, regParam=reg, maxIter=100,
                                   solver="l-bfgs" if loss == "huber" else "auto"))
    return Pipeline(stages=stages)


def holdout_errors(scored: DataFrame, label: str, baseline: float) -> DataFrame:
    """One row of test errors of the model and of a constant baseline:
    ``n, rmse, baseline_rmse, mae, baseline_mae``."""
    err = F.col("prediction") - F.col(label)
    base = F.lit(baseline) - F.col(label)
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sqrt(F.avg(base * base)).alias("baseline_rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(F.abs(base)).alias("baseline_mae"),
    )


def kmeans_clusters(features: DataFrame, input_cols: Sequence[str], k: int, seed: int = 7) -> DataFrame:
    """Assign each row to one of ``k`` clusters of its feature vector."""
    assembled = VectorAssembler(inputCols=list(input_cols), outputCol="features").transform(features)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=50).fit(assembled)
    return model.transform(assembled).drop("features")
