"""Fit, save and apply generalised linear models whose features are column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, col, lit

from orderstrata.sources.folders import materialize

RIDGE_PENALTY = 1e-4


def fit(
    examples: DataFrame, features: Sequence[Column], family: str, model_dir: str
) -> None:
    """Fit a model to the ``label`` column of ``examples``, weighted by ``weight``, and save it.

    Two neutral examples act as a weak prior, so the fit succeeds with little or no history.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        array_repeat(lit(0.0), len(features)).alias("features"),
        col("id").cast("double").alias("label"),
        lit(0.5).alias("weight"),
    )
    assembled = examples.select(
        _as_array(features).alias("features"), "label", "weight"
    )
    # Materialize because the solver makes several passes over the training data.
    training = materialize(assembled.unionByName(prior))
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=RIDGE_PENALTY
    )
    estimator.fit(training.withColumn("features", array_to_vector("features"))).save(
        model_dir
    )


def predict(
    df: DataFrame, features: Sequence[Column], model_dir: str, output_col: str
) -> DataFrame:
    """Add the saved model's prediction to ``df`` as ``output_col``."""
    model = GeneralizedLinearRegressionModel.load(model_dir).setPredictionCol(
        output_col
    )
    assembled = df.withColumn("features", array_to_vector(_as_array(features)))
    return model.transform(assembled).drop("features")


def _as_array(features: Sequence[Column]) -> Column:
    return array(*(feature.cast("double") for feature in features))
