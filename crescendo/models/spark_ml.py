"""Adapters for using Spark ML estimators on DataFrames with feature arrays."""

from __future__ import annotations

import threading

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, col, expr, lit, when

from crescendo.operators.training import TrainingExamples
from crescendo.operators.vectors import VECTOR_COLUMN
from crescendo.session import MAX_CONCURRENT_ACTIONS

# Thread pools for models and folds are nested, so a shared semaphore limits the total number of concurrent fits.
_FIT_SEMAPHORE = threading.BoundedSemaphore(MAX_CONCURRENT_ACTIONS)


def fit_estimator(
    estimator: Estimator, examples: TrainingExamples, features: Column, label: Column
) -> Transformer:
    """Fit an estimator on the shared ``examples.layout``. ``features`` is an array derived from the feature vector."""
    df = examples.layout.select(
        array_to_vector(features).alias("features"), label.cast("double").alias("label")
    )
    with _FIT_SEMAPHORE:
        return estimator.fit(df)


def has_all_features() -> Column:
    """Return a predicate that is true when a row's feature vector contains no nulls."""
    return expr(f"forall({VECTOR_COLUMN}, _x -> _x IS NOT NULL)")


def with_model_output(
    df: DataFrame,
    model: Transformer,
    features: Column,
    output_param: str,
    output_col: str,
) -> DataFrame:
    """Add one output of a fitted model, such as ``predictionCol``, as ``output_col``; null if a feature is missing."""
    disabled_outputs = dict.fromkeys(
        ("predictionCol", "rawPredictionCol", "probabilityCol"), ""
    )
    columns = {"featuresCol": "_vector", **disabled_outputs, output_param: output_col}
    param_map = {
        model.getParam(key): column
        for key, column in columns.items()
        if model.hasParam(key)
    }
    filled = when(has_all_features(), features).otherwise(
        array_repeat(lit(0.0), model.numFeatures)
    )
    scored_df = model.transform(
        df.withColumn("_vector", array_to_vector(filled)), param_map
    )
    return scored_df.withColumn(
        output_col, when(has_all_features(), col(output_col))
    ).drop("_vector")
