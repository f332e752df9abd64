"""Explain every growth prediction as a base value plus one contribution per feature."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, arrow_udf, avg, expr, inline, lit

from crescendo.functions.sql import double, double_array_literal
from crescendo.models.shapley import Leaf, shapley_values
from crescendo.operators.skew import repartition_by_keys
from crescendo.operators.vectors import VECTOR_COLUMN
from crescendo.plans.features import load_training
from crescendo.plans.regression import MODEL_FOLDER, create_standard_model
from crescendo.session import map_concurrently
from crescendo.sources import storage
from crescendo.sources.sinks import (
    records_to_dataframe,
    write_records_csv,
    write_parquet,
)

EXPLAINED_MODELS = {"ridge": "ridge_regression", "boosted": "gradient_boosting"}
EXPLANATION_SCHEMA = (
    "artist_id bigint, seq bigint, feature string, value double, "
    + ", ".join(
        f"{model}_base double, {model}_contribution double"
        for model in EXPLAINED_MODELS
    )
)


def explain_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute exact Shapley values for every prediction of the ridge and gradient-boosted growth models.

    Writes the contributions as a Parquet table alongside both models, and ranks each model's features by mean
    absolute contribution.
    """
    training_set = load_training(spark, data_dir)
    output_path = storage.output_folder(spark, output_dir, "explanations")
    if not training_set.split.n_train:
        return records_to_dataframe(spark, [], EXPLANATION_SCHEMA)
    ridge, boosted = map_concurrently(
        lambda name: create_standard_model(name).fit(training_set.train),
        EXPLAINED_MODELS.values(),
    )
    ridge.save(spark, storage.join_path(output_path, "ridge", MODEL_FOLDER))
    boosted.save(spark, storage.join_path(output_path, "boosted", MODEL_FOLDER))
    leaves = boosted.saved_leaves(
        spark, storage.join_path(output_path, "boosted", MODEL_FOLDER)
    )

    features_df = repartition_by_keys(
        training_set.rows.select("artist_id", "seq", VECTOR_COLUMN),
        ["artist_id", "seq"],
    )
    feature_structs = arrays_zip(
        lit(training_set.features).alias("feature"),
        ridge.scaling.vector().alias("value"),
        expr(double_array_literal(ridge.weights)).alias("weight"),
        _compute_shapley_values(leaves).alias("boosted_contribution"),
    )
    contributions_df = features_df.select(
        "artist_id", "seq", inline(feature_structs)
    ).selectExpr(
        "artist_id",
        "seq",
        "feature",
        "value",
        f"{double(ridge.intercept)} AS ridge_base",
        "weight * value AS ridge_contribution",
        f"{double(boosted.middle + sum(leaf.expected for leaf in leaves))} AS boosted_base",
        "boosted_contribution",
    )
    contributions_df = write_parquet(
        contributions_df, storage.join_path(output_path, "contributions.parquet")
    )
    _write_rankings(contributions_df, output_path)
    return contributions_df


def _compute_shapley_values(leaves: list[Leaf]) -> Column:
    def explain_batch(vectors: pa.Array) -> pa.Array:
        values = shapley_values(
            leaves, vectors.flatten().to_numpy().reshape(len(vectors), -1)
        )
        return pa.ListArray.from_arrays(
            np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel()
        )

    return arrow_udf(explain_batch, "array<double>")(VECTOR_COLUMN)


def _write_rankings(contributions_df: DataFrame, folder: str) -> None:
    mean_exprs = (
        avg(F.abs(f"{model}_contribution")).alias(model) for model in EXPLAINED_MODELS
    )
    importances = contributions_df.groupBy("feature").agg(*mean_exprs).collect()
    for model in EXPLAINED_MODELS:
        ranked = enumerate(
            sorted((-row[model], row.feature) for row in importances), start=1
        )
        records = (
            {"rank": rank, "feature": name, "mean_contribution": -neg_importance}
            for rank, (neg_importance, name) in ranked
        )
        path = storage.join_path(folder, model, "feature_ranking.csv")
        write_records_csv(
            contributions_df.sparkSession,
            path,
            "rank int, feature string, mean_contribution double",
            records,
        )
