"""Cross-validation, hyperparameter tuning and feature selection jobs for the linear growth model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crescendo.models.linear import Lasso
from crescendo.models.selection import (
    METRICS,
    cross_validate,
    eliminate_features,
    summarize_folds,
    search_ridge_penalty,
)
from crescendo.plans.features import load_training
from crescendo.plans.regression import MODEL_FOLDER, RIDGE_ALPHA, create_standard_model
from crescendo.sources import storage
from crescendo.sources.sinks import records_to_dataframe, write_json_document

RIDGE_PENALTIES = (0.1, 1.0, 10.0, 100.0, 1000.0)
LASSO_PENALTY = 0.001
NUM_SELECTED_FEATURES = 15


def ridge_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the ridge model on five expanding-window folds, returning per-fold and summary metrics."""
    folds = cross_validate(
        create_standard_model("ridge_regression"), load_training(spark, data_dir)
    )
    summary = summarize_folds(folds)
    metrics_ddl = ", ".join(f"{name} double" for name in (*METRICS, *summary))
    records = ({**fold, **summary} for fold in folds)
    return records_to_dataframe(
        spark, records, f"fold int, n_train bigint, n_validation bigint, {metrics_ddl}"
    )


def ridge_penalty_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alphas: Sequence[float] = RIDGE_PENALTIES,
) -> DataFrame:
    """Select the ridge penalty by time-series cross-validation, then refit, test and save the best model."""
    training = load_training(spark, data_dir)
    trials = []
    if training.split.folds:
        trials, best_model = search_ridge_penalty(training, alphas)
        best_model.save(
            spark,
            storage.join_path(
                storage.output_folder(spark, output_dir, "penalty_search"), MODEL_FOLDER
            ),
        )
    schema = "alpha double, cv_rmse_mean double, cv_rmse_std double, is_best boolean, test_rmse double"
    return records_to_dataframe(spark, trials, schema).withColumn(
        "alpha", col("alpha").cast("decimal(5,1)")
    )


def lasso_growth_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alpha: float = LASSO_PENALTY,
) -> DataFrame:
    """Fit a lasso model to weekly growth and return its sparse weights. Nonzero weights mark the selected features."""
    training, weights = load_training(spark, data_dir), {}
    if training.split.n_train:
        model = Lasso(alpha=alpha).fit(training.train)
        model.save(
            spark,
            storage.join_path(
                storage.output_folder(spark, output_dir, model.name), MODEL_FOLDER
            ),
        )
        weights = {
            **dict(zip(model.features, model.weights.tolist())),
            "intercept": model.intercept,
        }
    records = (
        {"feature": name, "weight": weight, "selected": weight != 0}
        for name, weight in weights.items()
    )
    return records_to_dataframe(
        spark, records, "feature string, weight double, selected boolean"
    )


def recursive_feature_elimination(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep: int = NUM_SELECTED_FEATURES,
) -> DataFrame:
    """Select features by repeatedly refitting and dropping the least important. Write the selected names as JSON."""
    training, eliminated, selected_weights = load_training(spark, data_dir), [], {}
    if training.split.n_train:
        eliminated, selected_weights = eliminate_features(
            training.train, keep, RIDGE_ALPHA
        )
        folder = storage.output_folder(spark, output_dir, "elimination")
        write_json_document(
            spark,
            storage.join_path(folder, "kept_features.json"),
            list(selected_weights),
        )
    records = [
        {"feature": name, "removed_in_round": step}
        for step, name in enumerate(eliminated, start=1)
    ]
    records += [
        {"feature": name, "weight": weight} for name, weight in selected_weights.items()
    ]
    return records_to_dataframe(
        spark, records, "feature string, removed_in_round int, weight double"
    )
