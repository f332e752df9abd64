"""Jobs that fit, save and apply individual regression models."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from crescendo.models import Model, create_model, load_model
from crescendo.models.base import SEED
from crescendo.models.selection import METRICS, SPLITS, evaluate_splits
from crescendo.operators.features import (
    CUMULATIVE_OPTIONS,
    GROWTH_OPTIONS,
    LEAKY_CUMULATIVE_OPTIONS,
    FeatureOptions,
    derive_features,
    select_features,
)
from crescendo.operators.frames import drop_null_rows
from crescendo.operators.training import LABEL, TrainingSet
from crescendo.plans.features import load_training
from crescendo.plans.panel import load_panel
from crescendo.plans.streams import HORIZONS, ROW_ID_COLUMNS
from crescendo.session import map_concurrently, run_concurrently
from crescendo.sources import storage
from crescendo.sources.feeds import read_path
from crescendo.sources.saved_runs import PREDICTIONS_FILE, RESULTS_FILE
from crescendo.sources.sinks import (
    records_to_dataframe,
    write_csv,
    write_json_document,
    write_records_csv,
    write_parquet,
)

log = logging.getLogger(__name__)

RIDGE_ALPHA = 10.0

# Regressors compared in a run. Maps the name used in results to the model type and its options.
STANDARD_MODELS = {
    "linear_regression": ("linear_regression", {}),
    "ridge_regression": ("ridge_regression", {"alpha": RIDGE_ALPHA}),
    "random_forest": ("random_forest_regressor", {}),
    "gradient_boosting": ("gradient_boosting_regressor", {}),
}

MODEL_FOLDER = "model"
FEATURES_TABLE = "features.parquet"
FORECASTS_TABLE = "forecasts.parquet"
METRICS_FILE = "metrics.json"
IMPORTANCE_FILE = "feature_importance.csv"

FIT_SCHEMA = "n_features bigint, n_train bigint, n_test bigint"
SCORE_SCHEMA = ", ".join(
    f"{split}_{metric} double" for split in SPLITS for metric in METRICS
)


@dataclass(frozen=True)
class Fit:
    """A model fitted on the train split, with its predictions for all rows and its metrics per split."""

    model: Model
    predictions: DataFrame
    scores: dict[str, float | None]


def create_standard_model(name: str, seed: int = SEED, **overrides: Any) -> Model:
    """Create a model from ``STANDARD_MODELS``, ignoring option overrides that are None or unsupported."""
    if name not in STANDARD_MODELS:
        raise ValueError(f"Unknown model {name!r}: choose from {list(STANDARD_MODELS)}")
    model_type, options = STANDARD_MODELS[name]
    model = create_model(model_type, **options)
    requested_options = {
        option: value
        for option, value in {"seed": seed, **overrides}.items()
        if value is not None
    }
    return model.set_options(
        **{
            option: requested_options[option]
            for option in requested_options.keys() & model.options.keys()
        }
    )


def get_fit_sizes(training: TrainingSet) -> dict[str, int]:
    """Return the feature count and the train and test row counts, matching ``FIT_SCHEMA``."""
    return {
        "n_features": len(training.features),
        "n_train": training.split.n_train,
        "n_test": training.split.n_test,
    }


def build_results_entry(model: Model, metrics: Mapping[str, Any]) -> dict[str, Any]:
    """Build a fitted model's results document entry from the output of ``get_fit_sizes`` and ``evaluate_splits``."""

    def get_split_metrics(split: str) -> dict[str, Any]:
        return {
            **{metric: metrics[f"{split}_{metric}"] for metric in METRICS},
            "n_samples": metrics[f"n_{split}"],
        }

    entry = {f"{split}_metrics": get_split_metrics(split) for split in SPLITS}
    return {
        "options": model.options,
        **entry,
        "feature_importance": model.top_features(),
    }


def fit_and_save(
    model: Model,
    training: TrainingSet,
    folder: str,
    keys: Sequence[str] = ROW_ID_COLUMNS,
) -> Fit:
    """Fit a regressor and write it to ``folder`` with its test predictions, top features and metrics."""
    spark = training.rows.sparkSession
    model.fit(training.train)

    def predict_and_evaluate() -> Fit:
        predictions_df = storage.checkpoint(
            model.predict(training.rows).select(*keys, "split", LABEL, "y_pred")
        )
        test_df = predictions_df.where("split = 'test'").drop("seq", "split")
        metrics, _ = run_concurrently(
            lambda: evaluate_splits(predictions_df),
            lambda: write_csv(test_df, storage.join_path(folder, PREDICTIONS_FILE)),
        )
        return Fit(model, predictions_df, metrics)

    fit, _ = run_concurrently(
        predict_and_evaluate,
        lambda: model.save(spark, storage.join_path(folder, MODEL_FOLDER)),
    )
    _write_importances(spark, model, folder)
    write_json_document(
        spark,
        storage.join_path(folder, METRICS_FILE),
        {**get_fit_sizes(training), **fit.scores},
    )
    log.info("%s: %s", model.name, fit.scores)
    return fit


def fit_and_predict_all(
    model: Model,
    training: TrainingSet,
    output_dir: str | None,
    keys: Sequence[str] = ROW_ID_COLUMNS,
) -> DataFrame:
    """Run ``fit_and_save`` and return predictions for all rows, or an empty DataFrame if the train split is empty."""
    if not training.split.n_train:
        return training.rows.select(
            *keys, "split", LABEL, col(LABEL).alias("y_pred")
        ).limit(0)
    folder = storage.output_folder(training.rows.sparkSession, output_dir, model.name)
    return fit_and_save(model, training, folder, keys).predictions


def fit_linear_growth_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit ordinary least squares to weekly growth and predict every prepared row."""
    return fit_and_predict_all(
        create_standard_model("linear_regression"),
        load_training(spark, data_dir, GROWTH_OPTIONS),
        output_dir,
    )


def fit_ridge_growth_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit ridge regression to weekly growth and predict every prepared row."""
    return fit_and_predict_all(
        create_standard_model("ridge_regression"),
        load_training(spark, data_dir, GROWTH_OPTIONS),
        output_dir,
    )


def forest_growth_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a random forest to weekly growth and predict every prepared row."""
    return fit_and_predict_all(
        create_standard_model("random_forest"),
        load_training(spark, data_dir, GROWTH_OPTIONS),
        output_dir,
    )


def boosted_growth_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit gradient-boosted trees to weekly growth and predict every prepared row."""
    return fit_and_predict_all(
        create_standard_model("gradient_boosting"),
        load_training(spark, data_dir, GROWTH_OPTIONS),
        output_dir,
    )


def fit_boosted_cumulative_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the deeper boosted regressor to next week's running total and predict every prepared row."""
    return fit_and_predict_all(
        create_model("xgboost"),
        load_training(spark, data_dir, CUMULATIVE_OPTIONS),
        output_dir,
    )


def rank_feature_importances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top 20 features by importance for each standard growth model, and write one CSV per model."""
    training = load_training(spark, data_dir)
    folder = storage.output_folder(spark, output_dir, "importances")

    def rank_features(name: str) -> list[dict[str, Any]]:
        model = create_standard_model(name).fit(training.train)
        _write_importances(spark, model, storage.join_path(folder, name))
        metadata = {"model": name, "kind": model.importance_kind}
        return [
            {**metadata, "rank": rank, **entry}
            for rank, entry in enumerate(model.top_features(), start=1)
        ]

    rankings = map_concurrently(
        rank_features, STANDARD_MODELS if training.split.n_train else ()
    )
    return records_to_dataframe(
        spark,
        (entry for ranking in rankings for entry in ranking),
        "model string, rank int, kind string, feature string, importance double",
    )


def train_forecaster(spark: SparkSession, data_dir: str, output_dir: str) -> bool:
    """Write the feature table for all panel rows, then fit and save a ridge model of the next running total.

    Returns False, with no model saved, if there are no complete rows to train on.
    """
    panel = load_panel(spark, data_dir)
    feature_set = select_features(panel, CUMULATIVE_OPTIONS)
    columns = (
        *ROW_ID_COLUMNS,
        f"{feature_set.target} AS target",
        *feature_set.features,
    )
    features_df = write_parquet(
        derive_features(panel, feature_set).selectExpr(*columns),
        storage.join_path(output_dir, FEATURES_TABLE),
    )
    training = TrainingSet.prepare(
        features_df, "target", feature_set.features, n_folds=0
    )
    if training.split.n_train:
        create_standard_model("ridge_regression").fit(training.train).save(
            spark, storage.join_path(output_dir, MODEL_FOLDER)
        )
    return training.split.n_train > 0


def score_features(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the feature table at ``data_dir`` with the model saved in ``model_dir``, skipping rows with null features.

    The output is written with ``y_pred`` in place of the feature columns.
    """
    model = load_model(spark, model_dir)
    forecasts_df = model.predict(
        drop_null_rows(read_path(spark, data_dir), model.features)
    ).drop(*model.features)
    return write_parquet(
        forecasts_df,
        storage.join_path(
            storage.output_folder(spark, output_dir, "forecasts"), FORECASTS_TABLE
        ),
    )


def save_and_score_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model of the next running total, reload it, and score every row with complete features."""
    folder = storage.output_folder(spark, output_dir, "forecaster")
    if not train_forecaster(spark, data_dir, folder):
        return records_to_dataframe(
            spark,
            [],
            "artist_id bigint, seq bigint, week string, has_target boolean, y_pred double",
        )
    forecasts_df = score_features(
        spark,
        storage.join_path(folder, FEATURES_TABLE),
        storage.join_path(folder, MODEL_FOLDER),
        folder,
    )
    return forecasts_df.select(
        *ROW_ID_COLUMNS, isnotnull("target").alias("has_target"), "y_pred"
    )


def evaluate_target_leakage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure how much target leakage from running total features inflates a model's metrics."""
    results = _compare_variants(
        spark,
        data_dir,
        {"clean": CUMULATIVE_OPTIONS, "leaky": LEAKY_CUMULATIVE_OPTIONS},
        output_dir,
    )
    records = ({"variant": variant, **metrics} for variant, metrics in results.items())
    return records_to_dataframe(
        spark, records, f"variant string, {FIT_SCHEMA}, {SCORE_SCHEMA}"
    )


def fit_multi_horizon_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Train, save and evaluate one running total model per forecast horizon, and write a combined results document."""
    variants = {
        f"{horizon}w": replace(CUMULATIVE_OPTIONS, horizon=horizon)
        for horizon in horizons
    }
    folder = storage.output_folder(spark, output_dir, "horizons")
    results = _compare_variants(spark, data_dir, variants, folder)
    entries = {
        name: metrics["entry"]
        for name, metrics in results.items()
        if "entry" in metrics
    }
    document = {
        "config": {
            "data_dir": str(data_dir),
            "output": folder,
            **asdict(CUMULATIVE_OPTIONS),
            "horizon": list(horizons),
        },
        "data_summary": {
            "n_features": max(
                (metrics["n_features"] for metrics in results.values()), default=0
            )
        },
        "models": {"ridge_regression": {"is_multihorizon": True, "horizons": entries}},
    }
    write_json_document(spark, storage.join_path(folder, RESULTS_FILE), document)
    records = (
        {"horizon": variants[name].horizon, **metrics}
        for name, metrics in results.items()
    )
    return records_to_dataframe(
        spark, records, f"horizon int, {FIT_SCHEMA}, {SCORE_SCHEMA}"
    )


def _compare_variants(
    spark: SparkSession,
    data_dir: str,
    variants: dict[str, FeatureOptions],
    output_dir: str | None,
) -> dict[str, dict[str, Any]]:
    """Fit, save and evaluate a ridge model per variant. Window features are computed once for all variants."""
    folder = storage.output_folder(spark, output_dir, "variants")
    panel = load_panel(spark, data_dir)
    feature_sets = {
        name: select_features(panel, options) for name, options in variants.items()
    }
    required_columns = dict.fromkeys(
        column
        for feature_set in feature_sets.values()
        for column in (feature_set.target, *feature_set.features)
    )
    shared_features = [
        column
        for column in required_columns
        if all(column in feature_set.features for feature_set in feature_sets.values())
    ]
    features_df = storage.checkpoint(
        drop_null_rows(
            derive_features(panel, *feature_sets.values()).selectExpr(
                *ROW_ID_COLUMNS, *required_columns
            ),
            shared_features,
        )
    )

    def fit_and_evaluate(name: str) -> dict[str, Any]:
        training = TrainingSet.prepare(
            features_df,
            feature_sets[name].target,
            feature_sets[name].features,
            n_folds=0,
        )
        if not training.split.n_train:
            return get_fit_sizes(training)
        model = create_standard_model("ridge_regression").fit(training.train)
        model.save(spark, storage.join_path(folder, name, MODEL_FOLDER))
        metrics = {
            **get_fit_sizes(training),
            **evaluate_splits(model.predict(training.rows)),
        }
        return {**metrics, "entry": build_results_entry(model, metrics)}

    return dict(zip(variants, map_concurrently(fit_and_evaluate, variants)))


def _write_importances(spark: SparkSession, model: Model, folder: str) -> None:
    write_records_csv(
        spark,
        storage.join_path(folder, IMPORTANCE_FILE),
        "feature string, importance double",
        model.top_features(),
    )
