"""Retrain the growth model every quarter, and score each week with the model version active at the time."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, date_format, lit, trunc

from crescendo.models import load_model
from crescendo.models.linear import LinearModel
from crescendo.operators.evaluation import compute_grouped_metrics
from crescendo.operators.features import derive_features, select_features
from crescendo.operators.frames import drop_null_rows
from crescendo.operators.moments import compute_block_moments
from crescendo.operators.skew import LookupTable
from crescendo.operators.training import LABEL, TrainingExamples
from crescendo.operators.vectors import VECTOR_COLUMN, pack_features
from crescendo.plans.panel import load_panel
from crescendo.plans.regression import create_standard_model
from crescendo.plans.streams import ROW_ID_COLUMNS
from crescendo.sources import storage
from crescendo.sources.sinks import (
    read_document,
    records_to_dataframe,
    write_json_document,
    write_records_csv,
    write_parquet,
)

TRAINING_FILE = "training.json"
VERSION_SCHEMA = (
    "version string, n_train bigint, first_train_week string, last_train_week string,"
    " n bigint, rmse double, mae double, r2 double"
)


def walk_forward_retraining(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each quarter's weekly growth using a ridge model and feature scaling fitted on all earlier quarters.

    Each version is saved under ``versions``, and ``versions.csv`` lists its training period and out-of-sample
    metrics. A rerun into the same folder reuses completed versions and trains only the missing ones.
    """
    folder = storage.output_folder(spark, output_dir, "retraining")
    panel = load_panel(spark, data_dir)
    feature_set = select_features(panel)
    features_df = pack_features(
        drop_null_rows(
            derive_features(panel, feature_set),
            [feature_set.target, *feature_set.features],
        ),
        feature_set.features,
    )
    version = date_format(trunc("week_date", "week"), "yyyy-'Q'Q").alias("version")
    df = storage.checkpoint(
        features_df.select(
            *ROW_ID_COLUMNS,
            version,
            col(feature_set.target).alias(LABEL),
            VECTOR_COLUMN,
        )
    )
    quarters = sorted(
        df.groupBy("version")
        .agg(F.min("week").alias("first"), F.max("week").alias("last"))
        .collect()
    )
    paths = {
        quarter.version: storage.join_path(folder, "versions", quarter.version)
        for quarter in quarters[1:]
    }
    _train_missing_versions(df, feature_set.features, quarters, paths)

    versions = [
        {
            "version": name,
            **read_document(spark, storage.join_path(path, TRAINING_FILE)),
            **_get_linear_params(load_model(spark, path)),
        }
        for name, path in paths.items()
    ]
    schema = "version string, n_train bigint, centres array<double>, slopes array<double>, intercept double"
    terms_sql = (
        f"transform({VECTOR_COLUMN}, (value, at) -> (value - centres[at]) * slopes[at])"
    )
    scored_df = (
        LookupTable(records_to_dataframe(spark, versions, schema), ["version"])
        .join(df)
        .selectExpr(
            *ROW_ID_COLUMNS,
            "version",
            "n_train",
            LABEL,
            f"aggregate({terms_sql}, intercept, (total, term) -> total + term) AS y_pred",
        )
    )
    predictions_df = write_parquet(
        scored_df, storage.join_path(folder, "predictions.parquet")
    )
    metrics_by_version = {
        row.version: row.asDict()
        for row in compute_grouped_metrics(predictions_df, ["version"]).collect()
    }
    version_records = [
        entry | metrics_by_version[entry["version"]] for entry in versions
    ]
    write_records_csv(
        spark,
        storage.join_path(folder, "versions.csv"),
        VERSION_SCHEMA,
        version_records,
    )
    return predictions_df


def _train_missing_versions(
    df: DataFrame,
    features: Sequence[str],
    quarters: Sequence[Row],
    paths: dict[str, str],
) -> None:
    """Fit the missing model versions from cumulative sums of per-quarter moments, computed in a single pass.

    A version's training metadata file is written last and serves as its completion marker.
    """
    spark = df.sparkSession
    version_names = [quarter.version for quarter in quarters]
    missing_versions = [
        name
        for name, path in paths.items()
        if not storage.exists(spark, storage.join_path(path, TRAINING_FILE))
    ]
    if not missing_versions:
        return
    quarter_index = array_position(lit(version_names), col("version")) - 1
    cumulative_moments = list(
        accumulate(
            compute_block_moments(
                df, features, [LABEL], quarter_index, len(version_names)
            )
        )
    )
    for name in missing_versions:
        previous_index = version_names.index(name) - 1
        train_examples = TrainingExamples(
            df.where(col("version") < name),
            features,
            moments=cumulative_moments[previous_index],
        )
        create_standard_model("ridge_regression").fit(train_examples).save(
            spark, paths[name]
        )
        train_period = {
            "first_train_week": quarters[0]["first"],
            "last_train_week": quarters[previous_index]["last"],
        }
        write_json_document(
            spark,
            storage.join_path(paths[name], TRAINING_FILE),
            {"n_train": train_examples.n, **train_period},
        )


def _get_linear_params(model: LinearModel) -> dict[str, Any]:
    slopes = np.divide(model.weights, model.scaling.scales).tolist()
    return {
        "centres": model.scaling.centres,
        "slopes": slopes,
        "intercept": model.intercept,
    }
