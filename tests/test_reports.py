"""Tests for reports on saved results and predictions, using small synthetic runs."""

from __future__ import annotations

import json
import math

import pandas as pd
import pytest

from crescendo.plans import predictions
from crescendo.sources.schemas import SAVED_PREDICTIONS, SAVED_RESULTS
from tests.compare import column
from tests.tables import write_tables


def entry(r2, rmse=1.0, **importances):
    importance_records = [
        {"feature": feature, "importance": value}
        for feature, value in importances.items()
    ]
    return {
        "test_metrics": {"r2": r2, "rmse": rmse},
        "cv_scores": {"r2_mean": 0.5, "r2_std": 0.25},
        "feature_importance": importance_records,
    }


@pytest.fixture(scope="module")
def results_dir(tmp_path_factory) -> str:
    models = {
        "Lasso": entry(0.7, 2.0, a=0.5, b=None),
        "lasso": entry(0.7, 2.0, b=0.25),
        "random_forest": {
            "is_multihorizon": True,
            "horizons": {"4w": entry(0.75, a=1), "1w": entry(-0.1)},
        },
        "rank": entry(math.nan, 3.0, c=0.125),
        "bare": {"test_metrics": {"rmse": 1.0}},
        "hollow": {"is_multihorizon": True},
    }
    valid_json = json.dumps(
        {
            "config": {"include_cumulative_features": True},
            "data_summary": {"n_weeks": 9},
            "models": models,
        },
        indent=2,
    )
    # All documents except the first are deliberately malformed or empty.
    documents = {
        "whole": valid_json,
        "cut": valid_json[:-2],
        "none": None,
        "blank": "",
        "list": "[]",
        "no_models": '{"models": {}}',
    }
    rows = [
        {"run_name": name, "results_json": text} for name, text in documents.items()
    ]
    return write_tables(tmp_path_factory.mktemp("results"), {SAVED_RESULTS: rows})


def test_ab_winner_requires_significant_difference_on_shared_weeks(spark, tmp_path):
    errors_by_model = {
        "close": [1, 1, 1],
        "far": [2, 2, 2],
        "erratic": [0, 3],
        "lone": [9],
    }
    rows = [
        {
            "run_name": "r",
            "model": model,
            "artist_id": artist_id,
            "week": "2021-W01",
            "y_true": 0.0,
            "y_pred": error,
        }
        for model, errors in errors_by_model.items()
        for artist_id, error in enumerate(errors)
    ]
    pairs_df = predictions.model_ab_test(
        spark, write_tables(tmp_path, {SAVED_PREDICTIONS: rows + rows[:1]})
    )
    actual_df = pairs_df.where("model_a = 'close'").select(
        "model_b", "n_shared", "mean_diff", "std_error", "winner"
    )
    expected = [
        ("erratic", 2, -3.5, 4.5, None),
        ("far", 3, -3, 0, "close"),
        ("lone", 1, -80, None, None),
    ]
    assert sorted(map(tuple, actual_df.collect())) == list(map(pytest.approx, expected))


@pytest.mark.parametrize("job", [predictions.weekly_errors])
def test_missing_input_path_raises(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError):
        job(spark, f"{tmp_path}/nowhere")


def write_saved_predictions(output_dir, pairs) -> str:
    key = {"run_name": "run", "model": "model", "artist_id": 1, "week": "2021-W01"}
    return write_tables(
        output_dir,
        {
            SAVED_PREDICTIONS: [
                {**key, "y_true": y_true, "y_pred": y_pred} for y_true, y_pred in pairs
            ]
        },
    )


def test_constant_labels_and_residuals(spark, tmp_path):
    input_dir = write_saved_predictions(
        tmp_path, [(0.1, 0.0)] * 3 + [(math.nan, 1.0), (5.0, None)]
    )
    errors = predictions.artist_errors(spark, input_dir).first()
    assert (errors.n, errors.r2) == (3, None) and errors.mae <= errors.rmse
    assert (
        column(predictions.residual_histogram(spark, input_dir), "n", "bin")
        == [0] * 25 + [3] + [0] * 24
    )


def test_metrics_handle_classes_missing_from_predictions_or_labels(spark, tmp_path):
    input_dir = write_saved_predictions(
        tmp_path, [(-0.2, -0.9), (-1.0, 0.0), (0.5, 0.9), (2.5, 1e300)]
    )
    assert predictions.classification_metrics(spark, input_dir).first()[
        2:
    ] == pytest.approx((4, 3, 0.5, 0.625, 0.5, 0.5))
