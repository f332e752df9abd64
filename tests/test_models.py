"""Tests for the model interface and each model type, using small synthetic datasets."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from crescendo.models import (
    NotFittedError,
    create_model,
    load_model,
    model_names,
    register_model,
    registry,
)
from crescendo.models.classifiers import Classifier
from crescendo.models.clustering import with_clusters
from crescendo.models.linear import Ridge
from crescendo.operators.training import TrainingExamples
from tests.compare import assert_same_rows, column

FEATURES = ["a", "b", "copy_of_a", "constant"]


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=300), rng.normal(size=300)
    amount = 3 * a - b + rng.normal(scale=0.3, size=300)
    grade = np.array(["left", "right", "up"])[np.argmax([-a, a, b + 0.3], axis=0)]
    return pd.DataFrame(
        {
            "seq": range(300),
            "a": a,
            "b": 1e6 * b + 1e8,
            "copy_of_a": a,
            "constant": 0.1,
            "amount": amount,
            "grade": grade,
        }
    )


def make_examples(spark, pdf: pd.DataFrame, label) -> TrainingExamples:
    return TrainingExamples(spark.createDataFrame(pdf.assign(y_true=label)), FEATURES)


def standardise_features(pdf: pd.DataFrame) -> np.ndarray:
    non_constant = pdf[FEATURES[:3]]
    return np.column_stack(
        [
            (non_constant - non_constant.mean()) / non_constant.std(ddof=0),
            np.zeros(len(pdf)),
        ]
    )


def make_fast_model(name: str):
    model = create_model(name)
    return (
        model.set_options(n_estimators=4) if "n_estimators" in model.options else model
    )


@pytest.mark.parametrize("name", model_names())
def test_model_fits_and_predictions_match_after_reload(spark, table, tmp_path, name):
    model = make_fast_model(name)
    is_classifier = isinstance(model, Classifier)
    df = make_examples(spark, table, table["grade" if is_classifier else "amount"]).rows
    model.fit(TrainingExamples(df.where("seq < 220"), FEATURES)).save(
        spark, str(tmp_path / "model")
    )
    assert (
        model.evaluate(df.where("seq >= 220")).first()[
            "accuracy" if is_classifier else "r2"
        ]
        > 0.7
    )
    assert model.importances()["constant"] == 0

    with_null_df = df.withColumn("b", expr("IF(seq = 0, NULL, b)"))
    predictions = column(
        load_model(spark, str(tmp_path / "model")).predict(with_null_df), "y_pred"
    )
    assert predictions == column(model.predict(with_null_df), "y_pred")
    assert [prediction is None for prediction in predictions] == [True] + [False] * 299


def test_unknown_names_and_options_are_rejected():
    with pytest.raises(ValueError, match="Unknown model"):
        create_model("crystal_ball")
    with pytest.raises(ValueError, match="has no options"):
        create_model("ridge_regression", depth=3)


def test_get_and_set_options():
    model = create_model("xgboost", n_estimators=50).set_options(max_depth=4)
    assert [
        model.options[name] for name in ("n_estimators", "max_depth", "learning_rate")
    ] == [50, 4, 0.3]


def test_unfitted_model_raises_on_predict_and_save(spark, tmp_path):
    with pytest.raises(NotFittedError):
        Ridge().predict(spark.range(1))
    with pytest.raises(NotFittedError):
        Ridge().save(spark, str(tmp_path))


def test_registered_models_are_created_by_name(monkeypatch):
    monkeypatch.setattr(registry, "_MODELS", dict(registry._MODELS))

    @register_model
    class CustomRidge(Ridge):
        name = "cautious"

    assert isinstance(create_model("cautious"), CustomRidge)


@pytest.mark.parametrize("n_rows", [300, 2])
def test_least_squares_returns_minimum_norm_solution(spark, table, n_rows):
    train_pdf = table.head(n_rows)
    model = create_model("linear_regression").fit(
        make_examples(spark, train_pdf, train_pdf["amount"])
    )
    expected = np.linalg.lstsq(
        standardise_features(train_pdf),
        train_pdf["amount"] - train_pdf["amount"].mean(),
        rcond=1e-7,
    )[0]
    np.testing.assert_allclose(model.weights, expected, atol=1e-9)


def test_svm_minimises_regularised_hinge_loss(spark, table):
    labels = np.where(table["amount"] > 1, 1, -1)
    model = create_model("svm").fit(make_examples(spark, table, labels))
    design = np.column_stack([standardise_features(table), np.ones(len(table))])

    def objective(coefficients: np.ndarray) -> float:
        return (
            np.maximum(0, 1 - labels * (design @ coefficients)).sum()
            + coefficients[:-1] @ coefficients[:-1] / 2
        )

    coefficients, min_objective = np.zeros(5), np.inf
    for step in range(1, 20_000):
        violations = labels * (design @ coefficients) < 1
        coefficients -= (
            np.append(coefficients[:-1], 0) - labels[violations] @ design[violations]
        ) / (step + 100)
        min_objective = min(min_objective, objective(coefficients))
    assert objective(model.parts[0]) == pytest.approx(min_objective, rel=0.01)


@pytest.mark.parametrize("name", ["svm", "gradient_boosting", "logistic_regression"])
def test_classifier_trained_on_single_class_predicts_that_class(spark, table, name):
    examples = make_examples(spark, table.head(3), "only")
    assert (
        column(create_model(name).fit(examples).predict(examples.rows), "y_pred")
        == ["only"] * 3
    )


@pytest.mark.parametrize(
    "name",
    ["random_forest_regressor", "gradient_boosting_regressor", "lasso_regression"],
)
def test_regressor_fits_single_row(spark, table, name):
    examples = make_examples(spark, table.head(1), 2.5)
    assert column(
        make_fast_model(name).fit(examples).predict(examples.rows), "y_pred"
    ) == [2.5]


def test_random_forest_is_independent_of_partitioning(spark, table):
    df = make_examples(spark, table, table["amount"]).rows
    forests = (
        make_fast_model("random_forest_regressor").fit(
            TrainingExamples(train_df, FEATURES)
        )
        for train_df in (df, df.repartition(3))
    )
    assert_same_rows(*(forest.predict(df) for forest in forests), tolerance=0)


@pytest.mark.parametrize(
    ("points", "clusters"),
    [([0.0] * 200 + [1, 2, 3, 4], 5), ([1, 1, 2, 2, 3], 3), ([7, 7], 1)],
)
def test_cluster_count_is_capped_by_distinct_points(spark, points, clusters):
    df = spark.createDataFrame(
        [(seq, float(x)) for seq, x in enumerate(points)], "seq int, x double"
    )
    cluster_ids = column(with_clusters(df, ["x"], 5, "cluster"), "cluster")
    assert cluster_ids == sorted(cluster_ids, reverse=True)
    assert set(cluster_ids) == set(range(1, clusters + 1))
