"""Test the random forest implementation for deep trees or large inputs on small synthetic datasets."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from crescendo.models import create_model, large_forest, load_model
from crescendo.models.tree_splits import LEAF, Splitter
from crescendo.models.trees import SMALL_FOREST_ROWS_SETTING
from crescendo.operators.training import TrainingExamples
from tests.compare import column


@pytest.fixture(scope="module")
def examples(spark) -> TrainingExamples:
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(400, 3)), columns=list("abc")).assign(
        seq=range(400), constant=1.0
    )
    pdf["y_true"] = (
        50 + 3 * pdf["a"] + np.abs(pdf["b"]) + rng.normal(scale=0.5, size=400)
    )
    return TrainingExamples(spark.createDataFrame(pdf), ["a", "b", "c", "constant"])


@pytest.fixture
def many_rows(spark):
    """Yield a function that lowers the row threshold for the large-scale code path for one test."""
    yield lambda: spark.conf.set(SMALL_FOREST_ROWS_SETTING, 100)
    spark.conf.unset(SMALL_FOREST_ROWS_SETTING)


def make_deep_forest(**options):
    return create_model(
        "random_forest_regressor", **{"n_estimators": 5, "max_depth": 30, **options}
    )


@pytest.mark.parametrize(("min_leaf", "max_depth"), [(1, 30), (4, 30), (1, 3)])
def test_every_split_minimises_squared_error(min_leaf, max_depth):
    rng = np.random.default_rng(1)
    bins = rng.integers(0, 8, (300, 4), np.uint8)
    labels = rng.uniform(-1, 1, 300)
    weights = rng.integers(1, 4, 300)
    splitter = Splitter(8, min_leaf)
    tree, means, gains, depth = splitter.grow(
        bins, labels, weights.astype(float), max_depth
    )

    def squared_error(rows: np.ndarray) -> float:
        return labels[rows].var() * len(rows) if len(rows) >= min_leaf else np.inf

    def split_rows(rows: np.ndarray, split: int) -> list[np.ndarray]:
        left_mask = bins[rows, split // 8] <= split % 8
        return [rows[left_mask], rows[~left_mask]]

    nodes = [(np.repeat(np.arange(300), weights), 0)]
    leaves = []
    for node, (split, (rows, level)) in enumerate(zip(tree, nodes, strict=True)):
        min_error = min(
            sum(map(squared_error, split_rows(rows, candidate)))
            for candidate in range(32)
        )
        if split == LEAF:
            assert level == max_depth or min_error == np.inf
            assert (splitter.leaves(tree, bins[rows]) == node).all()
            leaves.append(rows)
        else:
            assert sum(map(squared_error, split_rows(rows, split))) == pytest.approx(
                min_error, abs=1e-6
            )
            nodes += [(child_rows, level + 1) for child_rows in split_rows(rows, split)]
    assert depth == nodes[-1][1] <= max_depth
    np.testing.assert_allclose(means, [labels[rows].mean() for rows in leaves])
    assert gains.sum() == pytest.approx(
        squared_error(nodes[0][0]) - sum(map(squared_error, leaves))
    )


@pytest.mark.parametrize("max_depth", [0, 3, 7, 30])
def test_columnar_traversal_matches_row_wise_traversal(max_depth):
    rng = np.random.default_rng(2)
    splitter = Splitter(8, 1)
    bins = rng.integers(0, 8, (2000, 4), np.uint8)
    tree, *_ = splitter.grow(bins, bins.sum(axis=1) / 28, np.ones(2000), max_depth)
    np.testing.assert_array_equal(
        splitter.leaves_by_column(tree, bins.T), splitter.leaves(tree, bins)
    )


def test_deep_forest_is_trained_and_saved_in_size_bounded_branches(
    spark, examples, limits, tmp_path
):
    limits(group_rows=150)
    model = make_deep_forest().fit(examples)
    model.save(spark, f"{tmp_path}/model")
    branches = spark.read.parquet(f"{tmp_path}/model/branches").collect()
    assert len(branches) >= 15 and max(len(branch.means) for branch in branches) <= 150
    assert sum(len(branch.means) for branch in branches) == pytest.approx(
        5 * 400 * (1 - 1 / np.e), rel=0.05
    )
    metrics = model.fit_figures(examples)
    assert metrics["train_r2"] > 0.97 and metrics["depth"] > 10
    assert (
        list(model.importances()) == ["a", "b", "c", "constant"]
        and model.importances()["constant"] == 0
    )

    with_null_df = examples.rows.withColumn("b", expr("IF(seq = 0, NULL, b)"))
    predictions = column(
        load_model(spark, f"{tmp_path}/model").predict(with_null_df).orderBy("seq"),
        "y_pred",
    )
    assert predictions == column(model.predict(with_null_df).orderBy("seq"), "y_pred")
    assert [prediction is None for prediction in predictions] == [True] + [False] * 399


def test_distributed_splits_match_single_task_splits(examples, limits):
    """With this minimum leaf size, some nodes are too small to split but too large for a single task."""
    baseline = make_deep_forest(min_samples_leaf=40).fit(examples)
    limits(group_rows=60)
    partitioned = make_deep_forest(min_samples_leaf=40).fit(
        TrainingExamples(examples.rows.repartition(3), examples.features)
    )
    expected, actual = (
        column(model.predict(examples.rows).orderBy("seq"), "y_pred")
        for model in (baseline, partitioned)
    )
    assert actual == pytest.approx(expected, rel=1e-12)
    assert partitioned.importances() == pytest.approx(baseline.importances())


def test_deep_forest_fits_single_row(examples):
    single_row = TrainingExamples(examples.rows.where("seq = 0"), examples.features)
    assert column(
        make_deep_forest().fit(single_row).predict(single_row.rows), "y_pred"
    ) == column(single_row.rows, "y_true")


def test_deep_forest_streaming_predictions_match_batch(spark, examples, tmp_path):
    model = make_deep_forest().fit(examples)
    df = examples.rows.withColumn("b", expr("IF(seq = 0, NULL, b)"))
    df.write.parquet(f"{tmp_path}/rows")
    writer = model.predict(
        spark.readStream.schema(df.schema).parquet(f"{tmp_path}/rows")
    ).writeStream
    writer.trigger(availableNow=True).start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/log"
    ).awaitTermination()
    expected = column(model.predict(df).orderBy("seq"), "y_pred")
    assert (
        column(spark.read.parquet(f"{tmp_path}/out").orderBy("seq"), "y_pred")
        == expected
    )


def test_shallow_forest_on_large_input_takes_one_pass_per_level(
    spark, examples, many_rows, limits, monkeypatch, tmp_path
):
    def fit_forest():
        return create_model(
            "random_forest_regressor", n_estimators=20, max_depth=3, min_samples_leaf=20
        ).fit(examples)

    small = fit_forest()
    many_rows()
    expected = column(fit_forest().predict(examples.rows), "y_pred")
    limits(group_rows=100)
    calls, best_splits = [], large_forest._best_splits
    monkeypatch.setattr(
        large_forest,
        "_best_splits",
        lambda *args: calls.append(args) or best_splits(*args),
    )
    fit_forest().save(spark, f"{tmp_path}/model")
    model = load_model(spark, f"{tmp_path}/model")
    assert len(calls) == 3 and model.large.branches.isEmpty()
    assert column(model.predict(examples.rows), "y_pred") == pytest.approx(
        expected, rel=1e-12
    )
    assert model.fit_figures(examples) == pytest.approx(
        small.fit_figures(examples), abs=0.01
    )
