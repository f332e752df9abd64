"""Test large-scale gradient boosting against Spark ML on small synthetic datasets."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from crescendo.models import create_model, large_boosting, load_model
from crescendo.models.shapley import shapley_values
from crescendo.models.trees import SMALL_BOOSTING_ROWS_SETTING
from crescendo.operators.training import FIT_PARTITION_ROWS_SETTING, TrainingExamples
from tests.compare import column


@pytest.fixture(scope="module")
def examples(spark) -> TrainingExamples:
    """Build a dataset small enough for both implementations to bin without sampling. ``a`` is 0 in half the rows."""
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(600, 3)), columns=list("abc")).assign(
        seq=range(600), constant=1.0
    )
    pdf["a"] = pdf["a"].clip(lower=0)
    pdf["y_true"] = (
        50 + 3 * pdf["a"] + 2 * np.abs(pdf["b"]) + rng.normal(scale=0.5, size=600)
    )
    return TrainingExamples(spark.createDataFrame(pdf), ["a", "b", "c", "constant"])


@pytest.fixture
def many_rows(spark):
    """Yield a function that forces the large-scale code path and sets the rows per task for one test."""

    def force_large_path(task_rows: int = 1000) -> None:
        spark.conf.set(SMALL_BOOSTING_ROWS_SETTING, 0)
        spark.conf.set(FIT_PARTITION_ROWS_SETTING, task_rows)

    yield force_large_path
    spark.conf.unset(SMALL_BOOSTING_ROWS_SETTING)
    spark.conf.unset(FIT_PARTITION_ROWS_SETTING)


def make_boosting_model(**options):
    return create_model(
        "gradient_boosting_regressor",
        **{"n_estimators": 5, "min_samples_leaf": 10, **options},
    )


def test_large_boosting_matches_spark_ml_and_aggregates_fewer_rows(
    spark, examples, many_rows, monkeypatch, tmp_path
):
    small = make_boosting_model().fit(examples)
    histograms = []
    left_totals = large_boosting._left_totals
    small.save(spark, f"{tmp_path}/small")
    many_rows()
    monkeypatch.setattr(large_boosting, "_TREES_PER_CACHE", 2)
    monkeypatch.setattr(
        large_boosting,
        "_left_totals",
        lambda *args: histograms.append(left_totals(*args)) or histograms[-1],
    )
    make_boosting_model().fit(examples).save(spark, f"{tmp_path}/large")
    large = load_model(spark, f"{tmp_path}/large")
    row_counts = np.reshape(
        [histogram[:, 0, -1].sum() for histogram in histograms], (5, 3)
    )
    assert (row_counts[:, 0] == 600).all() and (row_counts[:, 1:] <= 300).all()

    with_null_df = examples.rows.withColumn("b", expr("IF(seq = 0, NULL, b)"))
    expected, actual = (
        column(model.predict(with_null_df).orderBy("seq"), "y_pred")
        for model in (small, large)
    )
    assert actual[0] is None and actual[1:] == pytest.approx(expected[1:], rel=1e-10)
    assert large.importances() == pytest.approx(small.importances())
    assert large.fit_figures(examples) == pytest.approx(small.fit_figures(examples))

    x = examples.rows.select(*examples.features).toPandas().to_numpy()
    expected = small.saved_leaves(spark, f"{tmp_path}/small")
    actual = large.saved_leaves(spark, f"{tmp_path}/large")
    np.testing.assert_allclose(
        shapley_values(actual, x), shapley_values(expected, x), atol=1e-9
    )
    assert large.middle == small.middle


def test_fit_is_independent_of_partitioning(examples, many_rows, monkeypatch):
    many_rows()
    baseline = make_boosting_model(n_estimators=2).fit(examples)
    many_rows(task_rows=75)
    for name, value in (
        ("_TASK_ROWS", 75),
        ("_BLOCK_ROWS", 70),
        ("_TOTALS_PER_MERGE", 3),
    ):
        monkeypatch.setattr(large_boosting, name, value)
    partitioned = make_boosting_model(n_estimators=2).fit(
        TrainingExamples(examples.rows, examples.features)
    )
    assert partitioned.large == baseline.large


def test_constant_labels_produce_trees_without_splits(examples, many_rows):
    many_rows()
    constant_examples = TrainingExamples(
        examples.rows.withColumn("y_true", lit(7.0)), examples.features
    )
    model = make_boosting_model(n_estimators=2).fit(constant_examples)
    assert set(column(model.predict(constant_examples.rows), "y_pred")) == {7.0}
    assert model.large.depth == 0 and not any(model.importances().values())
