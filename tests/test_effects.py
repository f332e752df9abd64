"""Test touring effects, trend decompositions and Shapley values against reference implementations."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from crescendo.models import NotConvergedError, create_model
from crescendo.models.shapley import shapley_values
from crescendo.operators.training import TrainingExamples
from crescendo.plans import effects, tickets_sql
from crescendo.plans.feeds_sql import STREAM_HISTORY
from crescendo.sources import schemas
from tests.compare import run_sql
from tests.tables import generate_dirty_tables, write_tables


def with_monday(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.assign(monday=pd.to_datetime(pdf["week"] + "-1", format="%G-W%V-%u"))


def load_weekly_log_values(data_dir: str) -> pd.DataFrame:
    sql = f"""SELECT artist_id, week, ln(1 + avg(number_of_streams)) AS y FROM {STREAM_HISTORY}
              WHERE number_of_streams > 0 GROUP BY ALL ORDER BY ALL"""
    return with_monday(run_sql(sql, data_dir).to_pandas())


@pytest.mark.parametrize("folder", ["messy_dir", "data_dir"])
def test_touring_effects_match_two_way_fixed_effects_regression(spark, request, folder):
    folder = request.getfixturevalue(folder)
    panel = load_weekly_log_values(folder)
    sales = with_monday(
        run_sql(
            f"FROM ({tickets_sql.MERGED_TICKETS}) WHERE st_num_tickets > 0", folder
        ).to_pandas()
    )
    tour_keys = set(zip(sales["artist_id"], sales["monday"]))
    lagged_keys = (
        zip(panel["artist_id"], panel["monday"] - pd.Timedelta(weeks=lag))
        for lag in effects.TOUR_LAGS
    )
    raw = np.column_stack(
        [*([key in tour_keys for key in keys] for keys in lagged_keys), panel["y"]]
    )
    dummies = pd.get_dummies(panel[["artist_id", "week"]].astype(str)).to_numpy(float)
    demeaned = (
        raw
        - dummies
        @ np.linalg.lstsq(dummies.T @ dummies, dummies.T @ raw, rcond=1e-10)[0]
    )
    x, y = demeaned[:, :-1], demeaned[:, -1]
    xtx_inv = np.linalg.inv(x.T @ x)
    weights = xtx_inv @ x.T @ y
    scores = (
        pd.DataFrame(x * (y - x @ weights)[:, None])
        .groupby(panel["artist_id"])
        .sum()
        .to_numpy()
    )

    actual = effects.estimate_touring_effect(spark, folder).toPandas()
    np.testing.assert_allclose(actual["effect"], weights, atol=1e-9)
    np.testing.assert_allclose(
        actual["std_error"],
        np.sqrt(np.diag(xtx_inv @ scores.T @ scores @ xtx_inv)),
        atol=1e-9,
    )
    assert list(actual.iloc[0, 3:]) == [
        len(panel),
        panel["artist_id"].nunique(),
        panel["week"].nunique(),
    ]


def test_touring_effects_are_null_without_tours_or_rows(spark, tmp_path, empty_dir):
    no_tours_dir = write_tables(
        tmp_path,
        generate_dirty_tables() | {schemas.TICKETS_L: [], schemas.TICKETS_T: []},
    )
    for input_dir in (no_tours_dir, empty_dir):
        estimates_df = effects.estimate_touring_effect(spark, input_dir).select(
            "effect", "std_error"
        )
        assert estimates_df.collect() == [(None, None)] * 4


def test_trend_and_seasonality_match_per_artist_least_squares(spark, data_dir):
    actual = (
        effects.decompose_artist_trends(spark, data_dir)
        .orderBy("artist_id", "week")
        .toPandas()
    )
    expected = []
    for _, rows in load_weekly_log_values(data_dir).groupby("artist_id"):
        if len(rows) >= 20:
            t = (rows["monday"] - rows["monday"].min()).dt.days.to_numpy() / 365.25
            fourier_terms = np.column_stack(
                [np.sin(2 * np.pi * t), np.cos(2 * np.pi * t)]
            ) * (len(rows) >= 104)
            level, slope, *seasonal_weights = np.linalg.lstsq(
                np.column_stack([t**0, t, fourier_terms]), rows["y"]
            )[0]
            trend = level + slope * t
            seasonal = fourier_terms @ seasonal_weights
            expected.append(
                np.column_stack(
                    [
                        rows["y"],
                        trend,
                        seasonal,
                        rows["y"] - trend - seasonal,
                        slope * t**0,
                    ]
                )
            )
    np.testing.assert_allclose(actual.iloc[:, 2:], np.vstack(expected), atol=1e-9)


@pytest.fixture(scope="module")
def points(spark) -> tuple[np.ndarray, TrainingExamples]:
    x = np.random.default_rng(0).normal(size=(200, 3))
    pdf = pd.DataFrame(x, columns=list("abc")).assign(
        y_true=x[:, 0] * x[:, 1] + np.abs(x[:, 0]) + x[:, 2]
    )
    return x, TrainingExamples(spark.createDataFrame(pdf), list("abc"))


def test_shapley_values_match_mean_marginal_contributions_over_permutations(
    spark, points, tmp_path
):
    x, examples = points
    model = create_model(
        "gradient_boosting_regressor", n_estimators=1, max_depth=5
    ).fit(examples)
    model.save(spark, f"{tmp_path}/model")
    nodes = {
        row.nodeData.id: row.nodeData
        for row in spark.read.parquet(f"{tmp_path}/model/ensemble/data").collect()
    }

    def coalition_value(
        row: np.ndarray, coalition: tuple[int, ...], node=nodes[0], samples=x
    ) -> float:
        if node.leftChild < 0:
            return node.prediction
        feature, (threshold,) = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        left_mask = samples[:, feature] <= threshold
        p_left = row[feature] <= threshold if feature in coalition else left_mask.mean()
        left = coalition_value(
            row, coalition, nodes[node.leftChild], samples[left_mask]
        )
        return p_left * left + (1 - p_left) * coalition_value(
            row, coalition, nodes[node.rightChild], samples[~left_mask]
        )

    expected = np.zeros((5, 3))
    for contributions, row in zip(expected, x):
        for order in permutations(range(3)):
            contributions[list(order)] += (
                np.diff([coalition_value(row, order[:size]) for size in range(4)]) / 6
            )
    leaves = model.saved_leaves(spark, f"{tmp_path}/model")
    np.testing.assert_allclose(shapley_values(leaves, x[:5]), expected, atol=1e-12)


def test_fit_raises_if_not_converged_within_max_iterations(points):
    _, examples = points
    binary_examples = TrainingExamples(
        examples.rows.selectExpr("a", "b", "c", "y_true > 1 AS y_true"),
        examples.features,
    )
    with pytest.raises(NotConvergedError):
        create_model("lasso_regression", alpha=1e-4, max_sweeps=1).fit(examples)
    with pytest.raises(NotConvergedError):
        create_model("svm", max_iter=1).fit(binary_examples)
