"""Test the modelling jobs on the sample tables against reference fits computed from the SQL feature tables."""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import pandas as pd
import pytest

from crescendo.models import load_model
from crescendo.models.group_effects import ShrunkenEffects
from crescendo.operators.features import GROWTH_OPTIONS
from crescendo.plans import (
    classification,
    effects,
    explanations,
    features,
    features_sql,
    regression,
    retraining,
    segments,
    streams_sql,
    tuning,
)
from crescendo.plans.features_sql import CUMULATIVE_FEATURES, GROWTH_FEATURES
from tests.brute_force import TIME_ORDER, PreparedDataset, ridge
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(scope="module", autouse=True)
def shared_training_sets():
    """Cache each training set so it is prepared once and shared across jobs."""
    cached_load = cache(features.load_training)
    with pytest.MonkeyPatch.context() as patch:
        for module in (effects, explanations, features, regression, tuning):
            patch.setattr(
                module,
                "load_training",
                lambda spark, folder, options=GROWTH_OPTIONS: cached_load(
                    spark, folder, options
                ),
            )
        yield


@pytest.fixture(scope="module")
def table(data_dir) -> pd.DataFrame:
    growth, totals = (
        run_sql(f"FROM ({sql}) ORDER BY artist_id, seq", data_dir).to_pandas()
        for sql in (
            features_sql.GROWTH_FEATURE_TABLE,
            features_sql.CUMULATIVE_FEATURE_TABLE,
        )
    )
    horizon_targets = {
        f"total_{horizon}": totals.groupby("artist_id")[
            "number_of_streams_target"
        ].shift(1 - horizon)
        for horizon in (1, 4, 8)
    }
    return growth.join(totals[totals.columns.difference(growth.columns)]).assign(
        **horizon_targets
    )


@pytest.fixture(scope="module")
def growth(table) -> PreparedDataset:
    return PreparedDataset.of(table, "number_of_streams_target", GROWTH_FEATURES)


@pytest.fixture(scope="module")
def cumulative(table) -> PreparedDataset:
    return PreparedDataset.of(table, "total_1", CUMULATIVE_FEATURES)


def sort_chronologically(result_df, dataset: PreparedDataset) -> pd.DataFrame:
    rows = result_df.drop("week").toPandas()
    assert len(rows) == len(dataset.rows)
    ordered = dataset.rows[TIME_ORDER].merge(rows, validate="one_to_one")
    assert list(ordered["split"]) == ["train"] * dataset.m + ["test"] * (
        len(rows) - dataset.m
    )
    return ordered


def assert_metrics_match(row, expected: dict[str, float]) -> None:
    assert {name: row[name] for name in expected} == pytest.approx(expected, rel=1e-7)


def test_ridge_predictions_and_output_files(spark, data_dir, growth, tmp_path):
    rows = sort_chronologically(
        regression.fit_ridge_growth_model(spark, data_dir, str(tmp_path)), growth
    )
    np.testing.assert_allclose(rows["y_true"], growth.y, atol=1e-12)
    np.testing.assert_allclose(rows["y_pred"], growth.predictions(10), atol=1e-9)
    assert_metrics_match(
        json.loads((tmp_path / "metrics.json").read_text()),
        growth.figures(rows["y_pred"]),
    )
    written = pd.concat(map(pd.read_csv, tmp_path.glob("predictions.csv/part-*")))
    assert (list(written), len(written)) == (
        ["artist_id", "week", "y_true", "y_pred"],
        len(rows) - growth.m,
    )


def test_least_squares_minimises_training_error(spark, data_dir, growth):
    rows = sort_chronologically(
        regression.fit_linear_growth_model(spark, data_dir), growth
    )
    np.testing.assert_allclose(
        rows["y_pred"][: growth.m], growth.predictions(0)[: growth.m], atol=1e-6
    )


@pytest.mark.parametrize(
    "job", [regression.forest_growth_model, regression.boosted_growth_model]
)
def test_tree_ensembles_explain_held_out_growth(spark, data_dir, growth, job):
    metrics = growth.figures(
        sort_chronologically(job(spark, data_dir), growth)["y_pred"]
    )
    assert metrics["train_r2"] > growth.figures(growth.predictions(10))["train_r2"]
    assert metrics["test_r2"] > 0.2


def test_boosted_cumulative_model_has_lower_train_rmse_than_ridge(
    spark, data_dir, cumulative
):
    rows = sort_chronologically(
        regression.fit_boosted_cumulative_model(spark, data_dir), cumulative
    )
    np.testing.assert_allclose(rows["y_true"], cumulative.y)
    boosted_metrics = cumulative.figures(rows["y_pred"])
    ridge_metrics = cumulative.figures(cumulative.predictions(10))
    assert boosted_metrics["train_rmse"] < ridge_metrics["train_rmse"]
    assert boosted_metrics["test_r2"] > 0


def test_cross_validation(spark, data_dir, growth):
    folds = tuning.ridge_cross_validation(spark, data_dir).toPandas()
    expected = growth.folds(10)
    assert list(folds["n_train"] + folds["n_validation"]) == [
        *folds["n_train"][1:],
        growth.m,
    ]
    for metric in expected:
        np.testing.assert_allclose(folds[metric], expected[metric], rtol=1e-8)
        np.testing.assert_allclose(
            folds[f"{metric}_mean"], expected[metric].mean(), rtol=1e-8
        )
        np.testing.assert_allclose(
            folds[f"{metric}_std"], expected[metric].std(ddof=0), rtol=1e-8
        )


def test_penalty_search(spark, data_dir, growth):
    trials = tuning.ridge_penalty_search(spark, data_dir).collect()
    rmse_by_alpha = {
        float(trial.alpha): growth.folds(float(trial.alpha))["rmse"] for trial in trials
    }
    best_alpha = min(rmse_by_alpha, key=lambda alpha: rmse_by_alpha[alpha].mean())
    for trial, (alpha, folds) in zip(trials, rmse_by_alpha.items()):
        test_rmse = pytest.approx(
            growth.figures(growth.predictions(alpha))["test_rmse"], rel=1e-8
        )
        assert (trial.cv_rmse_mean, trial.cv_rmse_std) == pytest.approx(
            (folds.mean(), folds.std(ddof=0)), rel=1e-8
        )
        assert (trial.is_best, trial.test_rmse) == (
            (True, test_rmse) if alpha == best_alpha else (False, None)
        )


def test_lasso_weights_are_optimal_and_sparse(spark, data_dir, growth):
    coefficients = (
        tuning.lasso_growth_model(spark, data_dir)
        .toPandas()
        .set_index("feature")["weight"]
    )
    x = growth.x[: growth.m]
    y = growth.y[: growth.m]
    weights = coefficients[growth.features].to_numpy()
    neg_gradient = x.T @ (y - x @ weights - coefficients["intercept"]) / growth.m
    assert coefficients["intercept"] == pytest.approx(y.mean())
    assert 0 < np.count_nonzero(weights) < 30
    np.testing.assert_allclose(
        neg_gradient[weights != 0], 0.001 * np.sign(weights[weights != 0]), atol=1e-6
    )
    assert np.abs(neg_gradient).max() < 0.001 + 1e-6


def test_feature_elimination_drops_smallest_absolute_weight_each_round(
    spark, data_dir, growth, tmp_path
):
    result = (
        tuning.recursive_feature_elimination(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("feature")
    )
    x = pd.DataFrame(growth.x[: growth.m], columns=growth.features)

    def fit_weights() -> pd.Series:
        return pd.Series(ridge(x.to_numpy(), growth.y[: growth.m], 10)[0], x.columns)

    for dropped in result["removed_in_round"].dropna().sort_values().index:
        abs_weights = fit_weights().abs()
        assert dropped == max(
            abs_weights.index[abs_weights <= abs_weights.min() + 1e-9]
        )
        del x[dropped]
    assert (
        json.loads((tmp_path / "kept_features.json").read_text()) == list(x)
        and x.shape[1] == 15
    )
    np.testing.assert_allclose(result["weight"][x.columns], fit_weights(), atol=1e-10)


def test_saved_model_also_scores_unlabelled_rows(spark, data_dir, table, cumulative):
    rows = (
        regression.save_and_score_model(spark, data_dir)
        .toPandas()
        .sort_values(TIME_ORDER)
    )
    assert (
        len(rows)
        == len(table.dropna(subset=CUMULATIVE_FEATURES))
        > len(cumulative.rows)
    )
    np.testing.assert_allclose(
        rows["y_pred"][rows["has_target"]], cumulative.predictions(10), atol=1e-8
    )


def test_target_leakage_inflates_metrics(spark, data_dir, table, cumulative, caplog):
    clean_metrics, leaky_metrics = regression.evaluate_target_leakage(
        spark, data_dir
    ).collect()
    leaky_dataset = PreparedDataset.of(table, "total_1", GROWTH_FEATURES)
    assert_metrics_match(clean_metrics, cumulative.figures(cumulative.predictions(10)))
    assert_metrics_match(
        leaky_metrics, leaky_dataset.figures(leaky_dataset.predictions(10))
    )
    assert leaky_metrics.test_r2 > clean_metrics.test_r2
    assert "for comparison only" in caplog.text


def test_scatter_sample_is_uniform_and_reproducible(spark, data_dir, growth):
    sample, rerun, reseeded = (
        features.scatter_sample(spark, data_dir, 600, seed).toPandas()
        for seed in (42, 42, 43)
    )
    assert sample.equals(rerun) and not sample.equals(reseeded)
    assert (
        list(sample["draw"]) == list(range(1, 601))
        and (np.diff(sample["ordinal"]) > 0).all()
    )
    assert np.abs(sample["draw"] / 600 - sample["ordinal"] / growth.m).max() < 0.06
    np.testing.assert_allclose(sample["label"], growth.y[sample["ordinal"]])
    assert features.scatter_sample(spark, data_dir).count() == growth.m


@pytest.mark.parametrize(
    ("job", "score", "threshold"),
    [
        (classification.direction_forest, "p_up", 0.5),
        (classification.direction_boosting, "p_up", 0.5),
        (classification.direction_svm, "margin", 0),
    ],
)
def test_direction_classifier_beats_majority_class_baseline(
    spark, data_dir, growth, tmp_path, job, score, threshold
):
    rows = sort_chronologically(job(spark, data_dir, str(tmp_path)), growth)
    assert list(rows["y_true"]) == list(growth.rows["number_of_streams_target"] > 0)
    assert list(rows["y_pred"]) == list(rows[score] > threshold)
    held_out = rows[growth.m :]
    accuracy = (held_out["y_true"] == held_out["y_pred"]).mean()
    assert accuracy > held_out["y_true"].value_counts(normalize=True).max() + 0.05
    assert json.loads((tmp_path / "metrics.json").read_text())[
        "accuracy"
    ] == pytest.approx(accuracy)


def test_scatter_points_match_training_data_and_trend_lines(spark, data_dir, growth):
    points = (
        features.feature_scatter_points(spark, data_dir).toPandas().sort_values("draw")
    )
    train = growth.rows[: growth.m]
    lines = features.feature_trend_lines(spark, data_dir).collect()
    assert len(points) == 6 * growth.m
    for line in lines:
        subset = points[
            (points["feature"] == line.feature) & (points["rank"] == line.rank)
        ]
        np.testing.assert_allclose(
            subset[["x", "label"]],
            np.column_stack([train[line.feature], growth.y[: growth.m]]),
        )
        np.testing.assert_allclose(
            subset["trend"], line.intercept + line.slope * subset["x"]
        )
        assert list(subset["artist_code"]) == list(
            train["artist_id"].rank(method="dense") - 1
        )


def test_walk_forward_trains_on_prior_quarters_and_skips_completed_versions(
    spark, data_dir, growth, tmp_path
):
    first_run = retraining.walk_forward_retraining(
        spark, data_dir, str(tmp_path)
    ).toArrow()
    rows = growth.rows.merge(first_run.to_pandas(), how="left")
    quarters = (
        pd.to_datetime(rows["week"] + "-1", format="%G-W%V-%u")
        .dt.to_period("Q")
        .dt.strftime("%Y-Q%q")
    )
    assert list(rows["version"].fillna(quarters.min())) == list(quarters)
    for version, held_out in rows.groupby("version"):
        train = rows[quarters < version]
        raw = train[growth.features].to_numpy(float)
        mean = raw.mean(axis=0)
        scale = np.where(np.ptp(raw, axis=0) > 0, raw.std(axis=0), 1)
        weights, intercept = ridge(
            (raw - mean) / scale, train["number_of_streams_target"].to_numpy(), 10
        )
        expected = (
            held_out[growth.features].to_numpy(float) - mean
        ) / scale @ weights + intercept
        np.testing.assert_allclose(held_out["y_pred"], expected, atol=1e-7)
        assert set(held_out["n_train"]) == {len(train)}

    incomplete_path, *completed_paths = sorted(
        tmp_path.glob("versions/*/training.json")
    )
    incomplete_path.unlink()
    mtimes = [path.stat().st_mtime_ns for path in completed_paths]
    assert_same_rows(
        retraining.walk_forward_retraining(spark, data_dir, str(tmp_path)), first_run
    )
    assert [path.stat().st_mtime_ns for path in completed_paths] == mtimes
    assert len(pd.read_csv(tmp_path / "versions.csv")) == len(completed_paths) + 1


def test_artist_effects_match_ridge_with_one_hot_encoded_artists(
    spark, data_dir, growth, tmp_path
):
    rows = sort_chronologically(
        effects.fit_artist_effects(spark, data_dir, str(tmp_path)), growth
    )
    indicators = pd.get_dummies(rows["artist_id"]).to_numpy(float)
    design = np.hstack([growth.x, indicators])
    weights, intercept = ridge(design[: growth.m], growth.y[: growth.m], 10)
    np.testing.assert_allclose(rows["y_pred"], design @ weights + intercept, atol=1e-9)
    np.testing.assert_allclose(
        rows["artist_effect"], indicators @ weights[len(growth.features) :], atol=1e-9
    )
    assert (
        ShrunkenEffects.load(spark, f"{tmp_path}/model").effects.count()
        == rows["artist_id"][: growth.m].nunique()
    )


def test_contributions_sum_to_predictions_and_are_deterministic(
    spark, data_dir, growth, tmp_path, monkeypatch
):
    small_ensemble = ("gradient_boosting_regressor", {"n_estimators": 8})
    monkeypatch.setitem(regression.STANDARD_MODELS, "gradient_boosting", small_ensemble)
    result_df = explanations.explain_predictions(spark, data_dir, str(tmp_path))
    assert_same_rows(
        explanations.explain_predictions(spark, data_dir), result_df, tolerance=0
    )
    totals = (
        result_df.toPandas()
        .groupby(["artist_id", "seq", "ridge_base", "boosted_base"])
        .sum(numeric_only=True)
    )
    boosted_df = load_model(spark, f"{tmp_path}/boosted/model").predict(
        features.load_training(spark, data_dir).rows
    )
    rows = sort_chronologically(boosted_df, growth).merge(totals.reset_index())
    np.testing.assert_allclose(
        rows["ridge_base"] + rows["ridge_contribution"],
        growth.predictions(10),
        atol=1e-9,
    )
    np.testing.assert_allclose(
        rows["boosted_base"] + rows["boosted_contribution"], rows["y_pred"], atol=1e-9
    )
    np.testing.assert_allclose(
        rows["boosted_base"], rows["y_pred"][: growth.m].mean(), atol=1e-9
    )
    assert len(pd.read_csv(tmp_path / "boosted/feature_ranking.csv")) == 74


def test_credibility_probabilities_minimise_penalised_log_loss(spark, data_dir):
    accounts = run_sql(
        "FROM artist_instagram ORDER BY account_id", data_dir
    ).to_pandas()
    raw = accounts[list(classification.CREDIBILITY_FEATURES)]
    raw = raw[np.isfinite(raw).all(axis=1)]
    labels = pd.get_dummies(
        accounts["credibility_class"][raw.index].str.lower().dropna()
    ).astype(float)
    x = (
        (raw - raw.loc[labels.index].mean()) / raw.loc[labels.index].std(ddof=0)
    ).assign(intercept=1.0)
    x_train, coefficients = x.loc[labels.index].to_numpy(), np.zeros(
        (4, labels.shape[1])
    )

    def predict_proba(design: np.ndarray) -> np.ndarray:
        exp_logits = np.exp(design @ coefficients)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    for _ in range(20_000):
        gradient = (
            x_train.T @ (predict_proba(x_train) - labels.to_numpy())
            + np.diag([1, 1, 1, 0]) @ coefficients
        )
        coefficients -= gradient / len(x_train)

    rows = (
        classification.classify_credibility(spark, data_dir)
        .toPandas()
        .pivot(index="account_id", columns="class_name")
    )
    expected = predict_proba(x.to_numpy())
    np.testing.assert_allclose(rows["probability"], expected, atol=1e-6)
    assert list(rows["is_predicted"].to_numpy().argmax(axis=1)) == list(
        expected.argmax(axis=1)
    )
    np.testing.assert_array_equal(rows["is_label"].dropna().to_numpy(float), labels)


def test_cohorts_converge_and_are_ordered_by_popularity(spark, data_dir):
    rows = segments.artist_cohorts(spark, data_dir).orderBy("artist_id").toPandas()
    expected = run_sql(
        f"""SELECT ln(1 + greatest(avg(number_of_streams), 0)) AS popularity, avg(growth_1w) AS momentum
        FROM ({streams_sql.GROWTH_RATES}) GROUP BY artist_id HAVING count(*) >= 20 AND momentum IS NOT NULL
        ORDER BY artist_id""",
        data_dir,
    ).to_pandas()
    np.testing.assert_allclose(rows[list(expected)], expected, atol=1e-12)
    points = (expected - expected.mean()) / expected.std(ddof=0)
    centroids = points.groupby(rows["cohort"]).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids["popularity"].is_monotonic_decreasing
    )
    nearest = (
        np.linalg.norm(
            points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        ).argmin(axis=1)
        + 1
    )
    assert list(nearest) == list(rows["cohort"])
