"""End-to-end tests for the main job and the sweep, including the CLI."""

from __future__ import annotations

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from crescendo import cli
from crescendo.plans import features_sql, panel_sql, predictions, regression
from tests.brute_force import PreparedDataset, scores
from tests.compare import run_sql


@pytest.fixture(scope="module", autouse=True)
def small_ensembles():
    """Limit ensembles to a few trees, since these tests only check data flow and output files."""
    with pytest.MonkeyPatch.context() as patch:
        for name in ("random_forest", "gradient_boosting"):
            patch.setitem(
                regression.STANDARD_MODELS,
                name,
                (regression.STANDARD_MODELS[name][0], {"n_estimators": 3}),
            )
        yield


def assert_matches_direct_fit(row, dataset: PreparedDataset, alpha: float) -> None:
    """Compare metrics to a reference fit. Skip test metrics at ``alpha=0``, where collinearity makes them non-unique."""
    expected = dataset.figures(dataset.predictions(alpha))
    expected = {
        name: value
        for name, value in expected.items()
        if alpha or not name.startswith("test_")
    }
    assert {name: row[name] for name in expected} == pytest.approx(expected, rel=1e-6)


def compute_pandas_features(
    panel: pd.DataFrame, target: str, windows: tuple[int, ...], delay: int
) -> pd.DataFrame:
    def find_columns(*keywords: str) -> list[str]:
        return [
            name
            for name in panel
            if target not in name and any(keyword in name for keyword in keywords)
        ]

    def lag(values: pd.Series, periods: int) -> pd.Series:
        return values.astype(float).groupby(panel["artist_id"]).shift(periods)

    def growth_rate(name: str, periods: int) -> pd.Series:
        filled = panel.groupby("artist_id")[name].ffill()
        return (filled / lag(filled, periods).replace(0, np.nan) - 1).clip(-10, 10)

    source_cols = find_columns("stream", "follower", "engagement", "ticket", "sales")
    features = {}
    for name in source_cols:
        features |= {
            f"{name}_lag{periods}": lag(panel[name], periods) for periods in (1, 2, 4)
        }
    for name, size in ((name, size) for name in source_cols[:5] for size in windows):
        window = pd.concat(
            [lag(panel[name], offset + 1) for offset in range(size)], axis=1
        )
        window = window.where(window.count(axis=1) >= size // 2)
        rolling_std = window.std(axis=1) * (window.min(axis=1) < window.max(axis=1))
        features |= {
            f"{name}_mean{size}": window.mean(axis=1),
            f"{name}_std{size}": rolling_std,
        }
    for name in find_columns("stream", "follower")[:3]:
        features |= {
            f"{name}_growth{periods}": lag(growth_rate(name, periods), delay)
            for periods in (1, 4)
        }
    return pd.DataFrame(
        {
            **panel[["week", "artist_id", "seq"]],
            "target": growth_rate(target, 1),
            **features,
        }
    )


def prepare_top_artist_dataset(data_dir: str) -> PreparedDataset:
    top_artist_sql = features_sql.CUMULATIVE_FEATURE_TABLE.replace(
        panel_sql.PANEL, panel_sql.TOP_ARTIST_PANEL
    )
    table = run_sql(top_artist_sql, data_dir)
    return PreparedDataset.of(
        table.to_pandas(), "number_of_streams_target", features_sql.CUMULATIVE_FEATURES
    )


def prepare_imputed_dataset(data_dir: str) -> PreparedDataset:
    panel = run_sql(
        f"FROM ({panel_sql.FILLED_PANEL}) ORDER BY artist_id, seq", data_dir
    ).to_pandas()
    table = compute_pandas_features(panel, "number_of_streams", (4, 8, 12), delay=0)
    return PreparedDataset.of(
        table, "target", table.columns[4:], lambda y: y.clip(*np.percentile(y, [1, 99]))
    )


def ticket_rows(data_dir: str) -> PreparedDataset:
    panel = run_sql(
        f"FROM ({panel_sql.PANEL}) ORDER BY artist_id, seq", data_dir
    ).to_pandas()
    table = compute_pandas_features(panel, "st_num_tickets", (4, 8), delay=1)[
        panel["st_num_tickets"].notna()
    ].dropna()
    inliers = table[
        (table["target"] - table["target"].mean()).abs() < 3 * table["target"].std()
    ]
    return PreparedDataset.of(inliers, "target", table.columns[4:], lambda y: y)


def test_cli_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_jobs())
