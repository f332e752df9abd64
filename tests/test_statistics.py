"""Tests for quantiles, moments, and the outlier, scaling and profiling operators built on them."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from crescendo.operators.moments import compute_block_moments, compute_feature_moments
from crescendo.operators.outliers import find_iqr_outliers, treat_outliers
from crescendo.operators.quantiles import exact_quantiles
from crescendo.operators.scaling import Scaling, with_principal_components
from crescendo.operators.vectors import (
    VECTOR_COLUMN,
    pack_features,
    reduce_batches,
    unpack_features,
)
from crescendo.plans import markets, panel_quality, panel_sql, segments
from crescendo.sources.schemas import AUDIENCE_COUNTS
from tests.compare import assert_same_rows, column, run_sql


def values(spark, numbers):
    return spark.createDataFrame(
        [(seq, float(y)) for seq, y in enumerate(numbers)], "seq int, y double"
    )


def assert_approx_quantile(
    sample: pd.Series, estimate: float, probability: float, tolerance: float
) -> None:
    assert (sample < estimate).mean() <= probability + tolerance
    assert (sample <= estimate).mean() >= probability - tolerance


@pytest.mark.parametrize("zoom_bins", [2048, 4])
def test_quantiles_are_exact(spark, zoom_bins):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "heavy_tails": rng.standard_cauchy(4001) * 1e6,
            "mostly_zero": np.where(rng.random(4001) < 0.6, 0.0, rng.normal(size=4001)),
            "last_bits": 1 + rng.integers(0, 50, 4001) * np.finfo(float).eps,
            "tiny": rng.normal(size=4001) * 1e-300,
            "constant": -2.5,
        }
    )
    probabilities = [0.0, 0.01, 0.25, 0.5, 1 / 3, 0.99, 1.0]
    actual = exact_quantiles(
        spark.createDataFrame(pdf), list(pdf), probabilities, zoom_bins
    )
    for name in pdf:
        np.testing.assert_allclose(
            actual[name], np.quantile(pdf[name], probabilities), rtol=1e-14
        )


def test_quantiles_ignore_null_and_non_finite_values(spark):
    df = spark.createDataFrame(
        [(1, None), (None, math.nan), (2, math.inf)], "a bigint, b double"
    )
    assert exact_quantiles(df, ["a", "b"], [0.5]) == {"a": [1.5], "b": [None]}


def test_block_moments_merge_without_precision_loss(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {
            "far": 1e9 + rng.normal(size=900),
            "near": rng.normal(size=900),
            "constant": 0.1,
        }
    )
    df = spark.createDataFrame(pdf.assign(block=rng.integers(0, 3, 900)))
    first_block, *other_blocks = compute_block_moments(
        df, ["far", "near"], ["constant"], col("block"), 4
    )
    merged = sum(other_blocks, first_block)
    assert (merged.n, other_blocks[-1].n) == (900, 0)
    np.testing.assert_allclose(merged.comoment / 899, pdf.cov(), atol=1e-6)
    assert (merged.mean[2], merged.deviation[2], merged.correlation(0, 2)) == (
        0.1,
        0,
        None,
    )


def test_reduce_batches_merges_many_partitions_on_executors(spark):
    total = reduce_batches(
        spark.range(0, 100, 1, 9), lambda ids: np.array([ids.sum(), len(ids)]), fan_in=2
    )
    assert total.tolist() == [4950, 100]


def test_moments_raise_on_missing_values(spark):
    with pytest.raises(Exception, match="Only complete rows"):
        compute_feature_moments(
            spark.createDataFrame([(1.0,), (None,)], "x double"), ["x"]
        )


def test_pack_and_unpack_features_round_trip(spark):
    df = spark.createDataFrame([(1, 2.5, None)], "id int, a double, b double")
    assert_same_rows(
        unpack_features(pack_features(df, ["a", "b"]).select("id", VECTOR_COLUMN)), df
    )


def test_standard_scaling_uses_population_stddev_and_zeroes_constants(spark):
    df = values(spark, [1, 3]).withColumn("same", lit(0.3))
    scaled_df = Scaling.standard(
        ["y", "same"], compute_feature_moments(df, ["y", "same"])
    ).apply(df)
    assert (column(scaled_df, "y"), column(scaled_df, "same")) == ([-1, 1], [0, 0])


@pytest.mark.parametrize(
    ("method", "given", "expected"),
    [
        ("none", [1, 500], [1, 500]),
        ("winsorize", [0, 1, 2, 3, 4], [0.04, 1, 2, 3, 3.96]),
        ("log_transform", [-2, 0], [math.log(2), math.log(4)]),
        ("log_transform", [1, 3], [math.log(2), math.log(4)]),
        ("remove", [0, 1] * 10 + [500], [0, 1] * 10),
        ("remove", [5, 5, 5], []),
        ("remove", [5], []),
    ],
)
def test_outlier_methods(spark, method, given, expected):
    treated_df = treat_outliers(values(spark, given), "y", method)
    assert treated_df.columns == ["seq", "y"]
    assert column(treated_df, "y") == pytest.approx(expected)


def test_zero_iqr_flags_all_non_median_values_as_outliers(spark):
    assert column(
        find_iqr_outliers(values(spark, [0, 1, 1, 1, 1, 1, 2]), "y"), "side"
    ) == ["low", "high"]


def test_audience_components_match_svd(spark, data_dir):
    accounts_pdf = run_sql(
        "FROM artist_instagram ORDER BY account_id", data_dir
    ).to_pandas()[list(AUDIENCE_COUNTS)]
    matrix = accounts_pdf[np.isfinite(accounts_pdf).all(axis=1)].to_numpy()
    standardised = (matrix - matrix.mean(axis=0)) / matrix.std(axis=0)
    axes = np.linalg.svd(standardised)[2][:3]
    axes *= np.sign([axis[np.abs(axis).argmax()] for axis in axes])[:, None]
    actual = (
        segments.audience_components(spark, data_dir).orderBy("account_id").toPandas()
    )
    np.testing.assert_allclose(
        actual[["pc1", "pc2", "pc3"]], standardised @ axes.T, atol=1e-9
    )


def test_pca_returns_empty_result_for_too_few_rows(spark):
    assert with_principal_components(values(spark, [1, 4]), ["seq", "y"], 2).isEmpty()


def test_market_profile_is_within_error_bounds(spark, data_dir):
    market_groups = (
        run_sql("FROM artist_mstreams_dma_week", data_dir).to_pandas().groupby("dma_id")
    )
    profile = markets.approx_market_profile(spark, data_dir).collect()
    assert len(profile) == market_groups.ngroups
    for market in profile:
        market_pdf = market_groups.get_group(market.dma_id)
        streams = market_pdf["number_of_streams"].dropna()
        assert (market.n_rows, market.n_missing) == (
            len(market_pdf),
            len(market_pdf) - len(streams),
        )
        assert market.approx_artists == pytest.approx(
            market_pdf["artist_id"].nunique(), rel=0.05, abs=2
        )
        for probability, estimate in zip(
            (0.25, 0.5, 0.75), (market.p25, market.p50, market.p75)
        ):
            assert_approx_quantile(streams, estimate, probability, 0.01)


def test_approx_winsorize_clips_values_and_preserves_all_rows(spark, data_dir):
    result_pdf = markets.approx_winsorize(spark, data_dir).toPandas()
    ((lower, upper),) = (
        result_pdf[["lower_bound", "upper_bound"]].drop_duplicates().to_numpy()
    )
    assert (
        len(result_pdf) == run_sql("FROM artist_mstreams_dma_week", data_dir).num_rows
    )
    assert_approx_quantile(result_pdf["number_of_streams"].dropna(), lower, 0.01, 0.001)
    assert_approx_quantile(result_pdf["number_of_streams"].dropna(), upper, 0.99, 0.001)
    np.testing.assert_array_equal(
        result_pdf["capped_streams"], result_pdf["number_of_streams"].clip(lower, upper)
    )


def test_approx_describe_panel_is_within_error_bounds(spark, data_dir):
    panel_pdf = run_sql(panel_sql.PANEL, data_dir).to_pandas()
    column_stats = panel_quality.approx_describe_panel(spark, data_dir).collect()
    assert len(column_stats) == 35
    for row in column_stats:
        sample = panel_pdf[row.column_name].dropna()
        assert (row.n, row.min_value, row.max_value) == (
            len(sample),
            sample.min(),
            sample.max(),
        )
        assert row.approx_distinct == pytest.approx(sample.nunique(), rel=0.05, abs=2)
        for probability, estimate in zip(
            (0.25, 0.5, 0.75), (row.p25, row.p50, row.p75)
        ):
            assert_approx_quantile(sample, estimate, probability, 0.001)
