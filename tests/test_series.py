from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit, nanvl, spark_partition_id

from crescendo.functions import windows
from crescendo.operators.features import (
    growth_columns,
    with_forward_filled,
    with_momentum,
)
from crescendo.operators.series import Series
from tests.compare import column


def make_series(spark, values) -> Series:
    df = spark.createDataFrame(
        [(1, time, value) for time, value in enumerate(values)],
        "id int, time int, x bigint",
    )
    return Series.periodic(df, ["id"], "time")


def test_growth_uses_forward_filled_values_and_skips_zero_denominators(spark):
    series = with_forward_filled(
        make_series(spark, [1, None, 2, 0, 4, 0, 1, 100, -2000]), ["x"]
    ).with_windows(growth_columns("x"))
    assert column(series.rows, "growth_1w") == [None, 0, 1, -1, None, -1, None, 10, -10]


def test_log_growth_propagates_nulls(spark):
    series = make_series(spark, [1, None, 2, 0, -1, 3]).with_windows(
        {"g": windows.log_growth("x", 1)}
    )
    assert column(series.rows, "g") == [
        None,
        None,
        None,
        pytest.approx(-math.log(3)),
        None,
        None,
    ]


def test_running_total_resumes_after_nulls(spark):
    series = make_series(spark, [1, None, 2]).with_running(
        {"total": windows.running_total("x")}
    )
    assert column(series.rows, "total") == [1, None, 3]


def test_rolling_windows_exclude_current_row(spark):
    features = {
        "mean": windows.rolling_mean("x", 4),
        "std": windows.rolling_std("x", 4),
    }
    df = make_series(spark, [7, 7, 7, 1000]).with_windows(features).rows
    assert column(df, "mean") == [None, None, 7, 7]
    assert column(df, "std") == [None, None, 0, 0]


def test_lag_offset_must_be_positive():
    with pytest.raises(ValueError, match="at least one row"):
        windows.lag("x", 0)


@pytest.mark.parametrize(
    "group_rows",
    [None, 60, 200],
    ids=["whole", "blocks_within_a_window", "larger_blocks"],
)
def test_features_match_pandas_regardless_of_block_size(spark, limits, group_rows):
    limits(group_rows=group_rows)
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "id": np.repeat([1, 2, 3, 4], [300, 70, 25, 1]),
            "x": rng.integers(0, 30, 396).astype(float),
        }
    )
    pdf.loc[(rng.random(396) < 0.15) | pdf.index.isin(range(100, 135)), "x"] = np.nan
    pdf["time"] = pdf.index
    df = spark.createDataFrame(pdf.sample(frac=1, random_state=0)).withColumn(
        "x", nanvl("x", lit(None))
    )

    series = Series.ordered(df, ["id"], ["time"])
    assert (series.long is None) == (group_rows is None)
    series = with_momentum(series, "x").with_totals({"size": "count(*)"})
    series = series.with_running(
        {
            "total": windows.running_total("x"),
            "forward": windows.forward_fill("x"),
            "backward": windows.backward_fill("x"),
        }
    )
    series = series.with_windows(
        {
            "lag": windows.lag("x", 4),
            "lead": windows.lead("x", 8),
            "spread": windows.rolling_std("x", 12),
        }
    )
    actual = series.rows.orderBy("time").toPandas()

    def compute_expected_features(x: pd.Series) -> pd.DataFrame:
        growth = (x.ffill() / x.ffill().shift() - 1).replace([np.inf, -np.inf], np.nan)
        lagged_growth = growth.shift()
        return pd.DataFrame(
            {
                "seq": range(1, len(x) + 1),
                "size": len(x),
                "total": x.cumsum(),
                "forward": x.ffill(),
                "backward": x.bfill(),
                "lag": x.shift(4),
                "lead": x.shift(-8),
                "spread": x.shift().rolling(12, 6).std(),
                "acceleration": growth.clip(-10, 10).diff(),
                "momentum_12w": lagged_growth.rolling(4, 2).mean()
                - lagged_growth.rolling(12, 6).mean(),
            }
        )

    expected = pd.concat(
        compute_expected_features(group["x"]) for _, group in pdf.groupby("id")
    )
    pd.testing.assert_frame_equal(
        actual[expected.columns], expected, check_dtype=False, atol=1e-9
    )


def test_hot_key_is_split_across_partitions(spark, limits):
    limits(group_rows=1000)
    skewed_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 0, 1 + id % 1000) AS id", "0 AS time", "1L AS x"
    )
    series = Series.ordered(skewed_df, ["id"], ["time"]).with_windows(
        {"lag": windows.lag("x", 1)}
    )
    hot_key_pdf = (
        series.rows.withColumn("task", spark_partition_id()).where("id = 0").toPandas()
    )
    assert sorted(hot_key_pdf["seq"]) == list(range(1, 10_001))
    assert hot_key_pdf["task"].value_counts().max() < 2500


def test_recomputation_after_shuffle_file_loss_is_deterministic(spark, limits):
    limits(group_rows=100)
    tied_df = spark.range(0, 3000, 1, 5).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "0 AS time", "id AS x"
    )
    series = Series.ordered(tied_df, ["key"], ["time"]).with_running(
        {"total": windows.running_total("x")}
    )
    result_df = series.with_windows({"lag": windows.lag("x", 1)}).rows
    expected = result_df.collect()

    # Simulate executor loss by unregistering its shuffle outputs, as Spark does.
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert result_df.collect() == expected
