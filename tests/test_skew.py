from __future__ import annotations

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from crescendo.operators.ordinal import with_ordinal
from crescendo.operators.ranking import top_k_per_group
from crescendo.operators.skew import HotKeys, LookupTable
from tests.compare import assert_same_rows, column


def test_lookup_table_is_classified_by_measured_size(spark, limits):
    limits(broadcast_bytes=1000)
    assert LookupTable(spark.range(5).withColumn("text", lit("x")), ["id"]).is_small
    assert not LookupTable(
        spark.range(5).withColumn("text", lit("x" * 300)), ["id"]
    ).is_small
    assert LookupTable(spark.range(5).where("id < 0"), ["id"]).is_empty
    assert LookupTable(spark.range(5).limit(0), ["id"]).is_empty


def test_hot_keys_separate_skewed_and_non_skewed_rows(spark, limits):
    df = spark.range(100).selectExpr("IF(id < 40, 0, id) AS key")
    assert not HotKeys(df, ["key"])
    limits(group_rows=10)
    hot_keys = HotKeys(df, ["key"])
    assert (hot_keys.crowded(df).count(), hot_keys.ordinary(df).count()) == (40, 60)


@pytest.mark.parametrize("broadcast_bytes", [None, 0], ids=["broadcast", "salted"])
def test_fan_out_matches_left_join_and_balances_partitions(
    spark, limits, broadcast_bytes
):
    limits(group_rows=20, broadcast_bytes=broadcast_bytes)
    counts = {
        "both": (90, 70),
        "left": (200, 1),
        "right": (2, 30),
        "unmatched": (50, 0),
        "unused": (0, 50),
        None: (30, 3),
    }
    left_df = spark.createDataFrame(
        [(key, 1) for key, (n, _) in counts.items() for _ in range(n)],
        "key string, a int",
    )
    right_df = spark.createDataFrame(
        [(key, b) for key, (_, n) in counts.items() for b in range(n)],
        "key string, b int",
    )
    joined_df = LookupTable(right_df, ["key"]).fan_out(left_df)
    assert_same_rows(joined_df, left_df.join(right_df, "key", "left"))
    partition_ids = joined_df.withColumn("task", spark_partition_id()).toPandas()[
        "task"
    ]
    assert partition_ids.value_counts(normalize=True).max() < 0.35


def test_ordinals_are_contiguous_across_range_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(5000).selectExpr(
            "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 > 0 THEN id * 7919 % 1000 END AS x"
        )
        numbered_df, row_count = with_ordinal(df, ["x"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert numbered_df.rdd.getNumPartitions() == 8
    assert row_count == 5000
    assert column(numbered_df, "ordinal", "ordinal") == list(range(5000))
    values = column(numbered_df, "x", "ordinal")
    assert values == sorted(values, key=lambda value: (value is None, value))


def test_two_stage_top_k_handles_large_k(spark):
    df = spark.range(9000, numPartitions=3).selectExpr("id", "id > 10 AS key")
    top_k_df = top_k_per_group(df, ["key"], [df["id"].desc()], 1500)
    assert top_k_df.where("key").orderBy("rank").collect() == [
        (9000 - rank, True, rank) for rank in range(1, 1501)
    ]
